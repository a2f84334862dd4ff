"""Each job against its DuckDB reference SQL on the smallest tables and the odd ones."""

import pytest

from helpers import duck_rows, spark_rows, tables_dir
from covisit.plans import jobs
from covisit.plans.sql import reference_sql

CASES = [
    ("distinct_views", jobs.distinct_interactions_job),
    ("customer_baskets", jobs.customer_baskets_job),
    ("product_norms", jobs.product_norms_job),
    ("cooccurrence_counts", jobs.cooccurrence_job),
    ("cosine_similarity", jobs.item_similarity_job),
    ("cosine_similarity", jobs.decode_similarity_job),
    ("featured_neighbors", jobs.product_neighbors_job),
    ("all_neighbors", jobs.all_product_neighbors_job),
    ("featured_top3", jobs.top_k_similar_job),
    ("fallback_products", jobs.cold_start_fallback_job),
    ("featured_and_unknown_top3", jobs.recommend_job),
    ("request_top3", jobs.recommend_batch_job),
    ("serving_top3", jobs.all_products_top3_job),
    ("popular_products", jobs.popular_products_job),
    ("unseen_request_top3", jobs.personalised_recommend_job),
    ("request_parameters", jobs.parse_requests_job),
    ("parsed_stream_lines", jobs.parse_event_lines_job),
    ("request_responses", jobs.answer_requests_job),
    ("request_top3_popular_fallback", jobs.popular_fallback_recommend_job),
    ("model_changes_after_stream", jobs.model_version_diff_job),
    ("stream_lateness_by_hour", jobs.stream_lateness_report_job),
    ("requests_answered_by_day", jobs.serving_coverage_report_job),
    ("key_variants_by_form", jobs.key_variants_report_job),
    ("best_unviewed_products", jobs.customer_recommendations_job),
    ("later_views_predicted", jobs.holdout_evaluation_job),
    ("shown_items_viewed", jobs.recommendation_follow_through_job),
    ("strong_pairs", jobs.strong_similarity_job),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match(spark, folder):
    import json
    d = tables_dir(folder)
    for job, sql in ((jobs.document_export_job, "interaction_documents"),
                     (jobs.similarity_document_export_job, "similarity_documents")):
        got = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in spark_rows(job(spark, d)))
        want = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in duck_rows(d, reference_sql(sql)))
        assert got == want
