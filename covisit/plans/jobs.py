"""One job per query, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:
``view_history`` (customer, product), ``history_backfill`` (same),
``view_stream`` (line_id, arrived_at, value) and ``request_log``
(request_id, received_at, method, query). Jobs that write (exports) put their
output in a fresh folder under the session's shared scratch root and return it
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.operators import audience, indexing, keys, personal, recommend as rec, similarity as sim
from covisit.operators.interactions import distinct_interactions, parse_event_lines
from covisit.operators.requests import (answer_requests, follow_through, parse_requests, serving_coverage,
                                        valid_requests)
from covisit.operators.strong import strong_similarity
from covisit.sources import export, fs
from covisit.streaming import ingest

FEATURED_PRODUCT = "P10007"
UNKNOWN_PRODUCT = "P99999999"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_history").select("customer", "product")


def views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct views of the history: the model's input."""
    return distinct_interactions(history(spark, tables_dir))


def stored_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct views written once to shared storage, for jobs with several steps."""
    return fs.materialize(views(spark, tables_dir), "views")


def model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact similarity model of the history."""
    return sim.item_similarity(stored_views(spark, tables_dir))


def stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model written once to shared storage, for jobs that read it twice.

    The serving jobs read the model for the neighbour lists and again for the
    fallback list. Writing it costs one model-sized write, which is bounded by
    the catalogue, where a second pass over the views would grow with them.
    """
    return fs.materialize(model(spark, tables_dir), "model")


def distinct_interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (customer, product) of the history with both keys."""
    return views(spark, tables_dir)


def customer_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense zero-based index for every customer with a complete view."""
    return indexing.dense_index(views(spark, tables_dir), "customer")


def product_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense zero-based index for every product with a complete view."""
    return indexing.dense_index(views(spark, tables_dir), "product")


def encode_interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct views as integer-coded cells of the customer-by-product matrix."""
    v = stored_views(spark, tables_dir)
    return indexing.encode_interactions(v, indexing.dense_index(v, "customer"),
                                        indexing.dense_index(v, "product"))


def decode_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model computed on integer codes and mapped back to product names."""
    v = stored_views(spark, tables_dir)
    products = indexing.dense_index(v, "product")
    cells = indexing.encode_interactions(v, indexing.dense_index(v, "customer"), products)
    return indexing.decode_similarity(cells, products)


def customer_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's distinct products, sorted, with their count."""
    return sim.customer_baskets(views(spark, tables_dir))


def product_norms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's distinct customers and its column norm."""
    return sim.product_norms(views(spark, tables_dir))


def cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers shared by every co-viewed pair of products."""
    return sim.cooccurrence(stored_views(spark, tables_dir))


def item_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact cosine similarity between every pair of co-viewed products."""
    return model(spark, tables_dir)


def item_similarity_sampled_job(spark: SparkSession, tables_dir: str,
                                threshold: float = 0.9) -> DataFrame:
    """The sampled (DIMSUM) approximation of the model at ``threshold``."""
    return sim.item_similarity_sampled(views(spark, tables_dir), threshold)


def _one_product(spark: SparkSession, product: str) -> DataFrame:
    return spark.createDataFrame([(product,)], "product STRING")


def product_neighbors_job(spark: SparkSession, tables_dir: str,
                          product: str = FEATURED_PRODUCT) -> DataFrame:
    """Neighbours of one product, from its customers' views rather than the whole model."""
    return (sim.direct_neighbors(views(spark, tables_dir), _one_product(spark, product))
            .select("item", "value"))


def all_product_neighbors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directions of every model pair: a neighbour list per product."""
    return rec.all_product_neighbors(model(spark, tables_dir))


def top_k_similar_job(spark: SparkSession, tables_dir: str, product: str = FEATURED_PRODUCT,
                      k: int = 3) -> DataFrame:
    """The ``k`` best neighbours of one product, from its customers' views."""
    neighbors = sim.direct_neighbors(views(spark, tables_dir), _one_product(spark, product))
    return rec.best_k(neighbors.select("item", "value"), k)


def cold_start_fallback_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The fallback list: the ``k`` smallest first products of model pairs."""
    return rec.fallback_from_candidates(sim.first_products(views(spark, tables_dir)), k)


def recommend_job(spark: SparkSession, tables_dir: str,
                  products: tuple[str, ...] = (FEATURED_PRODUCT, UNKNOWN_PRODUCT),
                  k: int = 3) -> DataFrame:
    """Top ``k`` or the fallback for a few products, computed from the views."""
    wanted = spark.createDataFrame([(p,) for p in products], "product STRING")
    return rec.recommend_from_views(views(spark, tables_dir), wanted, k)


def recommend_batch_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` or the fallback for every valid request of the request log."""
    valid = valid_requests(read_table(spark, tables_dir, "request_log"))
    out = rec.recommend(stored_model(spark, tables_dir), valid.select("request_id", "product"), k)
    return out.select("request_id", "rank", "item", "value")


def popular_fallback_recommend_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top three per valid request, falling back to the most viewed other products."""
    v = stored_views(spark, tables_dir)
    valid = valid_requests(read_table(spark, tables_dir, "request_log"))
    out = rec.recommend_popular_fallback(sim.item_similarity(v), v,
                                         valid.select("request_id", "product"), k)
    return out.select("request_id", "rank", "item", "value")


def model_version_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs added, removed or rescored when the stream's views join the history."""
    streamed = parse_event_lines(read_table(spark, tables_dir, "view_stream"))
    known = stored_views(spark, tables_dir)
    both = fs.materialize(distinct_interactions(known.unionByName(streamed)), "views")
    before, after = sim.item_similarity(known), sim.item_similarity(both)
    return sim.model_diff(before, after)


def stream_lateness_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour of the view stream: how many lines carry a client clock and arrive late."""
    return ingest.lateness_report(read_table(spark, tables_dir, "view_stream"))


def serving_coverage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the request log: how many valid requests get neighbours, not the fallback."""
    return serving_coverage(read_table(spark, tables_dir, "request_log"),
                            sim.paired_products(views(spark, tables_dir)))


def key_variants_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and product keys of the history that differ only by blanks, width or case."""
    return keys.key_variants(history(spark, tables_dir))


def all_products_top3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table: the three best neighbours of every product."""
    return rec.top_k_table(model(spark, tables_dir), 3)


def popular_products_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most distinct customers."""
    return rec.popular_products(views(spark, tables_dir), k)


def personalised_recommend_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` neighbours per valid request that its customer never viewed."""
    v = stored_views(spark, tables_dir)
    valid = valid_requests(read_table(spark, tables_dir, "request_log"))
    return rec.personalised_recommend(fs.materialize(sim.item_similarity(v), "model"), v, valid, k)


def customer_recommendations_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every customer, the ``k`` unviewed products most similar to anything they viewed."""
    v = stored_views(spark, tables_dir)
    return personal.customer_recommendations(fs.materialize(sim.item_similarity(v), "model"), v, k)


def holdout_evaluation_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """How well similar and popular products predict the views that the stream brought after training."""
    v = stored_views(spark, tables_dir)
    later = distinct_interactions(parse_event_lines(read_table(spark, tables_dir, "view_stream")))
    return personal.holdout_evaluation(fs.materialize(sim.item_similarity(v), "model"), v, later, k)


def recommendation_follow_through_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per recommended product: how many requests showed it, and how many led to a view of it."""
    valid = valid_requests(read_table(spark, tables_dir, "request_log"), keep=("received_at",))
    lines = parse_event_lines(read_table(spark, tables_dir, "view_stream"), keep=("arrived_at",))
    return follow_through(rec.recommend(stored_model(spark, tables_dir), valid, k), lines)


def audience_by_period_job(spark: SparkSession, tables_dir: str, product: str = FEATURED_PRODUCT,
                           first_day: str = "2025-03-03", last_day: str = "2025-03-09") -> DataFrame:
    """Customers of each product, and those shared with ``product``, for every run of days of a week.

    The views are read once, to write the daily summaries, which then answer all periods.
    """
    lines = parse_event_lines(read_table(spark, tables_dir, "view_stream"), keep=("arrived_at",))
    path = fs.new_run_dir(spark, "audience")
    audience.write_days(lines, path)
    periods = audience.all_periods(spark, first_day, last_day)
    return audience.audience_in_periods(audience.read_days(spark, path), periods, product)


def strong_similarity_job(spark: SparkSession, tables_dir: str, threshold: str = "0.2") -> DataFrame:
    """The product pairs whose similarity reaches ``threshold``, without the whole model."""
    return strong_similarity(stored_views(spark, tables_dir), threshold)


def parse_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer and product parameters of every request."""
    return parse_requests(read_table(spark, tables_dir, "request_log"))


def parse_event_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream line parsed into customer and product, with its line id."""
    return parse_event_lines(read_table(spark, tables_dir, "view_stream"), keep=("line_id",))


def answer_requests_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """A status code and response text for every request, from the history's model.

    The responses are written as a Parquet table and returned read back.
    """
    responses = answer_requests(read_table(spark, tables_dir, "request_log"),
                                stored_model(spark, tables_dir), k)
    return fs.materialize(responses, "responses")


def document_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the history as JSON lines and return the written documents."""
    out = fs.new_run_dir(spark, "documents")
    export.write_documents(export.interaction_documents(history(spark, tables_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("document"))


def similarity_document_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the model as JSON lines and return the written documents."""
    out = fs.new_run_dir(spark, "similarity-documents")
    export.write_documents(export.similarity_documents(model(spark, tables_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("document"))
