"""The model against Spark MLlib's exact column similarities on the same matrix."""

from pyspark.mllib.linalg.distributed import CoordinateMatrix, MatrixEntry

from helpers import tables_dir
from covisit.operators import indexing
from covisit.operators.interactions import distinct_interactions
from covisit.operators.similarity import item_similarity
from covisit.plans import jobs


def test_model_equals_mllib_column_similarities(spark):
    views = distinct_interactions(jobs.history(spark, tables_dir("sf0.001")))
    customers = indexing.dense_index(views, "customer")
    products = indexing.dense_index(views, "product")
    cells = indexing.encode_interactions(views, customers, products)
    entries = cells.select("i", "j", "value").rdd.map(lambda r: MatrixEntry(r.i, r.j, r.value))
    sims = CoordinateMatrix(entries).toRowMatrix().columnSimilarities()
    names = {r["idx"]: r["product"] for r in products.collect()}
    mllib = {}
    for e in sims.entries.collect():
        a, b = sorted((names[e.i], names[e.j]))
        mllib[(a, b)] = e.value
    ours = {(r.p1, r.p2): r.value for r in item_similarity(views).collect()}
    assert ours.keys() == {k for k, v in mllib.items() if v != 0}
    assert max(abs(ours[k] - mllib[k]) for k in ours) < 1e-12
