import pytest
from pyspark.sql import functions as F
from covisit.functions.query_string import query_param
from covisit.functions.render import java_double_text


@pytest.mark.parametrize("query, a, b", [
    ("", None, None),
    (None, None, None),
    ("a=1&b=2&c=3", "1", "2"),
    ("a=1&a=2", "2", None),
    ("a&b&c&d", None, None),
    ("a=1=2", "1=2", None),
    ("a=", "", None),
    ("A=1&b=", None, ""),
    ("&&a=1&&", "1", None),
])
def test_query_param(spark, query, a, b):
    df = spark.createDataFrame([(query,)], "q STRING")
    row = df.select(query_param(F.col("q"), "a").alias("a"),
                    query_param(F.col("q"), "b").alias("b")).first()
    assert (row.a, row.b) == (a, b)


def test_java_double_text(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (5.0e-4,), (1.0,), (0.89,)], "v DOUBLE")
    texts = [r[0] for r in df.select(java_double_text(F.col("v"))).collect()]
    assert texts == ["0.5", "0.0", "5.0E-4", "1.0", "0.89"]
