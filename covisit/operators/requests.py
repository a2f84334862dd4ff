"""Request-log jobs: parameter extraction, validation and response rendering.

A request is ``(method, query)``. Checks run in the order method, customer,
product; the first failure answers 400 with a fixed text, and a valid request
answers 200 with the product's top recommendations rendered as
``item (score)`` joined by ``", "``. Recommendations depend only on the
product, so each product's text is rendered once and joined to the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.functions.query_string import query_param
from covisit.functions.render import java_double_text
from covisit.sources.fs import materialize
from covisit.operators.recommend import (DEFAULT_TOP,
                                        cold_start_fallback, top_k_table)

INVALID_METHOD = "Error: Invalid request method"
NO_CUSTOMER = "Error: Customer is not provided"
NO_PRODUCT = "Error: Product is not provided"


def parse_requests(log: DataFrame, query_col: str = "query") -> DataFrame:
    """``request_id, customer, product`` from each row's query string."""
    q = F.col(query_col)
    return log.select("request_id",
                      query_param(q, "customer").alias("customer"),
                      query_param(q, "product").alias("product"))


def valid_requests(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``request_id, customer, product`` and the ``keep`` columns of requests that pass all checks.

    Valid means the method is exactly ``GET`` and both parameters are present
    (an empty value counts as present).
    """
    parsed = log.select("request_id", "method", *keep,
                        query_param(F.col("query"), "customer").alias("customer"),
                        query_param(F.col("query"), "product").alias("product"))
    return (parsed.where((F.col("method") == "GET") & F.col("customer").isNotNull()
                         & F.col("product").isNotNull())
            .select("request_id", "customer", "product", *keep))


def erasure_requests(log: DataFrame) -> DataFrame:
    """The distinct ``customer`` that a ``POST`` request names; one without a customer names nobody."""
    return (log.where(F.col("method") == "POST").select(query_param(F.col("query"), "customer").alias("customer"))
            .where("customer is not null").distinct())


def _render(recs):
    return F.array_join(F.transform(
        recs, lambda r: F.concat(r["item"], F.lit(" ("), java_double_text(r["value"]), F.lit(")"))),
        ", ")


def rendered_recommendations(serving: DataFrame) -> DataFrame:
    """``product, text`` from a serving table ``product, rank, item, value``."""
    return (serving.groupBy("product")
            .agg(_render(F.sort_array(F.collect_list(F.struct("rank", "item", "value"))))
                 .alias("text")))


def answer_with_texts(log: DataFrame, texts: DataFrame, fallback_text) -> DataFrame:
    """``request_id, code, response`` for every row of ``log``.

    ``texts`` is ``product, text`` with one row per product (normally read from
    the model store) and ``fallback_text`` a column holding the rendered fallback
    list. Spark chooses the join by the size of ``texts``.
    """
    texts = texts.withColumnRenamed("product", "_x")
    parsed = log.select("request_id", "method",
                        query_param(F.col("query"), "customer").alias("customer"),
                        query_param(F.col("query"), "product").alias("product"))
    joined = parsed.join(texts, F.col("product") == F.col("_x"), "left")
    ok = F.concat(F.lit("Customer "), F.col("customer"), F.lit(" viewed "), F.col("product"),
                  F.lit(", so might also like: "), F.coalesce(F.col("text"), fallback_text))
    method_ok = F.coalesce(F.col("method") == F.lit("GET"), F.lit(False))
    code = (F.when(~method_ok, F.lit(400))
            .when(F.col("customer").isNull(), F.lit(400))
            .when(F.col("product").isNull(), F.lit(400))
            .otherwise(F.lit(200)).cast("int"))
    response = (F.when(~method_ok, F.lit(INVALID_METHOD))
                .when(F.col("customer").isNull(), F.lit(NO_CUSTOMER))
                .when(F.col("product").isNull(), F.lit(NO_PRODUCT))
                .otherwise(ok))
    return joined.select("request_id", code.alias("code"), response.alias("response"))


def serving_coverage(log: DataFrame, paired: DataFrame) -> DataFrame:
    """Per day of arrival: requests, valid ones, and how the valid ones were answered.

    ``log`` has ``received_at, method, query``; ``paired`` lists the products
    that have neighbours (one row per product). Output ``day, requests,
    valid, from_neighbors, from_fallback``. The product list is joined
    without hints, so adaptive execution broadcasts it once measured and the
    request log is not shuffled for it.
    """
    parsed = log.select(F.to_date(F.col("received_at").cast("timestamp")).alias("day"),
                        ((F.col("method") == "GET")
                         & query_param(F.col("query"), "customer").isNotNull()
                         & query_param(F.col("query"), "product").isNotNull()).alias("valid"),
                        query_param(F.col("query"), "product").alias("product"))
    flagged = parsed.join(paired.select(F.col("product").alias("_p"), F.lit(True).alias("_paired")),
                          F.col("product") == F.col("_p"), "left")
    valid = F.coalesce(F.col("valid"), F.lit(False))
    paired_col = F.coalesce(F.col("_paired"), F.lit(False))
    return (flagged.groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(valid, F.lit(1))).alias("valid"),
                 F.count(F.when(valid & paired_col, F.lit(1))).alias("from_neighbors"),
                 F.count(F.when(valid & ~paired_col, F.lit(1))).alias("from_fallback")))


def follow_through(shown: DataFrame, views: DataFrame) -> DataFrame:
    """``item, shown, followed``: how often an item was shown, and how often the customer then viewed it.

    ``shown`` has a row ``customer, received_at, item`` for each item of each request, and
    ``views`` has ``customer, product, arrived_at``. An item is followed if the customer viewed it at
    or after the request. It is enough to know each customer's latest view of an item, so repeated
    views are combined before the join, and no range of times is joined.
    """
    latest = views.groupBy("customer", F.col("product").alias("item")).agg(F.max("arrived_at").alias("latest"))
    return shown.join(latest, ["customer", "item"], "left").groupBy("item").agg(
        F.count(F.lit(1)).alias("shown"),
        F.count(F.when(F.col("latest") >= F.col("received_at"), F.lit(1))).alias("followed"))


def fallback_text(model: DataFrame, k: int = DEFAULT_TOP):
    """The rendered fallback list of ``model`` as a scalar column."""
    return fallback_text_from(cold_start_fallback(model, k))


def fallback_text_from(fallback: DataFrame):
    """The rendered fallback list from a fallback table ``rank, item, value``.

    A scalar subquery over at most ``k`` rows; it renders inside the subquery
    because a subquery may not appear within a higher-order function.
    """
    recs = F.sort_array(F.collect_list(F.struct("rank", "item", "value")))
    return fallback.select(F.coalesce(_render(recs), F.lit(""))).scalar()


def answer_requests(log: DataFrame, model: DataFrame, k: int = DEFAULT_TOP,
                    fallback: DataFrame | None = None) -> DataFrame:
    """Answer a request log ``request_id, method, query`` against ``model``.

    The rendered serving table is written once to shared storage, so that Spark
    knows its size when it chooses the join with the requests. The
    fallback list is ``fallback`` when given (a ``rank, item, value`` table,
    such as a model version's stored list), else the model's own.
    """
    texts = materialize(rendered_recommendations(top_k_table(model, k)), "texts")
    text = fallback_text_from(fallback) if fallback is not None else fallback_text(model, k)
    return answer_with_texts(log, texts, text)
