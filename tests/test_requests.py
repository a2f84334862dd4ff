from helpers import model_df
from covisit.operators.requests import answer_requests, erasure_requests, follow_through, parse_requests


def log(spark, rows):
    return spark.createDataFrame(rows, "request_id BIGINT, method STRING, query STRING")


def test_responses_for_each_check(spark):
    m = model_df(spark, [("A", "B", 0.89)])
    rows = [(1, "POST", ""), (2, "GET", ""), (3, "GET", "customer=C"), (4, "GET", "customer=C&product=A"),
            (5, "get", "customer=C&product=A"), (6, "GET", None), (7, "GET", "product=A"),
            (8, "GET", "customer=&product=Z"), (9, None, "customer=C&product=A")]
    got = {r["request_id"]: (r["code"], r["response"]) for r in answer_requests(log(spark, rows), m).collect()}
    assert got[1] == (400, "Error: Invalid request method")
    assert got[2] == (400, "Error: Customer is not provided")
    assert got[3] == (400, "Error: Product is not provided")
    assert got[4] == (200, "Customer C viewed A, so might also like: B (0.89)")
    assert got[5] == (400, "Error: Invalid request method")
    assert got[6] == (400, "Error: Customer is not provided")
    assert got[7] == (400, "Error: Customer is not provided")
    assert got[8] == (200, "Customer  viewed Z, so might also like: A (0.0)")
    assert got[9] == (400, "Error: Invalid request method")


def test_several_predictions_joined(spark):
    m = model_df(spark, [("A", "B", 0.5), ("A", "C", 0.0005), ("A", "D", 0.25), ("A", "E", 0.125)])
    got = answer_requests(log(spark, [(1, "GET", "product=A&customer=X")]), m).first()
    assert got["response"] == "Customer X viewed A, so might also like: B (0.5), D (0.25), E (0.125)"
    got = answer_requests(log(spark, [(1, "GET", "product=C&customer=X")]), m).first()
    assert got["response"] == "Customer X viewed C, so might also like: A (5.0E-4)"


def test_empty_model_still_answers(spark):
    m = model_df(spark, [])
    got = answer_requests(log(spark, [(1, "GET", "customer=C&product=A")]), m).first()
    assert (got["code"], got["response"]) == (200, "Customer C viewed A, so might also like: ")


def test_parse_requests(spark):
    rows = [(1, "GET", "customer=C1&product=P1"), (2, "GET", "product=P1&product=P2&customer=C1"),
            (3, "GET", "Customer=C1&product=P1"), (4, "GET", "customer&product"), (5, "GET", None),
            (6, "GET", "customer=C=1&product=")]
    got = {r["request_id"]: (r["customer"], r["product"]) for r in parse_requests(log(spark, rows)).collect()}
    assert got == {1: ("C1", "P1"), 2: ("C1", "P2"), 3: (None, "P1"), 4: (None, None),
                   5: (None, None), 6: ("C=1", "")}


def test_serving_coverage(spark):
    import datetime as dt

    from covisit.operators.requests import serving_coverage
    day = dt.datetime(2025, 3, 3, 12)
    log_rows = [(1, day, "GET", "customer=C&product=A"), (2, day, "GET", "customer=C&product=Z"),
                (3, day, "POST", "customer=C&product=A"), (4, day, "GET", "product=A"),
                (5, day + dt.timedelta(days=1), "GET", "customer=C&product=A"), (6, day, "GET", None)]
    log = spark.createDataFrame(log_rows, "request_id BIGINT, received_at TIMESTAMP, method STRING, query STRING")
    paired = spark.createDataFrame([("A",), ("B",)], "product STRING")
    got = {r["day"].day: tuple(r)[1:] for r in serving_coverage(log, paired).collect()}
    assert got == {3: (5, 2, 1, 1), 4: (1, 1, 1, 0)}


def test_erasure_requests_name_customers(spark):
    rows = [(1, "POST", "customer=C1&product=P"), (2, "POST", "customer=C2&customer=C3"), (3, "GET", "customer=C4"),
            (4, "POST", None), (5, "post", "customer=C5"), (6, "POST", "customer="), (7, "POST", "customer=C1")]
    assert sorted(r["customer"] for r in erasure_requests(log(spark, rows)).collect()) == ["", "C1", "C3"]


def test_items_followed_after_they_were_shown(spark):
    shown = spark.createDataFrame([("C1", 10, "A"), ("C1", 20, "A"), ("C1", 10, "B"), ("C2", 10, "A"), (None, 10, "A")],
                                  "customer STRING, received_at INT, item STRING")
    views = spark.createDataFrame([("C1", "A", 5), ("C1", "A", 15), ("C1", "A", 15), ("C1", "B", 10), ("C2", "A", 9),
                                   (None, "A", 99), ("C2", "C", 99)], "customer STRING, product STRING, arrived_at INT")
    assert sorted(map(tuple, follow_through(shown, views).collect())) == [("A", 4, 1), ("B", 1, 1)]
