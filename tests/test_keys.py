from helpers import interactions
from covisit.operators.keys import key_variants


def test_key_variants(spark):
    # Made-up keys written in different forms: padding, no-break and zero-width
    # spaces, a tab, lower case and full-width letters.
    rows = [("C1", "P1"), (" C1", "p1"), ("C1\u00a0", "Ｐ1"), ("C2", "P1\u200b"), ("C2", "P2"),
            ("c2\t", "P2"), (None, "P3"), ("C3", None)]
    got = {(r["column"], r["key"]): (r["variants"], r["rows"])
           for r in key_variants(interactions(spark, rows)).collect()}
    assert got == {("customer", "C1"): (3, 3), ("customer", "C2"): (2, 3),
                   ("product", "P1"): (4, 4)}
