"""Strong pairs against the whole model."""

from fractions import Fraction

import pytest

from helpers import interactions, spark_rows
from covisit.operators.similarity import cooccurrence, item_similarity
from covisit.operators.strong import candidate_pairs, split_lists, strong_similarity


def test_a_pair_exactly_at_the_threshold_belongs(spark):
    # One shared customer of 5 and 5: exactly 0.2.
    views = [("C0", "A"), ("C0", "B")] + [(f"C{p}{i}", p) for p in "AB" for i in range(4)]
    assert spark_rows(strong_similarity(interactions(spark, views), 0.2)) == [("A", "B", 0.2)]
    assert spark_rows(strong_similarity(interactions(spark, views + [("C9", "B")]), 0.2)) == []


def test_active_customers_make_fewer_pairs(spark):
    """Crawlers that viewed everything are left out of the long lists, and their pairs are not formed."""
    crawlers = [(f"crawler{i}", f"P{p}") for i in range(3) for p in range(60)]
    people = [(f"C{p}-{i}", f"P{p - p % 2}") for p in range(60) for i in range(40)] + [
        (f"C{p}-{i}", f"P{p - p % 2 + 1}") for p in range(60) for i in range(40)]
    views = interactions(spark, sorted(set(crawlers + people)))
    lists = split_lists(views, Fraction(1, 4))
    assert lists.where("kept and customer like 'crawler%'").count() == 0
    assert lists.where("left_out * 4 >= n").count() == 0
    assert candidate_pairs(lists, Fraction(1, 4)).count() == 30 < cooccurrence(views).count()
    assert strong_similarity(views, 0.5).count() == 30


@pytest.mark.parametrize("threshold", [0, -0.5, 1.5])
def test_thresholds_out_of_range_are_refused(spark, threshold):
    with pytest.raises(ValueError):
        strong_similarity(interactions(spark, [("C1", "P1")]), threshold)
