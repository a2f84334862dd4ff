import csv
import threading

import pytest

from helpers import SMALL_HISTORY, interactions, spark_rows
from covisit.operators.similarity import item_similarity
from covisit.sources import fs
from covisit.sources.store import InteractionStore, ModelStore

# Made-up awkward values: padding, Unicode, quotes, a stray header row and nulls.
AWKWARD = [(" C1", "P1 "), ("C2", "p1"), ("C3", "Ｐ1"), ("C4", "P1 "), ("C5", "P1​"),
           ("customer", "product"), (None, "P2"), ("C6", None), ("C7", 'P"3,4'),
           ("C8", "P5?ref=" + "x" * 5000), ("C1", "P1 "), ("C9", "")]


def stores(spark):
    root = fs.new_run_dir(spark, "test-app")
    return InteractionStore(spark, f"{root}/interactions"), ModelStore(spark, f"{root}/models"), root


def bag(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or ""))


def test_interaction_store_put_replace_and_loads(spark):
    store, _, _ = stores(spark)
    assert not store.exists()
    store.put(interactions(spark, SMALL_HISTORY), "history")
    store.put(interactions(spark, [("C9", "P1")]), "stream-a-0")
    store.put(interactions(spark, [("C9", "P2"), ("C9", "P3")]), "stream-a-0")
    assert store.loads() == ["history", "stream-a-0"]
    assert bag(spark_rows(store.read())) == bag(SMALL_HISTORY + [("C9", "P2"), ("C9", "P3")])
    store.replace(interactions(spark, [("X", "Y")]))
    assert spark_rows(store.read()) == [("X", "Y")]


def test_a_merged_load_is_not_added_again_and_a_late_one_survives(spark):
    store, _, _ = stores(spark)
    store.put(interactions(spark, [("C1", "P1")]), "stream-0")

    def merge(rows):
        store.put(interactions(spark, [("C2", "P2")]), "stream-1")  # arrives while the store is rewritten
        return rows

    store.rewrite(merge, "merged")
    store.put(interactions(spark, [("C1", "P1")]), "stream-0")
    assert bag(spark_rows(store.read())) == [("C1", "P1"), ("C2", "P2")]


def test_a_batch_committed_just_before_the_store_changes_is_kept(spark, monkeypatch):
    store, _, _ = stores(spark)
    store.put(interactions(spark, [("C1", "P1")]), "history")
    written, late = fs.write_lines, []

    def write_lines(session, path, lines):
        if path.endswith("_CLOSED"):
            store.put(interactions(spark, [("C2", "P2")]), "stream-1")  # after the first look for late loads
        written(session, path, lines)
        if path.endswith("_CLOSED"):
            late.append(threading.Thread(target=store.put, args=(interactions(spark, [("C3", "P3")]), "stream-2")))
            late[0].start()  # waits until the new generation is there

    monkeypatch.setattr(fs, "write_lines", write_lines)
    store.rewrite(lambda rows: rows, "merged")
    late[0].join()
    assert bag(spark_rows(store.read())) == [("C1", "P1"), ("C2", "P2"), ("C3", "P3")]


def test_a_failed_rewrite_opens_the_store_again(spark, monkeypatch):
    store, _, _ = stores(spark)
    store.put(interactions(spark, [("C1", "P1")]), "history")
    take_over, calls = store._take_over, []

    def fail_at_second(target, known):
        calls.append(target)
        if len(calls) == 2:
            raise OSError("made up for the test")
        return take_over(target, known)

    monkeypatch.setattr(store, "_take_over", fail_at_second)
    with pytest.raises(OSError):
        store.rewrite(lambda rows: rows, "merged")
    store.put(interactions(spark, [("C2", "P2")]), "stream-1")
    assert bag(spark_rows(store.read())) == [("C1", "P1"), ("C2", "P2")]


def test_a_store_that_stays_closed_says_so(spark):
    store, _, _ = stores(spark)
    store.put(interactions(spark, [("C1", "P1")]), "history")
    fs.write_lines(spark, f"{store.root}/gen=0/_CLOSED", ["closed-by-a-killed-job"])
    waiting = InteractionStore(spark, store.root, wait_seconds=0.1)
    with pytest.raises(TimeoutError, match="reopen"):
        waiting.put(interactions(spark, [("C2", "P2")]), "stream-1")
    waiting.reopen()
    waiting.put(interactions(spark, [("C2", "P2")]), "stream-1")
    assert bag(spark_rows(store.read())) == [("C1", "P1"), ("C2", "P2")]


def test_a_batch_outlives_the_removal_of_its_generation(spark, monkeypatch):
    store, _, _ = stores(spark)
    store.put(interactions(spark, [("C1", "P1")]), "history")
    write, calls = store._write, []

    def late(df, target, load, mode):
        if load == "stream-1" and not calls:
            calls.append(target)
            store.rewrite(lambda rows: rows, "merged")
            store.remove_replaced()
        write(df, target, load, mode)

    monkeypatch.setattr(store, "_write", late)
    store.put(interactions(spark, [("C2", "P2")]), "stream-1")
    assert calls == [f"{store.root}/gen=0"]
    assert bag(spark_rows(store.read())) == [("C1", "P1"), ("C2", "P2")]
