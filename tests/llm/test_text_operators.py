"""Text operators on small tables with odd rows. All texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from covisit.llm import mixing, order_minhash, ppm, quality_classifier, quality_rules, secret_scan, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, grp int"


def documents(spark, texts, sources=("a",), langs=("en",)):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "own", 7)
         for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", "   \n\t", "one", "é ü x\x0by", "a b c d e f", "a b c d e f", "x " * 3000]


def test_words_match_a_regular_expression():
    texts = [*ODD, "A\nA\n\nb  A", "z" * 200 + " " + "z" * 201]
    found = words.find_words(*words.flat(pa.array(texts)), fold=False)
    expected = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert found.text.tolist() == [i for i, _ in expected]
    assert len({(k, w) for k, (_, w) in zip(found.key.tolist(), expected)}) == len({w for _, w in expected})


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*ODD, "q r s\nq r s\nq r s t #$", "\n".join(sentence(rng, 4, 3) for _ in range(30))]
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(found, found[1:], found[2:]))
        repeated = {j + k for j in range(len(found) - 2) for k in range(3) if seen[tuple(found[j:j + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        assert not (row.base_failed and row.kept)


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rng = random.Random(2)
    good = [sentence(rng, rng.randint(60, 300)) for _ in range(300)]
    bad = [re.sub(r"(\w+)", r"\1%%%", sentence(rng, 100)) for _ in range(10)]
    docs = documents(spark, good + bad + [None], ("a", None))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300))


def test_small_sources_are_judged_by_their_language(spark):
    """Chinese words are longer between spaces, so an estimate over English texts would reject them."""
    rng = random.Random(13)
    english = [sentence(rng, rng.randint(60, 300)) for _ in range(640)]
    chinese = [" ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(25)) for _ in range(90))
               for _ in range(40)]
    odd = [re.sub(r"(\w+)", r"\1%%%", sentence(rng, 100)) for _ in range(8)]
    rows = [(i, t, "en", f"s{i % 8}") for i, t in enumerate(english + odd)]
    rows += [(1000 + i, t, "zh", "small") for i, t in enumerate(chinese)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {*range(640), *range(1000, 1040)}


def near_copy(rng, text, changes):
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), changes):
        parts[i] = "changed"
    return " ".join(parts)


def test_near_copies_share_a_class(spark):
    rng = random.Random(3)
    base = [sentence(rng, 300) for _ in range(20)]
    passage = sentence(rng, 80)
    sharing = [f"{sentence(rng, 80)} {passage}" for _ in range(30)]
    texts = base + [near_copy(rng, t, 3) for t in base] + [t.upper() for t in base] + sharing + ODD
    got = {r.doc_id: r for r in order_minhash.near_duplicate_classes(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i in range(60):
        assert got[i].class_id == i % 20
        assert got[i].kept == (i < 20)
    assert all(got[i].class_id == i for i in range(60, 90))
    odd = len(texts) - len(ODD)
    assert [got[odd + i].class_id - odd for i in range(len(ODD))] == [0, 1, 2, 3, 4, 5, 5, 7]


def test_near_copies_are_found_among_texts_that_share_a_passage(spark):
    """All texts share 0.79 of their k-mers, the two of a pair 0.81."""
    rng = random.Random(10)
    passage, texts = sentence(rng, 264, 9999), []
    for _ in range(20):
        start = sentence(rng, 4, 9999)
        texts += [f"{passage} {start} {sentence(rng, 30, 9999)}" for _ in range(2)]
    got = order_minhash.near_duplicate_classes(documents(spark, texts)).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in got)


def test_near_copies_are_found_where_no_leader_is_one_of_them(spark):
    """One leader for each of a few crowded buckets, so most pairs hold none."""
    rng = random.Random(14)
    passage, texts = sentence(rng, 264, 9999), []
    for _ in range(40):
        start = sentence(rng, 4, 9999)
        texts += [f"{passage} {start} {sentence(rng, 30, 9999)}" for _ in range(2)]
    got = order_minhash.near_duplicate_classes(documents(spark, texts), samplings=((10, 2, 1), (10, 2, 1))).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in got)


def test_crowded_buckets_find_what_comparing_all_pairs_finds(spark):
    """A crowd of copies with more and more changes, whose members are partly near and partly too far."""
    rng = random.Random(12)
    base = sentence(rng, 200, 9999)
    texts = [near_copy(rng, base, rng.randint(1, 9)) for _ in range(150)] + [
        f"{base[:600]} {sentence(rng, 90, 9999)}" for _ in range(60)]
    shingles = []
    for text in texts:
        found = text.split(" ")
        counts = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        shingles.append({(k, i) for k, n in counts.items() for i in range(n)})
    group = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if len(a & b) >= 0.8 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(documents(spark, texts)).collect()}
    assert 5 < len(set(group)) < 205
    assert all(group[got[i]] == group[i] for i in got)
    assert sum(got[i] == group[i] for i in got) >= 0.98 * len(texts)


def test_one_row_of_each_class_stays(spark):
    rng = random.Random(4)
    text = sentence(rng, 200)
    docs = documents(spark, [text, near_copy(rng, text, 2), "other words", None, None])
    kept = order_minhash.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_alignment_needs_equal_order():
    a = np.arange(100, dtype=np.uint64)
    assert order_minhash.alignment_similarity(a, a, 0.8) == 1
    assert order_minhash.alignment_similarity(a, np.roll(a, 50), 0.8) < 0.8
    assert order_minhash.longest_chain(np.array([3, 1, 2, 5, 4, 6])) == 4


def test_byte_probabilities_sum_to_one():
    order = 3
    data, offsets = words.flat(pa.array(["the then there", "other the", None]))
    stream, starts = ppm.byte_stream(data, words.find_words(data, offsets), 3, order)
    packed = ppm.contexts(stream, order)[ppm.coded(starts, len(stream), order)]
    for context in {*packed.tolist()}:
        following = (np.uint64(context >> 8) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        keys, counts = ppm.tally(np.concatenate([packed, following]),
                                 np.concatenate([np.ones(len(packed)), np.zeros(256)]))
        pairs = np.bincount((keys & np.uint64(65535)).astype(int), counts, 65536).reshape(256, 256)
        logs = ppm.code_lengths(keys, counts, order, pairs)
        assert math.isclose((10 ** logs[np.searchsorted(keys, following)]).sum(), 1)


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_baseline_scores_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    texts = [*ODD, *(sentence(rng, rng.randint(1, 60), 90) for _ in range(60))]
    scored = ppm.score_texts(documents(spark, texts), F.col("doc_id") % 5 == 4, block_bytes=block_bytes)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for t in texts]
    counts = Counter(t for i, found in enumerate(tokens) if i % 5 != 4 for t in found)
    n, distinct = sum(counts.values()), len(counts)
    rows = scored.collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + distinct + 1)) for t in found))
        assert r.score < 0


def test_the_model_beats_the_baseline_on_new_texts(spark):
    rng = random.Random(6)
    languages = [["an", "the", "ing"], ["ou", "lle", "eux"], ["üb", "sch", "keit"], ["ci", "rra", "dos"]]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(80))
             for parts in languages * 75]
    new = ppm.score_texts(documents(spark, texts), F.col("doc_id") % 5 == 0).where("held_out")
    total = new.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(1, 40)) for _ in range(3000)] + ODD
    docs = documents(spark, texts, ("b", "a", None, "c"))
    rows = [(r, s.source) for r, s in zip(mixing.mix_report(docs).orderBy("doc_id").collect(),
                                          docs.orderBy("doc_id").collect())]
    size, taken, target = Counter(), Counter(), {}
    for r, source in rows:
        assert r.taken <= 2 * r.size
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    total, weight = 1.5 * sum(size.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    expected, open_ = {}, set(weight)
    while open_:  # share by weight, fix what reaches its ceiling, share the rest again
        level = (total - sum(expected.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * size[s]}
        expected |= {s: 2 * size[s] for s in full} if full else {s: level * weight[s] for s in open_}
        open_ = open_ - full if full else set()
    for source in weight:
        assert math.isclose(target[source], expected[source], rel_tol=1e-9)
        assert abs(taken[source] - target[source]) < max(60, 0.02 * target[source])
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken // r.size for r, _ in rows if r.size) + sum(
        1 for r in mixed.collect() if not (r.text or "").split())


@pytest.mark.parametrize("total", [1.1, 1.5, 2.0])
def test_one_very_long_text_leaves_no_gap(spark, total):
    docs = documents(spark, ["long " * 100_000] + ["short " * 100] * 1000)
    report = mixing.mix_report(docs, total=total)
    taken, target = report.agg(F.sum("taken"), F.max("target")).first()
    assert math.isclose(target, total * 200_000)
    assert abs(taken - target) <= 0.02 * target


def test_classifier_learns_and_scores_every_text(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 80) if i % 4 else sentence(rng, 80).upper().replace(" ", "!! ") for i in range(400)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, label int")
    rows = quality_classifier.score_quality(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == len(texts) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    new = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in new) >= 0.95 * len(new)


def test_secrets_are_masked_and_other_numbers_stay(spark):
    """The credentials are invented for this test."""
    rng = random.Random(9)
    secrets = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    numbers = ["".join(rng.choices("0123456789", k=16)) for _ in range(40)]
    texts = [f'some words token = "{s}" follow\nhere' for s in secrets]
    texts += [f"the card {n} was charged" for n in numbers] + ODD
    docs = documents(spark, texts)
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: r for r in masked.collect()}
    for i in range(40):
        assert got[i].text == 'some words token = "<secret>" follow\nhere'
        assert got[i].n_chars == len(got[i].text)
    assert all(got[i].text == texts[i] for i in range(40, len(texts)))


def test_secrets_are_masked_in_every_form_of_assignment(spark):
    """The credentials are invented for this test."""
    rng = random.Random(11)
    keys = ["".join(rng.choices("0123456789abcdefABCDEF", k=32)) for _ in range(40)]
    texts = [f"run with API_KEY={k} set" for k in keys] + [f"the card {rng.randrange(10**15, 10**16)} was charged"
                                                        for _ in range(40)]
    texts += ["a login password=swordfish on a boat", "a pwd = 'two words' here", "the password: must be long"]
    got = [r.text for r in secret_scan.mask_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[:40] == ["run with API_KEY=<secret> set"] * 40
    assert got[40:80] == texts[40:80]
    assert got[80:] == ["a login password=<secret> on a boat", "a pwd = '<secret>' here", texts[82]]


@pytest.mark.parametrize("operator", [
    quality_rules.judge_quality, quality_rules.keep_good, order_minhash.near_duplicate_classes,
    order_minhash.keep_one_of_each, mixing.mix_report, mixing.mix, secret_scan.secret_report,
    secret_scan.mask_secrets, lambda d: ppm.score_texts(d, F.lit(False)),
    lambda d: quality_classifier.score_quality(d, d.select("doc_id", F.lit(1).alias("label")), F.lit(False))])
def test_tables_without_rows_or_values(spark, operator):
    assert operator(documents(spark, []).where("doc_id is not null")).count() == 0
    nothing = spark.createDataFrame([(None,) * 7] * 2, SCHEMA)
    operator(nothing).collect()
