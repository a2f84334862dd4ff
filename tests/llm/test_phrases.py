"""Collocations against a plain count of all phrases of small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from covisit.llm import phrases
from covisit.llm.phrases import collocations

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, phrase STRING, n INT, shard INT"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(rows, support, top):
    n, f = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= support and len(p) > 1}
        held = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                if j - i < len(p) and counts[p[i:j]] <= a}
        best = []
        for p, a in often.items():
            if p not in held:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def made_up(n=400):
    rng = random.Random(6)
    words = ["the", "The", "of", "Ärger", "ärger", "naïve", "x" * 150, "a", "new", "york", "City", "中文", "q r", "z"]
    marks = [" "] * 12 + ["\t ", ". ", ",", "\n", "\x0b", "; ", "?!"]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words[:3 + i % 12]) + rng.choice(marks) for _ in range(rng.randint(0, 60)))
        if i % 5 == 0:
            text += " In New York City.in new york city"
        rows.append((i, text, [None, "en", "en", "de"][i % 4], "p", 1, 2))
    return rows + [(n, None, "en", "p", 1, 2), (n + 1, "", None, "p", 1, 2), (n + 2, "alone", "fr", "p", 1, 2),
                   (n + 3, "so so so so " * 3000, "en", "p", 1, 2), rows[0], rows[0]]


@pytest.mark.parametrize("support, top", [(40, 2000), (7, 30), (1, 10 ** 6)])
def test_collocations_equal_a_plain_count(spark, support, top):
    rows = made_up(60 if support == 1 else 400)
    got = collocations(spark.createDataFrame(rows, SCHEMA), support, top)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, support, top)


def test_shards_by_size_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1000)
    rows = made_up(100)
    got = collocations(spark.createDataFrame(rows, SCHEMA), 20, 50)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 20, 50)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, "", 1, 1)], SCHEMA)).count() == 0


def test_more_shards_than_the_support_list_no_rare_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 300)
    write, written = phrases.fs.materialize, {}
    monkeypatch.setattr(phrases.fs, "materialize", lambda df, name: written.setdefault((name, len(written)), write(df, name)))
    # Made-up texts: a frequent phrase of five words, and words that occur once.
    rows = [(i, f"we like long walks today. rare{i} odd{i} strange{i} seldom{i}", "en", "p", 1, 2) for i in range(200)]
    got = collocations(spark.createDataFrame(rows, SCHEMA), 20, 50)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 20, 50)
    listed = [df for (name, _), df in written.items() if name != "languages" and "phrase" not in name]
    assert listed and sum(df.count() for df in listed) == 15
