"""Operators on token ids, pages, dialogues and vectors. All rows are made up for these tests."""

import os
import time

import numpy as np
import pytest
import sentencepiece

from covisit.llm import chat_views, html_text, sentencepiece_codec, sorted_projections
from covisit.llm.components import connected_components

TEXTS = [None, "", " ", "  two  spaces ", "line\n\nbreaks\tand tabs", "日本語 🎉", "▁mark a b", "<s> plain </s>",
         "word " * 4000, "x" * 500]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of models")
    return sentencepiece_codec.read_model()


def test_ids_equal_the_original_library_and_decode_to_the_text(spark, model):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = sentencepiece_codec.encode_texts(docs, model)
    peer = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in encoded.collect():
        assert r.ids == peer.encode(TEXTS[r.doc_id] or "")
        assert r.n_tokens == len(r.ids) and r.exact
    decoded = sentencepiece_codec.decode_ids(encoded, model)
    assert {r.doc_id: r.text for r in decoded.collect()} == {
        i: (t or "").replace("▁", " ") for i, t in enumerate(TEXTS)}


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <!-- ad --><div class="ad">Buy this now, really.</div><article><h1>Head&amp;line</h1><p><b>First,
      part.<br><p>Second &lt;part&gt; of it, with more words.</p><form><input><p>Sign up</form></article>
      <aside>Side</aside><section id="comments"><p>A reader says so, and so on.</p></section><footer>&copy; Us</footer>"""
    assert html_text.main_text(page) == "Head&line\n\nFirst, part.\n\nSecond <part> of it, with more words."


def test_link_lists_score_below_paragraphs():
    links = "".join(f"<div><span><a href='/{i}'>go {i}</a></span></div>" for i in range(30))
    text = "A long paragraph, with commas, and with a good many words in it. " * 5
    assert html_text.main_text(f"<body><div>{links}</div><div><p>{text}</p><p>{text}</p></div></body>") == "\n\n".join(
        [text.strip()] * 2)


LONG = "A long paragraph, with commas, and with a good many words in it. And one more, to be sure."
ARTICLE = f"""<h1>Title</h1><p>{LONG}</p><p>{LONG}</p><h2 id="related-work">Work</h2><section id="search-methods"><p>Found.</p>
  </section><table><tr><td>12</td><td>ok</td></tr></table><div>Step one.</div><div class="share">Share this</div>
  <section id="comments"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></section>"""


@pytest.mark.parametrize("page", [
    "<article>{}</article>", "<form><nav>Menu</nav><article>{}</article></form>",
    "<div class='content-sidebar-wrap'><article>{}</article><aside>Side</aside></div>",
    "<div class='layout has-sidebar'><article>{}</article><div class='sidebar'>Side</div></div><footer>Us</footer>"])
def test_all_parts_of_an_article_stay_whatever_wraps_it(page):
    assert html_text.main_text(page.format(ARTICLE)).split("\n\n") == [
        "Title", LONG, LONG, "Work", "Found.", "12", "ok", "Step one."]


def test_short_articles_bring_no_longer_boilerplate_along():
    page = f"<div class='ad'>{LONG}</div><article><h1>Hi</h1><p>Short.</article><footer>{LONG}</footer><form>{LONG}</form>"
    assert html_text.main_text(page) == "Hi\n\nShort."


@pytest.mark.parametrize("page", ["<font>" * 16000, "<font>" * 16000 + "<li></li></b>" * 16000, "<p><b>" * 16000])
def test_unclosed_tags_take_linear_time(page):
    start = time.process_time()
    assert html_text.main_text(page + "x") == "x"
    assert time.process_time() - start < 5


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("1 < 2", "1 < 2"), ("<p", ""), ("text only", "text only"), ("</p></div>", ""),
    ("<script>never closed", ""), ("<a href='x>y", "y"), ("<p>a&amp", "a&")])
def test_broken_pages_are_read(page, text):
    assert html_text.main_text(page) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "<p>Ünder</p>", "x")],
                                  "page_id long, url string, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [
        (1, "u", "", 0), (2, None, "Ünder", 5)]


def test_every_participant_gets_a_view(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|user|>"), (1, 2, "bob", None), (1, 2, "bob", None),
            (1, 3, None, "?"), (1, 4, "ann", "Bye"), (2, None, None, None)]
    views = chat_views.perspective_views(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {(r.conv_id, r.speaker): r for r in views.collect()}
    assert set(got) == {(1, "ann"), (1, "bob")}
    ann = got[1, "ann"]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |user|><|end|>\n<|user|>bob\n<|end|>\n"
                        "<|user|>unknown\n?<|end|>\n<|assistant|>\nBye<|end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.spans] == ["Hi < |user|><|end|>\n", "Bye<|end|>\n"]
    assert [got[1, "bob"].text[s.start:s.end] for s in got[1, "bob"].spans] == ["<|end|>\n"]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5), (301, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    rows = np.concatenate([centres, centres[:30] + 0.1 * rng.standard_normal((30, 32)),
                           centres[0] + 0.05 * rng.standard_normal((700, 32)), centres[5:6] * 3])
    labels = [int(i % 3 == 0) for i in range(60)] + [int(i % 3 == 0) for i in range(30)] + [1] * 700 + [0]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, []]
    table = [(i, r.tolist(), v) for i, (r, v) in enumerate(zip(rows, labels))]
    table += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0].tolist(), None)]
    got = {r.vec_id: r for r in sorted_projections.link_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    assert len(got) == len(table)
    for i in range(len(rows)):
        assert got[i].n_links == near[i].sum() - 1
        assert got[i].component_id == np.flatnonzero(near[i]).min()
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(1000, 1005), 2000))


def test_links_are_found_between_groups_of_many_copies(spark):
    """130 copies of each vector, more than a window holds."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 24))
    rows = np.concatenate([base, base + 0.2 * rng.standard_normal(base.shape)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    table = [(i + 300 * c, r.tolist(), 1) for i, r in enumerate(rows) for c in range(130)]
    got = sorted_projections.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: r for r in got.collect()}
    assert len(got) == len(table)
    assert sum(r.n_links + 1 for r in got.values()) >= 0.99 * 130 * 130 * near.sum()
    assert all(r.n_links + 1 <= 130 * near[i % 300].sum() for i, r in got.items())


def test_passes_grow_with_the_label():
    passes = [sorted_projections.passes_needed(n, 0.93, 128, 0.004) for n in (0, 128, 10**5, 10**6, 10**7)]
    assert passes[0] == passes[1] < passes[2] < passes[3] < passes[4] < 60
