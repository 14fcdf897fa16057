"""Source divergence, whitening and page texts against brute force, on small made-up rows with odd cases among them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from docnorm.llm import html_extraction, source_divergence, whitening
from docnorm.llm.labelled_pages import labelled_pages

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def divergence_by_hand(rows, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        groups = {s: c for (la, s), c in counts.items() if la == lang}

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}

        whole, by_source = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s, own in by_source.items():
            pair = [(o, sum((own[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in by_source.items() if o != s]
            term = [(t, (own[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[s][t] and own[t] > whole[t]]
            for part, items, most in (("pair", pair, len(pair)), ("term", term, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)]
    return sorted(out)


def test_source_divergence(spark):
    words = ["a", "To", "tó", "seven77seven", "eightltr", "ninelettr", "exactlysixteenxx", "seventeencharacte", "漢字漢字漢字", "ñ" * 5000, "x" * 40, "x" * 41, "İ"]
    draw = np.random.default_rng(3)
    rows = [(draw.choice(["en", "de"]), f"s{draw.integers(4)}", " ".join(draw.choice(words, draw.integers(0, 60)))) for _ in range(120)]
    rows += [(None, None, None), ("en", None, "To to TO"), ("en", "empty", ""), ("fr", "a", "un deux"), ("fr", "b", "un"), *[("en", "s1", "copy copy")] * 5]
    docs = spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string, term string, count int")
    got = source_divergence.source_divergence(docs.repartition(4), top=5)
    assert sorted(map(tuple, got.collect())) == divergence_by_hand(rows, 5)
    assert source_divergence.source_divergence(docs.limit(0)).isEmpty()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, n int, component int").repartition(3)


def test_whitening_equals_a_numeric_decomposition(spark):
    draw = np.random.default_rng(5)
    good = (draw.standard_normal((60, 6)) * [5, 3, 2, 1, 1, 0.5]).tolist()
    good += [good[0]] * 3
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    found = whitening.whiten(vectors(spark, good + odd), components=4).toPandas()
    assert len(found) == 4 * len(good) and set(found.n) == {len(good)}
    x = np.floor(64 * np.array(good)) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ directions / np.sqrt(values))[:, ::-1][:, :4]
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found.drop_duplicates("component").sort_values("component").explained, values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-9
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == exact


def test_whitening_with_equal_zero_and_huge_variances(spark):
    axes = [[4.0 * s if i == k else 0.0 for i in range(3)] for k in range(2) for s in (1, -1)]
    found = whitening.whiten(vectors(spark, axes)).toPandas()
    rows = found.pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose((rows[[1, 2]].T @ rows[[1, 2]]) / 4, np.eye(2)) and rows[3].isna().all()
    assert found.drop_duplicates("component").explained.round(9).tolist() == [0.5, 0.5, 0]
    single = whitening.whiten(vectors(spark, [[1.0, 2.0]])).collect()
    assert [(r.whitened, r.explained, r.deviation) for r in single] == [(None, 0, 0)] * 2
    huge = whitening.whiten(vectors(spark, [[1e17, 1.0], [-1e17, 2.0], [1e300, 0.0]])).toPandas()
    assert huge.deviation.isna().all() and huge.identity_error.max() < 1e-6
    assert whitening.whiten(vectors(spark, [None])).isEmpty()


def test_characteristic_polynomial_is_exact(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 10**12]], object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [-3 * 10**12, 3 + 4 * 10**12, -(4 + 10**12), 1]
    assert whitening.largest_roots(polynomial, 3) == [r << whitening.PLACES for r in (10**12, 3, 1)]


@pytest.fixture(scope="module")
def extractor():
    return html_extraction.default_extractor()


def test_main_text_of_held_out_pages(extractor):
    pages = labelled_pages(200, seed=77)
    right = sum(extractor.main_text(page) == text for page, text in pages)
    assert right >= 180


# A made-up news page.
PAGE = """<html><head><title>Bridge</title></head><body><header class="site-header"><a href="/">The Daily</a><p>News since 1901</p></header>
<div class="cookie-banner"><p>We use cookies to improve your visit.</p><button>OK</button></div><nav><ul><li><a href=/a>Home</a></li></ul></nav>
<main><article><header><h1>Bridge  opens</h1></header><p>It opened on <b>Monday</b>,<br>at&nbsp;noon &amp; in rain.<p>Thousands came.</p>
<!-- ad --><div class="ad-slot">Buy a car today.</div><script>var t = "</p>";</script><ul><li>Cost: &euro;3m</li></ul></article>
<section id="comments"><div class="comment"><p>I like this bridge a lot. It is a very long one.</p></div></section></main>
<aside class="sidebar"><p>Another story about a tunnel that was dug last year.</p></aside><form><p>Get our letter.</p></form>
<footer><p>&copy; 2024 The Daily. All rights reserved.</p></footer></body></html>"""


def test_page_texts(spark, extractor):
    text = "Bridge opens\n\nIt opened on Monday, at noon & in rain.\n\nThousands came.\n\nCost: €3m"
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x"), (3, "", "", "x"), (None, "v", " <nav><a>Home</a></nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_extraction.extract_text(pages, extractor)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "u", text)] * 2 + [(2, None, ""), (3, "", ""), (None, "v", "")], key=str)
    assert html_extraction.extract_text(pages.limit(0), extractor).isEmpty()


@pytest.mark.parametrize("piece", ["<", "<a ", "<a '>\"<b ", "<!--", "<script>", "<div>", "&#9", "x <b y='", "</p x"])
def test_broken_pages_are_read_in_one_pass(extractor, piece):
    assert extractor.main_text(piece * 50_000) == ""
    assert extractor.main_text("<article><h1>Title</h1><p>Some words here.</p></article>" + piece * 1000).startswith("Title\n\nSome words here.")
