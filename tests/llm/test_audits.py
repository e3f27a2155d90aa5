"""Source divergence, language identification and vector codes against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keycell.llm import language_id, vector_codes
from keycell.llm.language_id import identify_language, train_languages
from keycell.llm.source_divergence import source_divergence
from keycell.llm.vector_codes import BoxTree, encode_vectors, learn_codebooks, nearest_entries
from tests.llm.corpus import SCHEMA, odd_documents, words


def _divergence(rows, top):
    """All rows of the report, from plain Python integers. ``rows``: text, lang, source."""
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        documents[lang].update(set(found))
        counts[lang, source].update(found)
        counts[lang, None].update(found)
    kept = {lang: [t for t, n in documents[lang].items() if n >= 3] for lang, _ in groups}

    def shares(lang, source):
        own, total = counts[lang, source], sum(counts[lang, source][t] for t in kept[lang])
        return {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept[lang])) for t in kept[lang]}

    out = []
    for lang, source in groups:
        p = shares(lang, source)
        value = lambda t, q: (p[t] - q[t]) ** 2 // q[t]
        others = [(s, shares(lang, s)) for x, s in groups if x == lang and s != source]
        pairs = [(-sum(value(t, q) for t in p), s.encode()) for s, q in others]
        q = shares(lang, None)
        terms = [(-value(t, q), t.encode()) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)


def test_source_divergence_equals_brute_force(spark):
    texts = [f"{words(12, i % 9)} Été été Über {words(6, i % 4)} a-b_c {'common ' * (i % 5)}" for i in range(150)]
    rows = [(t, "en" if i % 3 else "fr", f"s{i * i % 7}", "x") for i, t in enumerate(texts)]
    rows += [(None, None, None, "x"), ("", "en", "silent", "x"), ("a a a", None, "s1", "x"), ("b", "", None, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string").repartition(4)
    for top in (200, 3):
        found = sorted(tuple(r) for r in source_divergence(docs, top=top).collect())
        assert found == _divergence([r[:3] for r in rows], top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 700)  # texts of several blocks
    # Made-up languages: syllables drawn from different sets.
    syllables = {"aa": "ka lo mi tu ren".split(), "bb": "sch ung lich ein ver".split(), "cc": "ção nhe ria eux ko".split()}
    def text(lang, seed, n=60):
        draw = np.random.default_rng(seed)
        return " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(n))
    rows = [(i, text(lang, i), lang, 0.5) for i, lang in enumerate(["aa", "bb", "cc"] * 80)]
    model = train_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string, score double"))
    odd = [(900, None), (901, ""), (902, "123 !? \n"), (903, text("bb", 903, 9000)), (904, "ção"), (904, "ção")]
    new = [(1000 + i, text(lang, 1000 + i, 8)) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame([(*r, "kept", 7.0) for r in odd + new], "doc_id int, text string, row string, score double")
    result = identify_language(docs, model).collect()
    found = {r.doc_id: r for r in result}
    assert len(result) == 126 and all(r.row == "kept" and 0 <= r.score <= 1 for r in result)
    assert [found[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "bb", "cc"]
    assert np.mean([found[1000 + i].lang_pred == lang for i, lang in enumerate(["aa", "bb", "cc"] * 40)]) > 0.98
    assert train_languages(docs.selectExpr("text", "CAST(NULL AS STRING) lang")) is None
    assert {r.lang_pred for r in identify_language(docs, None).collect()} == {"und"}
    assert identify_language(docs.limit(0), model).count() == 0


def test_frequencies_count_documents(spark):
    docs = spark.createDataFrame([(r[1],) for r in odd_documents() if r[1]], "text string").repartition(3)
    expected = np.zeros(language_id.BUCKETS, np.int64)
    for row in docs.collect():
        expected[language_id.document_grams(row.text.encode())[0]] += 1
    assert (language_id._document_frequencies(docs) == expected).all()


def _codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors, one comparison at a time."""
    length = len(vectors[0]) // parts
    cut = [[tuple(v[i * length : (i + 1) * length]) for v in vectors] for i in range(parts)]
    books = [list(own[:entries]) for own in cut]
    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for own, book in zip(cut, books):
            assigned = defaultdict(list)
            for point in own:
                assigned[nearest(point, book)[1]].append(point)
            for i, points in assigned.items():
                book[i] = tuple(sum(x) // len(points) for x in zip(*points))
    best = [[nearest(point, book) for point in own] for own, book in zip(cut, books)]
    return [bytes(b[i][1] for b in best) for i in range(len(vectors))], [sum(b[i][0] for b in best) for i in range(len(vectors))], books


@pytest.mark.parametrize("spread", [0.002, 1.0])
def test_vector_codes_equal_brute_force(spark, spread):
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 1, (6, 8))
    vectors = (centres[draw.integers(0, 6, 700)] + draw.normal(0, spread, (700, 8))).astype(np.float32)
    vectors[3] = vectors[1]  # equal entries at the start
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)]
    odd = [(-1, None, "c"), (-2, [None] * 8, "c"), (-3, [float("nan")] * 8, "c"), (-4, [float("inf")] * 8, "c"), (-5, [], "c"), (900, [1.0] * 4, "c")]
    table = spark.createDataFrame(rows + odd + rows[-3:], "vec_id bigint, embedding array<float>, row string").repartition(3)
    books = learn_codebooks(table, parts=4, entries=11)
    integers = np.floor(np.concatenate([vectors, vectors[-3:]]).astype(float) * 4096).astype(int).tolist()
    codes, errors, expected = _codes(integers, 4, 11, 6)
    assert books.tolist() == [[list(e) for e in book] for book in expected]
    found = Counter((r.vec_id, bytes(r.code), r.error, r.row) for r in encode_vectors(table, books).collect())
    ids = [*range(700), 697, 698, 699]
    assert found == Counter((i, c, e, "c") for i, c, e in zip(ids, codes, errors))


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert encode_vectors(table, learn_codebooks(table)).count() == 0


def test_boxes_far_from_other_entries_are_assigned_whole():
    draw = np.random.default_rng(1)
    points = np.concatenate([draw.integers(0, 50, (300, 3)), draw.integers(9000, 9050, (300, 3))])
    tree = BoxTree.over(points)
    tree.points = tree.points * 0 - 1  # assigned by the boxes alone, the points are never read
    codes, sums, counts = nearest_entries(tree, np.array([[10, 10, 10], [9010, 9010, 9010]]))
    assert (codes == (tree.order >= 300)).all() and counts.tolist() == [300, 300]
    assert (sums == [points[:300].sum(axis=0), points[300:].sum(axis=0)]).all()
    assert vector_codes.codebook_digest(np.zeros((0, 0, 1), np.int64)) == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
