"""Operators on texts against brute-force versions, on rows that include odd ones."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keycell.llm import near_duplicates
from keycell.llm.bpe import bpe_round_trip
from keycell.llm.decontamination import drop_leaks, find_leaks
from keycell.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from keycell.llm.quality import apply_quality_rules, drop_low_quality, order_rules, split_words
from keycell.llm.shared import saved
from keycell.llm.token_counts import count_tokens
from keycell.tables.storage import path_exists
from tests.llm.corpus import PASSAGE, SCHEMA, odd_documents, words

LOWER = {c: c + 32 for c in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_the_library(docs, none):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.place: r.text for r in docs.filter("place IS NOT NULL").collect()}
    result = bpe_round_trip(docs)
    assert result.columns == ["doc_id", "lang", "place", "row", "content", "token_ids", "decoded"]
    rows = result.collect()
    assert len(rows) == len(odd_documents())
    for r in rows:
        if r.place is not None:
            ids = library.encode(texts[r.place] or "", add_special_tokens=False).ids
            assert r.token_ids == ids
            assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe_round_trip(none).count() == 0


def test_token_counts_equal_the_library_and_are_kept(spark, docs, none, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    cache = f"{scratch}/cache"
    first = docs.filter("place < 5")
    assert count_tokens(none, cache).count() == 0
    for part in (first, docs, docs):
        rows = count_tokens(part, cache).collect()
        assert len(rows) == part.count()
        assert all(r.n_tokens == len(library.encode(r.text or "")) for r in rows)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() == len({t[1] or "" for t in odd_documents()})


def _leaks(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    own, hit, found = split(text), set(), set()
    for item, passage in items:
        other = split(passage)
        n = min(10, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_leaks_equal_brute_force(spark, docs, none):
    items = [(1, PASSAGE), (2, "one two"), (3, None), (4, "..."), (10, " ".join(PASSAGE.split()[:12])), (5, words(9, 5)), (6, "one")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    text_of = {r.place: r.text for r in docs.collect()}
    for r in find_leaks(docs, benchmark).collect():
        if r.place is not None:
            assert (r.n_words, r.n_hit, r.item_ids) == _leaks(text_of[r.place], items)
    clean = [r for r in odd_documents() if not _leaks(r[1], items)[1]]
    assert sorted(map(repr, drop_leaks(docs, benchmark).collect())) == sorted(map(repr, spark.createDataFrame(clean, SCHEMA).collect()))
    assert find_leaks(none, benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def _shingles(text):
    own = SPACED.findall((text or "").translate(LOWER))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_equal_brute_force(spark, docs, none):
    chain = [words(200, 9).split()]
    for i in range(60):  # each text differs a little from the one before it, so links form a chain
        chain.append([*chain[-1]])
        chain[-1][3 * i] = f"new{i}"
    more = [(100 + i, " ".join(t), None, 100 + i, None, None) for i, t in enumerate(chain)]
    rows = [*odd_documents(), *more]
    sets = {r[3]: _shingles(r[1]) for r in rows if r[3] is not None}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    result = link_near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=85).collect()
    assert len(result) == len(rows)
    for r in result:
        if r.place is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.place]), root[r.place], root[r.place] == r.place)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.place for r in kept.filter("place IS NOT NULL").collect()) == [0, *range(4, 18)]
    assert link_near_duplicates(none).count() == 0


def test_pairs_at_the_threshold_are_found_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 1)  # so that every pair goes down to the last level
    rows = []
    for i in range(400):
        text = words(189, 5000 + i).split()  # 185 shingles, of which three new words change 15
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join("new" if j in (30, 90, 150) else w for j, w in enumerate(text)))]
    result = link_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=85)
    assert result.filter("component_id <> doc_id - doc_id % 2").count() == 0


def test_tree_levels_keep_only_crowded_sets_and_are_deleted(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 4)
    written = []

    def counted(df, purpose):
        table, path = saved(df, purpose)
        written.append((purpose, path, table.count()))
        return table, path

    monkeypatch.setattr(near_duplicates, "saved", counted)
    family = [words(200, 70).split() for _ in range(10)]  # ten near copies among 200 unlike texts
    for i, text in enumerate(family):
        text[20 * i] = f"new{i}"
    rows = list(enumerate([*map(" ".join, family), *(words(50, 9000 + i) for i in range(200))]))
    result = link_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=85)
    assert {(r.doc_id, r.component_id) for r in result.collect()} == {(i, 0 if i < 10 else i) for i, _ in rows}
    left = {purpose for purpose, path, _ in written if path_exists(spark, path)}
    assert left == {"shapes", "components"}
    levels = [n for purpose, _, n in written if purpose == "crowded-sets"]
    assert levels and max(levels) <= 10


def test_marks_miss_fewer_pairs_than_recall_allows():
    for similarity in (0.8, 0.85):
        equal = np.random.default_rng(3).binomial(near_duplicates.MARKS, similarity, 2_000_000) / near_duplicates.MARKS
        assert (equal < near_duplicates.least_marks(0.99999, similarity)).mean() < 0.00002


def test_quality_statistics_equal_brute_force(docs, none):
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == len(odd_documents())
    for r in rows:
        text = r.text or ""
        own = SPACED.findall(text)
        windows = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        repeated = {i + j for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert r.kept == (r.rejected_by is None) and not (r.base_failed and r.kept)
    assert {r.place for r in rows if r.rejected_by == "symbols"} <= {16}
    assert apply_quality_rules(none).count() == 0
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns and drop_low_quality(none).count() == 0
    assert sorted(repr(tuple(r)) for r in kept.collect()) == sorted(
        repr(tuple(r[c] for c in docs.columns)) for r in rows if r.kept
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    texts = spark.range(2_000).selectExpr("repeat('word ', int(id % 20)) AS text")
    rules = {
        "never": "n_words < 0",
        "costly": "aggregate(sequence(1, 10000 + n_words), 0L, (a, x) -> a + x) > 0",
        "cheap": "n_words % 2 = 0",
    }
    assert order_rules(split_words(texts).drop("row"), rules) == ["cheap", "costly", "never"]


def test_variety_does_not_fall_with_length(spark):
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in draw.integers(0, size, n)) for size, n in ((3_000, 25_000), (100, 1_500), (100, 25_000))]
    rows = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [r.rejected_by for r in sorted(rows)] == [None, "little_variety", "little_variety"]
