"""Benchmark passages inside documents, found by winnowing.

Of every five neighbouring 6-word hashes only the least is kept, in documents and benchmark items
alike. Ten shared words in a row hold five such hashes, so both sides keep the same one: joining
the kept hashes misses no shared run of ten words. Each joined pair is then extended word by word
to see whether the run around it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keycell.llm.shared import key_filter, may_contain, packed, saved, unpacked
from keycell.llm.words import ALPHANUMERIC, blocks, gram_hashes, hash_words, mix

SPAN = 10  # words that must agree in a row
GRAM = 6  # words of a hashed gram
REACH = SPAN - GRAM  # words around a gram that a run of SPAN words can take in


def fingerprints(words: np.ndarray, text_of: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams kept for runs of ``span`` words.

    Runs of SPAN words are winnowed. Shorter spans, for items that are shorter than SPAN words,
    keep every gram of the whole span. ``text_of`` holds the number of the text of each word.
    """
    size = GRAM if span == SPAN else span
    n = len(words) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = mix(gram_hashes(words, size) + np.uint64(span))
    inside = text_of[:n] == text_of[span - 1 :]
    least, place = grams[:n].copy(), np.arange(n)
    for j in range(1, span - size + 1):
        lower = grams[j : n + j] <= least
        least[lower] = grams[j : n + j][lower]
        place[lower] = np.flatnonzero(lower) + j
    kept = np.unique(place[inside])
    return kept, grams[kept]


def _surroundings(words: np.ndarray, text_of: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """Hashes of the REACH words before (nearest first) and after each 6-word gram."""
    steps = np.concatenate((-np.arange(1, REACH + 1), GRAM + np.arange(REACH)))
    places = at[:, None] + steps
    safe = np.clip(places, 0, max(len(words) - 1, 0))
    same = (places == safe) & (text_of[safe] == text_of[at][:, None])
    return np.where(same, words[safe], np.uint64(outside))


def _print_rows(texts: list[bytes | None], spans: list[int] | None, bits: np.ndarray | None, outside: int):
    """Kept grams of each text, as an Arrow list column, and the number of words of each text.

    ``spans``: the spans to look for; None takes the one that fits each text, as for benchmark
    items. ``bits``: a key filter that drops hashes which the other side does not have.
    """
    words, starts = hash_words(texts, ALPHANUMERIC)
    lengths = np.diff(starts)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    found = []
    for span in spans or sorted({int(min(n, SPAN)) for n in lengths if n}):
        at, keys = fingerprints(words, text_of, span)
        if spans is None:
            fits = np.minimum(lengths[text_of[at]], SPAN) == span
            at, keys = at[fits], keys[fits]
        if bits is not None:
            known = may_contain(bits, keys)
            at, keys = at[known], keys[known]
        found.append((at, keys, np.full(len(at), span)))
    at, keys, span_of = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    order = np.lexsort((at, text_of[at])) if len(at) else np.zeros(0, np.int64)
    at, keys, span_of = at[order], keys[order].astype(np.uint64), span_of[order]
    around = _surroundings(words, text_of, at, outside) if len(at) else np.zeros((0, 2 * REACH), np.uint64)
    owner = text_of[at] if len(at) else at
    rows = pa.StructArray.from_arrays(
        [
            pa.array(keys.view(np.int64)),
            pa.array((at - starts[owner]).astype(np.int32)),
            pa.array(span_of.astype(np.int32)),
            pa.ListArray.from_arrays(
                pa.array(np.arange(len(at) + 1, dtype=np.int32) * 2 * REACH), pa.array(around.reshape(-1).view(np.int64))
            ),
        ],
        names=["print", "at", "span", "around"],
    )
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows), lengths


PRINTS = "array<struct<print: bigint, at: int, span: int, around: array<bigint>>>"


def _agreeing(side: str, other: str, first: int) -> Column:
    """Number of equal words going outwards from a gram, at most REACH."""
    total = F.lit(0)
    for i in reversed(range(first, first + REACH)):
        total = F.when(F.col(side)[i] == F.col(other)[i], total + 1).otherwise(0)
    return total


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit``, ``item_ids`` and ``content``, without the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, ignoring the case of A-Z. A
    word is hit if it lies in ten words in a row that a benchmark item has as well; an item of
    fewer words must occur whole. ``item_ids`` are the ids, as strings in ascending order, of the
    items found (table ``benchmark``: ``item_id``, ``text``). ``content`` is the SHA-256 of the
    text, by which callers can join their rows. NULL and empty texts have no words; items without
    words are never found; repeated rows each get their result. Existing columns of these names
    are replaced.

    The benchmark may be of any size: documents are first held against a filter of fixed size,
    and only hashes that pass it are joined.
    """
    spark = docs.sparkSession
    row, others = packed(docs, text, "n_words", "n_hit", "item_ids", "content")

    def item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            prints, _ = _print_rows(texts, None, None, outside=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["item_id", "prints"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items, _ = saved(
        items.mapInArrow(item_prints, f"item_id string, prints {PRINTS}").select("item_id", F.inline("prints")),
        "benchmark-prints",
    )
    spans = sorted(r["span"] for r in items.select("span").distinct().collect())  # ten at most
    bits = spark.sparkContext.broadcast(key_filter(items, "print"))

    def document_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            if spans:
                prints, lengths = _print_rows(texts, spans, bits.value, outside=0)
            else:
                prints, lengths = pa.nulls(len(texts)), np.diff(hash_words(texts, ALPHANUMERIC)[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lengths, pa.int64()), prints],
                names=["row", "content", "n_words", "prints"],
            )

    source = docs.select(
        row,
        F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256)).alias("content"),
        docs[text].alias("text"),
    )
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL(f"n_words bigint, prints {PRINTS}")])
    rows, _ = saved(source.mapInArrow(document_prints, schema), "document-prints")

    ours = rows.filter(F.size("prints") > 0).select("content", F.inline("prints")).distinct()
    theirs = items.select("item_id", "print", F.col("around").alias("around_item"))
    before, after = _agreeing("around", "around_item", 0), _agreeing("around", "around_item", REACH)
    whole = F.col("span") < SPAN
    runs = (
        ours.join(theirs, "print")
        .withColumn("start", F.col("at") - F.when(whole, 0).otherwise(before))
        .withColumn("end", F.col("at") + F.when(whole, F.col("span")).otherwise(after + GRAM))
        .filter(F.col("end") - F.col("start") >= F.col("span"))
    )
    runs, _ = saved(runs.select("content", "item_id", "start", "end"), "benchmark-runs")
    n_hit = (
        runs.select("content", "start", "end").distinct()
        .select("content", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct()
        .groupBy("content").agg(F.count("*").alias("n_hit"))
    )
    found = runs.groupBy("content").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (
        rows.join(found.join(n_hit, "content"), "content", "left")
        .select(
            *unpacked(others),
            "content",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the rows whose text holds no benchmark passage; columns stay."""
    leaks = find_leaks(docs.select(text), benchmark, text).filter("n_hit > 0").select("content").distinct()
    row, names = packed(docs)
    keyed = docs.select(row, F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256)).alias("content"))
    return keyed.join(leaks, "content", "left_anti").select(*unpacked(names))
