"""How the sources of each language differ in their words, with exact integer arithmetic.

A term's divergence between two term distributions depends on its two counts alone. Terms are
therefore grouped into cells of equal counts: each cell is evaluated once, cells are ranked by
value with the number of terms that they hold, and only the cells that reach the top are expanded
into terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycell.llm.shared import saved
from keycell.llm.words import blocks

LEAST_DOCUMENTS = 3  # of a language that a term has to occur in
SCALE = 1_000_000_000  # what the shares of all terms add up to, about
TOP = 200  # terms listed for each source
HELD_TERMS = 400_000  # distinct terms that a task counts before it passes them on
PIECE_BYTES = 4 << 20  # of a text that are split into terms at once

# Letters A-Z become a-z; all other ASCII characters but a-z part the terms.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """Terms of a text, for long texts in several lists."""
    text, start = (text or b"").translate(TERMS), 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def _term_counts(docs: DataFrame) -> DataFrame:
    """Per task, language, source and term: occurrences ``n`` and documents ``n_docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_docs) in held.items():
                terms = list(n)
                columns = [
                    *[pa.array([group] * len(terms), pa.string()) for group in (lang, source)], pa.array(terms, pa.binary()),
                    pa.array(n.values(), pa.int64()), pa.array([n_docs[t] for t in terms], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "n_docs"])
            held.clear()

        for batch, texts in blocks(batches, "text"):
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
                n, n_docs = held.setdefault((lang, source), (Counter(), Counter()))
                distinct: set[bytes] = set()
                for terms in pieces(text):
                    n.update(terms)
                    distinct.update(terms)
                n_docs.update(distinct)
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    rows = docs.mapInArrow(count, "lang string, source string, term binary, n bigint, n_docs bigint")
    return rows.withColumn("term", F.col("term").cast("string"))


def _share(n: str | Column, total: str | Column) -> Column:
    """Integer share of a term: one and the whole part of SCALE * (n + 1) / (total + terms)."""
    n, total = (F.col(c) if isinstance(c, str) else c for c in (n, total))
    parts = F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return 1 + F.call_function("div", parts, (total + F.col("n_terms")).cast("decimal(20,0)"))


def _divergence(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(q))


def source_divergence(docs: DataFrame, top: int = TOP, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare each source of a language with the language's other sources, and find its own terms.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are not read, and NULL counts as
    an empty string. Terms are runs of letters A-Z, whose case is ignored, and of non-ASCII
    characters; a language keeps those that occur in ``least_documents`` of its documents. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, the greatest value first, equal
    ones by item:

    * part ``pair``: the divergence of ``source`` from each other source ``item`` over all kept
      terms, 0 where none are kept;
    * part ``term``: the ``top`` terms that occur in ``source`` and have a greater share there than
      in the whole language, by what each adds to the divergence from it.

    Repeated rows count as often as they occur. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One shuffle serves both groupings; tasks have added up their own counts before it.
    terms, _ = saved(
        _term_counts(docs).repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .groupBy("lang", "term").agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("counts")
        )
        .filter(F.col("n_docs") >= least_documents).drop("n_docs"), "kept-terms",
    )
    counts = terms.select("lang", "term", "n_lang", F.inline("counts"))
    totals = (
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        .unionByName(docs.select("lang", "source").distinct().withColumn("total", F.lit(0).cast("bigint")))
        .groupBy("lang", "source").agg(F.sum("total").alias("total"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total_lang"))
        .join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").fillna(0, ["n_terms"])
    )
    langs, _ = saved(totals, "languages")
    pairs = _pairs(terms, langs).withColumn("part", F.lit("pair"))
    own = _own_terms(counts, langs, top).withColumn("part", F.lit("term"))
    return pairs.unionByName(own).select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))


def _pairs(terms: DataFrame, langs: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, from cells of terms with equal counts in both."""
    known = F.map_from_entries("counts")
    profile = F.transform("sources", lambda s: F.coalesce(F.try_element_at(known, s["source"]), F.lit(0)))
    # Terms with the same counts in all sources go on as one.
    profiles = terms.join(langs, "lang").groupBy("lang", profile.alias("profile")).agg(F.count("*").alias("size"))
    cells = (
        profiles.select("lang", "size", "profile", F.posexplode("profile").alias("i", "n_i"))
        .select("lang", "size", "i", "n_i", F.posexplode("profile").alias("j", "n_j")).filter("i < j")
        .groupBy("lang", "i", "j", "n_i", "n_j").agg(F.sum("size").alias("size"))
    )
    shares = cells.join(langs, "lang").withColumns({
        "p": _share("n_i", F.get("sources", F.col("i"))["total"]), "q": _share("n_j", F.get("sources", F.col("j"))["total"]),
    })
    sums = shares.groupBy("lang", "i", "j").agg(*[
        F.sum((_divergence(a, b) * F.col("size")).cast("decimal(38,0)")).cast("bigint").alias(name)
        for a, b, name in (("p", "q", "there"), ("q", "p", "back"))
    ])
    both_ways = sums.select("lang", F.inline(F.array(
        F.struct("i", "j", F.col("there").alias("value")), F.struct(F.col("j").alias("i"), F.col("i").alias("j"), F.col("back").alias("value")),
    )))
    names = langs.select("lang", "sources", F.posexplode("sources").alias("i", "own"))
    every = names.select("lang", "i", "own", F.posexplode("sources").alias("j", "other")).filter("i <> j")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return every.join(both_ways, ["lang", "i", "j"], "left").select(
        "lang", F.col("own.source").alias("source"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    ).withColumn("rank", F.row_number().over(order))


def _own_terms(counts: DataFrame, langs: DataFrame, top: int) -> DataFrame:
    """The terms that set each source apart from its language, ranked by cells of equal counts."""
    cell = ["lang", "source", "n", "n_lang"]
    totals = langs.select("lang", "n_terms", "total_lang", F.inline("sources"))
    cells, _ = saved(
        counts.groupBy(*cell).agg(F.count("*").alias("size")).join(totals, ["lang", "source"])
        .withColumns({"p": _share("n", "total"), "q": _share("n_lang", "total_lang")}).filter("p > q")
        .select(*cell, "size", _divergence("p", "q").alias("value")), "term-cells",
    )
    # Every value has a term at least, so no more than the first ``top`` values can matter.
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (
        cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
        .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= top)
        .withColumn("before", F.coalesce(F.sum("size").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .filter(F.col("before") < top).select("lang", "source", "value", "before")
    )
    reached, _ = saved(cells.join(values, ["lang", "source", "value"]).select(*cell, "value", "before"), "reached-cells")
    equal = Window.partitionBy("lang", "source", "value").orderBy("term")
    return (
        counts.join(reached, cell).withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= top)
        .withColumn("rank", F.col("before") + F.col("place")).filter(F.col("rank") <= top)
        .select("lang", "source", F.col("term").alias("item"), "value", "rank")
    )
