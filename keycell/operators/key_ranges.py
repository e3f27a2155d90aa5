"""Where the weight of a key space lies: frequent key prefixes, and regions of equal size.

Both write the keys once in order with running totals of their weights. A few keys at regular marks
of that total, however many keys there are, then tell where to look closer.
"""

from __future__ import annotations

from itertools import accumulate, pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keycell.operators.layout import count_at_most, read_sorted_files, write_sorted

SIZES = 256  # region sizes that one pass tries


def running_totals(weights: DataFrame, path: str) -> DataFrame:
    """Add ``before`` and ``total``: the weight of all smaller keys, without and with the row's own.

    ``weights`` has one row for each ``rowkey`` with an integer ``weight``. Sorted rows and totals
    are written under ``path``.
    """
    spark = weights.sparkSession
    write_sorted(weights, ["rowkey"], f"{path}/sorted")
    rows = read_sorted_files(spark, f"{path}/sorted")
    sums = rows.groupBy("part", "file").agg(F.sum("weight").alias("sum"))
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("file", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    within = F.sum("weight").over(Window.partitionBy("file").orderBy("rowkey"))
    totals = rows.withColumn("within", within).join(offsets, "file").select(
        "rowkey", "weight", (F.col("offset") + F.col("within") - F.col("weight")).alias("before"),
        (F.col("offset") + F.col("within")).alias("total"),
    )
    totals.write.parquet(f"{path}/totals")
    return spark.read.schema(totals.schema).parquet(f"{path}/totals")


def _after(prefix: bytes) -> bytes | None:
    """The least key greater than all keys with the prefix; None if there is none."""
    short = prefix.rstrip(b"\xff")
    return short[:-1] + bytes([short[-1] + 1]) if short else None


def hot_prefixes(writes: DataFrame, path: str, percent: int = 1) -> DataFrame:
    """Every prefix that at least ``percent`` % of all writes share, with exact counts.

    ``writes`` has one row for each write with its binary ``rowkey``; NULL and empty keys are left
    out. ``whole_key_writes`` counts the writes whose key is the prefix itself: those stay together
    however the key space is split.

    A prefix with that share covers three marks or more, set three for each ``percent``. So it is a
    common prefix of two neighbouring keys that hold marks, or begins a key that holds two itself.
    Only those prefixes are counted.
    """
    spark = writes.sparkSession
    keys = writes.filter(F.length("rowkey") > 0).groupBy("rowkey").agg(F.count("*").alias("weight"))
    ranked = running_totals(keys, path)
    n = ranked.agg(F.max("total")).first()[0] or 0
    mark = f"CAST(%s AS DECIMAL(38, 0)) * 300 DIV {max(n, 1) * percent}"
    held = (F.expr(mark % "total") - F.expr(mark % "before")).alias("marks")
    marked = [(bytes(k), m) for k, m in ranked.select("rowkey", held).filter("marks > 0").orderBy("rowkey").collect()]
    shared = [commonprefix([a, b]) for (a, _), (b, _) in pairwise(marked)] + [k for k, m in marked if m > 1]
    prefixes = {text[: i + 1] for text in shared for i in range(len(text))}

    bounds = sorted(prefixes | {after for p in prefixes if (after := _after(p)) is not None})
    ranges = ranked.groupBy(count_at_most("rowkey", bounds).alias("place")).agg(
        F.sum("weight").alias("weight"), F.min(F.struct("rowkey", "weight")).alias("first")
    )
    found = {r["place"]: r for r in ranges.collect()}
    upto = list(accumulate(found[i]["weight"] if i in found else 0 for i in range(len(bounds) + 1)))
    places = {bound: i for i, bound in enumerate(bounds)}
    hot = []
    for prefix in prefixes:
        start, after = places[prefix], _after(prefix)
        count = upto[places[after] if after is not None else -1] - upto[start]
        first = found[start + 1]["first"] if start + 1 in found else None
        if count * 100 >= n * percent:
            hot.append((bytearray(prefix), count, first["weight"] if first and first["rowkey"] == prefix else 0))
    return spark.createDataFrame(hot, "prefix BINARY, writes BIGINT, whole_key_writes BIGINT")


def _ends(ranked: DataFrame, limits: list[int]) -> list[int]:
    """For each limit the greatest running total within it, all found in one pass."""
    ordered = sorted(set(limits))
    place = count_at_most(F.col("total") - 1, ordered)  # how many limits the row is beyond
    found = dict(ranked.groupBy(place.alias("place")).agg(F.max("total")).collect())
    ends = dict(zip(ordered, accumulate((found.get(i, 0) for i in range(len(ordered))), max)))
    return [ends[limit] for limit in limits]


def evenly_sized_start_keys(weights: DataFrame, regions: int, path: str) -> list[bytes]:
    """Start keys of at most ``regions`` regions whose largest one is as light as possible.

    ``weights`` is as in ``running_totals``. Each region takes keys as long as it stays within that
    least size. The first start key is empty.

    Up to SIZES sizes are tried at once: a pass over the running totals finds the end of the next
    region for each of them. The range of possible sizes shrinks by that factor each time.
    """
    ranked = running_totals(weights.filter("weight > 0"), path)
    total, heaviest = ranked.agg(F.max("total"), F.max("weight")).first()
    if total is None:
        return [b""]
    low, high = max(heaviest, -(-total // regions)), total // regions + heaviest
    while True:
        sizes = sorted({low + (high - low) * i // SIZES for i in range(SIZES + 1)})
        ends = [[0] * len(sizes)]
        for _ in range(regions):
            ends.append(_ends(ranked, [end + size for end, size in zip(ends[-1], sizes)]))
        first = ends[-1].index(total)  # the greatest size always suffices
        low, high = sizes[first - 1] + 1 if first else sizes[0], sizes[first]
        if low == high:
            break
    starts = sorted({step[first] for step in ends} - {0, total})
    return [b"", *sorted(bytes(r["rowkey"]) for r in ranked.filter(F.col("before").isin(starts)).collect())]
