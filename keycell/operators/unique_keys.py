"""The minimal column sets that identify a row.

Two different rows that agree in some columns rule out every column set among these. The search
goes from such findings to the smallest sets that none of them rules out, tests those, and takes
the rows that refute them as new findings. It ends when all sets pass on the whole table; a sample
of the rows only makes the first findings cheap. The table is shuffled in parts, each of them once for
all sets that share a column, so the disk that the search needs depends neither on rows nor on sets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keycell.functions.values import column

SAMPLED_ROWS = 10_000  # that refute most column sets before the whole table is read
PAIRS = 20  # of rows that refute a column set, looked at in each round
PART_ROWS = 4_000_000  # that are shuffled at once
TASK_TESTS = 500_000  # of a row for a column set, in one task
EVEN_SHARE = 0.01  # of the rows may have the most frequent value of a column by which rows are dealt
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def smallest_unrefuted(n_columns: int, agreements: Iterable[int]) -> list[int]:
    """Minimal non-empty column sets that are in none of ``agreements``; sets are bit masks."""
    found = [1 << i for i in range(n_columns)]
    for agreed in agreements:
        refuted = [s for s in found if s & ~agreed == 0]
        found = [s for s in found if s & ~agreed]
        for wider in sorted({s | 1 << i for s in refuted for i in range(n_columns) if not agreed >> i & 1}, key=int.bit_count):
            if not any(s & wider == s for s in found):
                found.append(wider)
    return found


def _groups(sets: list[int], shares: list[float]) -> list[list[int]]:
    """Sets that have a column in common by which rows can be dealt evenly, in few groups.

    ``shares`` tells for each column which part of the rows has its most frequent value.
    """
    groups, left = [], list(sets)
    while left:
        own = [[s for s in left if s >> i & 1] for i in range(len(shares))]
        usable = [i for i in range(len(shares)) if own[i] and shares[i] <= EVEN_SHARE]
        best = max(usable, key=lambda i: len(own[i])) if usable else min((i for i in range(len(shares)) if own[i]), key=lambda i: shares[i])
        groups.append(own[best])
        left = [s for s in left if s not in own[best]]
    return groups


def _refuting(df: DataFrame, sets: list[int], part: int, parts: int, tasks: int) -> dict[int, set[int]]:
    """For each of ``sets`` in which two different rows agree, all columns in which they agree.

    The sets share columns. Rows are dealt by these alone, so that rows which agree in any of the sets
    meet in one task after a single shuffle; only those are read whose hash belongs to this ``part``. A
    few pairs of rows are looked at for each set; there is at least one finding, the set itself.
    Different rows are told apart by two 64-bit hashes.
    """
    names = df.columns
    rows = df.toDF(*[f"c{i}" for i in range(len(names))])
    common = [c for i, c in enumerate(rows.columns) if all(s >> i & 1 for s in sets)]
    marked = [x for c in rows.columns for x in (F.col(c).isNull(), F.col(c))]
    low, high = (F.xxhash64(F.lit(seed), *marked) for seed in (1, 2))
    own = rows.filter(F.pmod(F.xxhash64(F.lit(3), *common), F.lit(parts)) == part) if parts > 1 else rows
    listed = F.explode(F.split(F.lit(",".join(map(str, sets))), ",").cast("array<bigint>")).alias("set")
    rest = [c for c in rows.columns if c not in common]
    own = [F.when(F.col("set").bitwiseAND(1 << int(c[1:])) != 0, F.col(c)).alias(c) for c in rest]
    dealt = rows.filter(F.pmod(F.xxhash64(F.lit(3), *common), F.lit(parts)) == part).repartition(tasks, *common)
    tested = dealt.select(*rows.columns, low.alias("h1"), high.alias("h2"), listed).select("set", "h1", "h2", *common, *own)
    ends = [f(h).alias(f"{name}{h}") for h in ("h1", "h2") for name, f in (("low_", F.min), ("high_", F.max))]
    shared = (
        tested.groupBy("set", *rows.columns).agg(*ends).filter("low_h1 <> high_h1 OR low_h2 <> high_h2")
        .select("set", F.col("low_h1").alias("low"), F.col("high_h1").alias("high"))
        .withColumn("place", F.row_number().over(Window.partitionBy("set").orderBy("low", "high"))).filter(F.col("place") <= PAIRS)
        .collect()
    )
    hashes = {h for r in shared for h in (r["low"], r["high"])}
    found = rows.select(F.struct(*rows.columns).alias("row"), low.alias("hash")).filter(F.col("hash").isin(hashes)).distinct().collect() if hashes else []
    known = {r["hash"]: [repr(v) if v != v else v for v in r["row"]] for r in found}
    out: dict[int, set[int]] = {}
    for r in shared:
        pair = zip(known[r["low"]], known[r["high"]], strict=True)
        agreed = sum(1 << i for i, (a, b) in enumerate(pair) if a == b) if r["low"] != r["high"] else 0
        out.setdefault(r["set"], {r["set"]}).add(agreed | r["set"])
    return out


@contextmanager
def _without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query as soon as it ends."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def candidate_keys(df: DataFrame, sampled_rows: int = SAMPLED_ROWS) -> DataFrame:
    """``key_columns`` (sorted) and ``has_nulls`` of every minimal column set that identifies a row.

    Rows that are equal in all columns count as one. NULL equals NULL and NaN equals NaN. The answer
    holds for the whole table, whatever the sample. Columns have to be of types that can be ordered,
    62 at most. In a table of one row or none, each column is a key.
    """
    columns = df.columns
    if len(columns) > 62:
        raise ValueError("keys can be searched among 62 columns at most")
    size = df.count()
    sample = (df.sample(sampled_rows / size, seed=5) if size > sampled_rows else df.limit(sampled_rows)).persist()
    values = list(zip(*sample.collect())) or [()] * len(columns)
    shares = [max(Counter(map(repr, v)).values(), default=0) / max(1, len(v)) for v in values]
    agreements: list[int] = []

    def search(rows: DataFrame, n: int, parts: int) -> None:
        """Refute sets by one part of the rows after the other, until all that are left passed in each part."""
        passed: list[set[int]] = [set() for _ in range(parts)]
        part = 0
        while part < parts:
            new = [s for s in smallest_unrefuted(len(columns), agreements) if s not in passed[part]]
            for sets in _groups(new, shares) if n * len(new) > parts * TASK_TESTS else [new]:
                refuted = _refuting(rows, sets, part, parts, -(-n * len(sets) // (parts * TASK_TESTS)) or 1)
                passed[part] |= set(sets) - set(refuted)
                agreements.extend(sorted(set().union(*refuted.values())))
            current = smallest_unrefuted(len(columns), agreements)
            part = next((p for p in range(parts) if not passed[p].issuperset(current)), parts)

    with _without_old_shuffles(df.sparkSession):
        search(sample, sampled_rows, 1)
        sample.unpersist()
        if size > sampled_rows:
            search(df, size, -(-size // PART_ROWS))
    keys = smallest_unrefuted(len(columns), agreements)
    nulls = df.select(*[F.coalesce(F.bool_or(column(c).isNull()), F.lit(False)).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    rows = []
    for key in keys:
        own = [i for i in range(len(columns)) if key >> i & 1]
        rows.append((sorted(columns[i] for i in own), any(nulls[i] for i in own)))
    return df.sparkSession.createDataFrame(rows, "key_columns array<string>, has_nulls boolean")
