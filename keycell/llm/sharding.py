"""A uniform shuffle of a table into shards of exact sizes.

Rows are permuted inside each input partition, and a communication matrix says how many rows of
each partition go to each shard. Drawn from the multivariate hypergeometric distribution, these
counts are those of a uniformly random permutation of the whole table, so no row has to know
about rows elsewhere. After the exchange the rows of each shard are permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keycell.llm.shared import packed, saved, unpacked

ROWS_PER_TASK = 50_000  # of a shard, in the second permutation
LARGEST_DRAWN = 1_000_000_000  # items that numpy's sampler refuses


def hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items, drawn without putting back, are among the ``good`` ones.

    numpy draws this for less than a billion items. For more, each item is taken by chance with the
    right share, and the few that are then missing or too many are drawn in the same way.
    """
    if good + bad < LARGEST_DRAWN:
        return int(draw.hypergeometric(good, bad, sample))
    if sample < 20:
        taken = 0
        for i in range(sample):
            taken += int(draw.integers(good + bad - i)) < good - taken
        return taken
    share = sample / (good + bad)
    taken, others = int(draw.binomial(good, share)), int(draw.binomial(bad, share))
    missing = sample - taken - others
    if missing >= 0:
        return taken + hypergeometric(draw, good - taken, bad - others, missing)
    return taken - hypergeometric(draw, taken, others, -missing)


def communication_matrix(partition_rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows of each partition (row) for each shard (column); shard sizes differ by one at most."""
    total = sum(partition_rows)
    left = np.array([total // n_shards + (i < total % n_shards) for i in range(n_shards)], np.int64)
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), n_shards), np.int64)
    for i, rows in enumerate(partition_rows):
        # The counts are drawn one shard at a time, each from a hypergeometric distribution.
        if rows and left.sum() < LARGEST_DRAWN:
            matrix[i] = draw.multivariate_hypergeometric(left, rows, method="marginals")
        elif rows:
            others = int(left.sum())
            for shard, size in enumerate(left.tolist()):
                others -= size
                matrix[i, shard] = hypergeometric(draw, size, others, rows)
                rows -= int(matrix[i, shard])
        left -= matrix[i]
    return matrix


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in each shard) to each row.

    Shard sizes differ by one at most; every assignment with such sizes is equally likely. Rows
    are never compared, so NULLs, ties and repeated rows play no part; an empty table stays empty.
    Existing columns of these names are replaced. The locally permuted rows are written once to
    the shared folder, so a repeated task deals the same rows to the same shards.
    """
    spark = df.sparkSession
    row, names = packed(df, "shard", "slot")
    permuted = (
        df.select(row, F.rand(seed).alias("chance")).sortWithinPartitions("chance")
        .select("row", F.monotonically_increasing_id().alias("place"))
    )
    permuted, _ = saved(permuted, "permuted")
    # The id holds the partition in its upper 31 bits and the row's rank there in the lower 33.
    part, rank = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))

    sizes = permuted.groupBy(part.alias("part")).count().orderBy("part").collect()  # one per partition
    matrix = communication_matrix([r["count"] for r in sizes], n_shards, seed)
    ends = [(r["part"], row.tolist()) for r, row in zip(sizes, matrix.cumsum(axis=1), strict=True)]
    ends, _ = saved(spark.createDataFrame(ends, "part bigint, ends array<bigint>"), "shard-ends")

    # Within a shard the order is that of a random key. Its hash buckets are permuted one by one,
    # so that no task has to sort a whole shard.
    buckets = max(1, -(-sum(r["count"] for r in sizes) // (n_shards * ROWS_PER_TASK)))
    key = F.xxhash64("place", F.lit(seed))
    dealt = (
        permuted.withColumn("part", part).join(ends, "part")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= rank)))
        .withColumn("bucket", F.pmod(key, F.lit(buckets)).cast("int"))
    )
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("shard", "bucket").count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "bucket").orderBy(key, "place")
    return (
        dealt.select("row", "shard", "bucket", (F.row_number().over(within) - 1).alias("rank"))
        .join(offsets, ["shard", "bucket"])
        .select(*unpacked(names), "shard", (F.col("rank") + F.col("offset")).alias("slot"))
    )
