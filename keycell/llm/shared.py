"""Tables between the steps of an operator, and a fixed-size filter of keys.

Intermediate tables are Parquet folders under the shared folder that ``spark.checkpoint.dir``
names, so a lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.tables.storage import remove_own_folder, run_folder

FILTER_BITS = 1 << 24


def saved(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write a table to a new shared folder; returns it as read back, and the folder."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete intermediate folders that this run made."""
    for path in paths:
        remove_own_folder(spark, path)


def packed(df: DataFrame, *left_out: str) -> tuple[Column, list[str]]:
    """All columns but some as one struct named ``row``, and their names.

    Steps can then add columns of their own without clashing with those of the caller.
    """
    names = [c for c in df.columns if c.lower() not in {x.lower() for x in left_out}]
    fields = [df[f"`{c}`"].alias(c) for c in names] or [F.lit(True).alias("row")]
    return F.struct(*fields).alias("row"), names


def unpacked(names: list[str]) -> list[Column]:
    """The columns that ``packed`` put into ``row``."""
    return [F.col("row").getField(c).alias(c) for c in names]


def mark_listed(df: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """Add the boolean column ``name``: whether the integer column ``key`` is in the table ``ids``.

    The ids are packed into bit sets of 32,768 neighbouring ids each. Written as a table, their size
    is known, and Spark sends them to the rows, which then stay where they are, as long as they
    are small enough by its own limit; otherwise rows and bit sets meet by the number of the set.
    NULL is never listed.
    """
    sets, _ = saved(
        ids.filter(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(key).alias("id_set"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("id_bits")), "listed-ids",
    )
    place = F.bitmap_bit_position(df[key]).cast("int")
    byte = F.conv(F.hex(F.substr("id_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, place.bitwiseAND(7)) == 1, F.lit(False))
    joined = df.join(sets, F.bitmap_bucket_number(df[key]) == sets["id_set"], "left")
    return joined.withColumn(name, listed).drop("id_set", "id_bits")


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """Bit array of ``FILTER_BITS`` bits with the bit of each 64-bit key set.

    Its size does not depend on the number of keys: more keys only let more strangers through.
    A filter is never the last word; a join on the full key follows it.
    """
    place = F.col(key).bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = (
        keys.select(place.alias("place"))
        .groupBy(F.shiftright("place", 5).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 31))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those of the filter."""
    place = keys.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    word = bits[(place >> np.uint64(5)).astype(np.int64)]
    return ((word >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1)).astype(bool)


