"""Every past version of the rows of a keyed table, rebuilt from its change log.

A key's changes depend on each other, but no task ever holds all changes of one key. The log is
cut into blocks of change ids; each block of a key is summed up as the last value that it gives
each column, and these sums, one for each block, are carried into the blocks that follow.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycell.functions.values import column, empty_to_null
from keycell.operators.changes import DELETE, UPSERT, block_bounds, reject_reason, unique_changes
from keycell.operators.layout import count_at_most


def _given_values(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each change with what it gives the columns: ``v0``, ``v1``, ... hold a value, or are NULL.

    A DELETE gives every column NULL. Of two fields for one column the later counts.
    """
    fields = F.reverse(F.coalesce("fields", F.array()))
    named = changes.select(
        F.col(key).alias("key"), "block", "change_id", (F.col("op") == UPSERT).alias("alive"),
        fields.alias("fields"), F.transform(fields, lambda f: F.lower(f["name"])).alias("names"),
    )

    def given(column: str) -> Column:
        at = F.array_position("names", F.lit(column.lower())).cast("int")
        value = F.struct(empty_to_null(F.get("fields", at - 1)["value"]).alias("value"))
        nothing = F.struct(F.lit(None).cast("string").alias("value"))
        return F.when(~F.col("alive"), nothing).when(at > 0, value)

    return named.select("key", "block", "change_id", "alive", *[given(c).alias(f"v{i}") for i, c in enumerate(columns)])


def table_history(
    target: DataFrame, changes: DataFrame, path: str, key: str = "ID", blocks: int | None = None
) -> DataFrame:
    """One row for each version that a row of ``target`` has had, with ``valid_from`` and ``valid_to``.

    ``target`` is the table before all changes (text columns, unique keys); ``changes`` are applied
    in change_id order as ``apply_changes`` does, and rejected ones play no part. A change that
    alters no value makes no version. ``valid_from`` is the change that made the version, NULL for
    rows of ``target``; ``valid_to`` the change that ended it, NULL if it still stands. The points
    where rows change are written to ``path``.
    """
    spark = target.sparkSession
    columns = [c for c in target.columns if c != key]
    values = [f"v{i}" for i in range(len(columns))]
    accepted = unique_changes(changes.filter(reject_reason(target.columns, key).isNull()))
    block = count_at_most("change_id", block_bounds(accepted, blocks))
    events = _given_values(accepted.withColumn("block", block), key, columns)

    first = target.select(
        column(key).alias("key"), F.lit(-1).alias("block"), F.lit(None).cast("bigint").alias("change_id"), F.lit(True).alias("alive"),
        *[F.when(column(c).isNotNull(), F.struct(column(c).alias("value"))).alias(v) for c, v in zip(columns, values, strict=True)],
    )
    # What each block of a key leaves behind, and so what the next ones begin with.
    last = events.groupBy("key", "block").agg(
        F.max_by("alive", "change_id").alias("alive"),
        *[F.max(F.when(F.col(v).isNotNull(), F.struct("change_id", v)))[v].alias(v) for v in values],
    )
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = first.drop("change_id").unionByName(last).select(
        "key", "block", *[F.last(c, ignorenulls=True).over(earlier).alias(f"begun_{c}") for c in ("alive", *values)]
    )

    before = Window.partitionBy("key", "block").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    known = events.join(begun.filter("block >= 0"), ["key", "block"]).select(
        "key", "block", "change_id", "alive", *values,
        *[F.coalesce(F.last(c, ignorenulls=True).over(before), f"begun_{c}").alias(f"old_{c}") for c in ("alive", *values)],
    )
    was_alive = F.coalesce("old_alive", F.lit(False))
    altered = reduce(or_, [
        F.col(v).isNotNull() & ~F.col(v)["value"].eqNullSafe(F.col(f"old_{v}")["value"]) for v in values
    ], F.lit(False))
    turning = known.filter(F.when(F.col("alive") & was_alive, altered).otherwise(F.col("alive") != was_alive))
    # The next turn in the block is known here, where the changes already lie in order.
    in_block = Window.partitionBy("key", "block").orderBy("change_id")
    turning.select(
        "key", "block", "change_id", "alive", F.lead("change_id").over(in_block).alias("next"),
        *[F.coalesce(v, f"old_{v}").alias(v) for v in values],
    ).unionByName(first, allowMissingColumns=True).select(
        "key", "block", "change_id", "alive", "next", *[F.col(v)["value"].alias(v) for v in values]
    ).write.mode("errorifexists").parquet(path)
    turns = spark.read.parquet(path).filter("key IS NOT NULL")

    # A version ends at the next turn of its key: in the same block, or the first one of a later block.
    later = Window.partitionBy("key").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    following = (
        turns.groupBy("key", "block").agg(F.min("change_id").alias("first"))
        .select("key", "block", F.min("first").over(later).alias("following")).filter("following IS NOT NULL")
    )
    return (
        turns.filter("alive").join(following, ["key", "block"], "left")
        .select(
            F.col("key").alias(key), F.col("change_id").alias("valid_from"), F.coalesce("next", "following").alias("valid_to"),
            *[F.col(v).alias(c) for c, v in zip(columns, values, strict=True)],
        )
    )
