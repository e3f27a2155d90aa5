"""Keep one row per key.

The winner for a key is the row greatest by an order, compared as a tuple: NULL is lowest and
text compares by code point (byte order of UTF-8). The default order is the row's own values in
column order, which makes the choice independent of input order and partitioning.

All variants are aggregations with a map-side partial step, so a key holding a large share of
the rows is reduced on every partition before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    order_by: Sequence[str | Column] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the greatest row by ``order_by``, then by the row values.

    ``columns`` are the value columns kept (default: every non-key column, in order); the row
    values also break ties in the order. ``count_as`` adds the number of input rows per key.
    The output has the key columns first, then ``columns``.
    """
    key = list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in key]
    order = [F.col(o) if isinstance(o, str) else o for o in (order_by or [])]
    row = F.struct(*[F.col(c) for c in cols]).alias("row")
    ranked = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], row)
    aggs = [F.max(ranked).alias("best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    select = [F.col(k) for k in key] + [F.col(f"best.row.{c}").alias(c) for c in cols]
    if count_as:
        select.append(F.col(count_as))
    return out.select(*select)
