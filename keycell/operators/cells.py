"""Reshaping between wide rows, cells and row mutations.

A cell is ``(rowkey BINARY, family STRING, qualifier STRING, value BINARY)``. A row mutation is
one row per row key with ``families MAP<STRING, ARRAY<STRUCT<qualifier, value>>>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycell.columns import DEFAULT_FAMILY
from keycell.functions.values import utf8_or_empty


def rows_to_cells(
    df: DataFrame,
    rowkey: str | Column = "rowkey",
    columns: Sequence[str] | None = None,
    family: str = DEFAULT_FAMILY,
    nulls: str = "empty",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One cell per (row, column): qualifier = column name, value = UTF-8 bytes.

    ``columns`` default to every column except the row key and ``carry``. Text values are
    encoded untrimmed; binary columns are taken as they are. ``nulls="empty"`` stores a NULL
    as empty bytes, ``nulls="error"`` fails the query on a NULL value. ``carry`` columns (for
    example a region and bucket computed once per row) are copied onto every cell.
    """
    if nulls not in ("empty", "error"):
        raise ValueError("nulls is 'empty' or 'error'")
    key = F.col(rowkey) if isinstance(rowkey, str) else rowkey
    skip = {rowkey} if isinstance(rowkey, str) else set()
    cols = list(columns) if columns is not None else [
        c for c in df.columns if c not in skip and c not in carry
    ]
    types = dict(df.dtypes)

    def encoded(c: str) -> Column:
        raw = F.col(c) if types.get(c) == "binary" else F.encode(F.col(c).cast("string"), "UTF-8")
        if nulls == "error":
            return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL value in {c}"))).otherwise(raw)
        return F.coalesce(raw, F.lit(bytearray())) if types.get(c) == "binary" else utf8_or_empty(c)

    # The cell column family is added only after unpivoting: a source column FAMILY would
    # otherwise clash with it, as Spark resolves names ignoring case.
    wide = df.select(
        key.alias("__rowkey"),
        *[F.col(c).alias(c) for c in carry],
        *[encoded(c).alias(c) for c in cols],
    )
    long = wide.unpivot(["__rowkey", *carry], cols, "__qualifier", "__value")
    return long.select(
        F.col("__rowkey").alias("rowkey"),
        F.lit(family).alias("family"),
        F.col("__qualifier").alias("qualifier"),
        F.col("__value").alias("value"),
        *[F.col(c) for c in carry],
    )


def cells_to_mutations(cells: DataFrame) -> DataFrame:
    """One row mutation per row key: family -> (qualifier, value) pairs sorted by qualifier.

    Every cell appears exactly once. The group of a row key is bounded by the row's width.
    """
    per_family = cells.groupBy("rowkey", "family").agg(
        F.sort_array(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )
    return per_family.groupBy("rowkey").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "cells"))).alias("families")
    )


def mutations_to_cells(mutations: DataFrame) -> DataFrame:
    """Flatten row mutations back to cells; an empty pair list gives no cells."""
    per_family = mutations.select("rowkey", F.explode("families").alias("family", "cells"))
    return per_family.select("rowkey", "family", F.inline("cells")).select(
        "rowkey", "family", "qualifier", "value"
    )


def cells_to_rows(
    cells: DataFrame, columns: Sequence[str], decode: bool = True
) -> DataFrame:
    """Wide rows from cells: one row per row key, one column per qualifier name.

    A column holds the value of the cell whose qualifier equals its name exactly, in any
    family (the greatest value if several families hold it); NULL when the row key has no such
    cell. With ``decode`` values are read as UTF-8 text (empty bytes give '').
    """
    cols = list(columns)
    aggs = []
    for c in cols:
        v = F.max(F.when(F.col("qualifier") == F.lit(c), F.col("value")))
        aggs.append((F.decode(v, "UTF-8") if decode else v).alias(c))
    return cells.groupBy("rowkey").agg(*aggs)
