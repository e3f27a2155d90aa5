"""Secondary indexes: sorted tables that find the rows of a keyed table by another column.

An index has one entry per row whose indexed column is neither NULL nor empty: that value, the row's
key and any columns carried along. It is a table of its own, sorted by value and key, so a search reads
only the row groups that can hold the value. With each version the index notes which version of the
table it describes; an index that fell behind, say after a crash between the two writes, is noticed and
built afresh.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.functions.values import column
from keycell.tables import catalog, keyed
from keycell.tables.storage import quote_ident

PROP_TABLE = "keycell.indexed_table"
KIND = "index"
DESCRIBES = "indexed version"  # entry of the version's progress file


def create_index(spark: SparkSession, index: str, table: str, by: str, carried: Sequence[str], root: str) -> bool:
    """Create and fill an index of a keyed table by the column ``by``, unless it exists."""
    fields = {f.name: f.dataType.simpleString() for f in spark.table(table).schema}
    columns = dict.fromkeys([by, *keyed.key_columns(spark, table), *carried])
    ddl = ", ".join(f"{quote_ident(c)} {fields[c]}" for c in columns)
    created = catalog.create_external_table(spark, index, ddl, root, KIND, {PROP_TABLE: table})
    if created:
        refresh_index(spark, index)
    return created


def indexed_table(spark: SparkSession, index: str) -> str:
    return catalog.table_properties(spark, index)[PROP_TABLE]


def described_version(spark: SparkSession, index: str) -> str | None:
    """Location of the table version that the index describes."""
    return catalog.stream_progress(spark, index).get(DESCRIBES, {}).get("location")


def _entries(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    filled = F.coalesce(column(columns[0]).cast("string"), F.lit("")) != ""
    return rows.filter(filled).select(*map(column, columns))


def refresh_index(spark: SparkSession, index: str, changed: DataFrame | None = None, since: str | None = None) -> None:
    """Bring an index in step with its table.

    ``changed`` has the keys of all rows that changed after the version at the location ``since``. If the
    index describes that version, only their entries are looked up anew; otherwise all are.
    """
    table, columns = indexed_table(spark, index), spark.table(index).columns
    key, rows = keyed.key_columns(spark, table), spark.table(table)
    if changed is None or described_version(spark, index) != since:
        entries = _entries(rows, columns)
    else:
        changed = changed.select(*map(column, key)).distinct()
        kept = spark.table(index).join(changed, key, "left_anti").select(*map(column, columns))
        entries = kept.unionByName(_entries(rows.join(changed, key, "left_semi"), columns))
    # The key is part of the order, so entries of one very common value are spread over files too.
    order = [column(c) for c in dict.fromkeys([columns[0], *key])]
    laid_out = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    catalog.write_new_version(spark, index, laid_out, progress={DESCRIBES: {"location": catalog.table_location(spark, table)}})


def find_rows(spark: SparkSession, index: str, values: Sequence) -> DataFrame:
    """Rows of the indexed table whose indexed column equals one of a few values exactly."""
    table = indexed_table(spark, index)
    if described_version(spark, index) != catalog.table_location(spark, table):
        raise ValueError(f"{index} does not describe the latest version of {table}; refresh it")
    key, entries = keyed.key_columns(spark, table), spark.table(index)
    hits = entries.filter(column(entries.columns[0]).isin(list(values))).select(*map(column, key))
    return spark.table(table).join(hits, key, "left_semi")
