"""Wide-column cell tables: one row per (rowkey, family, qualifier), declared families and
region start keys recorded with the table.

Loading follows the bulk-load pattern: cells are first staged as sorted files per region
bucket (``operators.layout.stage_cells``), then made visible in one step. Staged cells of a
family the table does not declare are refused before anything changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.columns import CELL_COLUMNS
from keycell.operators.layout import add_region, add_slot, auto_files_per_region, partition_by_bucket
from keycell.tables import catalog
from keycell.tables.storage import run_folder

PROP_FAMILIES = "keycell.families"
PROP_LAYOUT = "keycell.layout"
KIND = "cells"
CELL_DDL = "rowkey BINARY, family STRING, qualifier STRING, value BINARY"
COORDINATE = ["rowkey", "family", "qualifier"]


def create_cell_table(
    spark: SparkSession,
    name: str,
    families: Sequence[str],
    start_keys: Sequence[bytes] = (b"",),
    root: str | None = None,
) -> bool:
    """Create a cell table declaring its families and region start keys, unless it exists.

    Returns True when the table was created. An existing table and its cells are untouched.
    """
    fams = list(families)
    if not fams or any((not f) or "," in f for f in fams):
        raise ValueError("families must be non-empty names without commas")
    keys = [bytes(k) for k in start_keys]
    if not keys or keys[0] != b"":
        raise ValueError("the first region start key must be empty")
    if catalog.table_exists(spark, name):
        return False
    # Start keys can be many; they are kept as a small Parquet table in the table's folder,
    # written before the table exists, rather than as a table property.
    table_root = run_folder(spark, name.replace(".", "_"), root)
    layout_path = f"{table_root}/_layout"
    spark.createDataFrame(
        [(i, bytearray(k)) for i, k in enumerate(keys)], "region_no INT, start_key BINARY"
    ).coalesce(1).write.mode("errorifexists").parquet(layout_path)
    props = {PROP_FAMILIES: ",".join(fams), PROP_LAYOUT: layout_path}
    return catalog.create_external_table(
        spark, name, CELL_DDL, root, KIND, props, table_root=table_root
    )


def declared_families(spark: SparkSession, name: str) -> list[str]:
    props = catalog.table_properties(spark, name)
    if PROP_FAMILIES not in props:
        raise ValueError(f"{name} is not a cell table")
    return props[PROP_FAMILIES].split(",")


def declared_splits(spark: SparkSession, name: str) -> DataFrame:
    """The table's regions as ``(region_no, start_key)``."""
    props = catalog.table_properties(spark, name)
    return spark.read.parquet(props[PROP_LAYOUT])


def declared_start_keys(spark: SparkSession, name: str) -> list[bytes]:
    """The table's region start keys in region order."""
    rows = declared_splits(spark, name).orderBy("region_no").collect()
    return [bytes(r["start_key"]) for r in rows]


def declared_layout(spark: SparkSession, name: str) -> DataFrame:
    """The layout recorded with the table: one row per region with its start key and the
    declared families."""
    fams = declared_families(spark, name)
    return declared_splits(spark, name).select(
        "region_no", "start_key", F.array(*[F.lit(f) for f in fams]).alias("families")
    )


def region_sizes(spark: SparkSession, name: str) -> DataFrame:
    """Row keys and value bytes of each region, empty regions included."""
    rows = spark.table(name).groupBy("rowkey").agg(F.sum(F.length("value")).alias("bytes"))
    placed = add_region(rows, declared_start_keys(spark, name))
    sizes = placed.groupBy(F.col("region").alias("region_no")).agg(F.count("*").alias("row_keys"), F.sum("bytes").alias("value_bytes"))
    return declared_splits(spark, name).join(sizes, "region_no", "left").fillna(0, ["row_keys", "value_bytes"])


def undeclared_families(spark: SparkSession, name: str, cells: DataFrame) -> list[str]:
    """Families present in ``cells`` that the table does not declare (at most a few)."""
    declared = declared_families(spark, name)
    bad = cells.select("family").filter(~F.col("family").isin(declared)).distinct().limit(20)
    return [r["family"] for r in bad.collect()]


def _by_region_bucket(spark: SparkSession, name: str, *tables: DataFrame) -> list[DataFrame]:
    """Tables with a ``rowkey``, each shuffled so that a task holds one region bucket of ``name``.

    The added column ``slot`` tells the buckets apart; Spark knows the tables to be partitioned by
    it, so joins and aggregations that include it need no further shuffle.
    """
    start_keys = declared_start_keys(spark, name)
    files = auto_files_per_region(spark, len(start_keys))
    return [partition_by_bucket(table, start_keys, files) for table in tables]


def with_slots(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Rows with a ``rowkey`` and the ``slot`` of the region bucket of ``name`` that it belongs to."""
    start_keys = declared_start_keys(spark, name)
    return add_slot(rows, start_keys, auto_files_per_region(spark, len(start_keys)))


def merged_cells(spark: SparkSession, name: str, cells: DataFrame) -> DataFrame:
    """The table's cells with ``cells`` replacing those at the same coordinates.

    Stored cells are shuffled once, and the result is laid out like a load: one region bucket per
    task, sorted by coordinate. ``cells`` may carry the ``slot`` that their rows got from ``with_slots``.
    """
    stored = with_slots(spark, name, spark.table(name).select(*CELL_COLUMNS, F.lit(0).alias("newer")))
    placed = cells if "slot" in cells.columns else with_slots(spark, name, cells)
    both = stored.unionByName(placed.select(*CELL_COLUMNS, F.lit(1).alias("newer"), "slot"))
    [placed] = _by_region_bucket(spark, name, both)
    latest = placed.groupBy("slot", *COORDINATE).agg(F.max(F.struct("newer", "value")).alias("last"))
    # A task has one slot, and the aggregation leaves its cells in this order: they are sorted only once.
    return latest.sortWithinPartitions("slot", *COORDINATE).select(*COORDINATE, F.col("last.value").alias("value"))


def is_empty(spark: SparkSession, name: str) -> bool:
    return spark.table(name).limit(1).count() == 0


def bulk_load(spark: SparkSession, name: str, staged_path: str, save: bool = True) -> bool:
    """Make staged cell files part of the table. Returns whether anything was loaded.

    Nothing happens unless ``save`` is set. Families are checked first; an undeclared family
    fails the load with the table unchanged. An empty table is switched to the staged folder
    itself if that is a version folder of the table (``catalog.new_version_folder``); otherwise
    its cells and the staged ones are merged into a new version, staged cells winning at equal
    coordinates. Loading the same staged files twice gives the same table.
    """
    staged = spark.read.parquet(staged_path).select(*CELL_COLUMNS)
    bad = undeclared_families(spark, name, staged)
    if bad:
        raise ValueError(f"{name} does not declare families {bad}")
    if not save:
        return False
    root = catalog.table_properties(spark, name)[catalog.PROP_ROOT]
    if staged_path.startswith(f"{root}/v") and is_empty(spark, name):
        catalog.switch_to(spark, name, staged_path)
    else:
        catalog.write_new_version(spark, name, merged_cells(spark, name, staged))
    return True


def delete_rows(spark: SparkSession, name: str, rowkeys: DataFrame) -> str:
    """Delete every cell, of every family and qualifier, of the given row keys."""
    keys = rowkeys.select(F.col(rowkeys.columns[0]).alias("rowkey")).filter("rowkey IS NOT NULL").distinct()
    stored, gone = _by_region_bucket(spark, name, spark.table(name), keys)
    remaining = stored.join(gone, ["slot", "rowkey"], "left_anti").select(*CELL_COLUMNS)
    return catalog.write_new_version(spark, name, remaining.sortWithinPartitions(*COORDINATE))


def erase_rows(spark: SparkSession, name: str, rowkeys: DataFrame) -> tuple[DataFrame, list[str]]:
    """Remove all cells of these row keys from every stored version, and the files that held them.

    Returns the row keys found, with ``cells``, the number that the latest version had of each, and the
    unused folders of earlier runs that still hold such cells (see ``catalog.replace_versions``).
    """
    keys = rowkeys.select(F.col(rowkeys.columns[0]).alias("rowkey")).filter("rowkey IS NOT NULL").distinct()
    latest = catalog.version_of(catalog.table_location(spark, name))
    stored, path = catalog.rows_of_versions(spark, name).select("version", "rowkey"), run_folder(spark, "erased")
    hits = stored.join(keys, "rowkey").groupBy("version", "rowkey").agg(F.count("*").alias("cells"))
    hits.write.parquet(path)
    found = spark.read.schema(hits.schema).parquet(path)
    touched = {r[0] for r in found.select("version").distinct().collect()}
    rest = {}
    for folder in catalog.version_folders(spark, name):
        if catalog.version_of(folder) in touched:
            cells = spark.read.schema(spark.table(name).schema).parquet(folder)
            cells, gone = _by_region_bucket(spark, name, cells, keys)
            remaining = cells.join(gone, ["slot", "rowkey"], "left_anti").select(*CELL_COLUMNS)
            rest[folder] = remaining.sortWithinPartitions(*COORDINATE)
    left = catalog.replace_versions(spark, name, rest) if rest else []
    counts = F.sum(F.when(F.col("version") == latest, F.col("cells")).otherwise(0)).alias("cells")
    return found.groupBy("rowkey").agg(counts), left


def scan_range(cells: DataFrame, start: bytes, stop: bytes = b"") -> DataFrame:
    """Cells with start <= rowkey < stop (bytes unsigned); an empty stop has no upper bound.

    Both bounds are plain comparisons, so they reach the Parquet scan as pushed filters.
    """
    out = cells.filter(F.col("rowkey") >= F.lit(bytearray(start)))
    if stop:
        out = out.filter(F.col("rowkey") < F.lit(bytearray(stop)))
    return out
