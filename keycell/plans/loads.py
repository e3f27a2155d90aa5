"""Load and maintenance jobs on catalog tables.

Each job reads its source, quarantines what it must not load (with a reason, into a folder of
its own), writes the target through an atomic version swap and returns a small report. The
reports are gathered with ``DataFrame.observe`` while the data is written, so no extra pass
over the source is needed for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keycell.columns import DEFAULT_FAMILY, GUEST_COLUMNS, GUEST_KEY, HASHED_KEY_PARTS
from keycell.operators.changes import apply_changes, rejected_changes
from keycell.operators.dedupe import greatest_per_key
from keycell.functions.keys import key_text, natural_rowkey, string_hash, uint32_bytes
from keycell.functions.values import empty_to_null
from keycell.operators.key_ranges import evenly_sized_start_keys
from keycell.operators.layout import add_region, auto_files_per_region, bucket_of_uint32_key, even_start_keys, stage_cells
from keycell.operators.sequences import assign_sequence, number_rows, sequence_value
from keycell.plans.guests import HASHED_FAMILY, stage_hashed, stage_natural
from keycell.sources.delimited import parse_lines, read_lines, scan_delimited, typed_columns
from keycell.tables import catalog
from keycell.tables import cells as cell_tables
from keycell.tables import indexes, keyed
from keycell.tables import sequences as seq_tables
from keycell.tables.storage import checkpoint_root, run_folder

REWRITE_SHARE = 1 / 8  # changes for each row of a table that small batches are gathered to before it is rewritten


@dataclass
class LoadReport:
    """What a load did: rows read, quarantined and dropped, and where files went."""

    table: str
    loaded: bool = True
    counts: dict = field(default_factory=dict)
    staged_path: str | None = None
    quarantine_path: str | None = None


def _observed(obs: Observation) -> dict:
    """Metrics of an observation; empty when the observed plan did not run to the end."""
    try:
        return {k: (0 if v is None else int(v)) for k, v in obs.get.items()}
    except Exception:
        return {}


def _without_key(*key: str) -> Column:
    """Whether a key column is NULL or an empty string."""
    return reduce(or_, [F.coalesce(F.col(k).cast("string"), F.lit("")) == "" for k in key])


def quarantine(df: DataFrame, path: str) -> str:
    """Write rows that must not be loaded, with their reason, to their own folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


# ---------------------------------------------------------------- keyed loads

def upsert_source_rows(
    spark: SparkSession, source: DataFrame, target: str, order_by=None
) -> LoadReport:
    """Upsert rows into a keyed table; rows with NULL or empty in a key column are quarantined.

    Per key the source row greatest by ``order_by`` (default: its values in source order)
    replaces all columns it supplies; an empty string is stored as NULL.
    """
    bad = _without_key(*keyed.key_columns(spark, target))
    qpath = quarantine(
        source.filter(bad).withColumn("reason", F.lit("null_id")), run_folder(spark, "quarantine")
    )
    good = source.filter(~bad)
    obs = Observation("upsert")
    good = good.observe(obs, F.count(F.lit(1)).alias("rows"))
    keyed.upsert_rows(spark, target, good, order_by=order_by)
    return LoadReport(target, True, _observed(obs), quarantine_path=qpath)


def load_table_to_keyed(
    spark: SparkSession, source_table: str, target: str, columns: Sequence[str] | None = None
) -> LoadReport:
    """Catalog table (ORC, RCFile, Parquet) -> keyed table, by upsert on the target's key.

    ``columns`` (default: all) are loaded, and compared in this order to choose one row per key.
    """
    source = spark.table(source_table)
    return upsert_source_rows(spark, source.select(*columns) if columns else source, target)


def load_new_keyed_table(
    spark: SparkSession, source: DataFrame, target: str, key: Sequence[str], root: str | None = None
) -> LoadReport:
    """Rows of any table -> keyed table with the same columns and types, created if absent."""
    keyed.create_keyed_table(spark, target, source.schema, key, root or checkpoint_root(spark))
    return upsert_source_rows(spark, source, target)


def load_text_to_keyed(spark: SparkSession, text_path: str, target: str) -> LoadReport:
    """Delimited text files -> keyed table, by upsert on ID.

    Lines are split into the 33 text columns; empty lines are skipped; lines with another
    field count or a NULL ID are quarantined. Per ID the last line (greatest file, then
    position in the file) wins.
    """
    lines = read_lines(spark, text_path).filter(F.col("line") != F.lit(""))
    parsed = parse_lines(lines, GUEST_COLUMNS, GUEST_KEY)
    qpath = quarantine(
        parsed.filter(F.col("reason").isNotNull()).select("file_path", "line", "field_count", "reason"),
        run_folder(spark, "quarantine"),
    )
    obs = Observation("text_load")
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
    )
    good = observed.filter(F.col("reason").isNull()).select("line_order", *GUEST_COLUMNS)
    others = [c for c in GUEST_COLUMNS if c != GUEST_KEY]
    winners = greatest_per_key(good, [GUEST_KEY], others, order_by=["line_order"])
    keyed.upsert_rows(spark, target, winners)
    return LoadReport(target, True, _observed(obs), quarantine_path=qpath)


def load_typed_text(
    spark: SparkSession, text_path: str, target: str, columns: Sequence[str], key: Sequence[str],
    types: dict[str, str] | None = None, root: str | None = None,
) -> LoadReport:
    """Delimited text of any table -> keyed table with the types that its values have.

    ``columns`` names the fields. ``types`` fixes the types of some columns; the others get the
    narrowest that all lines fit. The table is created if absent; into an existing one the values
    are loaded with its types. Per key the line with the greatest values in column order is kept.
    """
    fixed = dict(types or {})
    if catalog.table_exists(spark, target):
        fixed |= {f.name: f.dataType.simpleString() for f in spark.table(target).schema if f.name in columns}
    rows = typed_columns(scan_delimited(spark, text_path, columns), fixed)
    return load_new_keyed_table(spark, rows, target, key, root)


def apply_keyed_changes(spark: SparkSession, target: str, changes: DataFrame) -> LoadReport:
    """Apply a change log (partial upserts and deletes) to a keyed table in change_id order.

    Rejected changes are quarantined with their reason; the table is rewritten once.
    """
    from keycell.operators.changes import reject_reason

    key = keyed.key_columns(spark, target)[0]
    table = spark.table(target)
    qpath = quarantine(rejected_changes(changes, table.columns, key), run_folder(spark, "rejects"))
    obs = Observation("changes")
    observed = changes.observe(
        obs,
        F.count(F.lit(1)).alias("change_rows"),
        F.count(F.when(reject_reason(table.columns, key).isNotNull(), 1)).alias("rejected_rows"),
    )
    catalog.write_new_version(spark, target, apply_changes(table, observed, key))
    return LoadReport(target, True, _observed(obs), quarantine_path=qpath)


def apply_indexed_changes(spark: SparkSession, target: str, index: str, changes: DataFrame) -> LoadReport:
    """Apply a change log to a keyed table and then to a secondary index of it."""
    before = catalog.table_location(spark, target)
    report = apply_keyed_changes(spark, target, changes)
    indexes.refresh_index(spark, index, changes, since=before)
    return report


def apply_indexed_batches(spark: SparkSession, target: str, index: str, changes: DataFrame, share: float = REWRITE_SHARE) -> list[LoadReport]:
    """Apply the batches of a change log, by rising ``batch_id``, to a keyed table and its index.

    Each write takes the next batches that together have at most ``share`` changes for each row of the
    table, one batch at least. So the work grows with table and log, not with the number of small
    batches. After every write, table and index are both as the last batch taken left them.
    """
    most = share * spark.table(target).count()
    batches = changes.groupBy("batch_id").agg(F.min("change_id").alias("low"), F.max("change_id").alias("high"), F.count("*").alias("n"))
    runs: list[dict] = []
    for b in batches.filter("batch_id IS NOT NULL").orderBy("batch_id").collect():
        # Changes apply by change_id, so batches whose ids overlap have to be written apart.
        if runs and runs[-1]["n"] + b["n"] <= most and runs[-1]["high"] < b["low"]:
            runs[-1] |= {"last": b["batch_id"], "high": b["high"], "n": runs[-1]["n"] + b["n"]}
        else:
            runs.append({"first": b["batch_id"], "last": b["batch_id"], "high": b["high"], "n": b["n"]})
    return [
        apply_indexed_changes(spark, target, index, changes.filter(F.col("batch_id").between(run["first"], run["last"])))
        for run in runs
    ]


def erase_deleted_rows(spark: SparkSession, target: str, cells: str, changes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase for good what a change log deleted: from all versions of a keyed table and from its cells.

    Keys that the latest version has again stay. Returns one row per erased key, with ``rows_removed``
    (versions that held it) and ``cells_removed``, and the unused folders of earlier runs that still hold
    erased rows, for their owner to delete. Running it again finds nothing more to remove.
    """
    key = keyed.key_columns(spark, target)[0]
    deleted = changes.filter((F.col("op") == "DELETE") & F.col(key).isNotNull()).select(key).distinct()
    path = run_folder(spark, "keys-to-erase")
    deleted.join(spark.table(target), key, "left_anti").write.parquet(path)
    gone = spark.read.parquet(path)
    rows, old_rows = keyed.erase_rows(spark, target, gone)
    found, old_cells = cell_tables.erase_rows(spark, cells, gone.select(natural_rowkey(key).alias("rowkey")))
    report = (
        gone.join(rows, key, "left").withColumn("rowkey", natural_rowkey(key)).join(found, "rowkey", "left")
        .select(key, F.coalesce("versions", F.lit(0)).alias("rows_removed"), F.coalesce("cells", F.lit(0)).alias("cells_removed"))
    )
    return report, old_rows + old_cells


# ---------------------------------------------------------------- cell loads

def load_cells_natural(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    start_keys: list[bytes],
    save: bool = True,
    files_per_region: int | None = None,
    family: str = DEFAULT_FAMILY,
    root: str | None = None,
    key: str = GUEST_KEY,
) -> LoadReport:
    """Wide rows -> cells keyed by the bytes of ``key`` -> staged files -> cell table.

    Creates the table (declaring ``family`` and the start keys) if absent. Every column of
    ``source`` becomes a cell. Rows with NULL or empty key are quarantined; one row per key is
    kept (the greatest by its values in column order). Cells are staged afresh in a new folder
    of the table per run, sorted per region bucket, and loaded only when ``save`` is set. The
    counts are taken from the files, so they are there for loads without a single row too.
    """
    cell_tables.create_cell_table(spark, table, [family], start_keys, root)
    if files_per_region is None:
        files_per_region = auto_files_per_region(spark, len(start_keys))
    bad = _without_key(key)
    qpath = quarantine(
        source.filter(bad).withColumn("reason", F.lit("empty_key")), run_folder(spark, "quarantine")
    )
    rows = greatest_per_key(source.filter(~bad), [key]).select(*source.columns)
    staged = stage_natural(
        rows, catalog.new_version_folder(spark, table), start_keys, files_per_region, family, key=key
    )
    read, quarantined = source.count(), spark.read.parquet(qpath).count()
    cells = spark.read.parquet(staged).count()
    keys = cells // len(source.columns)
    counts = {
        "rows_read": read, "quarantined": quarantined, "rows": read - quarantined, "keys": keys,
        "dropped_repeated_keys": read - quarantined - keys, "cells": cells,
    }
    loaded = cell_tables.bulk_load(spark, table, staged, save)
    return LoadReport(table, loaded, counts, staged, qpath)


def load_cells_hashed(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    start_keys: list[bytes],
    save: bool = True,
    files_per_region: int | None = None,
    family: str = HASHED_FAMILY,
    root: str | None = None,
    key_parts: Sequence[str] = HASHED_KEY_PARTS,
) -> LoadReport:
    """Wide rows -> cells under the hash of the key parts, blanks emptied -> cell table.

    Every column of ``source`` becomes a cell. Rows sharing a hashed key keep one (the greatest by its values); the number dropped as
    colliding or repeated keys is reported. Cells of a family the table does not declare are
    refused before anything is loaded.
    """
    cell_tables.create_cell_table(spark, table, [family], start_keys, root)
    if files_per_region is None:
        files_per_region = auto_files_per_region(spark, len(start_keys))
    read = Observation("hashed_rows")
    kept = Observation("hashed_keys")
    counted = source.observe(read, F.count(F.lit(1)).alias("rows"))
    staged = stage_hashed(
        counted, catalog.new_version_folder(spark, table), start_keys, files_per_region, family,
        observation=kept, key_parts=key_parts, columns=source.columns,
    )
    counts = {**_observed(read), **_observed(kept)}
    if "rows" in counts and "keys" in counts:
        counts["dropped_colliding_keys"] = counts["rows"] - counts["keys"]
    loaded = cell_tables.bulk_load(spark, table, staged, save)
    return LoadReport(table, loaded, counts, staged)


def load_cells_split_evenly(
    spark: SparkSession, source: DataFrame, table: str, key: str, regions: int = 8,
    columns: Sequence[str] | None = None, family: str = DEFAULT_FAMILY, save: bool = True, root: str | None = None,
) -> LoadReport:
    """Rows of any table -> cells in a new cell table whose regions hold equal numbers of row keys.

    ``columns`` (default: all) become cells; the row key is the bytes of ``key`` as in
    ``load_cells_natural``, which does the loading. The start keys come from the keys of this load.
    """
    if catalog.table_exists(spark, table):
        raise ValueError(f"{table} exists and has its own start keys")
    keys = source.filter(~_without_key(key)).select(natural_rowkey(key, source.schema[key].dataType).alias("rowkey"))
    starts = even_start_keys(keys, regions, run_folder(spark, "row-keys"))
    chosen = source.select(*columns) if columns else source
    return load_cells_natural(spark, chosen, table, starts, save, family=family, root=root, key=key)


def rekey_cells(
    spark: SparkSession,
    source: str,
    target: str,
    start_keys: list[bytes],
    key_parts: Sequence[str] = HASHED_KEY_PARTS,
    family: str = DEFAULT_FAMILY,
    save: bool = True,
    root: str | None = None,
) -> LoadReport:
    """Copy a cell table to a new one with hashed row keys; the old table stays as it is.

    A row's new key is the hash of the values of its cells ``key_parts`` in ``family``, as in hashed
    loads; a missing or empty cell counts as NULL. All its cells, of every family, move unchanged.
    Of rows that get the same key the one with the greatest old key is kept whole, and the others
    are counted. Rows never become wide: only their key cells are gathered.
    """
    cell_tables.create_cell_table(spark, target, cell_tables.declared_families(spark, source), start_keys, root)
    files = auto_files_per_region(spark, len(start_keys))
    cells = spark.table(source)
    parts = [
        F.max(F.when((F.col("family") == family) & (F.col("qualifier") == p), F.decode("value", "UTF-8"))).alias(f"part{i}")
        for i, p in enumerate(key_parts)
    ]
    text = key_text(*[empty_to_null(f"part{i}") for i in range(len(key_parts))])
    hashed = cells.groupBy("rowkey").agg(*parts).select("rowkey", string_hash(text).alias("key_hash"))
    kept = hashed.groupBy("key_hash").agg(F.max("rowkey").alias("old_key"), F.count("*").alias("old_keys"))
    placed = add_region(kept.withColumn("rowkey", uint32_bytes("key_hash")), start_keys)
    moves = run_folder(spark, "moved-keys")
    placed.withColumn("bucket", bucket_of_uint32_key("key_hash", files)).drop("key_hash").write.parquet(moves)
    moved = spark.read.parquet(moves)
    total = moved.agg(F.count("*").alias("keys"), F.coalesce(F.sum("old_keys"), F.lit(0)).alias("old_keys")).first()
    renamed = cells.withColumnRenamed("rowkey", "old_key").join(moved.drop("old_keys"), "old_key").drop("old_key")
    staged = stage_cells(renamed, catalog.new_version_folder(spark, target), start_keys, files)
    loaded = cell_tables.bulk_load(spark, target, staged, save)
    counts = {"rows": total["old_keys"], "keys": total["keys"], "dropped_colliding_keys": total["old_keys"] - total["keys"]}
    return LoadReport(target, loaded, counts, staged)


def resplit_cells(
    spark: SparkSession, source: str, target: str, regions: int = 8, save: bool = True, root: str | None = None
) -> LoadReport:
    """Copy a cell table to a new one whose largest region is as small as possible in bytes.

    A region's size is that of its cells' values. All cells move unchanged; the old table stays.
    """
    cells = spark.table(source)
    sizes = cells.groupBy("rowkey").agg(F.sum(F.length("value")).alias("weight"))
    start_keys = evenly_sized_start_keys(sizes, regions, run_folder(spark, "key-sizes"))
    cell_tables.create_cell_table(spark, target, cell_tables.declared_families(spark, source), start_keys, root)
    files = auto_files_per_region(spark, len(start_keys))
    staged = stage_cells(cells, catalog.new_version_folder(spark, target), start_keys, files)
    loaded = cell_tables.bulk_load(spark, target, staged, save)
    return LoadReport(target, loaded, {"regions": len(start_keys)}, staged)


def log_cell_load(spark: SparkSession, log: str, source: str, report: LoadReport) -> None:
    """Add a natural-key load's counts to the catalog table ``log``, which is created if absent."""
    c = report.counts
    row = (source, c["rows_read"], c["quarantined"], c["dropped_repeated_keys"], c["keys"], c["cells"])
    spark.createDataFrame(
        [row], "source_table STRING, rows_read BIGINT, quarantined BIGINT, repeated_keys BIGINT, "
        "rows_loaded BIGINT, cells_loaded BIGINT",
    ).write.mode("append").saveAsTable(log)


# ---------------------------------------------------------------- sequences

def resume_sequence(
    spark: SparkSession, rows: DataFrame, order: list[str], seq_table: str, seq_name: str,
    out: str = "seq_value",
) -> DataFrame:
    """Number rows with the next values of a stored sequence, in the stated order.

    The rows are numbered once (written in order); their count reserves that many values,
    advancing the stored position before any value is returned.
    """
    numbered = number_rows(rows, order, run_folder(spark, "seq-rows"), "__pos")
    n = numbered.count()
    spec = seq_tables.reserve(spark, seq_table, seq_name, n)
    return numbered.withColumn(out, sequence_value(F.col("__pos"), spec)).drop("__pos")


def surrogate_keys_for_new_ids(
    spark: SparkSession, source_ids: DataFrame, keyed_table: str, seq_table: str, seq_name: str,
    key: str = GUEST_KEY, out: str = "guest_key",
) -> DataFrame:
    """New sequence keys for IDs seen in a source but absent from a keyed table, in ID order."""
    known = spark.table(keyed_table).select(key)
    new_ids = (
        source_ids.select(key).filter(F.col(key).isNotNull()).distinct()
        .join(known, key, "left_anti")
    )
    return resume_sequence(spark, new_ids, [key], seq_table, seq_name, out)


def surrogate_keys_from_changes(
    spark: SparkSession, changes: DataFrame, keyed_table: str, seq_table: str, seq_name: str,
    key: str = GUEST_KEY, out: str = "guest_key", key_map: str | None = None,
) -> DataFrame:
    """New sequence keys for IDs first created by accepted UPSERTs, in order of first change.

    IDs already in the keyed table get no key. With ``key_map`` (a keyed table of
    ``key, first_change_id, out``) the log can be processed chunk by chunk: IDs keyed by an
    earlier chunk are skipped and this chunk's new keys are added to the map, so chunks give
    the same keys as the whole log. The sequence position is stored before the map is
    written, so a failed run never hands out a value twice.
    """
    from keycell.operators.changes import UPSERT, classify_changes

    target = spark.table(keyed_table)
    accepted = classify_changes(changes, target.columns, key).filter(
        F.col("reason").isNull() & (F.col("op") == UPSERT)
    )
    firsts = accepted.groupBy(key).agg(F.min("change_id").alias("first_change_id"))
    new = firsts.join(target.select(key), key, "left_anti")
    if key_map is not None:
        new = new.join(spark.table(key_map).select(key), key, "left_anti")
    keys = resume_sequence(spark, new, ["first_change_id", key], seq_table, seq_name, out)
    if key_map is not None:
        keyed.upsert_rows(spark, key_map, keys.select(key, "first_change_id", out))
    return keys.select(key, "first_change_id", out)


def create_key_map(spark: SparkSession, name: str, root: str, key: str = GUEST_KEY) -> bool:
    """A keyed table mapping IDs to the surrogate keys handed out for them."""
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField(key, T.StringType(), False),
        T.StructField("first_change_id", T.LongType()),
        T.StructField("guest_key", T.LongType()),
    ])
    return keyed.create_keyed_table(spark, name, schema, [key], root)


__all__ = [
    "LoadReport", "apply_keyed_changes", "assign_sequence", "load_cells_hashed",
    "load_cells_natural", "load_table_to_keyed", "load_text_to_keyed", "resume_sequence",
    "surrogate_keys_for_new_ids", "surrogate_keys_from_changes", "upsert_source_rows",
    "create_key_map",
]
