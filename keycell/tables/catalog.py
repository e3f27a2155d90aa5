"""Catalog helpers shared by keyed tables and cell tables."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.tables.storage import (
    list_folders,
    make_dirs,
    path_exists,
    quote_ident,
    read_text,
    remove_own_folder,
    run_folder,
    sql_string,
    write_text,
)

PROP_KIND = "keycell.kind"
PROP_ROOT = "keycell.root"
KEPT_VERSIONS = 3  # that cleaning up leaves to running readers
PROGRESS = "_streams.json"  # in a version folder; readers of tables skip names with an underscore
REPLACED = "replaced versions"  # entry of that file: folders that others have taken the place of


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_ident(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def create_external_table(
    spark: SparkSession,
    name: str,
    ddl_columns: str,
    root: str,
    kind: str,
    properties: dict[str, str],
    fmt: str = "parquet",
    clustered_by: list[str] | None = None,
    buckets: int | None = None,
    table_root: str | None = None,
) -> bool:
    """Create a versioned external table unless it exists. Returns True when it was created.

    The table's data lives in version folders under a fresh folder below ``root``; the first
    version is empty. With ``clustered_by`` and ``buckets`` the table is bucketed: every
    version is written hash-partitioned on those columns, so joins on them read the table
    without shuffling it.
    """
    if table_exists(spark, name):
        return False
    table_root = table_root or run_folder(spark, name.replace(".", "_"), root)
    first = f"{table_root}/v000000"
    make_dirs(spark, first)
    props = {PROP_KIND: kind, PROP_ROOT: table_root, **properties}
    prop_sql = ", ".join(f"{sql_string(k)}={sql_string(v)}" for k, v in props.items())
    clustering = ""
    if clustered_by and buckets:
        cols = ", ".join(quote_ident(c) for c in clustered_by)
        clustering = f"CLUSTERED BY ({cols}) INTO {int(buckets)} BUCKETS "
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(name)} ({ddl_columns}) USING {fmt} "
        f"{clustering}LOCATION {sql_string(first)} TBLPROPERTIES ({prop_sql})"
    )
    return True


def bucket_spec(spark: SparkSession, name: str) -> tuple[int, list[str]] | None:
    """(number of buckets, bucket columns) of a bucketed table, else None."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    info = {r["col_name"]: r["data_type"] for r in rows}
    if "Num Buckets" not in info:
        return None
    cols = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",")]
    return int(info["Num Buckets"]), cols


def version_of(location: str) -> int:
    """The version number encoded in a version folder name (v000003-... gives 3)."""
    base = location.rstrip("/").rsplit("/", 1)[-1]
    digits = base[1:7] if base.startswith("v") else ""
    return int(digits) if digits.isdigit() else 0


def stream_progress(spark: SparkSession, name: str) -> dict[str, dict]:
    """What each stream has committed to the table, as kept with its current version."""
    return json.loads(read_text(spark, f"{table_location(spark, name)}/{PROGRESS}") or "{}")


def write_new_version(
    spark: SparkSession,
    name: str,
    contents: DataFrame,
    cluster: bool = False,
    progress: dict[str, dict] | None = None,
) -> str:
    """Write ``contents`` as the table's next version and switch the table to it atomically.

    The write goes to a new folder; only after it succeeded does one ALTER TABLE repoint the
    table, so a failure leaves the table unchanged. ``progress`` (by stream) is stored with the
    version, together with what other streams stored before; every later version carries it on.

    For a bucketed table the writer assigns buckets itself. Contents computed from the table
    by a join or filter on its key are already laid out by bucket, one bucket per task, so
    they are written as they are; ``cluster`` shuffles other contents (an initial load) on the
    bucket columns first so that each bucket is one file.
    """
    folder = new_version_folder(spark, name)
    _write_contents(spark, name, contents, folder, cluster)
    switch_to(spark, name, folder, progress)
    return folder


def _write_contents(spark: SparkSession, name: str, contents: DataFrame, folder: str, cluster: bool) -> None:
    """Write rows with the types and, for a bucketed table, in the buckets of the table."""
    # Values that do not fit the table's types fail here, before the table is switched.
    rows = contents.select(*[
        F.col(quote_ident(f.name)).cast(f.dataType).alias(f.name) if contents.schema[f.name].dataType != f.dataType
        else F.col(quote_ident(f.name))
        for f in spark.table(name).schema
    ])
    spec = bucket_spec(spark, name)
    if spec is None:
        rows.write.option("maxRecordsPerFile", 0).mode("errorifexists").parquet(folder)
    else:
        # A bucketed version is written through a catalog entry of its own (bucketed files
        # need the table writer), which is dropped again; its files stay in the folder.
        n, cols = spec
        db = name.rsplit(".", 1)[0] + "." if "." in name else ""
        staging = f"{db}__staging_{uuid.uuid4().hex[:12]}"
        laid_out = rows.repartition(n, *cols) if cluster else rows
        (
            laid_out.write.bucketBy(n, *cols).format("parquet")
            .option("path", folder).mode("errorifexists").saveAsTable(staging)
        )
        spark.sql(f"DROP TABLE {quote_ident(staging)}")


def new_version_folder(spark: SparkSession, name: str) -> str:
    """A folder, not yet created, for the table's next version."""
    following = version_of(table_location(spark, name)) + 1
    return run_folder(spark, f"v{following:06d}", table_properties(spark, name)[PROP_ROOT])


def switch_to(spark: SparkSession, name: str, folder: str, progress: dict[str, dict] | None = None) -> None:
    """Make a completely written version folder the table's contents.

    The progress of streams is written last, so its file also marks a version as complete.
    """
    carried = {**stream_progress(spark, name), **(progress or {})}
    write_text(spark, f"{folder}/{PROGRESS}", json.dumps(carried))
    spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {sql_string(folder)}")
    spark.catalog.refreshTable(name)


def version_folders(spark: SparkSession, name: str) -> list[str]:
    """Folders of the table's complete versions that are still stored, oldest first."""
    root = table_properties(spark, name)[PROP_ROOT]
    replaced = stream_progress(spark, name).get(REPLACED, {})
    found = [f"{root}/{folder}" for folder in list_folders(spark, root) if version_of(folder)]
    found = [folder for folder in found if folder not in replaced]
    return sorted((f for f in found if path_exists(spark, f"{f}/{PROGRESS}")), key=version_of)


def table_versions(spark: SparkSession, name: str) -> DataFrame:
    """``version``, ``row_count``, ``is_current`` and ``path`` of each stored version.

    Rows are counted in the version's own files. The empty table as created is no version.
    """
    current = version_of(table_location(spark, name))
    folders = version_folders(spark, name)
    listed = spark.createDataFrame(
        [(version_of(f), version_of(f) == current, f) for f in folders], "version BIGINT, is_current BOOLEAN, path STRING"
    )
    if not folders:
        return listed.select("version", F.lit(0).cast("bigint").alias("row_count"), "is_current", "path")
    counts = rows_of_versions(spark, name).groupBy("version").agg(F.count(F.lit(1)).alias("row_count"))
    return listed.join(counts, "version", "left").select(
        "version", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "is_current", "path"
    )


def rows_of_versions(spark: SparkSession, name: str) -> DataFrame:
    """The rows of all stored versions, with the number of theirs in the column ``version``."""
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d{6})-[0-9a-f]+/[^/]*$", 1).cast("bigint")
    schema, folders = spark.table(name).schema, version_folders(spark, name)
    stored = spark.read.schema(schema).parquet(*folders) if folders else None
    return spark.table(name).withColumn("version", F.lit(0)) if stored is None else stored.withColumn("version", number)


def replace_versions(spark: SparkSession, name: str, contents: dict[str, DataFrame], cluster: bool = False) -> list[str]:
    """Give stored versions (by folder) other contents, under their old numbers.

    The old folders are deleted as far as this run made them. Returns the others, which no version of
    the table uses any more, for their owner to delete.
    """
    made = {}
    for old, rows in contents.items():
        made[old] = run_folder(spark, f"v{version_of(old):06d}", table_properties(spark, name)[PROP_ROOT])
        _write_contents(spark, name, rows, made[old], cluster)
    current = table_location(spark, name)
    latest = next((f for f in version_folders(spark, name) if current.endswith(f)), current)
    for old, new in made.items():
        write_text(spark, f"{new}/{PROGRESS}", read_text(spark, f"{old}/{PROGRESS}") or "{}")
    replaced = {**stream_progress(spark, name).get(REPLACED, {}), **made}
    switch_to(spark, name, made.get(latest, latest), {REPLACED: replaced})
    return [old for old in made if not remove_own_folder(spark, old)]


def remove_old_versions(spark: SparkSession, name: str, keep: int = KEPT_VERSIONS) -> list[str]:
    """Delete all but the last ``keep`` versions, as far as this run wrote them.

    The versions kept serve readers that began before the last writes. Returns the folders deleted.
    """
    old = version_folders(spark, name)[: -max(1, keep)]
    return [folder for folder in old if remove_own_folder(spark, folder)]
