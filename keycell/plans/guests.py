"""Shared building blocks for the guest-record jobs: reading tables, hashed and natural keys,
one row per key, and the cells a load writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.columns import (
    DEFAULT_FAMILY,
    GUEST_COLUMNS,
    GUEST_KEY,
    GUEST_KEYED_COLUMNS,
    HASHED_KEY_PARTS,
)
from keycell.functions.keys import key_text, natural_rowkey, string_hash, uint32_bytes
from keycell.functions.values import blank_to_empty
from keycell.operators.cells import rows_to_cells
from keycell.operators.dedupe import greatest_per_key
from keycell.operators.layout import (
    add_region,
    stage_rows,
    bucket_of,
    bucket_of_uint32_key,
    files_per_region_bound,
    start_keys_from,
)

HASHED_FAMILY = "USERINFO"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def guest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guest_profiles").select(*GUEST_COLUMNS)


def guest_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guest_master").select(*GUEST_KEYED_COLUMNS)


def start_keys(spark: SparkSession, data_dir: str, table_name: str) -> list[bytes]:
    return start_keys_from(read_table(spark, data_dir, "region_splits"), table_name)


def with_key_hash(rows: DataFrame, out: str = "key_hash", key_parts: Sequence[str] = HASHED_KEY_PARTS) -> DataFrame:
    """Add the 32-bit hash of the composite key text, by default ID + ADDRESS + ZIP."""
    return rows.withColumn(out, string_hash(key_text(*key_parts)))


def distinct_hashed_keys(profiles: DataFrame) -> DataFrame:
    """Distinct hashed row keys: ``key_hash`` INT and ``rowkey`` BINARY."""
    hashes = profiles.select(string_hash(key_text(*HASHED_KEY_PARTS)).alias("key_hash")).distinct()
    return hashes.select("key_hash", uint32_bytes("key_hash").alias("rowkey"))


def hashed_rows(
    profiles: DataFrame, key_parts: Sequence[str] = HASHED_KEY_PARTS, columns: Sequence[str] = GUEST_COLUMNS
) -> DataFrame:
    """One source row per hashed key: the greatest by its values in column order (NULL lowest).

    Rows sharing a key are repeats, registrations of one guest, or hash collisions; a
    hashed-key load keeps one of them. Output: key_hash and the columns.
    """
    return greatest_per_key(with_key_hash(profiles, key_parts=key_parts), ["key_hash"], columns)


def hashed_cells(
    profiles: DataFrame,
    start_keys_list: list[bytes],
    files_per_region: int = 1,
    family: str = HASHED_FAMILY,
    observation=None,
) -> DataFrame:
    """Cells of a hashed-key load, with region and bucket.

    One row per key is kept, blank values are emptied, and each row gives 33 cells. The row
    key, region and bucket are computed once per row, before the row becomes cells. An
    ``observation`` counts the kept keys while the cells are written.
    """
    f = files_per_region_bound(files_per_region)
    rows = hashed_rows(profiles)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("keys"))
    keyed = hashed_key_rows(rows, start_keys_list, f)
    return rows_to_cells(keyed, "rowkey", GUEST_COLUMNS, family, carry=["region", "bucket"])


def hashed_key_rows(
    rows: DataFrame, start_keys_list: list[bytes], files_per_region: int, columns: Sequence[str] = GUEST_COLUMNS
) -> DataFrame:
    """Kept hashed rows with rowkey, region and bucket, blank values emptied."""
    f = files_per_region_bound(files_per_region)
    return rows.select(
        uint32_bytes("key_hash").alias("rowkey"),
        bucket_of_uint32_key("key_hash", f).alias("bucket"),
        *[blank_to_empty(F.col(c).cast("string")).alias(c) for c in columns],
    ).transform(lambda df: add_region(df, start_keys_list))


def stage_hashed(
    profiles: DataFrame,
    path: str,
    start_keys_list: list[bytes],
    files_per_region: int,
    family: str = HASHED_FAMILY,
    observation=None,
    key_parts: Sequence[str] = HASHED_KEY_PARTS,
    columns: Sequence[str] = GUEST_COLUMNS,
) -> str:
    """Stage the cells of a hashed-key load (one row per key, blanks emptied)."""
    rows = hashed_rows(profiles, key_parts, columns)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("keys"))
    keyed = hashed_key_rows(rows, start_keys_list, files_per_region, columns)
    return stage_rows(keyed, path, start_keys_list, files_per_region, columns, family)


def stage_natural(
    rows: DataFrame,
    path: str,
    start_keys_list: list[bytes],
    files_per_region: int,
    family: str = DEFAULT_FAMILY,
    columns: list[str] | None = None,
    key: str = GUEST_KEY,
) -> str:
    """Stage the cells of rows keyed by the bytes of one column (one row per key)."""
    cols = columns or rows.columns
    keyed = rows.select(natural_rowkey(key, rows.schema[key].dataType).alias("rowkey"), *cols)
    return stage_rows(keyed, path, start_keys_list, files_per_region, cols, family)


def natural_rows(profiles: DataFrame) -> DataFrame:
    """One source row per natural ID, the greatest by its 33 values; NULL and '' IDs left out."""
    valid = profiles.filter(F.col(GUEST_KEY).isNotNull() & (F.col(GUEST_KEY) != F.lit("")))
    others = [c for c in GUEST_COLUMNS if c != GUEST_KEY]
    return greatest_per_key(valid, [GUEST_KEY], others).select(*GUEST_COLUMNS)


def natural_cells(
    rows: DataFrame,
    start_keys_list: list[bytes] | None = None,
    files_per_region: int = 1,
    family: str = DEFAULT_FAMILY,
    columns: list[str] | None = None,
) -> DataFrame:
    """Cells keyed by the UTF-8 bytes of ID: one per column, NULL stored as empty bytes.

    With start keys, region and bucket are added once per row before the unpivot.
    """
    cols = columns or [c for c in GUEST_COLUMNS if c in rows.columns]
    keyed = rows.select(natural_rowkey(GUEST_KEY).alias("rowkey"), *cols)
    carry: list[str] = []
    if start_keys_list is not None:
        keyed = add_region(keyed, start_keys_list).withColumn(
            "bucket", bucket_of("rowkey", files_per_region)
        )
        carry = ["region", "bucket"]
    return rows_to_cells(keyed, "rowkey", cols, family, carry=carry)
