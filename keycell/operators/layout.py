"""Region layout of cells: which key range holds a row key, bucket files, sorts, positions.

A pre-split cell table is described by its region start keys, ascending, the first one empty.
A key belongs to the last region whose start key is <= the key (bytes compared unsigned), so a
key equal to a start key opens that region. The start keys are table metadata, one for each
region; the plan holds them as one array constant, which is searched once per row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from keycell.functions.keys import bytes_hash, uint32_key_bytes_hash

MAX_FILES_PER_REGION = 128
CELL_ORDER = ["rowkey", "family", "qualifier"]


def start_keys_from(splits: DataFrame, table_name: str) -> list[bytes]:
    """Start keys of one table from a ``(table_name, region_no, start_key)`` table.

    The list is table metadata with one short key per region.
    """
    rows = splits.filter(F.col("table_name") == table_name).orderBy("region_no").collect()
    if not rows:
        raise ValueError(f"no regions recorded for {table_name}")
    return [bytes(r["start_key"]) for r in rows]


def count_at_most(value, bounds: Sequence) -> Column:
    """How many of ``bounds`` (byte strings or integers) are <= the value; 0 for NULL.

    A binary search in one array constant: the plan has the same size for any number of bounds.
    Byte strings are compared as hexadecimal text, which sorts like the bytes.
    """
    if not bounds:
        return F.lit(0)
    col = F.col(value) if isinstance(value, str) else value
    ordered = sorted(bounds)
    if isinstance(ordered[0], (bytes, bytearray)):
        table = F.split(F.lit(",".join(b.hex().upper() for b in ordered)), ",")
        key = F.hex(col)
    else:
        table = F.split(F.lit(",".join(map(str, ordered))), ",").cast("array<bigint>")
        key = col.cast("bigint")

    def step(done: Column, size: Column) -> Column:
        reached = done["n"] + size
        fits = (reached <= len(ordered)) & (F.get(table, reached - 1) <= done["key"])
        return F.struct(F.when(fits, reached).otherwise(done["n"]).alias("n"), done["key"].alias("key"))

    sizes = F.array(*[F.lit(1 << i) for i in reversed(range(len(ordered).bit_length()))])
    start = F.struct(F.lit(0).alias("n"), key.alias("key"))
    return F.aggregate(sizes, start, step, lambda done: done["n"])


def region_of(rowkey, start_keys: Sequence[bytes]) -> Column:
    """Region number of a row key: how many start keys after the first are <= the key."""
    return count_at_most(rowkey, [bytes(k) for k in list(start_keys)[1:]])


def add_region(df: DataFrame, start_keys: Sequence[bytes]) -> DataFrame:
    """Add ``region`` for the ``rowkey`` column."""
    return df.withColumn("region", region_of("rowkey", start_keys))


def files_per_region_bound(files_per_region: int) -> int:
    """Buckets per region: at least 1, at most 128."""
    return min(max(1, int(files_per_region)), MAX_FILES_PER_REGION)


def auto_files_per_region(spark: SparkSession, regions: int) -> int:
    """Buckets per region so that staging uses the session's shuffle parallelism.

    One file per region would make one task write a whole region; spreading each region over
    ``ceil(shuffle partitions / regions)`` buckets (at most 128) keeps every core busy while
    each file still holds a single region bucket.
    """
    target = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return files_per_region_bound(-(-target // max(1, regions)))


def bucket_of(rowkey, files_per_region: int) -> Column:
    """File bucket of a row key within its region: (hash AND 0x7fffffff) mod f.

    The hash is the 31-fold byte hash of the key (see ``functions.keys.bytes_hash``), so all
    cells of a row key share a bucket. Evaluate once per row key.
    """
    f = files_per_region_bound(files_per_region)
    key = F.col(rowkey) if isinstance(rowkey, str) else rowkey
    return (F.pmod(bytes_hash(key), F.lit(2147483648)) % f).cast("int")


def bucket_of_uint32_key(h, files_per_region: int) -> Column:
    """``bucket_of`` for a 4-byte hashed key, from the 32-bit hash value (code-generated)."""
    f = files_per_region_bound(files_per_region)
    col = F.col(h) if isinstance(h, str) else h
    return (F.pmod(uint32_key_bytes_hash(col), F.lit(2147483648)) % f).cast("int")


def slot_values(spark: SparkSession, slots: int) -> list[int]:
    """For each partition number below ``slots`` the least integer that Spark's hash sends there."""
    tried = 2 * slots
    while True:
        places = F.pmod(F.hash(F.col("id").cast("int")), F.lit(slots))
        rows = spark.range(tried).groupBy(places.alias("slot")).agg(F.min("id").alias("id")).collect()
        if len(rows) == slots:
            return [r["id"] for r in sorted(rows, key=lambda r: r["slot"])]
        tried *= 2


def add_slot(df: DataFrame, start_keys: Sequence[bytes], files_per_region: int) -> DataFrame:
    """Add ``slot``, the integer that ``partition_by_bucket`` knows the row key's region bucket by.

    It takes a hash of all bytes of the key, so it is best added to rows before they become cells.
    """
    f = files_per_region_bound(files_per_region)
    slots = len(start_keys) * f
    values = F.split(F.lit(",".join(map(str, slot_values(df.sparkSession, slots)))), ",").cast("array<int>")
    return df.withColumn("slot", F.get(values, region_of("rowkey", start_keys) * f + bucket_of("rowkey", f)))


def partition_by_bucket(df: DataFrame, start_keys: Sequence[bytes], files_per_region: int) -> DataFrame:
    """Add ``slot`` and shuffle so that each partition holds one region bucket of row keys.

    Other than with ``repartitionById``, the result counts as partitioned by ``slot``: each bucket
    is known by an integer whose hash leads to a partition of its own. An existing ``slot`` is used.
    """
    placed = df if "slot" in df.columns else add_slot(df, start_keys, files_per_region)
    return placed.repartition(len(start_keys) * files_per_region_bound(files_per_region), "slot")


def stage_cells(
    cells: DataFrame,
    path: str,
    start_keys: Sequence[bytes],
    files_per_region: int = 1,
) -> str:
    """Write cells as sorted Parquet files, one file per non-empty region bucket.

    ``cells`` may already carry ``region`` and ``bucket`` (computed once per row key before
    the cells were made); otherwise they are computed here. Rows go straight to partition
    ``region * f + bucket`` (one shuffle), each partition is sorted by (rowkey, family,
    qualifier) and written by one task into one file. Region and bucket stay data columns: no
    folder is split by value, which could lose the sort order.
    """
    f = files_per_region_bound(files_per_region)
    if "region" not in cells.columns:
        cells = add_region(cells, start_keys)
    if "bucket" not in cells.columns:
        cells = cells.withColumn("bucket", bucket_of("rowkey", f))
    slots = len(start_keys) * f
    laid_out = (
        cells.select("rowkey", "family", "qualifier", "value", "region", "bucket")
        .repartitionById(slots, (F.col("region") * f + F.col("bucket")).cast("int"))
        .sortWithinPartitions(*CELL_ORDER)
    )
    laid_out.write.option("maxRecordsPerFile", 0).mode("errorifexists").parquet(path)
    return path


def stage_rows(
    rows: DataFrame,
    path: str,
    start_keys: Sequence[bytes],
    files_per_region: int,
    columns: Sequence[str],
    family: str,
) -> str:
    """Stage wide rows as cell files, sorting rows instead of cells.

    ``rows`` hold one row per ``rowkey`` (loads keep one row per key first), optionally with
    ``region`` and ``bucket``. Rows go to partition ``region * f + bucket`` and are sorted by
    row key; each row then becomes its cells with qualifiers in name order, so every file
    comes out sorted by (rowkey, family, qualifier) while only a 1/len(columns) share of the
    data was sorted. The files are the same as ``stage_cells`` writes for those cells.
    """
    from keycell.operators.cells import rows_to_cells

    f = files_per_region_bound(files_per_region)
    if "region" not in rows.columns:
        rows = add_region(rows, start_keys)
    if "bucket" not in rows.columns:
        rows = rows.withColumn("bucket", bucket_of("rowkey", f))
    slots = len(start_keys) * f
    ordered = (
        rows.repartitionById(slots, (F.col("region") * f + F.col("bucket")).cast("int"))
        .sortWithinPartitions("rowkey")
    )
    cells = rows_to_cells(ordered, "rowkey", sorted(columns), family, carry=["region", "bucket"])
    cells.select("rowkey", "family", "qualifier", "value", "region", "bucket").write.option(
        "maxRecordsPerFile", 0
    ).mode("errorifexists").parquet(path)
    return path


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged cells with their region and bucket, as written."""
    return spark.read.parquet(path)


def write_sorted(df: DataFrame, order: Sequence[str], path: str, partitions: int | None = None) -> str:
    """Write rows in one global order across files: range partitioning, then a local sort.

    File part numbers follow the order, so file k holds a contiguous, later range than file
    k-1. The range bounds come from sampling, so no task receives the whole input.
    """
    cols = [F.col(c) for c in order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged.sortWithinPartitions(*cols).write.mode("errorifexists").parquet(path)
    return path


def read_sorted_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ``write_sorted`` with their ``file``; files follow each other by ``part`` and name."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint")
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"), part.alias("part"))


def read_with_positions(spark: SparkSession, path: str, pos: str = "pos") -> DataFrame:
    """Read files written by ``write_sorted`` with each row's 0-based position in file order.

    Position = rows in earlier files + the row's index in its file. The per-file counts form a
    table of one row per file.
    """
    data = spark.read.parquet(path).select(
        "*",
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    part = F.regexp_extract(F.col("__file"), r"^part-(\d+)", 1).cast("bigint")
    counts = data.groupBy("__file").agg(F.count(F.lit(1)).alias("__n")).withColumn("__part", part)
    offsets = counts.select(
        "__file",
        (F.sum("__n").over(Window.orderBy("__part", "__file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, subset=["__offset"])
    out = data.join(offsets, "__file").withColumn(pos, (F.col("__offset") + F.col("__row")).cast("bigint"))
    return out.drop("__file", "__row", "__offset")


def sort_within_regions(
    cells: DataFrame, start_keys: Sequence[bytes], path: str
) -> DataFrame:
    """Write one file per region, sorted by (rowkey, family, qualifier); read back with the
    region and each cell's 0-based position in its region's file."""
    spark = cells.sparkSession
    regions = len(start_keys)
    laid_out = (
        add_region(cells.select(*CELL_ORDER, "value"), start_keys)
        .repartitionById(regions, F.col("region"))
        .sortWithinPartitions(*CELL_ORDER)
    )
    laid_out.write.option("maxRecordsPerFile", 0).mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(
        *CELL_ORDER, "value", "region", F.col("_metadata.row_index").alias("pos")
    )


def sort_cells_global(cells: DataFrame, path: str) -> DataFrame:
    """All cells in one ascending (rowkey, family, qualifier) order across files, with pos."""
    spark = cells.sparkSession
    write_sorted(cells.select(*CELL_ORDER, "value"), CELL_ORDER, path)
    return read_with_positions(spark, path)


def sort_rows_within_regions(
    rows: DataFrame, start_keys: Sequence[bytes], path: str, columns: Sequence[str], family: str
) -> DataFrame:
    """``sort_within_regions`` for wide rows with one row per ``rowkey``: the rows are sorted
    by key and become cells in qualifier order, so only rows are sorted."""
    from keycell.operators.cells import rows_to_cells

    spark = rows.sparkSession
    ordered = (
        add_region(rows, start_keys)
        .repartitionById(len(start_keys), F.col("region"))
        .sortWithinPartitions("rowkey")
    )
    cells = rows_to_cells(ordered, "rowkey", sorted(columns), family, carry=["region"])
    cells.select(*CELL_ORDER, "value", "region").write.option("maxRecordsPerFile", 0).mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path).select(
        *CELL_ORDER, "value", "region", F.col("_metadata.row_index").alias("pos")
    )


def sort_rows_global(rows: DataFrame, path: str, columns: Sequence[str], family: str) -> DataFrame:
    """``sort_cells_global`` for wide rows with one row per ``rowkey``: rows are range
    partitioned and sorted by key, then become cells in qualifier order."""
    from keycell.operators.cells import rows_to_cells

    spark = rows.sparkSession
    ordered = rows.repartitionByRange(F.col("rowkey")).sortWithinPartitions("rowkey")
    cells = rows_to_cells(ordered, "rowkey", sorted(columns), family)
    cells.select(*CELL_ORDER, "value").write.mode("errorifexists").parquet(path)
    return read_with_positions(spark, path)


def even_start_keys(rowkeys: DataFrame, regions: int, path: str) -> list[bytes]:
    """Start keys of ``regions`` regions with equal numbers of row keys, taken from the keys' ranks.

    Region ``j`` starts at the key with rank ``j * n // regions`` of all ``n`` distinct keys in
    ascending order, the first one at the empty key. The sorted keys are written to ``path``.
    """
    keys = rowkeys.distinct()
    write_sorted(keys, keys.columns, path)
    ranked = read_with_positions(keys.sparkSession, path)
    n = ranked.count()
    ranks = [j * n // regions for j in range(1, regions)] if n else []
    found = {r["pos"]: bytes(r[0]) for r in ranked.filter(F.col("pos").isin(ranks)).collect()}
    return [b"", *[found[r] for r in ranks]]


def repartition_by_count(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Spread rows over max(1, row_count // rows_per_partition) partitions.

    The count is taken once, on the source rows.
    """
    n = df.count()
    parts = max(1, n // int(rows_per_partition))
    return df.repartition(parts)


def limit_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-n), or any n rows."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
