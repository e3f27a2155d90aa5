"""Reports and read-only transforms over the guest tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame. Those that stage files write them under a fresh folder of the session's
checkpoint directory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keycell.columns import GUEST_COLUMNS, GUEST_KEY, GUEST_KEYED_COLUMNS, HASHED_KEY_PARTS
from keycell.functions.keys import hashed_rowkey, key_text, natural_rowkey, string_hash, uint32_bytes
from keycell.functions.values import blank_to_empty as blank_to_empty_expr
from keycell.functions.values import empty_to_null, is_blank, utf8_or_empty
from keycell.operators import cells as cell_ops
from keycell.operators import changes as change_ops
from keycell.operators import layout
from keycell.operators.dedupe import greatest_per_key
from keycell.operators.sequences import SequenceSpec, assign_sequence, number_rows
from keycell.plans.guests import (
    distinct_hashed_keys,
    guest_master,
    guest_profiles,
    hashed_rows,
    natural_cells,
    stage_hashed,
    stage_natural,
    read_table,
    start_keys,
)
from keycell.sources import catalog as catalog_source
from keycell.sources.delimited import bad_lines
from keycell.tables.cells import scan_range
from keycell.tables.storage import run_folder

HASHED_4 = "guest_hashed_4"
NATURAL = "guest_natural"


# ---------------------------------------------------------------- keys and values

def key_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite key text ID + ADDRESS + ZIP per source row (NULL parts read 'null')."""
    p = guest_profiles(spark, data_dir)
    return p.select(*HASHED_KEY_PARTS, key_text(*HASHED_KEY_PARTS).alias("key_text"))


def rowkey_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """4-byte hashed row key of ID + ADDRESS + ZIP per source row."""
    p = guest_profiles(spark, data_dir)
    return p.select(*HASHED_KEY_PARTS, hashed_rowkey(*HASHED_KEY_PARTS).alias("rowkey"))


def rowkey_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row key = UTF-8 bytes of the stored ID, per keyed row."""
    m = guest_master(spark, data_dir)
    return m.select(GUEST_KEY, natural_rowkey(GUEST_KEY).alias("rowkey"))


def blank_to_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows with blank values (NULL or Java whitespace only) replaced by ''."""
    p = guest_profiles(spark, data_dir)
    return p.select(*[blank_to_empty_expr(c).alias(c) for c in GUEST_COLUMNS])


def encode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed rows with every non-key value as UTF-8 bytes (NULL as empty bytes)."""
    m = guest_master(spark, data_dir)
    return m.select(
        GUEST_KEY, *[utf8_or_empty(c).alias(c) for c in GUEST_KEYED_COLUMNS if c != GUEST_KEY]
    )


def conform_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sequence table with every column as text."""
    return catalog_source.conform_strings(read_table(spark, data_dir, "key_sequences"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ordered projection of source columns, including FAMILY."""
    return catalog_source.project_columns(
        guest_profiles(spark, data_dir), ["ID", "NAME", "ZIP", "FAMILY", "MOBILE"]
    )


def select_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-key source columns sorted by name: the qualifiers of a load."""
    return catalog_source.select_qualifiers(guest_profiles(spark, data_dir), GUEST_KEY, False)


# ---------------------------------------------------------------- cells

def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """33 cells per keyed row, family 'info', NULL values as empty bytes."""
    return natural_cells(guest_master(spark, data_dir), columns=GUEST_KEYED_COLUMNS)


def cells_to_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row mutation per row key of the cell table."""
    return cell_ops.cells_to_mutations(read_table(spark, data_dir, "cell_store"))


def mutations_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells recovered from the row mutations of the cell table (a round trip)."""
    mutations = cell_ops.cells_to_mutations(read_table(spark, data_dir, "cell_store"))
    return cell_ops.mutations_to_cells(mutations)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide guest rows reassembled from the cell table, one per row key."""
    return cell_ops.cells_to_rows(read_table(spark, data_dir, "cell_store"), GUEST_COLUMNS)


def scan_cell_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with '2' <= rowkey < '4'."""
    return scan_range(read_table(spark, data_dir, "cell_store"), b"2", b"4")


def lookup_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows from the cell table for the guest IDs named in the change log."""
    keys = (
        read_table(spark, data_dir, "keyed_changes")
        .filter(F.col(GUEST_KEY).isNotNull())
        .select(F.encode(GUEST_KEY, "UTF-8").alias("rowkey"))
        .distinct()
    )
    cells = read_table(spark, data_dir, "cell_store").join(keys, "rowkey", "left_semi")
    return cell_ops.cells_to_rows(cells, GUEST_COLUMNS)


def cell_size_by_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, row keys and value sizes per family and qualifier."""
    c = read_table(spark, data_dir, "cell_store")
    size = F.length("value")
    return c.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("rowkey").alias("row_keys"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        F.max(size).cast("int").alias("max_bytes"),
        F.count(F.when(size == 0, 1)).alias("empty_values"),
    )


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 value sizes per qualifier, one pass, exact cell counts."""
    c = read_table(spark, data_dir, "cell_store")
    q = F.percentile_approx(F.length("value"), [0.5, 0.9, 0.99], 10000)
    out = c.groupBy("qualifier").agg(F.count(F.lit(1)).alias("cells"), q.alias("q"))
    return out.select(
        "qualifier", "cells",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def cell_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells added, removed or changed between the cell table and cells of the keyed table."""
    old = read_table(spark, data_dir, "cell_store").alias("o")
    new = natural_cells(guest_master(spark, data_dir), columns=GUEST_KEYED_COLUMNS).alias("n")
    coord = ["rowkey", "family", "qualifier"]
    j = old.join(new, coord, "full_outer")
    change = (
        F.when(F.col("o.value").isNull(), F.lit("added"))
        .when(F.col("n.value").isNull(), F.lit("removed"))
        .when(F.col("o.value") != F.col("n.value"), F.lit("changed"))
    )
    return j.select(
        *coord, change.alias("change"),
        F.col("o.value").alias("old_value"), F.col("n.value").alias("new_value"),
    ).filter(F.col("change").isNotNull())


def reconcile_keyed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests whose keyed row and cell-table row disagree (missing, NULL and '' are equal)."""
    cells = read_table(spark, data_dir, "cell_store").filter(F.col("family") == "info")
    wide = cell_ops.cells_to_rows(cells, GUEST_COLUMNS).withColumn(
        "__id", F.decode("rowkey", "UTF-8")
    )
    k = guest_master(spark, data_dir).withColumn("__id", F.col(GUEST_KEY))
    k = k.withColumn("__present", F.lit(True))
    j = k.alias("k").join(wide.alias("c"), "__id", "full_outer")
    diffs = [
        F.when(
            F.coalesce(F.col(f"k.{c}"), F.lit("")) != F.coalesce(F.col(f"c.{c}"), F.lit("")), 1
        ).otherwise(0)
        for c in GUEST_COLUMNS
    ]
    n_diff = sum(diffs[1:], diffs[0])
    in_k = F.col("k.__present").isNotNull()
    in_c = F.col("c.rowkey").isNotNull()
    status = (
        F.when(in_k & ~in_c, F.lit("only_keyed"))
        .when(in_c & ~in_k, F.lit("only_cells"))
        .when(n_diff > 0, F.lit("differs"))
    )
    out = j.select(
        F.col("__id").alias("ID"),
        status.alias("status"),
        F.when(in_k & in_c, n_diff).otherwise(0).cast("int").alias("differing_columns"),
    )
    return out.filter(F.col("status").isNotNull())


def keyed_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed guest table rebuilt from the cell table (family 'info').

    The recovery direction of a natural-key load: ID is the row key read as UTF-8, every other
    column the value of its qualifier; a missing cell and empty bytes both become NULL, as a
    keyed table stores no empty strings.
    """
    cells = read_table(spark, data_dir, "cell_store").filter(F.col("family") == "info")
    others = [c for c in GUEST_KEYED_COLUMNS if c != GUEST_KEY]
    wide = cell_ops.cells_to_rows(cells, others)
    return wide.select(
        F.decode("rowkey", "UTF-8").alias(GUEST_KEY),
        *[empty_to_null(c).alias(c) for c in others],
    )


def natural_region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, cells and value bytes per region of a natural-key load into the natural table.

    Natural IDs cluster in key ranges, so a few regions can take most of a load; this shows
    how much before staging files one region at a time.
    """
    from keycell.plans.guests import natural_rows

    sk = start_keys(spark, data_dir, NATURAL)
    rows = natural_rows(guest_profiles(spark, data_dir))
    size = sum(
        [F.length(utf8_or_empty(c)) for c in GUEST_COLUMNS[1:]], F.length(utf8_or_empty(GUEST_COLUMNS[0]))
    )
    keyed = rows.select(
        layout.region_of(natural_rowkey(GUEST_KEY), sk).alias("region"),
        natural_rowkey(GUEST_KEY).alias("rowkey"),
        size.alias("bytes"),
    )
    return keyed.groupBy("region").agg(
        F.count(F.lit(1)).alias("keys"),
        (F.count(F.lit(1)) * len(GUEST_COLUMNS)).alias("cells"),
        F.sum("bytes").cast("bigint").alias("value_bytes"),
        F.min("rowkey").alias("min_key"),
        F.max("rowkey").alias("max_key"),
    )


# ---------------------------------------------------------------- source profiling

def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of source rows."""
    return layout.count_rows(guest_profiles(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10 source rows ordered by ID, then the other columns in source order."""
    order = [GUEST_KEY] + [c for c in GUEST_COLUMNS if c != GUEST_KEY]
    return layout.limit_rows(guest_profiles(spark, data_dir), 10, order).select(*GUEST_COLUMNS)


def repartition_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows spread over max(1, rows // 100000) partitions."""
    return layout.repartition_by_count(guest_profiles(spark, data_dir), 100000)


def dedupe_profiles_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One source row per natural ID (the greatest) with the number of rows the ID had."""
    p = guest_profiles(spark, data_dir).filter(F.col(GUEST_KEY).isNotNull())
    others = [c for c in GUEST_COLUMNS if c != GUEST_KEY]
    return greatest_per_key(p, [GUEST_KEY], others, count_as="rows_in_key")


def natural_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural IDs on two or more source rows, with how many of those rows differ."""
    p = guest_profiles(spark, data_dir).filter(F.col(GUEST_KEY).isNotNull())
    out = p.groupBy(GUEST_KEY).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct(F.struct(*GUEST_COLUMNS)).alias("distinct_rows"),
    )
    return out.filter(F.col("source_rows") >= 2)


def hashed_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed row keys produced by two or more different key texts."""
    p = guest_profiles(spark, data_dir).select(key_text(*HASHED_KEY_PARTS).alias("t"))
    h = p.withColumn("h", string_hash("t"))
    out = h.groupBy("h").agg(
        F.count_distinct("t").alias("texts"), F.count(F.lit(1)).alias("source_rows")
    )
    return out.filter(F.col("texts") >= 2).select(
        uint32_bytes("h").alias("rowkey"), "texts", "source_rows"
    )


def blank_cells_by_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank and filled value counts per source column, in one pass.

    Two counts per column (non-NULL values, and non-NULL blank values) plus the row count give
    all three figures; fewer aggregate expressions keep the aggregation in generated code.
    """
    p = guest_profiles(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in GUEST_COLUMNS:
        aggs += [
            F.count(c).alias(f"v_{c}"),
            F.count(F.when(F.col(c).isNotNull() & is_blank(c), 1)).alias(f"b_{c}"),
        ]
    wide = p.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("qualifier"),
            (F.col("rows") - F.col(f"v_{c}")).alias("null_values"),
            F.col(f"b_{c}").alias("blank_values"),
            (F.col(f"v_{c}") - F.col(f"b_{c}")).alias("filled_values"),
        )
        for c in GUEST_COLUMNS
    ])
    return wide.select(F.inline(entries))


def approx_distinct_rowkeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct hashed keys and distinct IDs, in one pass."""
    # The hash is projected first: Spark does not allow it inside an aggregate's arguments.
    p = guest_profiles(spark, data_dir).select(
        string_hash(key_text(*HASHED_KEY_PARTS)).alias("h"), GUEST_KEY
    )
    return p.agg(
        F.approx_count_distinct("h", 0.01).alias("approx_keys"),
        F.approx_count_distinct(GUEST_KEY, 0.01).alias("approx_ids"),
    )


# ---------------------------------------------------------------- regions and layout

def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each distinct hashed key in the four-region table."""
    keys = distinct_hashed_keys(guest_profiles(spark, data_dir))
    sk = start_keys(spark, data_dir, HASHED_4)
    return keys.select("rowkey", layout.region_of("rowkey", sk).alias("region"))


def bucket_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, bucket (two files per region) and partition of each distinct hashed key."""
    keys = distinct_hashed_keys(guest_profiles(spark, data_dir))
    sk = start_keys(spark, data_dir, HASHED_4)
    f = 2
    return keys.select(
        "rowkey",
        layout.region_of("rowkey", sk).alias("region"),
        layout.bucket_of_uint32_key("key_hash", f).alias("bucket"),
    ).withColumn("partition", (F.col("region") * f + F.col("bucket")).cast("int"))


def _staged_hashed_cells(
    spark: SparkSession, data_dir: str, files_per_region: int | None
) -> DataFrame:
    sk = start_keys(spark, data_dir, HASHED_4)
    if files_per_region is None:
        files_per_region = layout.auto_files_per_region(spark, len(sk))
    path = run_folder(spark, "staged-hashed")
    stage_hashed(guest_profiles(spark, data_dir), path, sk, files_per_region)
    return layout.read_staged(spark, path)


def region_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, cells, bytes and key range per region of a staged hashed-key load.

    The cells are staged as files and read back, so the profile measures what a load writes.
    """
    staged = _staged_hashed_cells(spark, data_dir, None)
    # Integers are aggregated by hash; the least and greatest byte strings would have all cells sorted.
    key = F.conv(F.hex("rowkey"), 16, 10).cast("bigint").alias("key")
    keys = staged.groupBy("region", key).agg(F.count("*").alias("cells"), F.sum(F.length("value")).alias("bytes"))
    return keys.groupBy("region").agg(
        F.count("*").alias("keys"),
        F.sum("cells").alias("cells"),
        F.sum("bytes").alias("value_bytes"),
        uint32_bytes(F.min("key")).alias("min_key"),
        uint32_bytes(F.max("key")).alias("max_key"),
    )


def bucket_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and value bytes per region bucket file of a staged hashed-key load."""
    staged = _staged_hashed_cells(spark, data_dir, 2)
    return staged.groupBy("region", "bucket").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.length("value")).cast("bigint").alias("value_bytes"),
    )


def region_file_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value bytes of each region bucket against their mean, for several numbers of files a region."""
    rows = hashed_rows(guest_profiles(spark, data_dir))
    size = sum((F.octet_length(blank_to_empty_expr(c)).cast("bigint") for c in GUEST_COLUMNS), F.lit(0))
    keys = rows.select("key_hash", uint32_bytes("key_hash").alias("rowkey"), size.alias("size"))
    choices = F.array(*[
        F.struct(F.lit(f).alias("files_per_region"), layout.bucket_of_uint32_key("key_hash", f).alias("bucket"))
        for f in (1, 2, 4, 8)
    ])
    files = (
        layout.add_region(keys, start_keys(spark, data_dir, "guest_hashed"))
        .select("region", "size", F.inline(choices))
        .groupBy("files_per_region", "region", "bucket").agg(F.sum("size").alias("value_bytes"))
    )
    mean = F.avg("value_bytes").over(Window.partitionBy("files_per_region"))
    return files.withColumn("ratio", F.try_divide("value_bytes", mean))


def stage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the keyed table staged as one sorted file per region bucket, read back."""
    sk = start_keys(spark, data_dir, NATURAL)
    path = run_folder(spark, "staged-natural")
    stage_natural(guest_master(spark, data_dir), path, sk, 2, columns=GUEST_KEYED_COLUMNS)
    return layout.read_staged(spark, path)


def sort_within_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the keyed table in one sorted file per region, with positions."""
    sk = start_keys(spark, data_dir, NATURAL)
    rows = guest_master(spark, data_dir)
    keyed = rows.select(natural_rowkey(GUEST_KEY).alias("rowkey"), *GUEST_KEYED_COLUMNS)
    return layout.sort_rows_within_regions(
        keyed, sk, run_folder(spark, "sorted-regions"), GUEST_KEYED_COLUMNS, "info"
    )


def sort_cells_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the keyed table in one global order across files, with positions."""
    rows = guest_master(spark, data_dir)
    keyed = rows.select(natural_rowkey(GUEST_KEY).alias("rowkey"), *GUEST_KEYED_COLUMNS)
    return layout.sort_rows_global(keyed, run_folder(spark, "sorted-global"), GUEST_KEYED_COLUMNS, "info")


def split_keys_even(spark: SparkSession, data_dir: str, regions: int = 8) -> DataFrame:
    """Start keys cutting the distinct hashed keys into ``regions`` equal parts."""
    keys = distinct_hashed_keys(guest_profiles(spark, data_dir)).select("rowkey")
    numbered = number_rows(keys, ["rowkey"], run_folder(spark, "split-keys"))
    n = numbered.count()
    targets = spark.createDataFrame(
        [(j, (j * n) // regions) for j in range(1, regions)], "j INT, pos BIGINT"
    )
    return targets.join(numbered, "pos").select("j", F.col("rowkey").alias("start_key"))


def split_keys_approx(spark: SparkSession, data_dir: str, regions: int = 8) -> DataFrame:
    """Approximately even start keys from one quantile sketch over the distinct keys.

    A 4-byte key orders like its unsigned 32-bit value, so the sketch runs on that number.
    """
    keys = distinct_hashed_keys(guest_profiles(spark, data_dir))
    u = F.pmod(F.col("key_hash").cast("bigint"), F.lit(4294967296))
    fractions = [j / regions for j in range(1, regions)]
    q = keys.agg(F.percentile_approx(u, fractions, 100000).alias("q"))
    return q.select(F.posexplode("q").alias("i", "u")).select(
        (F.col("i") + 1).cast("int").alias("j"), uint32_bytes("u").alias("start_key")
    )


def split_oversized_regions(spark: SparkSession, data_dir: str, max_regions_factor: int = 10) -> DataFrame:
    """Split the largest region at its median key until no region exceeds the cell limit.

    Distinct keys are numbered once in key order; every region is then a range of positions,
    and the splitting works on those few numbers. The chosen keys are fetched in one lookup.
    Each kept row gives 33 cells, so a region's cells are 33 times its keys.
    """
    per_key_cells = len(GUEST_COLUMNS)
    sk = start_keys(spark, data_dir, HASHED_4)
    keys = distinct_hashed_keys(guest_profiles(spark, data_dir)).select("rowkey")
    numbered = number_rows(keys, ["rowkey"], run_folder(spark, "split-regions")).cache()
    counts = {
        r["region"]: r["n"]
        for r in numbered.groupBy(layout.region_of("rowkey", sk).alias("region"))
        .agg(F.count(F.lit(1)).alias("n")).collect()
    }
    n = sum(counts.values())
    limit = math.ceil(n * per_key_cells / max_regions_factor)
    # Regions as [first position, end position) plus a start: a known key or a position.
    regions = []
    at = 0
    for i, key in enumerate(sk):
        m = counts.get(i, 0)
        regions.append({"start": key, "lo": at, "hi": at + m})
        at += m
    while True:
        candidates = [r for r in regions if r["hi"] - r["lo"] >= 2 and (r["hi"] - r["lo"]) * per_key_cells > limit]
        if not candidates:
            break
        pick = max(candidates, key=lambda r: (r["hi"] - r["lo"], -_start_rank(r, regions)))
        mid = pick["lo"] + (pick["hi"] - pick["lo"]) // 2
        idx = regions.index(pick)
        regions[idx:idx + 1] = [
            {"start": pick["start"], "lo": pick["lo"], "hi": mid},
            {"start": None, "lo": mid, "hi": pick["hi"]},
        ]
    wanted = sorted({r["lo"] for r in regions if r["start"] is None})
    found = {}
    if wanted:
        for row in numbered.filter(F.col("pos").isin(wanted)).collect():
            found[row["pos"]] = bytes(row["rowkey"])
    numbered.unpersist()
    rows = []
    for i, r in enumerate(regions):
        start = r["start"] if r["start"] is not None else found[r["lo"]]
        m = r["hi"] - r["lo"]
        rows.append((i, bytearray(start), m, m * per_key_cells))
    return spark.createDataFrame(rows, "region_no INT, start_key BINARY, keys BIGINT, cells BIGINT")


def _start_rank(region, regions) -> int:
    return regions.index(region)


# ---------------------------------------------------------------- change log reports

def keyed_change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log entries that cannot be applied, with the reason."""
    changes = read_table(spark, data_dir, "keyed_changes")
    rejected = change_ops.rejected_changes(changes, guest_master(spark, data_dir).columns)
    return rejected.select("change_id", "batch_id", GUEST_KEY, "reason")


def keyed_changes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change-log batch: accepted upserts and deletes, rejects, keys and ts range."""
    changes = read_table(spark, data_dir, "keyed_changes")
    return change_ops.batch_summary(changes, guest_master(spark, data_dir).columns)


def late_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose event time is earlier than that of a change applied before them."""
    return change_ops.late_changes(read_table(spark, data_dir, "keyed_changes"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported text lines a keyed load must not load, with the reason."""
    lines = read_table(spark, data_dir, "profile_lines").select(
        "file_name", "line_no", F.regexp_replace("line", "\r\\z", "").alias("line")
    )
    out = bad_lines(lines, GUEST_COLUMNS, GUEST_KEY)
    return out.select("file_name", "line_no", "field_count", "reason")


# ---------------------------------------------------------------- sequences

def read_sequence(spark: SparkSession, data_dir: str, name: str) -> SequenceSpec:
    """A sequence definition from the sequence table (one small row)."""
    rows = read_table(spark, data_dir, "key_sequences").filter(F.col("seq_name") == name).collect()
    if len(rows) != 1:
        raise ValueError(f"sequence {name} not found")
    return SequenceSpec.from_row(rows[0])


def sequence_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next values of the fresh guest sequence for keyed rows in ID order, without gaps."""
    spec = read_sequence(spark, data_dir, "guest_seq")
    ids = guest_master(spark, data_dir).select(GUEST_KEY)
    return assign_sequence(ids, [GUEST_KEY], spec, run_folder(spark, "seq-assign"))
