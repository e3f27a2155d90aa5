"""Cells, mutations, staging layout, global order and region splitting."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from keycell.columns import GUEST_COLUMNS
from keycell.operators import cells as cell_ops
from keycell.operators import layout
from keycell.operators.sequences import number_rows
from keycell.plans import reports
from keycell.plans.guests import guest_profiles, hashed_cells, read_table, stage_hashed


def _local(path):
    return path[5:] if path.startswith("file:") else path


def test_rows_to_cells_keeps_nulls_and_family_column(spark):
    df = spark.createDataFrame(
        [("k1", None, "x"), ("k2", "", "y")], "ID string, FAMILY string, NAME string"
    ).withColumn("rowkey", F.encode("ID", "UTF-8"))
    cells = cell_ops.rows_to_cells(df, "rowkey", ["ID", "FAMILY", "NAME"])
    rows = sorted((bytes(r.rowkey), r.family, r.qualifier, bytes(r.value)) for r in cells.collect())
    assert len(rows) == 6
    assert (b"k1", "info", "FAMILY", b"") in rows and (b"k2", "info", "FAMILY", b"") in rows


def test_mutations_round_trip(spark):
    cells = read_table(spark, data_dir("odd"), "cell_store")
    back = cell_ops.mutations_to_cells(cell_ops.cells_to_mutations(cells))
    assert back.exceptAll(cells).count() == 0 and cells.exceptAll(back).count() == 0
    m = cell_ops.cells_to_mutations(cells).first()
    for pairs in m.families.values():
        names = [p.qualifier for p in pairs]
        assert names == sorted(names)


import pytest


@pytest.mark.parametrize("by_rows", [False, True])
def test_staged_files_are_sorted_single_buckets(spark, scratch, by_rows):
    d = data_dir("sf0.01")
    sk = [b"", b"\x40", b"\x80", b"\xc0"]
    cells = hashed_cells(guest_profiles(spark, d), sk, 2)
    path = os.path.join(scratch, "staged")
    if by_rows:
        stage_hashed(guest_profiles(spark, d), path, sk, 2)
    else:
        layout.stage_cells(cells, path, sk, 2)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 1 < len(files) <= 8
    total = 0
    for f in files:
        t = pq.read_table(os.path.join(path, f)).to_pydict()
        assert len(set(zip(t["region"], t["bucket"]))) == 1
        coords = list(zip(t["rowkey"], t["family"], t["qualifier"]))
        assert coords == sorted(coords)
        total += len(coords)
    assert total == cells.count()


def test_global_sort_positions_follow_files(spark, scratch):
    cells = read_table(spark, data_dir("sf0.01"), "cell_store").repartition(5)
    out = layout.sort_cells_global(cells, os.path.join(scratch, "sorted"))
    rows = sorted(out.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(len(rows)))
    coords = [(bytes(r.rowkey), r.family, r.qualifier) for r in rows]
    assert coords == sorted(coords)


def test_numbering_ignores_input_partitioning(spark, scratch):
    ids = read_table(spark, data_dir("sf0.01"), "guest_master").select("ID")
    a = number_rows(ids.repartition(1), ["ID"], os.path.join(scratch, "a"))
    b = number_rows(ids.repartition(7), ["ID"], os.path.join(scratch, "b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_split_oversized_regions_brute_force(spark):
    d = data_dir("sf0.01")
    got = [tuple(r) for r in reports.split_oversized_regions(spark, d).orderBy("region_no").collect()]
    keys = sorted(bytes(r.rowkey) for r in reports.assign_region(spark, d).select("rowkey").collect())
    starts = [b"", b"\x40", b"\x80", b"\xc0"]
    limit = -(-len(keys) * 33 // 10)
    while True:
        regions = []
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            ks = [k for k in keys if k >= s and (end is None or k < end)]
            regions.append((s, ks))
        big = [(len(ks), -i, s, ks) for i, (s, ks) in enumerate(regions) if len(ks) >= 2 and len(ks) * 33 > limit]
        if not big:
            break
        _, _, s, ks = max(big)
        starts = sorted(starts + [ks[len(ks) // 2]])
    expected = [(i, bytearray(s), len(ks), 33 * len(ks)) for i, (s, ks) in enumerate(regions)]
    assert got == expected


def test_split_keys_approx_rank_error(spark):
    d = data_dir("sf0.01")
    keys = sorted(bytes(r.rowkey) for r in reports.assign_region(spark, d).select("rowkey").collect())
    n = len(keys)
    for r in reports.split_keys_approx(spark, d).collect():
        rank = keys.index(bytes(r.start_key))
        assert abs(rank - r.j * n / 8) <= 0.01 * n


def test_approx_estimates_within_three_percent(spark):
    d = data_dir("sf0.01")
    p = guest_profiles(spark, d)
    exact_ids = p.select("ID").filter("ID is not null").distinct().count()
    exact_keys = reports.assign_region(spark, d).count()
    r = reports.approx_distinct_rowkeys(spark, d).first()
    assert abs(r.approx_ids - exact_ids) <= 0.03 * exact_ids
    assert abs(r.approx_keys - exact_keys) <= 0.03 * exact_keys


def test_value_size_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    c = read_table(spark, d, "cell_store").select("qualifier", F.length("value").alias("n"))
    sizes = {}
    for r in c.collect():
        sizes.setdefault(r.qualifier, []).append(r.n)
    for r in reports.approx_value_size_quantiles(spark, d).collect():
        s = sorted(sizes[r.qualifier])
        assert r.cells == len(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            target = q * len(s)
            assert lo - 0.01 * len(s) - 1 <= target <= hi + 0.01 * len(s) + 1


def test_repartition_by_count_partitions(spark):
    df = spark.range(250000)
    assert layout.repartition_by_count(df, 100000).rdd.getNumPartitions() == 2
    assert layout.repartition_by_count(spark.range(10), 100000).rdd.getNumPartitions() == 1


def test_guest_columns_in_cells_to_rows(spark):
    out = reports.cells_to_rows(spark, data_dir("sf0.01"))
    assert out.columns == ["rowkey"] + GUEST_COLUMNS


def test_row_sorted_positions_match_cell_sorted(spark, scratch):
    from keycell.functions.keys import natural_rowkey
    from keycell.columns import GUEST_KEYED_COLUMNS
    from keycell.plans.guests import guest_master, natural_cells

    d = data_dir("odd")
    rows = guest_master(spark, d).select(natural_rowkey("ID").alias("rowkey"), *GUEST_KEYED_COLUMNS)
    cells = natural_cells(guest_master(spark, d), columns=GUEST_KEYED_COLUMNS)
    a = layout.sort_rows_global(rows, os.path.join(scratch, "a"), GUEST_KEYED_COLUMNS, "info")
    b = layout.sort_cells_global(cells, os.path.join(scratch, "b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sk = [b"", b"2", b"4", b"6", b"8"]
    c = layout.sort_rows_within_regions(rows, sk, os.path.join(scratch, "c"), GUEST_KEYED_COLUMNS, "info")
    e = layout.sort_within_regions(cells, sk, os.path.join(scratch, "e"))
    assert sorted(map(tuple, c.collect())) == sorted(map(tuple, e.collect()))


def test_regions_of_a_hundred_thousand_start_keys(spark):
    import bisect
    import random

    rnd = random.Random(5)
    starts = [b"", *sorted(rnd.randbytes(rnd.randint(1, 4)) for _ in range(100_000))]
    keys = [rnd.randbytes(rnd.randint(0, 5)) for _ in range(2_000)] + starts[:300]
    df = spark.createDataFrame([(bytearray(k), i) for i, k in enumerate(keys)], "rowkey binary, i int")
    expected = {i: bisect.bisect_right(starts, k, lo=1) - 1 for i, k in enumerate(keys)}
    assert {r.i: r.region for r in layout.add_region(df, starts).collect()} == expected


def test_count_of_integer_bounds(spark):
    df = spark.range(-3, 12)
    assert [r[0] for r in df.select(layout.count_at_most("id", [5, -2, 5, 9])).collect()] == [
        sum(b <= i for b in (5, -2, 5, 9)) for i in range(-3, 12)
    ]
