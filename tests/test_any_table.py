"""Loads of tables with columns, types and keys of their own; versions; layout after merges."""

from __future__ import annotations

import datetime
import struct
import uuid
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from keycell.operators import layout
from keycell.plans import loads
from keycell.tables import catalog, keyed
from keycell.tables import cells as cell_tables
from keycell.tables.cells import create_cell_table, declared_start_keys
from keycell.tables.storage import checkpoint_root

LATEST_EVENTS = """
SELECT event_id, ts, user_id, nullif(event_type, '') AS event_type, value, nullif(props, '') AS props
FROM read_parquet('{d}/events.parquet') WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
  nullif(event_type, '') DESC NULLS LAST, value DESC NULLS LAST, nullif(props, '') DESC NULLS LAST) = 1
"""
ORDER_LINES = """
SELECT * REPLACE (nullif(l_returnflag, '') AS l_returnflag, nullif(l_linestatus, '') AS l_linestatus)
FROM read_parquet('{d}/lineitem.parquet') WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_partkey DESC NULLS LAST,
  l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST,
  l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST) = 1
"""


def test_versions_are_listed_and_old_ones_removed(spark):
    t = f"v_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(i, "a") for i in range(5)], "k int, a string")
    loads.load_new_keyed_table(spark, rows, t, ["k"])
    keyed.delete_where(spark, t, "k >= 0")
    with pytest.raises(Exception):
        keyed.upsert_rows(spark, t, spark.createDataFrame([(None, "x")], "k int, a string"))
    keyed.upsert_rows(spark, t, rows.limit(2))
    found = sorted(tuple(r)[:3] for r in catalog.table_versions(spark, t).collect())
    assert found == [(1, 5, False), (2, 0, False), (3, 2, True)]
    assert len(catalog.remove_old_versions(spark, t, keep=1)) == 2
    assert [r.version for r in catalog.table_versions(spark, t).collect()] == [3] and spark.table(t).count() == 2


def test_merges_and_deletes_keep_one_sorted_region_bucket_per_file(spark):
    t, starts = f"c_{uuid.uuid4().hex[:8]}", [b"", b"3", b"6"]
    cell_tables.create_cell_table(spark, t, ["info"], starts, checkpoint_root(spark))
    rows = lambda ids, a: spark.createDataFrame([(str(i), a, "b") for i in ids], "ID string, A string, B string")
    files = layout.auto_files_per_region(spark, len(starts))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loads.load_cells_natural(spark, rows(range(100), "old"), t, starts)
        assert catalog.table_location(spark, t).startswith(catalog.table_properties(spark, t)[catalog.PROP_ROOT])
        loads.load_cells_natural(spark, rows(range(50, 150), "new"), t, starts)
        merged = cell_tables.merged_cells(spark, t, spark.table(t))
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, plan
        cell_tables.delete_rows(spark, t, spark.createDataFrame([(bytearray(b"7"),), (bytearray(b"120"),)], "rowkey binary"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    cells = spark.table(t).select(
        "*", layout.region_of("rowkey", starts).alias("region"), layout.bucket_of("rowkey", files).alias("bucket"),
        "_metadata.file_name", "_metadata.row_index",
    ).collect()
    assert len(cells) == 3 * 148
    values = Counter(bytes(r.value) for r in cells if r.qualifier == "A")
    assert values == {b"old": 49, b"new": 99}
    by_file = {}
    for r in sorted(cells, key=lambda r: r.row_index):
        by_file.setdefault(r.file_name, []).append(r)
    for found in by_file.values():
        assert len({(r.region, r.bucket) for r in found}) == 1
        order = [(bytes(r.rowkey), r.family, r.qualifier) for r in found]
        assert order == sorted(order)


def test_text_of_any_table_becomes_a_typed_keyed_table(spark, scratch):
    lines = ["7\x052.50\x05 a\"b \x052026-01-01 00:00:00", "7\x052.5\x05b\x05", "\\N\x051\x05c\x05", "-8\x05\x05007\x052026-01-01 00:00:00.5"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/lines")
    name = f"typed_{uuid.uuid4().hex}"
    for _ in range(2):
        report = loads.load_typed_text(spark, f"{scratch}/lines", name, ["n", "amount", "note", "at"], ["n"], {"note": "string"}, scratch)
    table = spark.table(name)
    assert [t for _, t in table.dtypes] == ["bigint", "double", "string", "timestamp_ntz"]
    moment = datetime.datetime(2026, 1, 1)
    assert sorted(map(tuple, table.collect())) == [
        (-8, None, "007", moment.replace(microsecond=500_000)), (7, 2.5, "b", None)
    ]
    assert spark.read.parquet(report.quarantine_path).count() == 1


def test_regions_of_an_even_load_hold_equal_numbers_of_keys(spark, scratch):
    rows = [(i, None if i % 5 else "é", i % 2 == 0) for i in [*range(-9, 40), 3, 3]] + [(None, "lost", True)]
    name = f"even_{uuid.uuid4().hex}"
    source = spark.createDataFrame(rows, "number bigint, note string, flag boolean")
    loads.load_cells_split_evenly(spark, source, name, "number", regions=4, columns=["number", "note"], root=scratch)
    keys = sorted(i.to_bytes(8, "big", signed=True) for i in range(-9, 40))
    starts = declared_start_keys(spark, name)
    assert starts == [b"", *[keys[j * 49 // 4] for j in (1, 2, 3)]]
    cells = {(bytes(r.rowkey), r.qualifier): bytes(r.value) for r in spark.table(name).collect()}
    assert len(cells) == 98 and cells[keys[-1], "number"] == b"-1" and cells[keys[0], "note"] == "é".encode()
    with pytest.raises(ValueError):
        loads.load_cells_split_evenly(spark, source, name, "number")


def test_cells_move_to_hashed_keys(spark, scratch):
    old, new = (f"cells_{uuid.uuid4().hex}" for _ in range(2))
    create_cell_table(spark, old, ["info", "more"], root=scratch)
    # "Aa" and "BB" have the same hash; the greater old key keeps the new one.
    guests = {"k1": ("1", "Aa", "00123"), "k2": ("1", "BB", "00123"), "k3": ("", None, "\u4e0a")}
    cells = [(k.encode(), "info", q, (v or "").encode()) for k, values in guests.items() for q, v in zip(("ID", "ADDRESS", "ZIP"), values) if v is not None]
    cells += [(b"k1", "more", "x", b"one"), (b"k2", "more", "x", b"\xff"), (b"k4", "more", "ID", b"9")]
    table = spark.createDataFrame(cells, "rowkey binary, family string, qualifier string, value binary")
    catalog.write_new_version(spark, old, table)
    report = loads.rekey_cells(spark, old, new, [b"", b"\x80"], root=scratch)
    assert report.counts == {"rows": 4, "keys": 3, "dropped_colliding_keys": 1}

    def hashed(text):
        h = 0
        for unit in struct.unpack(f">{len(text.encode('utf-16-be')) // 2}H", text.encode("utf-16-be")):
            h = (31 * h + unit) % 2**32
        return h.to_bytes(4, "big")

    keys = {b"k2": hashed("1BB00123"), b"k3": hashed("nullnull\u4e0a"), b"k4": hashed("nullnullnull")}
    expected = sorted((keys[k], *rest) for k, *rest in cells if k in keys)
    assert sorted((bytes(r[0]), r[1], r[2], bytes(r[3])) for r in spark.table(new).select("rowkey", "family", "qualifier", "value").collect()) == expected
    assert spark.table(old).count() == len(cells)
