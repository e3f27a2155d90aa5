"""Cell tables: declared layout, family checks, save flag, merges, reloads and drops."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keycell.columns import GUEST_KEYED_COLUMNS
from keycell.operators.cells import rows_to_cells
from keycell.plans import loads
from keycell.plans.guests import guest_master, guest_profiles, stage_natural
from keycell.tables import catalog
from keycell.tables import cells as cell_tables
from keycell.tables import keyed
from keycell.tables.storage import checkpoint_root

STARTS = [b"", b"2", b"4", b"6", b"8"]


def _name():
    return f"cells_{uuid.uuid4().hex[:8]}"


def _staged(spark, scratch, family="info"):
    path = os.path.join(scratch, f"staged-{uuid.uuid4().hex[:6]}")
    stage_natural(guest_master(spark, data_dir("odd")), path, STARTS, 2, family, GUEST_KEYED_COLUMNS)
    return path


def _cells(spark, t):
    return sorted((bytes(r[0]), r[1], r[2], bytes(r[3])) for r in spark.table(t).collect())


def test_layout_is_recorded_and_create_is_idempotent(spark, scratch):
    t = _name()
    assert cell_tables.create_cell_table(spark, t, ["info"], STARTS, checkpoint_root(spark))
    cell_tables.bulk_load(spark, t, _staged(spark, scratch), save=True)
    before = _cells(spark, t)
    assert not cell_tables.create_cell_table(spark, t, ["info"], STARTS, checkpoint_root(spark))
    assert _cells(spark, t) == before and before
    layout = sorted(tuple(r) for r in cell_tables.declared_layout(spark, t).collect())
    assert layout == [(i, bytearray(k), ["info"]) for i, k in enumerate(STARTS)]


def test_save_flag_and_undeclared_family(spark, scratch):
    t = _name()
    cell_tables.create_cell_table(spark, t, ["info"], STARTS, checkpoint_root(spark))
    assert not cell_tables.bulk_load(spark, t, _staged(spark, scratch), save=False)
    assert spark.table(t).count() == 0
    with pytest.raises(ValueError):
        cell_tables.bulk_load(spark, t, _staged(spark, scratch, "USERINFO"), save=True)
    assert spark.table(t).count() == 0
    staged = _staged(spark, scratch)
    cell_tables.bulk_load(spark, t, staged, save=True)
    once = _cells(spark, t)
    assert len(once) == 33 * guest_master(spark, data_dir("odd")).count()
    cell_tables.bulk_load(spark, t, staged, save=True)
    assert _cells(spark, t) == once


def test_natural_load_twice_gives_same_table(spark):
    t = _name()
    src = guest_profiles(spark, data_dir("odd"))
    report = loads.load_cells_natural(spark, src, t, STARTS, save=True, root=checkpoint_root(spark))
    first = _cells(spark, t)
    valid = src.filter(F.col("ID").isNotNull() & (F.col("ID") != "")).count()
    ids = src.filter(F.col("ID").isNotNull() & (F.col("ID") != "")).select("ID").distinct().count()
    assert report.counts["rows"] == valid and report.counts["keys"] == ids
    assert report.counts["dropped_repeated_keys"] == valid - ids
    assert len(first) == 33 * ids
    loads.load_cells_natural(spark, src, t, STARTS, save=True)
    assert _cells(spark, t) == first


def test_hashed_load_refuses_a_family_the_table_lacks(spark):
    t = _name()
    cell_tables.create_cell_table(spark, t, ["info"], [b""], checkpoint_root(spark))
    with pytest.raises(ValueError):
        loads.load_cells_hashed(spark, guest_profiles(spark, data_dir("odd")), t, [b""], save=True)
    assert spark.table(t).count() == 0


def test_drop_removes_the_data_folder(spark):
    from keycell.columns import GUEST_KEYED_SCHEMA

    t = f"g_{uuid.uuid4().hex[:8]}"
    keyed.create_keyed_table(spark, t, GUEST_KEYED_SCHEMA, ["ID"], checkpoint_root(spark))
    keyed.replace_contents(spark, t, guest_master(spark, data_dir("odd")))
    root = catalog.table_properties(spark, t)[catalog.PROP_ROOT]
    local = root[5:] if root.startswith("file:") else root
    assert os.path.isdir(local)
    assert keyed.drop_table(spark, t)
    assert not os.path.exists(local)
    assert not keyed.drop_table(spark, t)


def test_drop_after_bulk_load_removes_staged_data(spark, scratch):
    t = _name()
    cell_tables.create_cell_table(spark, t, ["info"], STARTS, checkpoint_root(spark))
    staged = catalog.new_version_folder(spark, t)
    stage_natural(guest_master(spark, data_dir("odd")), staged, STARTS, 2, "info", GUEST_KEYED_COLUMNS)
    cell_tables.bulk_load(spark, t, staged, save=True)
    local = staged[5:] if staged.startswith("file:") else staged
    assert os.path.isdir(local)
    assert keyed.drop_table(spark, t)
    assert not os.path.exists(local)


def test_merge_takes_the_slots_that_rows_brought(spark):
    # Made-up rows; their key's region bucket is found before they become cells.
    t = _name()
    cell_tables.create_cell_table(spark, t, ["info"], STARTS, checkpoint_root(spark))
    rows = spark.createDataFrame([(bytearray(str(i).encode()), "a", None) for i in range(20)], "rowkey binary, x string, y string")
    placed = rows_to_cells(cell_tables.with_slots(spark, t, rows), "rowkey", ["x", "y"], carry=["slot"])
    merged = cell_tables.merged_cells(spark, t, placed)
    plain = cell_tables.merged_cells(spark, t, rows_to_cells(rows, "rowkey", ["x", "y"]))
    assert merged.count() == 40 and merged.exceptAll(plain).count() == 0
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Sort [") == 1
