"""The command line runs reports and loads in the current session."""

from __future__ import annotations

import os
import uuid

from conftest import data_dir
from keycell.__main__ import main
from keycell.columns import GUEST_KEYED_SCHEMA
from keycell.plans.guests import guest_master, guest_profiles
from keycell.tables import keyed
from keycell.tables.storage import checkpoint_root


def test_report_to_parquet(spark, scratch):
    out = os.path.join(scratch, "profile")
    assert main(["report", "count_rows", data_dir("odd"), "--out", out])["out"] == out
    assert spark.read.parquet(out).first()["row_count"] == guest_profiles(spark, data_dir("odd")).count()


def test_load_table_and_cells(spark):
    d = data_dir("odd")
    src = f"src_{uuid.uuid4().hex[:8]}"
    guest_profiles(spark, d).createOrReplaceTempView(src)
    target = f"g_{uuid.uuid4().hex[:8]}"
    keyed.create_keyed_table(spark, target, GUEST_KEYED_SCHEMA, ["ID"], checkpoint_root(spark))
    keyed.replace_contents(spark, target, guest_master(spark, d))
    report = main(["load-table", src, target])
    assert report["loaded"] and spark.table(target).count() >= guest_master(spark, d).count()
    cells = f"c_{uuid.uuid4().hex[:8]}"
    report = main(["load-cells", "hashed", src, cells, "--save"])
    assert report["counts"]["rows"] == guest_profiles(spark, d).count()
    assert spark.table(cells).count() == 33 * report["counts"]["keys"]


def test_change_report_counts(spark):
    from keycell.plans import loads
    from keycell.plans.guests import read_table

    d = data_dir("odd")
    target = f"g_{uuid.uuid4().hex[:8]}"
    keyed.create_keyed_table(spark, target, GUEST_KEYED_SCHEMA, ["ID"], checkpoint_root(spark))
    keyed.replace_contents(spark, target, guest_master(spark, d))
    changes = read_table(spark, d, "keyed_changes")
    report = loads.apply_keyed_changes(spark, target, changes)
    assert report.counts["change_rows"] == changes.count()
    rejected = spark.read.parquet(report.quarantine_path).count()
    assert 0 < report.counts["rejected_rows"] >= rejected
