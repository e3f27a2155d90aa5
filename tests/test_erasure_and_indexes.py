"""Secondary indexes that follow a change log, and erasure from all versions of tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from keycell.plans import loads
from keycell.tables import catalog, cells, indexes, keyed
from keycell.tables.storage import checkpoint_root

CHANGES = "change_id bigint, batch_id bigint, ts timestamp_ntz, op string, ID string, fields array<struct<name:string,value:string>>"
# Made-up guests and changes.
GUESTS = [("a", "1", "Ann"), ("b", "1", "Bob"), ("c", None, "Cy"), ("d", "", "Di"), ("e", " ", None), ("f", "7", "Flo")]
LOG = [
    (1, 0, None, "UPSERT", "a", [("MOBILE", "2")]), (2, 0, None, "DELETE", "b", None), (3, 0, None, "UPSERT", "c", [("mobile", "1")]),
    (4, 1, None, "UPSERT", "b", [("NAME", "Bo")]), (5, 1, None, "UPSERT", "e", [("NAME", "Eve")]), (6, 1, None, "DELETE", "f", None),
    (7, 1, None, "DELETE", None, None), (8, 1, None, "DELETE", "g", None), (9, 1, None, "UPSERT", "c", [("MOBILE", "")]),
]


@pytest.fixture()
def guests(spark):
    name, rows = f"guests_{uuid.uuid4().hex[:8]}", spark.createDataFrame(GUESTS, "ID string, MOBILE string, NAME string")
    keyed.create_keyed_table(spark, name, rows.schema, ["ID"], checkpoint_root(spark), buckets=4)
    keyed.replace_contents(spark, name, rows)
    return name


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_index_agrees_with_the_table_after_every_batch(spark, guests):
    index = f"index_{uuid.uuid4().hex[:8]}"
    assert indexes.create_index(spark, index, guests, "MOBILE", ["NAME"], checkpoint_root(spark))
    assert not indexes.create_index(spark, index, guests, "MOBILE", ["NAME"], checkpoint_root(spark))
    assert _rows(indexes.find_rows(spark, index, ["1"])) == [("a", "1", "Ann"), ("b", "1", "Bob")]
    log = spark.createDataFrame(LOG, CHANGES)
    for batch in (0, 1):
        loads.apply_indexed_changes(spark, guests, index, log.filter(F.col("batch_id") == batch))
        assert _rows(spark.table(index)) == _rows(spark.table(guests).filter("MOBILE <> ''").select("MOBILE", "ID", "NAME"))
    assert _rows(spark.table(index)) == [(" ", "e", "Eve"), ("2", "a", "Ann")]
    keyed.delete_where(spark, guests, "ID = 'a'")
    with pytest.raises(ValueError, match="refresh"):
        indexes.find_rows(spark, index, ["2"])
    loads.apply_indexed_changes(spark, guests, index, log.limit(0))  # notices that it missed a version
    assert _rows(spark.table(index)) == [(" ", "e", "Eve")]


def test_small_batches_share_a_write(spark, guests):
    index = f"index_{uuid.uuid4().hex[:8]}"
    indexes.create_index(spark, index, guests, "MOBILE", ["NAME"], checkpoint_root(spark))
    log = [(i, i, None, "UPSERT", "abc"[i % 3], [("MOBILE", str(i))]) for i in range(6)] + [(3, 6, None, "UPSERT", "a", [("MOBILE", "late")])]
    reports = loads.apply_indexed_batches(spark, guests, index, spark.createDataFrame(log, CHANGES), share=0.5)
    assert [r.counts["change_rows"] for r in reports] == [3, 3, 1]  # the last one has an earlier change_id
    assert _rows(spark.table(index)) == [(" ", "e", None), ("4", "b", "Bob"), ("5", "c", "Cy"), ("7", "f", "Flo"), ("late", "a", "Ann")]


def test_erased_rows_are_in_no_version_and_no_file(spark, guests):
    table = f"cells_{uuid.uuid4().hex[:8]}"
    cells.create_cell_table(spark, table, ["x", "y"], [b"", b"c"], checkpoint_root(spark))
    stored = [(k.encode(), f, "q", b"v") for k in "abfgz" for f in "xy"]
    catalog.write_new_version(spark, table, spark.createDataFrame(stored, cells.CELL_DDL))
    log = spark.createDataFrame(LOG, CHANGES)
    loads.apply_keyed_changes(spark, guests, log)
    latest = _rows(spark.table(guests))
    for expected in ([("f", 1, 2), ("g", 0, 2)], [("f", 0, 0), ("g", 0, 0)]):
        report, left = loads.erase_deleted_rows(spark, guests, table, log)
        assert _rows(report) == expected and left == []
        first, second = catalog.version_folders(spark, guests)
        assert _rows(spark.read.parquet(first)) == sorted((r for r in GUESTS if r[0] != "f"), key=repr)
        assert _rows(spark.read.parquet(second)) == latest == _rows(spark.table(guests))
        assert [r.rowkey.decode() for r in spark.table(table).orderBy("rowkey").collect()] == list("aabbzz")
        for name in (guests, table):  # whatever files there are, listed as versions or not
            files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").schema(spark.table(name).schema)
            key = F.col(spark.table(name).columns[0]).cast("string")
            root = catalog.table_properties(spark, name)[catalog.PROP_ROOT]
            assert files.parquet(root).filter(key.isin("f", "g")).count() == 0
    # Tables go on as before.
    keyed.delete_where(spark, guests, "ID = 'a'")
    assert [r.version for r in catalog.table_versions(spark, guests).orderBy("version").collect()] == [1, 2, 3]
