"""Keyed tables: create, upsert, delete, drop, and a sequence-keyed session."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keycell.operators.sequences import SequenceSpec
from keycell.tables import keyed
from keycell.tables import sequences as seq_tables
from keycell.tables.storage import checkpoint_root

SCHEMA = "mykey INT, mycolumn STRING"


def _name(prefix="t"):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_session_with_sequence_keys(spark):
    root = checkpoint_root(spark)
    t, seqs = _name(), _name("seq")
    assert keyed.create_keyed_table(spark, t, _schema(spark), ["mykey"], root)
    seq_tables.create_sequence_table(spark, seqs, root)
    assert seq_tables.create_sequence(spark, seqs, "my_seq", 1000, 1, 1000, 999999999, True, 30)

    def add(values):
        spec = seq_tables.reserve(spark, seqs, "my_seq", len(values))
        rows = [(spec.value_at(i), v) for i, v in enumerate(values)]
        keyed.upsert_values(spark, t, spark.createDataFrame(rows, SCHEMA))

    add(["one", "two", "three"])
    assert _rows(spark, t) == [(1000, "one"), (1001, "two"), (1002, "three")]
    # Creating both again keeps rows and the sequence position.
    assert not keyed.create_keyed_table(spark, t, _schema(spark), ["mykey"], root)
    assert not seq_tables.create_sequence(spark, seqs, "my_seq", 1000, 1, 1000, 999999999, True, 30)
    add(["four"])
    assert (1003, "four") in _rows(spark, t)
    keyed.delete_where(spark, t, "mykey = 1")
    assert len(_rows(spark, t)) == 4
    keyed.upsert_values(spark, t, spark.createDataFrame([(1001, None)], SCHEMA))
    assert (1001, None) in _rows(spark, t)
    keyed.delete_where(spark, t, "mycolumn = 'one'")
    assert [r[0] for r in _rows(spark, t)] == [1001, 1002, 1003]
    before = _rows(spark, t)
    with pytest.raises(Exception):
        keyed.upsert_values(spark, t, spark.createDataFrame([(None, "x")], SCHEMA))
    assert _rows(spark, t) == before
    assert keyed.drop_table(spark, t)
    assert not keyed.drop_table(spark, t)
    assert seq_tables.drop_sequence(spark, seqs, "my_seq")
    keyed.create_keyed_table(spark, t, _schema(spark), ["mykey"], root)
    seq_tables.create_sequence(spark, seqs, "my_seq", 1000, 1, 1000, 999999999, True, 30)
    assert _rows(spark, t) == []
    assert seq_tables.reserve(spark, seqs, "my_seq", 1).value_at(0) == 1000


def test_upsert_rules(spark):
    root = checkpoint_root(spark)
    t = _name()
    schema = spark.createDataFrame([], "ID STRING, A STRING, B STRING").schema
    keyed.create_keyed_table(spark, t, schema, ["ID"], root)
    keyed.replace_contents(
        spark, t, spark.createDataFrame([("1", "a1", "b1"), ("2", "a2", "b2")], "ID string, A string, B string")
    )
    # Lower-case names, a NULL that overwrites, an empty string stored as NULL, a new key
    # and two rows for one key (the greater wins).
    batch = spark.createDataFrame(
        [("1", None), ("3", ""), ("2", "x"), ("2", "y")], "id string, a string"
    )
    keyed.upsert_rows(spark, t, batch)
    assert _rows(spark, t) == [("1", None, "b1"), ("2", "y", "b2"), ("3", None, None)]
    # Idempotent.
    keyed.upsert_rows(spark, t, batch)
    assert _rows(spark, t) == [("1", None, "b1"), ("2", "y", "b2"), ("3", None, None)]
    with pytest.raises(ValueError):
        keyed.upsert_rows(spark, t, spark.createDataFrame([("1", "z")], "ID string, NOPE string"))
    with pytest.raises(ValueError):
        keyed.upsert_values(spark, t, spark.createDataFrame([("1", "z")], "a string, b string"))


def test_delete_keeps_unknown(spark):
    root = checkpoint_root(spark)
    t = _name()
    schema = spark.createDataFrame([], "ID STRING, G STRING").schema
    keyed.create_keyed_table(spark, t, schema, ["ID"], root)
    keyed.replace_contents(
        spark, t, spark.createDataFrame([("1", "F"), ("2", None), ("3", "f"), ("4", "F ")], "ID string, G string")
    )
    keyed.delete_where(spark, t, "G = 'F'")
    keyed.delete_where(spark, t, "G = 'F'")
    assert [r[0] for r in _rows(spark, t)] == ["2", "3", "4"]


def test_sequence_wrap():
    spec = SequenceSpec("s", 1000, 1, 1000, 999999999, True, 999999997)
    assert [spec.value_at(i) for i in range(4)] == [999999998, 999999999, 1000, 1001]
    fresh = SequenceSpec("s", 1000, 1, 1000, 999999999, True, None)
    assert fresh.value_at(0) == 1000 and fresh.advanced(3).current_value == 1002
    stepped = SequenceSpec("s", 10, 10, 10, 1000, True, 990)
    assert [stepped.value_at(i) for i in range(3)] == [1000, 10, 20]
    with pytest.raises(ValueError):
        SequenceSpec("s", 1, 1, 1, 3, False, 3).value_at(0)


def test_sequence_expression_matches_spec(spark):
    from keycell.operators.sequences import sequence_value

    for spec in [
        SequenceSpec("a", 1000, 1, 1000, 999999999, True, 999999990),
        SequenceSpec("b", 10, 10, 10, 1000, True, 950),
        SequenceSpec("c", 5, 3, 1, 20, True, None),
    ]:
        df = spark.range(40).select(sequence_value(F.col("id"), spec).alias("v"))
        assert [r[0] for r in df.collect()] == [spec.value_at(i) for i in range(40)]


def test_bucketed_table_merges_without_shuffling_the_table(spark, monkeypatch):
    from keycell.tables import catalog

    root = checkpoint_root(spark)
    t = _name()
    schema = spark.createDataFrame([], "ID STRING, A STRING").schema
    keyed.create_keyed_table(spark, t, schema, ["ID"], root, buckets=8)
    keyed.replace_contents(
        spark, t, spark.createDataFrame([(str(i), "a") for i in range(100)], "ID string, A string")
    )
    batch = spark.createDataFrame([("5", "b"), ("500", "c")], "id string, a string")
    written = []
    write = catalog.write_new_version
    monkeypatch.setattr(catalog, "write_new_version", lambda s, name, rows: (written.append(rows), write(s, name, rows))[1])
    keyed.upsert_rows(spark, t, batch)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    rows = dict(_rows(spark, t))
    assert len(rows) == 101 and rows["5"] == "b" and rows["500"] == "c"
    # The merged version is written one file per bucket, without shuffling it again.
    import os

    loc = catalog.table_location(spark, t)
    loc = loc[5:] if loc.startswith("file:") else loc
    assert len([f for f in os.listdir(loc) if f.endswith(".parquet")]) <= 8


def test_surrogate_keys_in_chunks_equal_whole_log(spark):
    from conftest import data_dir
    from keycell.columns import GUEST_KEYED_SCHEMA
    from keycell.plans import loads
    from keycell.plans.guests import guest_master, read_table
    from keycell.tables import catalog

    d = data_dir("sf0.01")
    root = checkpoint_root(spark)

    def setup():
        t, seqs, kmap = _name("g"), _name("s"), _name("m")
        keyed.create_keyed_table(spark, t, GUEST_KEYED_SCHEMA, ["ID"], root)
        keyed.replace_contents(spark, t, guest_master(spark, d))
        seq_tables.create_sequence_table(spark, seqs, root)
        catalog.write_new_version(spark, seqs, read_table(spark, d, "key_sequences"))
        loads.create_key_map(spark, kmap, root)
        return t, seqs, kmap

    changes = read_table(spark, d, "keyed_changes")
    t, seqs, kmap = setup()
    whole = loads.surrogate_keys_from_changes(spark, changes, t, seqs, "guest_seq", key_map=kmap)
    expected = sorted(map(tuple, whole.collect()))
    t, seqs, kmap = setup()
    batches = sorted(r[0] for r in changes.select("batch_id").distinct().collect())
    cut = batches[len(batches) // 2] if len(batches) > 1 else batches[0] + 1
    for part in (changes.filter(F.col("batch_id") < cut), changes.filter(F.col("batch_id") >= cut)):
        loads.surrogate_keys_from_changes(spark, part, t, seqs, "guest_seq", key_map=kmap)
    assert sorted(map(tuple, spark.table(kmap).collect())) == expected
    n = len(expected)
    assert seq_tables.read_sequence(spark, seqs, "guest_seq").current_value == 1000 + n - 1


def test_upserts_are_cast_to_the_types_of_the_table(spark):
    t = f"typed_{uuid.uuid4().hex[:8]}"
    keyed.create_keyed_table(spark, t, StructType.fromDDL(SCHEMA), ["mykey"], checkpoint_root(spark))
    wide = spark.createDataFrame([(1, "a"), (2, "b")], "mykey BIGINT, mycolumn STRING")
    keyed.upsert_rows(spark, t, wide)
    assert sorted(map(tuple, spark.table(t).collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(Exception):
        keyed.upsert_rows(spark, t, spark.createDataFrame([(2**40, "c")], "mykey BIGINT, mycolumn STRING"))
    assert spark.table(t).count() == 2
