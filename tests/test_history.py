"""Row histories, changes in any order and version diffs against a plain fold of the change log."""

from __future__ import annotations

import random
import uuid

import pytest

from conftest import data_dir
from fold import fold_changes
from keycell.columns import GUEST_KEYED_COLUMNS
from keycell.operators.history import table_history
from keycell.plans.guests import guest_master, read_table
from keycell.tables import catalog, keyed

COLUMNS = ["ID", "A", "b", "C"]
SCHEMA = "ID string, A string, b string, C string"
CHANGES = "change_id bigint, batch_id bigint, ts timestamp_ntz, op string, ID string, fields array<struct<name: string, value: string>>"


def _log(seed, n=400):
    """Made-up changes of a few keys, one of them hot, with repeats and entries to reject."""
    draw = random.Random(seed)
    out = []
    for i in range(n):
        key = draw.choice(["hot"] * 6 + ["k1", "k2", "k3", None])
        op = draw.choice(["UPSERT"] * 7 + ["DELETE", "DELETE", "MERGE"])
        names = draw.choices(["A", "a", "B", "c", "ID", "nickname"], [5, 2, 5, 5, 1, 0.3], k=draw.randint(0, 3))
        fields = [(name, draw.choice(["x", "y", "", None])) for name in names]
        out.append((10 * i + 3, 0, None, op, key, None if op == "DELETE" else fields))
    return out + out[::9]


def _as_dicts(log):
    return [dict(change_id=c[0], op=c[3], ID=c[4], fields=[dict(name=n, value=v) for n, v in c[5] or []]) for c in log]


def _versions(rows, changes, columns):
    """All versions of all rows, by folding one change after another."""
    state = {r["ID"]: dict(r) for r in rows}
    begun = {k: None for k in state}
    out = []
    for change in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: c["change_id"]):
        key, at = change["ID"], change["change_id"]
        old = state.get(key)
        new = fold_changes([old] if old else [], [change], columns).get(key)
        if new != old:
            if old:
                out.append((key, begun[key], at, *[old[c] for c in columns[1:]]))
            begun[key] = at
        if new:
            state[key] = new
        else:
            state.pop(key, None)
    return out + [(k, begun[k], None, *[r[c] for c in columns[1:]]) for k, r in state.items()]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("blocks", [1, 7])
def test_history_equals_fold(spark, scratch, blocks):
    log, rows = _log(1), [("hot", "", None, "x"), ("idle", None, "y", "")]
    got = table_history(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(log, CHANGES).repartition(3), f"{scratch}/turns", blocks=blocks
    )
    assert got.columns == ["ID", "valid_from", "valid_to", "A", "b", "C"]
    assert _sorted(got.collect()) == _sorted(_versions([dict(zip(COLUMNS, r)) for r in rows], _as_dicts(log), COLUMNS))


def test_history_of_guests_equals_fold(spark, scratch):
    d = data_dir("odd")
    master, changes = guest_master(spark, d), read_table(spark, d, "keyed_changes")
    expected = _versions([r.asDict() for r in master.collect()], [r.asDict(True) for r in changes.collect()], GUEST_KEYED_COLUMNS)
    assert _sorted(table_history(master, changes, f"{scratch}/turns").collect()) == _sorted(expected)


def test_history_of_repeated_and_missing_keys(spark, scratch):
    rows = spark.createDataFrame([("k", "1", "", None), ("k", "1", "", None), (None, "x", None, None), ("idle", None, "", "z")], SCHEMA)
    log = [(1, 0, None, "UPSERT", "k", [("A", "2")]), (2, 0, None, "UPSERT", None, [("A", "3")]), (3, 0, None, "DELETE", "k", None)]
    got = table_history(rows, spark.createDataFrame(log, CHANGES), f"{scratch}/turns", blocks=2)
    before = ("k", None, 1, "1", "", None)
    assert _sorted(got.collect()) == _sorted([before, before, ("k", 1, 3, "2", "", None), ("idle", None, None, None, "", "z")])


def test_versions_are_not_sorted_again_to_find_their_ends(spark, scratch):
    rows = spark.createDataFrame([("k", "1", "", None)], SCHEMA)
    got = table_history(rows, spark.createDataFrame(_log(5), CHANGES), f"{scratch}/turns")
    # The values of the columns (v0 is A) pass through no window, so a join by size alone decides if they are shuffled.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 1 and "lead(" not in plan


def test_history_without_changes_is_the_table(spark, scratch):
    rows = spark.createDataFrame([("a", "1", None, "")], SCHEMA)
    none = spark.createDataFrame([], CHANGES)
    assert [tuple(r) for r in table_history(rows, none, f"{scratch}/one").collect()] == [("a", None, None, "1", None, "")]
    assert table_history(rows.limit(0), none, f"{scratch}/none").count() == 0


def test_changes_between_versions_lead_from_one_to_the_other(spark, scratch):
    old = [(str(i), "a", None if i % 2 else "", "c") for i in range(60)]
    new = [*old[5:50], ("50", "a", "", "d"), ("51", None, "", "c"), ("52", "a", None, "c"), ("90", None, None, None), ("91", "", None, "x")]
    name = f"versions_{uuid.uuid4().hex}"
    keyed.create_keyed_table(spark, name, spark.createDataFrame(old, SCHEMA).schema, ["ID"], scratch)
    for rows in (old, new):
        keyed.replace_contents(spark, name, spark.createDataFrame(rows, SCHEMA))
    got = {r.ID: (r.op, None if r.fields is None else [tuple(f) for f in r.fields]) for r in keyed.changes_between(spark, name, 1, 2).collect()}
    assert got == {
        **{str(i): ("DELETE", None) for i in [*range(5), *range(53, 60)]}, "50": ("UPSERT", [("C", "d")]), "51": ("UPSERT", [("A", None), ("b", "")]),
        "52": ("UPSERT", [("b", None)]), "90": ("UPSERT", []), "91": ("UPSERT", [("A", ""), ("C", "x")]),
    }
    assert keyed.changes_between(spark, name, 2, 2).count() == 0
    with pytest.raises(ValueError):
        keyed.changes_between(spark, name, 1, 9)
    assert [catalog.version_of(f) for f in catalog.version_folders(spark, name)] == [1, 2]
