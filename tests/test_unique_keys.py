"""Candidate keys against a search of all column sets."""

from __future__ import annotations

import itertools
import random

import pytest

from keycell.operators import unique_keys
from keycell.operators.unique_keys import candidate_keys, smallest_unrefuted


def _brute_force(rows, columns):
    rows = {tuple("NaN" if v != v else v for v in r) for r in rows}
    found = []
    for size in range(1, len(columns) + 1):
        for own in itertools.combinations(range(len(columns)), size):
            if not any(set(k) <= set(own) for k in found) and len({tuple(r[i] for i in own) for r in rows}) == len(rows):
                found.append(own)
    return sorted((sorted(columns[i] for i in k), any(r[i] is None for r in rows for i in k)) for k in found)


@pytest.mark.parametrize("seed", range(4))
def test_keys_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    sizes = [2, 5, 9, 14, 3]
    rows = [tuple(draw.choice([None, float("nan"), *map(float, range(n))]) for n in sizes) for _ in range(40 + 80 * (seed % 2))]
    columns = ["b", "A.x", "c", "low", "high"]
    df = spark.createDataFrame(rows + rows[:5], ", ".join(f"`{c}` double" for c in columns))
    for sampled in (15, 1000):
        assert sorted((r.key_columns, r.has_nulls) for r in candidate_keys(df, sampled).collect()) == _brute_force(rows, columns)


def test_keys_are_the_same_when_the_table_is_searched_in_parts(spark, monkeypatch):
    draw = random.Random(7)
    rows = [(i // 3, i % 3, draw.randrange(40), None if i % 7 else i) for i in range(240)]
    monkeypatch.setattr(unique_keys, "PART_ROWS", 80)
    monkeypatch.setattr(unique_keys, "TASK_TESTS", 100)
    df = spark.createDataFrame(rows + rows[:9], "a int, b int, c int, d int")
    assert sorted((r.key_columns, r.has_nulls) for r in candidate_keys(df, 20).collect()) == _brute_force(rows, list("abcd"))
    assert spark.conf.get(unique_keys.CLEANUP) == "false"


def test_sets_are_grouped_by_a_column_with_many_values():
    assert unique_keys._groups([0b011, 0b110, 0b101], [0.5, 0.001, 0.002]) == [[0b011, 0b110], [0b101]]


def test_each_column_is_a_key_of_a_single_row(spark):
    df = spark.createDataFrame([("x", None)] * 3, "a string, b int")
    assert sorted(map(tuple, candidate_keys(df).collect())) == [(["a"], False), (["b"], True)]
    assert candidate_keys(df.limit(0)).count() == 2


def test_smallest_unrefuted_sets():
    assert sorted(smallest_unrefuted(3, [0b011, 0b101])) == [0b110]
    assert sorted(smallest_unrefuted(3, [0b001, 0b010, 0b100])) == [0b011, 0b101, 0b110]
