"""Keys that sort like their columns, frequent prefixes, regions by size, and sequence audits."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keycell.functions.ordered_keys import key_columns, ordered_key
from keycell.operators import key_ranges
from keycell.operators.key_ranges import evenly_sized_start_keys, hot_prefixes
from keycell.operators.sequences import SequenceSpec, audit_draws


def test_composite_keys_sort_and_read_back(spark):
    rnd = random.Random(5)
    texts = [None, "", "\x00", "\x00\x01", "\x01", "a", "a\x00", "a\x00\x01", "a\x01", "ab", "é", "￿", "😀"]
    times = [None, *(datetime.datetime(y, 3, 31, 2, 30, 5, u) for y in (1901, 1969, 1970, 2024) for u in (0, 1, 999_999))]
    rows = [
        (rnd.choice(texts), rnd.choice([None, 0, -1, 1, 2**63 - 1, -(2**63)]), rnd.choice(times),
         rnd.choice([None, 0.0, -1.5, 1.5, -1e300, 1e-300, float("inf")]), rnd.choice([None, b"", b"\x00", b"\xff\x01"]),
         rnd.choice([None, datetime.date(1960, 1, 2), datetime.date(2030, 1, 2)]), rnd.choice([None, True, False]))
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "s STRING, n BIGINT, t TIMESTAMP_NTZ, x DOUBLE, b BINARY, d DATE, f BOOLEAN")
    keys = df.select(F.struct("*").alias("row"), ordered_key(df, df.columns).alias("rowkey"))
    found = keys.select("row", "rowkey", F.struct(*key_columns(F.col("rowkey"), df.schema.fields)).alias("back")).collect()
    assert all(r["row"] == r["back"] for r in found)

    def place(row):
        return [(v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0) for v in row]

    assert [r["row"] for r in sorted(found, key=lambda r: bytes(r["rowkey"]))] == sorted((r["row"] for r in found), key=place)


def test_composite_keys_take_decimals_and_refuse_maps(spark):
    df = spark.sql("SELECT CAST(x AS DECIMAL(18, 3)) AS x FROM VALUES (-999999999999999.999), (-0.001), (0), (12.5) AS t(x)")
    keys = df.select("x", ordered_key(df, ["x"]).alias("k")).orderBy("k")
    rows = keys.select("x", key_columns(F.col("k"), df.schema.fields)[0].alias("back")).collect()
    assert [r["x"] for r in rows] == sorted(r["x"] for r in rows) == [r["back"] for r in rows]
    with pytest.raises(TypeError):
        ordered_key(spark.sql("SELECT map(1, 2) AS m"), ["m"])


def prefixes_by_hand(keys):
    counts, whole = Counter(k[: i + 1] for k in keys for i in range(len(k))), Counter(keys)
    n = sum(1 for k in keys if k)
    return {(p, c, whole[p]) for p, c in counts.items() if c * 100 >= n}


def test_hot_prefixes(spark, scratch):
    rnd = random.Random(6)
    keys = [bytes(rnd.choices([0, 97, 98, 255], [1, 5, 2, 2], k=rnd.randint(0, 9))) for _ in range(3000)]
    keys += [b"\xff\xff"] * 400 + [b"one key with many writes"] * 1500
    for name, some in {"many": keys, "one": [b"ab"], "none": [b""]}.items():
        df = spark.createDataFrame([(bytearray(k),) for k in some] + [(None,)], "rowkey BINARY")
        found = hot_prefixes(df, f"{scratch}/{name}").collect()
        assert len(found) == len(set(found))
        assert {(bytes(r[0]), r[1], r[2]) for r in found} == prefixes_by_hand(some)


def regions_by_hand(sizes, regions):
    """Try every choice of start keys, then fill regions up to the least size found."""
    least = min(
        max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
        for n in range(regions) for cuts in combinations(range(1, len(sizes)), n)
    )
    starts, size = [], 0
    for i, s in enumerate(sizes):
        size += s
        if size > least:
            starts.append(i)
            size = s
    return starts


@pytest.mark.parametrize("tried", [2, 256])
def test_regions_by_size(spark, scratch, monkeypatch, tried):
    monkeypatch.setattr(key_ranges, "SIZES", tried)
    rnd = random.Random(7)
    for case in range(3):
        sizes = [rnd.choice([0, 1, 7, 40, 5000, 10**6]) * rnd.randint(1, 99) for _ in range(13)]
        rows = [(bytearray([i * 19]), s) for i, s in enumerate(sizes)]
        df = spark.createDataFrame(rows, "rowkey BINARY, weight BIGINT")
        found = evenly_sized_start_keys(df, 4, f"{scratch}/{case}")
        assert found == [b"", *(bytes([i * 19]) for i in regions_by_hand(sizes, 4))]
    assert evenly_sized_start_keys(df.limit(0), 4, f"{scratch}/none") == [b""]


def test_sequence_audit(spark, scratch):
    spec = SequenceSpec("s", 10, 5, 10, 10_000, cycle=True)
    rnd, place, draws, expected = random.Random(8), 1900, [], set()
    for draw in range(0, 3000, 3):
        skipped = rnd.choice([0, 0, 0, 0, 2]) if draw else 0
        if skipped:
            first, last = ((place + d) % spec.lap * 5 + 10 for d in (1, skipped))
            expected.add(("gap", draw, first, last, skipped))
        place += skipped + 1
        draws.append((draw, place % spec.lap * 5 + 10))
    draws += [draws[7]] * 2 + [(None, 15), (4, None)]
    expected.add(("repeat", draws[7][0], draws[7][1], draws[7][1], 3))
    df = spark.createDataFrame(draws, "id BIGINT, n BIGINT").repartition(5)
    assert {tuple(r) for r in audit_draws(df, "id", "n", spec, f"{scratch}/draws").collect()} == expected
