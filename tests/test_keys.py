"""Row keys, key hashes, blanks, regions and buckets on hand-made rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keycell.columns import GUEST_COLUMNS
from keycell.functions.keys import (
    bytes_hash, hashed_rowkey, int_key_bytes, key_text, natural_rowkey, string_hash,
    uint32_bytes, uint32_key_bytes_hash,
)
from keycell.functions.values import blank_to_empty, is_blank
from keycell.operators.layout import bucket_of, files_per_region_bound, region_of

START_KEYS_4 = [b"", b"\x40", b"\x80", b"\xc0"]


def jvm_string_hash(s: str) -> int:
    """Reference: 31-fold over UTF-16 code units, modulo 2**32 (unsigned)."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h


def signed_bytes_hash(b: bytes) -> int:
    h = 1
    for x in b:
        h = (31 * h + (x - 256 if x >= 128 else x)) % 2**32
    return h


def test_hashed_key_golden_rows(spark):
    # Made-up guest key parts, including a collision pair, CJK, an emoji and NULLs.
    rows = [
        ("1", "Aa", "00123", "F8CFAEA1", 3, 1),
        ("1", "BB", "00123", "F8CFAEA1", 3, 1),
        ("2", None, None, "83C91DC0", 2, 0),
        ("3", "上海", "200000", "2A674B5E", 0, 1),
        (None, None, None, "8520BE15", 2, 1),
        ("10", "\U0001F600", "", "003207C2", 0, 0),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "ID string, ADDRESS string, ZIP string")
    out = df.select(
        F.hex(hashed_rowkey("ID", "ADDRESS", "ZIP")).alias("k"),
        region_of(hashed_rowkey("ID", "ADDRESS", "ZIP"), START_KEYS_4).alias("region"),
        bucket_of(hashed_rowkey("ID", "ADDRESS", "ZIP"), 2).alias("bucket"),
    ).collect()
    assert [(r["k"], r["region"], r["bucket"]) for r in out] == [r[3:] for r in rows]


def test_string_hash_matches_utf16_definition(spark):
    rnd = random.Random(7)
    alphabet = "aZ09 \t　 上海é\U0001F600\U00010348"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(300)]
    texts.append("x" * 5000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.pmod(string_hash("t").cast("bigint"), F.lit(2**32))).collect()]
    assert got == [jvm_string_hash(t) for t in texts]


def test_key_text_writes_null_parts(spark):
    df = spark.createDataFrame([(None, "a", None)], "ID string, ADDRESS string, ZIP string")
    assert df.select(key_text("ID", "ADDRESS", "ZIP")).first()[0] == "nullanull"


def test_region_boundaries(spark):
    keys = ["00000000", "3FFFFFFF", "40", "40000000", "7FFFFFFF", "80000000", "FFFFFFFF", ""]
    df = spark.createDataFrame([(k,) for k in keys], "h string").select(F.unhex("h").alias("k"))
    got = [r[0] for r in df.select(region_of("k", START_KEYS_4)).collect()]
    assert got == [0, 0, 1, 1, 1, 2, 3, 0]


def test_region_with_many_and_repeated_start_keys(spark):
    rnd = random.Random(3)
    starts = [b""] + sorted(bytes(rnd.randrange(256) for _ in range(rnd.randint(1, 3))) for _ in range(300))
    starts.insert(5, starts[5])
    keys = [bytes(rnd.randrange(256) for _ in range(rnd.randint(0, 4))) for _ in range(500)]
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "k binary")
    got = [r[0] for r in df.select(region_of("k", starts)).collect()]
    assert got == [sum(1 for s in starts[1:] if s <= k) for k in keys]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=12), min_size=1, max_size=20))
def test_bytes_hash_matches_definition(spark, keys):
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "k binary")
    got = [r[0] for r in df.select(bytes_hash("k")).collect()]
    assert got == [signed_bytes_hash(k) for k in keys]


def test_closed_form_bucket_hash_for_4_byte_keys(spark):
    rnd = random.Random(11)
    values = [rnd.randrange(-2**31, 2**31) for _ in range(200)] + [-2**31, 2**31 - 1, 0, -1]
    df = spark.createDataFrame([(v,) for v in values], "h int")
    out = df.select(bytes_hash(uint32_bytes("h")), uint32_key_bytes_hash("h")).collect()
    assert all(a == b for a, b in out)


def test_files_per_region_is_bounded():
    assert [files_per_region_bound(x) for x in (0, 2, 500)] == [1, 2, 128]


def test_blank_is_java_whitespace(spark):
    blank = ["", " ", "\t\n", "　", "  ", "\x1c\x1f", " "]
    not_blank = [" ", " a ", " ", " ", "\u0085", "x"]
    df = spark.createDataFrame([(v,) for v in blank + not_blank] + [(None,)], "v string")
    flags = [r[0] for r in df.select(is_blank("v")).collect()]
    assert flags == [True] * len(blank) + [False] * len(not_blank) + [True]
    kept = [r[0] for r in df.select(blank_to_empty("v")).collect()]
    assert kept == [""] * len(blank) + not_blank + [""]


def test_natural_keys(spark):
    df = spark.createDataFrame([("10", 1, -2), ("２", 300, 2**40)], "s string, i int, l bigint")
    out = df.select(
        F.hex(natural_rowkey("s")), F.hex(int_key_bytes("i", 4)), F.hex(int_key_bytes("l", 8))
    ).collect()
    assert out[0][:] == ("3130", "00000001", "FFFFFFFFFFFFFFFE")
    assert out[1][:] == ("EFBC92", "0000012C", "0000010000000000")


def test_null_natural_key_fails(spark):
    import pytest

    df = spark.createDataFrame([(None,)], "ID string")
    with pytest.raises(Exception):
        df.select(natural_rowkey("ID")).collect()


def test_guest_columns_are_33():
    assert len(GUEST_COLUMNS) == 33 and GUEST_COLUMNS[-1] == "ID"


def test_builtin_string_hash_equals_jvm_hash(spark):
    from keycell.functions.keys import string_hash_builtin

    rnd = random.Random(13)
    alphabet = "aZ09 \t　 上海é\U0001F600\U00010348"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts + ["nullnullnull"]], "t string")
    out = df.select(string_hash("t"), string_hash_builtin("t")).collect()
    assert all(a == b for a, b in out)
    spark.conf.set("spark.keycell.stringHash", "builtin")
    try:
        row = spark.createDataFrame([("1", "Aa", "00123")], "ID string, ADDRESS string, ZIP string")
        assert row.select(F.hex(hashed_rowkey("ID", "ADDRESS", "ZIP"))).first()[0] == "F8CFAEA1"
    finally:
        spark.conf.unset("spark.keycell.stringHash")
