"""Row-key expressions.

Two kinds of row key are produced:

* natural keys: the bytes of one column (UTF-8 for text, big-endian two's complement for
  integers);
* hashed keys: the 32-bit polynomial string hash (h = 31 * h + u over the UTF-16 code units u
  of the text, modulo 2**32) of a composite key text, written as 4 big-endian bytes. Hashed
  keys spread neighbouring guests over all regions of a pre-split table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_32 = 4294967296
TWO_31 = 2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*parts) -> Column:
    """Concatenate key parts as text with no separator; a NULL part is written as ``null``.

    Values are used raw: no trimming, case change or blank handling, so different triples can
    give the same text.
    """
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("null")) for p in parts])


# Session setting choosing how the string hash is computed: "jvm" (default) calls the JVM's
# String.hashCode through reflect; "builtin" folds the UTF-16 code units with built-in
# expressions, for platforms that do not allow reflect.
STRING_HASH_CONF = "spark.keycell.stringHash"


def string_hash(text) -> Column:
    """The 32-bit polynomial hash of a string over its UTF-16 code units, as a signed INT.

    This is exactly the JVM's ``String.hashCode``; ``reflect`` calls it inside the executor
    JVM, so no Python runs per row. A NULL text hashes to 0.
    """
    from pyspark.sql import SparkSession

    session = SparkSession.getActiveSession()
    if session is not None and session.conf.get(STRING_HASH_CONF, "jvm") == "builtin":
        return string_hash_builtin(text)
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), _col(text)).cast("int")


def string_hash_builtin(text) -> Column:
    """``string_hash`` from built-in expressions only: the UTF-16BE bytes of the text, four
    hex digits per code unit, folded as h = (31 * h + unit) mod 2**32. Slower (the fold is an
    interpreted higher-order function) but needs nothing beyond Spark SQL."""
    t = F.coalesce(_col(text), F.lit(""))
    hx = F.hex(F.encode(t, "UTF-16BE"))
    units = F.length(hx) / 4

    def step(acc, i):
        unit = F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint")
        return F.pmod(acc * 31 + unit, F.lit(TWO_32))

    folded = F.aggregate(
        F.sequence(F.lit(0), (units - 1).cast("int")), F.lit(0).cast("bigint"), step
    )
    unsigned = F.when(F.length(t) == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(unsigned >= TWO_31, unsigned - TWO_32).otherwise(unsigned).cast("int")


def uint32_bytes(h) -> Column:
    """A 32-bit integer as 4 big-endian bytes (negative values wrap to their unsigned form)."""
    unsigned = F.pmod(_col(h).cast("bigint"), F.lit(TWO_32))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def hashed_rowkey(*parts) -> Column:
    """Binary row key: the string hash of the composite key text, 4 bytes big-endian."""
    return uint32_bytes(string_hash(key_text(*parts)))


def int_key_bytes(n, width: int) -> Column:
    """An INT (width 4) or BIGINT (width 8) as big-endian two's-complement bytes."""
    if width not in (4, 8):
        raise ValueError("integer keys are 4 or 8 bytes wide")
    full = F.lpad(F.hex(_col(n).cast("bigint")), 16, "0")
    return F.unhex(F.substring(full, 17 - 2 * width, 2 * width))


def natural_rowkey(c, data_type: T.DataType | None = None) -> Column:
    """Row key from one column's own bytes.

    Strings give their UTF-8 bytes exactly as stored; INT and BIGINT give 4 or 8 big-endian
    bytes. A NULL key fails the query: an empty or missing row key cannot be stored.
    """
    col = _col(c)
    if isinstance(data_type, T.IntegerType):
        raw = int_key_bytes(col, 4)
    elif isinstance(data_type, T.LongType):
        raw = int_key_bytes(col, 8)
    else:
        raw = F.encode(col.cast("string"), "UTF-8")
    return F.when(col.isNull(), F.raise_error(F.lit("NULL row key"))).otherwise(raw)


def bytes_hash(key) -> Column:
    """The 31-fold hash of a byte array, seeded with 1, over signed bytes, wrapped to 32 bits.

    Returned as its unsigned value in [0, 2**32) as BIGINT. This is the hash a region
    partitioner uses to spread keys over the files of a region. Interpreted (a higher-order
    function), so evaluate it once per row key, not once per cell.
    """
    k = _col(key)
    hx = F.hex(k)
    n = F.length(k)

    def step(acc, i):
        b = F.conv(F.substring(hx, i * 2 + 1, 2), 16, 10).cast("bigint")
        signed = F.when(b >= 128, b - 256).otherwise(b)
        return F.pmod(acc * 31 + signed, F.lit(TWO_32))

    folded = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(1).cast("bigint"), step)
    return F.when(n == 0, F.lit(1).cast("bigint")).otherwise(folded)


def uint32_key_bytes_hash(h) -> Column:
    """``bytes_hash`` of the 4-byte key of a 32-bit value, in closed form (code-generated).

    Equal to ``bytes_hash(uint32_bytes(h))`` but cheap enough to run per cell.
    """
    u = F.pmod(_col(h).cast("bigint"), F.lit(TWO_32))
    acc = F.lit(31 ** 4).cast("bigint")
    for shift, power in ((24, 31 ** 3), (16, 31 ** 2), (8, 31), (0, 1)):
        b = F.shiftright(u, shift).bitwiseAND(255)
        signed = F.when(b >= 128, b - 256).otherwise(b)
        acc = acc + signed * power
    return F.pmod(acc, F.lit(TWO_32))
