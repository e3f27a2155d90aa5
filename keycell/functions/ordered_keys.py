"""Row keys of several typed columns that sort like the columns and can be read back.

A key is the UTF-8 text of its fields, each followed by the characters 0 and 1. A NULL field is
empty. Text follows a character 1, with each character 0 in it written as 0 and 2, so neither the
end mark nor a shorter text can be mistaken for anything else. Numbers and times are 16 hexadecimal
digits of a 64-bit value whose sign is flipped, so that negative ones come first. Keys compared as
unsigned bytes therefore stand in the order of the column values, NULL first, and all keys that
share their first columns form one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "\x00\x01"
SIGN = -(1 << 63)
DAY = 86_400_000_000  # microseconds
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _to_long(value: Column, kind: T.DataType) -> Column:
    """A 64-bit integer that sorts like the value."""
    if isinstance(kind, WHOLE):
        return value.cast("bigint")
    if isinstance(kind, T.BooleanType):
        return value.cast("int").cast("bigint")
    if isinstance(kind, T.DateType):
        return F.unix_date(value).cast("bigint")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(value)
    if isinstance(kind, T.TimestampNTZType):  # by its parts, so that no time zone plays a role
        seconds = F.hour(value) * 3600 + F.minute(value) * 60 + F.extract(F.lit("SECOND"), value)
        return F.unix_date(value.cast("date")).cast("bigint") * DAY + (seconds * 1_000_000).cast("bigint")
    if isinstance(kind, T.DecimalType) and kind.precision <= 18:
        return (value.cast(T.DecimalType(38, kind.scale)) * (10**kind.scale)).cast("bigint")
    if isinstance(kind, (T.DoubleType, T.FloatType)):  # the bits of negative numbers sort backwards
        bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), F.coalesce(value.cast("double"), F.lit(0.0)) + 0.0).cast("bigint")
        return F.when(value.isNotNull(), F.when(bits < 0, F.bitwise_not(bits).bitwiseXOR(F.lit(SIGN))).otherwise(bits))
    raise TypeError(f"no ordered key for columns of type {kind.simpleString()}")


def _from_long(n: Column, kind: T.DataType) -> Column:
    """The value that ``_to_long`` turned into ``n``."""
    if isinstance(kind, T.DateType):
        return F.date_from_unix_date(n.cast("int"))
    if isinstance(kind, T.TimestampType):
        return F.timestamp_micros(n)
    if isinstance(kind, T.TimestampNTZType):
        return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.expr("INTERVAL '0.000001' SECOND") * n
    if isinstance(kind, T.DecimalType):
        return (n.cast(T.DecimalType(19, 0)) / F.lit(10**kind.scale).cast(T.DecimalType(19, 0))).cast(kind)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        bits = F.when(n < 0, F.bitwise_not(n.bitwiseXOR(F.lit(SIGN)))).otherwise(n)
        return F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), F.coalesce(bits, F.lit(0).cast("bigint"))).cast(kind)
    return n.cast(kind)


def ordered_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Binary row key of ``rows`` made of the named columns, in their order.

    Text, binary values, whole numbers, floating-point numbers, decimals of up to 18 digits,
    booleans, dates and timestamps can be parts. -0.0 counts as 0.0, and NaN is the greatest number.
    """
    fields = []
    for name in columns:
        kind, value = rows.schema[name].dataType, rows[f"`{name}`"]
        if isinstance(kind, (T.StringType, T.BinaryType)):
            text = F.hex(value) if isinstance(kind, T.BinaryType) else value
            field = F.concat(F.lit("\x01"), F.replace(text, F.lit("\x00"), F.lit("\x00\x02")))
        else:
            field = F.lpad(F.hex(_to_long(value, kind).bitwiseXOR(F.lit(SIGN))), 16, "0")
        fields += [F.coalesce(field, F.lit("")), F.lit(END)]
    return F.encode(F.concat(*fields), "UTF-8")


def key_columns(rowkey: Column, fields: Sequence[T.StructField]) -> list[Column]:
    """The columns that ``ordered_key`` put into a row key, with their names and types."""
    parts = F.split(F.decode(rowkey, "UTF-8"), END)
    out = []
    for i, field in enumerate(fields):
        part = F.get(parts, F.lit(i))
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            value = F.replace(F.substring(part, 2, (1 << 31) - 1), F.lit("\x00\x02"), F.lit("\x00"))
            value = F.unhex(value) if isinstance(field.dataType, T.BinaryType) else value
        else:
            value = _from_long(F.conv(part, 16, -10).cast("bigint").bitwiseXOR(F.lit(SIGN)), field.dataType)
        out.append(F.when(part != "", value).alias(field.name))
    return out
