"""Column expressions used by the operators. All are built-in Spark expressions."""

from keycell.functions.keys import (
    bytes_hash,
    hashed_rowkey,
    int_key_bytes,
    key_text,
    natural_rowkey,
    string_hash,
    uint32_bytes,
)
from keycell.functions.values import (
    blank_to_empty,
    empty_to_null,
    is_blank,
    to_text,
    utf8_or_empty,
)

__all__ = [
    "bytes_hash", "hashed_rowkey", "int_key_bytes", "key_text", "natural_rowkey",
    "string_hash", "uint32_bytes", "blank_to_empty", "empty_to_null", "is_blank", "to_text",
    "utf8_or_empty",
]
