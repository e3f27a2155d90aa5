"""Column layouts shared by the jobs."""

from pyspark.sql import types as T

# The 33 columns of a guest registration record, in source order. DESCRIOT is the source's
# own spelling. ID, the natural row key, comes last in the source table.
GUEST_COLUMNS = [
    "NAME", "CARDNO", "DESCRIOT", "CTFTP", "CTFID", "GENDER", "BIRTHDAY", "ADDRESS", "ZIP",
    "DIRTY", "DISTRICT1", "DISTRICT2", "DISTRICT3", "DISTRICT4", "DISTRICT5", "DISTRICT6",
    "FIRSTNM", "LASTNM", "DUTY", "MOBILE", "TEL", "FAX", "EMAIL", "NATION", "TASTE",
    "EDUCATION", "COMPANY", "CTEL", "CADDRESS", "CZIP", "FAMILY", "VERSION", "ID",
]

GUEST_KEY = "ID"

# The keyed table holds the same columns with the primary key first.
GUEST_KEYED_COLUMNS = [GUEST_KEY] + [c for c in GUEST_COLUMNS if c != GUEST_KEY]

# Columns of the hashed row key: ID, ADDRESS and ZIP concatenated.
HASHED_KEY_PARTS = ["ID", "ADDRESS", "ZIP"]

GUEST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in GUEST_COLUMNS])
GUEST_KEYED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), c != GUEST_KEY) for c in GUEST_KEYED_COLUMNS]
)

# One cell of a wide-column table.
CELL_COLUMNS = ["rowkey", "family", "qualifier", "value"]
CELL_SCHEMA = T.StructType([
    T.StructField("rowkey", T.BinaryType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("qualifier", T.StringType(), False),
    T.StructField("value", T.BinaryType(), False),
])

DEFAULT_FAMILY = "info"
