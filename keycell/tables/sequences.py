"""Stored sequences: a small catalog table of sequence definitions and positions.

Columns: seq_name, start_with, increment_by, min_value, max_value, cycle, cache_size,
current_value (the last value handed out, NULL if none). A reservation writes the advanced
position first and only then are the values used, so a load that fails afterwards never
causes a value to be handed out twice (it may leave a gap, as a sequence cache does).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keycell.operators.sequences import SequenceSpec
from keycell.tables import catalog

SEQUENCE_DDL = (
    "seq_name STRING NOT NULL, start_with BIGINT, increment_by BIGINT, min_value BIGINT, "
    "max_value BIGINT, cycle BOOLEAN, cache_size INT, current_value BIGINT"
)


def create_sequence_table(spark: SparkSession, name: str, root: str) -> bool:
    """Create an empty sequence table unless it exists."""
    return catalog.create_external_table(spark, name, SEQUENCE_DDL, root, "sequences", {})


def read_sequence(spark: SparkSession, table: str, seq_name: str) -> SequenceSpec:
    rows = spark.table(table).filter(F.col("seq_name") == seq_name).collect()
    if len(rows) != 1:
        raise ValueError(f"sequence {seq_name} not found in {table}")
    return SequenceSpec.from_row(rows[0])


def create_sequence(
    spark: SparkSession, table: str, seq_name: str, start_with: int = 1, increment_by: int = 1,
    min_value: int = 1, max_value: int = 2**63 - 1, cycle: bool = False, cache_size: int = 1,
) -> bool:
    """Add a fresh sequence unless one of that name exists (whose position is then kept)."""
    current = spark.table(table)
    if current.filter(F.col("seq_name") == seq_name).limit(1).count():
        return False
    SequenceSpec(seq_name, start_with, increment_by, min_value, max_value, cycle)
    row = spark.createDataFrame(
        [(seq_name, start_with, increment_by, min_value, max_value, cycle, cache_size, None)],
        SEQUENCE_DDL.replace(" NOT NULL", ""),
    )
    catalog.write_new_version(spark, table, current.unionByName(row))
    return True


def drop_sequence(spark: SparkSession, table: str, seq_name: str) -> bool:
    """Remove a sequence; recreating it afterwards starts it afresh. Missing is no error."""
    current = spark.table(table)
    if not current.filter(F.col("seq_name") == seq_name).limit(1).count():
        return False
    catalog.write_new_version(spark, table, current.filter(F.col("seq_name") != seq_name))
    return True


def reserve(spark: SparkSession, table: str, seq_name: str, n: int) -> SequenceSpec:
    """Reserve the next ``n`` values: store the advanced position, return the position before.

    Draw i (0-based) of the reservation is ``spec.value_at(i)`` of the returned spec.
    """
    spec = read_sequence(spark, table, seq_name)
    after = spec.advanced(n)
    if n > 0:
        current = spark.table(table)
        updated = current.withColumn(
            "current_value",
            F.when(F.col("seq_name") == seq_name, F.lit(after.current_value).cast("bigint"))
            .otherwise(F.col("current_value")),
        )
        catalog.write_new_version(spark, table, updated)
    return spec
