"""Catalog tables as load sources: columnar (ORC, Parquet) and row-columnar (RCFile).

Sources are read by table name, so the catalog supplies schema and location and Spark prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.tables.storage import quote_ident, sql_string


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a catalog table, optionally projected to an ordered list of columns."""
    df = spark.table(name)
    return project_columns(df, columns) if columns else df


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by exact name, in the given order; an unknown name is an error.

    Names are compared exactly, so a lower-case name does not pick an upper-case column.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.select(*[F.col(quote_ident(c)) for c in columns])


def select_qualifiers(df: DataFrame, key: str, include_key: bool = False) -> DataFrame:
    """The columns that become cells, sorted by name in code-point order.

    With ``include_key`` the key column is kept and sorts among the others; otherwise it is
    left out wherever it stands.
    """
    names = sorted(c for c in df.columns if include_key or c != key)
    return df.select(*[F.col(quote_ident(c)) for c in names])


def conform_strings(df: DataFrame) -> DataFrame:
    """Every column as text: decimal integers, 'true'/'false', NULL kept NULL."""
    return df.select(*[F.col(quote_ident(c)).cast("string").alias(c) for c in df.columns])


def save_as_table(df: DataFrame, name: str, fmt: str, location: str) -> None:
    """Store a DataFrame as an external catalog table in a data-source format (orc, parquet)."""
    df.write.format(fmt).option("path", location).mode("errorifexists").saveAsTable(name)


def hive_support(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def save_as_rcfile_table(df: DataFrame, name: str, location: str) -> None:
    """Store a DataFrame as a Hive RCFile table (needs a session with Hive support)."""
    spark = df.sparkSession
    if not hive_support(spark):
        raise RuntimeError(
            "RCFile tables need a SparkSession built with enableHiveSupport()"
        )
    ddl = ", ".join(f"{quote_ident(c)} {t}" for c, t in df.dtypes)
    spark.sql(
        f"CREATE TABLE {quote_ident(name)} ({ddl}) STORED AS RCFILE LOCATION {sql_string(location)}"
    )
    df.write.insertInto(name)
