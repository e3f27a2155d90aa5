"""Keyed tables: relations with a non-NULL primary key, written by upsert.

A keyed table is an external Parquet catalog table. Its key columns are recorded in the table
properties. Every mutation (upsert, delete, change application) computes the complete next
contents with a join on the key and swaps them in atomically (see ``tables.catalog``), so the
table is never left half written and re-running a failed mutation is safe.

Upsert rules:

* rows are matched on the key exactly (no trimming or case folding of key values);
* batch columns are matched to table columns by name ignoring case;
* supplied columns overwrite, even with NULL; omitted columns keep their value; a new key gets
  NULL in omitted columns;
* an empty string is stored as NULL;
* within one batch, the row greatest by the given order (then by its values) wins a key;
* a NULL or empty key is an error for value upserts and is quarantined by loaders.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycell.functions.values import column, empty_to_null
from keycell.operators.dedupe import greatest_per_key
from keycell.tables import catalog
from keycell.tables.storage import quote_ident, remove_own_folder, run_folder

PROP_KEY = "keycell.primary_key"
KIND = "keyed"
KEY_RANGES = 1024  # of hashed keys, whose digests are compared before any rows are


def create_keyed_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    key: Sequence[str],
    root: str,
    buckets: int | None = None,
) -> bool:
    """Create a keyed table unless it exists; returns True if it was created.

    Key columns are declared NOT NULL and recorded with the table. Creating an existing table
    changes nothing. With ``buckets`` the table is bucketed on its key: upserts, deletes and
    change logs then join against it without shuffling the table, only the batch.
    """
    key = list(key)
    names = [f.name for f in schema.fields]
    missing = [k for k in key if k not in names]
    if missing:
        raise ValueError(f"key columns {missing} are not in the schema")
    ddl = ", ".join(
        f"{quote_ident(f.name)} {f.dataType.simpleString()}"
        + (" NOT NULL" if f.name in key else "")
        for f in schema.fields
    )
    return catalog.create_external_table(
        spark, name, ddl, root, KIND, {PROP_KEY: ",".join(key)},
        clustered_by=key if buckets else None, buckets=buckets,
    )


def key_columns(spark: SparkSession, name: str) -> list[str]:
    props = catalog.table_properties(spark, name)
    if PROP_KEY not in props:
        raise ValueError(f"{name} is not a keyed table")
    return props[PROP_KEY].split(",")


def scan_keyed_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a keyed table, as stored."""
    return spark.table(name)


def _match_columns(target_columns: Sequence[str], batch_columns: Sequence[str]) -> dict[str, str]:
    """Map batch column names to target names ignoring case; unknown names are an error."""
    by_lower = {c.lower(): c for c in target_columns}
    mapping = {}
    for c in batch_columns:
        if c.lower() not in by_lower:
            raise ValueError(f"batch column {c!r} matches no table column")
        if by_lower[c.lower()] in mapping.values():
            raise ValueError(f"batch column {c!r} is supplied twice")
        mapping[c] = by_lower[c.lower()]
    return mapping


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    supplied: Sequence[str],
) -> DataFrame:
    """Next contents of a keyed table after upserting ``batch`` (one row per key).

    ``batch`` has the key columns and the ``supplied`` columns under target names. Supplied
    columns replace stored values (NULL included); other columns keep their values, or NULL
    for a new key. A full outer join on the key; both sides hold each key at most once.
    """
    key = list(key)
    hit = "__supplied"
    b = batch.select(*key, *supplied).withColumn(hit, F.lit(True))
    t = target.alias("t")
    joined = t.join(b.alias("b"), on=key, how="full_outer")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in supplied:
            out.append(F.when(F.col(f"b.{hit}"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def prepare_batch(
    target_columns: Sequence[str],
    key: Sequence[str],
    batch: DataFrame,
    order_by: Sequence[str] | None = None,
    unique: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Rename batch columns to target names, keep one row per key, store '' as NULL.

    The winner per key is chosen on the raw values: the greatest by ``order_by`` and then by
    the supplied values in the batch's column order. A ``unique`` batch has one row per key already.
    """
    mapping = _match_columns(target_columns, batch.columns)
    renamed = batch.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    key = list(key)
    absent = [k for k in key if k not in renamed.columns]
    if absent:
        raise ValueError(f"batch lacks key columns {absent}")
    in_batch_order = [mapping[c] for c in batch.columns if mapping[c] not in key]
    order = [mapping[o] if isinstance(o, str) else o for o in (order_by or [])]
    winners = renamed if unique else greatest_per_key(renamed, key, in_batch_order, order_by=order)
    supplied = [c for c in target_columns if c in in_batch_order]
    types = dict(winners.dtypes)
    stored = winners.select(
        *[F.col(k) for k in key],
        *[(empty_to_null(c) if types[c] == "string" else F.col(c)).alias(c) for c in supplied],
    )
    return stored, supplied


def upsert_rows(
    spark: SparkSession,
    name: str,
    batch: DataFrame,
    order_by: Sequence[str] | None = None,
) -> str:
    """Upsert a batch matched to the table by column name (ignoring case).

    The batch may supply only some columns. A NULL key fails the write and leaves the table
    unchanged. Returns the new version folder.
    """
    key = key_columns(spark, name)
    target = spark.table(name)
    winners, supplied = prepare_batch(target.columns, key, batch, order_by)
    return catalog.write_new_version(spark, name, merge_rows(target, _without_null_keys(winners, key), key, supplied))


def _without_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The same rows; a NULL in a key column fails the query.

    A filter keeps the key columns as they are, so rows already grouped by key stay so.
    """
    null = reduce(or_, [F.col(quote_ident(k)).isNull() for k in key])
    return rows.filter(F.when(null, F.raise_error(F.lit("NULL key")).cast("boolean")).otherwise(True))


def keep_greatest(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Next contents of a keyed table in which each key has its greatest row so far.

    Rows of the table and of ``batch`` (same columns, any number per key, no NULL keys) are
    compared by ``order`` and then by their other columns. Rows that arrive late or again change
    nothing, so a repeated batch does no harm.
    """
    rest = [*order, *[c for c in target.columns if c not in {*key, *order}]]
    best = greatest_per_key(batch, key, rest)
    new = best.select(*key, F.struct(*rest).alias("new"))
    old = target.select(*key, F.struct(*rest).alias("old"))
    joined = old.join(new, list(key), "full_outer").select(*key, F.greatest("old", "new").alias("row"))
    return joined.select(*[F.col(c) if c in key else F.col("row").getField(c).alias(c) for c in target.columns])


def _range_digests(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per range of hashed keys, a digest of its rows that doesn't depend on their order."""
    marked = [x for c in rows.columns for x in (column(c).isNull(), column(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *marked).cast("decimal(38,0)")).alias(f"s{seed}") for seed in (1, 2)]
    return rows.groupBy(_key_range(key).alias("range")).agg(F.struct(F.count("*"), *sums).alias("digest"))


def _key_range(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*map(column, key)), F.lit(KEY_RANGES)).cast("int")


def changes_between(spark: SparkSession, name: str, old: int, new: int) -> DataFrame:
    """The upserts and deletes that turn one stored version of a keyed table into another one.

    One row per key whose rows differ: the key columns, ``op`` (UPSERT or DELETE) and ``fields``, the
    ``(name, value)`` pairs that differ, as text, in the order of the names. A new key has its
    non-NULL columns; for a DELETE ``fields`` is NULL. Ranges of keys with equal digests hold the same
    rows and are left out of the comparison.
    """
    key = key_columns(spark, name)
    stored = {catalog.version_of(folder): folder for folder in catalog.version_folders(spark, name)}
    if missing := {old, new} - set(stored):
        raise ValueError(f"{name} has no stored version {sorted(missing)}")
    schema = spark.table(name).schema
    before, after = (spark.read.schema(schema).parquet(stored[v]) for v in (old, new))
    digests = _range_digests(before, key).join(_range_digests(after, key).withColumnRenamed("digest", "other"), "range", "full_outer")
    differing = [r["range"] for r in digests.filter(~F.col("digest").eqNullSafe(F.col("other"))).select("range").collect()]
    others = sorted(f.name for f in schema if f.name not in key)
    row = F.struct(*[column(c).cast("string").alias(c) for c in others], F.lit(True).alias("there"))
    before, after = (
        rows.filter(_key_range(key).isin(differing)).select(*map(column, key), row.alias(side))
        for rows, side in ((before, "old"), (after, "new"))
    )

    def field(c: str) -> Column:
        a, b = F.col("old").getField(c), F.col("new").getField(c)
        return F.when(~a.eqNullSafe(b), F.struct(F.lit(c).alias("name"), b.alias("value")))

    fields = F.filter(F.array(*[field(c) for c in others]), lambda f: f.isNotNull())
    gone, fresh = F.col("new").isNull(), F.col("old").isNull()
    return (
        before.join(after, key, "full_outer").filter(gone | fresh | ~F.col("old").eqNullSafe(F.col("new")))
        .select(*map(column, key), F.when(gone, "DELETE").otherwise("UPSERT").alias("op"), F.when(~gone, fields).alias("fields"))
    )


def upsert_values(spark: SparkSession, name: str, tuples: DataFrame) -> str:
    """Upsert full rows given by position: the i-th value goes to the i-th table column.

    A batch with another number of values than the table has columns is an error and loads
    nothing; so is a NULL key. Per key the greatest tuple wins.
    """
    target_columns = spark.table(name).columns
    if len(tuples.columns) != len(target_columns):
        raise ValueError(
            f"tuples have {len(tuples.columns)} values, {name} has {len(target_columns)} columns"
        )
    return upsert_rows(spark, name, tuples.toDF(*target_columns))


def delete_where(spark: SparkSession, name: str, predicate: str) -> str:
    """Delete the rows for which a SQL predicate is true; FALSE or NULL rows stay."""
    target = spark.table(name)
    keep = target.filter(~F.coalesce(F.expr(predicate), F.lit(False)))
    return catalog.write_new_version(spark, name, keep)


def erase_rows(spark: SparkSession, name: str, keys: DataFrame) -> tuple[DataFrame, list[str]]:
    """Remove the rows with these keys from every stored version, and the files that held them.

    ``keys`` has the table's key columns and must not depend on the table's files. Returns the keys
    found, with ``versions``, the number of versions that held each, and the folders of earlier runs that
    still hold such rows and are no longer used (see ``catalog.replace_versions``). Versions without any
    of the keys keep their files.
    """
    key = key_columns(spark, name)
    keys = keys.select(*map(column, key)).distinct()
    hits, path = catalog.rows_of_versions(spark, name).select("version", *map(column, key)).join(keys, key), run_folder(spark, "erased")
    hits.write.parquet(path)
    found = spark.read.schema(hits.schema).parquet(path)
    touched = {r[0] for r in found.select("version").distinct().collect()}
    schema = spark.table(name).schema
    rest = {
        folder: spark.read.schema(schema).parquet(folder).join(keys, key, "left_anti").select(*map(column, schema.names))
        for folder in catalog.version_folders(spark, name) if catalog.version_of(folder) in touched
    }
    left = catalog.replace_versions(spark, name, rest, cluster=True) if rest else []
    return found.groupBy(*map(column, key)).agg(F.count_distinct("version").alias("versions")), left


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table and the data folders this package wrote for it. Missing is no error.

    Returns whether the table existed.
    """
    if not catalog.table_exists(spark, name):
        return False
    props = catalog.table_properties(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(name)}")
    if catalog.PROP_ROOT in props:
        remove_own_folder(spark, props[catalog.PROP_ROOT])
    return True


def replace_contents(spark: SparkSession, name: str, rows: DataFrame) -> str:
    """Make ``rows`` the whole contents of a keyed table (an initial load or a rebuild).

    A NULL key fails the write with the table unchanged.
    """
    key = key_columns(spark, name)
    cols = spark.table(name).columns
    return catalog.write_new_version(spark, name, _without_null_keys(rows.select(*cols), key), cluster=True)
