"""DuckDB SQL stating what the read-only guest queries return, over the source tables
registered as views under their own names. The tests run each statement next to the Spark
query and compare the rows."""

from __future__ import annotations

from keycell.columns import GUEST_COLUMNS, GUEST_KEYED_COLUMNS

_OTHERS = [c for c in GUEST_COLUMNS if c != "ID"]

# Java whitespace (U+0009-000D, U+001C-0020, U+1680, U+2000-2006, U+2008-200A, U+2028, U+2029,
# U+205F, U+3000) as an RE2 class; a blank value is NULL or made only of these.
_BLANK_RE = (
    r"^[\x{9}-\x{D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]*$"
)


def _hash(text: str) -> str:
    """Unsigned 32-bit string hash over UTF-16 code units, as BIGINT."""
    units = (
        f"flatten(list_transform(string_split({text}, ''), lambda c: CASE WHEN unicode(c) > 65535 "
        "THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]::BIGINT[] "
        "ELSE [unicode(c)]::BIGINT[] END))"
    )
    return f"list_reduce([0::BIGINT] || {units}, lambda acc, u: (acc * 31 + u) % 4294967296)"


def _key_bytes(h: str) -> str:
    return f"unhex(lpad(hex({h}), 8, '0'))"


_KEY_TEXT = "coalesce(ID, 'null') || coalesce(ADDRESS, 'null') || coalesce(ZIP, 'null')"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches({c}, '{_BLANK_RE}'))"


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _region(key: str, table: str) -> str:
    return (
        f"(SELECT count(*) FROM region_splits r WHERE r.table_name = '{table}' "
        f"AND r.region_no > 0 AND r.start_key <= {key})::INTEGER"
    )


def _bucket(h: str, f: int) -> str:
    """(h' AND 0x7fffffff) mod f, h' the 31-fold byte hash (seed 1, signed bytes) of the
    4-byte key of h."""
    def signed(shift: int) -> str:
        b = f"(({h} >> {shift}) & 255)"
        return f"(CASE WHEN {b} >= 128 THEN {b} - 256 ELSE {b} END)"
    acc = f"(923521 + 29791 * {signed(24)} + 961 * {signed(16)} + 31 * {signed(8)} + {signed(0)})"
    return f"((({acc} % 4294967296 + 4294967296) % 4294967296 % 2147483648) % {f})::INTEGER"


COUNT_GUEST_ROWS = "SELECT count(*)::BIGINT AS row_count FROM guest_profiles"

GUEST_KEY_TEXT = f"SELECT ID, ADDRESS, ZIP, {_KEY_TEXT} AS key_text FROM guest_profiles"

GUEST_HASHED_ROWKEY = (
    f"SELECT ID, ADDRESS, ZIP, {_key_bytes(_hash(_KEY_TEXT))} AS rowkey FROM guest_profiles"
)

GUEST_NATURAL_ROWKEY = "SELECT ID, encode(ID) AS rowkey FROM guest_master"

GUEST_BLANKS_EMPTIED = "SELECT " + ", ".join(
    f"CASE WHEN {_blank(c)} THEN '' ELSE {c} END AS {c}" for c in GUEST_COLUMNS
) + " FROM guest_profiles"

GUEST_VALUES_UTF8 = "SELECT ID, " + ", ".join(
    f"coalesce(encode({c}), ''::BLOB) AS {c}" for c in GUEST_KEYED_COLUMNS if c != "ID"
) + " FROM guest_master"

KEYED_ROWS_AS_CELLS = " UNION ALL ".join(
    f"SELECT encode(ID) AS rowkey, 'info' AS family, '{c}' AS qualifier, "
    f"coalesce(encode({c}), ''::BLOB) AS value FROM guest_master"
    for c in GUEST_KEYED_COLUMNS
)

CELL_TABLE_CELLS = "SELECT rowkey, family, qualifier, value FROM cell_store"

CELL_ROWS = "SELECT rowkey, " + ", ".join(
    f"max(CASE WHEN qualifier = '{c}' THEN decode(value) END) AS {c}" for c in GUEST_COLUMNS
) + " FROM cell_store GROUP BY rowkey"

CHANGED_KEY_CELL_ROWS = "SELECT rowkey, " + ", ".join(
    f"max(CASE WHEN qualifier = '{c}' THEN decode(value) END) AS {c}" for c in GUEST_COLUMNS
) + (
    " FROM cell_store WHERE rowkey IN (SELECT encode(ID) FROM keyed_changes WHERE ID IS NOT NULL)"
    " GROUP BY rowkey"
)

CELLS_IN_KEY_RANGE = (
    "SELECT rowkey, family, qualifier, value FROM cell_store "
    "WHERE rowkey >= encode('2') AND rowkey < encode('4')"
)

CELL_SIZES_BY_QUALIFIER = (
    "SELECT family, qualifier, count(*)::BIGINT AS cells, count(DISTINCT rowkey)::BIGINT AS row_keys, "
    "sum(octet_length(value))::BIGINT AS total_bytes, max(octet_length(value))::INTEGER AS max_bytes, "
    "count(*) FILTER (WHERE octet_length(value) = 0)::BIGINT AS empty_values "
    "FROM cell_store GROUP BY family, qualifier"
)

CELL_TABLE_CHANGES = f"""
WITH new AS ({KEYED_ROWS_AS_CELLS})
SELECT coalesce(o.rowkey, n.rowkey) AS rowkey, coalesce(o.family, n.family) AS family,
       coalesce(o.qualifier, n.qualifier) AS qualifier,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM cell_store o FULL OUTER JOIN new n
  ON o.rowkey = n.rowkey AND o.family = n.family AND o.qualifier = n.qualifier
WHERE o.value IS NULL OR n.value IS NULL OR o.value <> n.value
"""

KEYED_CELL_MISMATCHES = f"""
WITH c AS (
  SELECT decode(rowkey) AS cid, {", ".join(f"max(CASE WHEN qualifier = '{c}' THEN decode(value) END) AS {c}" for c in GUEST_COLUMNS)}
  FROM cell_store WHERE family = 'info' GROUP BY rowkey
), j AS (
  SELECT coalesce(k.ID, c.cid) AS ID, k.ID IS NOT NULL AS in_k, c.cid IS NOT NULL AS in_c,
         ({" + ".join(f"(coalesce(k.{c}, '') <> coalesce(c.{c}, ''))::INTEGER" for c in GUEST_COLUMNS)}) AS n
  FROM guest_master k FULL OUTER JOIN c ON k.ID = c.cid
)
SELECT ID,
  CASE WHEN in_k AND NOT in_c THEN 'only_keyed' WHEN in_c AND NOT in_k THEN 'only_cells' ELSE 'differs' END AS status,
  (CASE WHEN in_k AND in_c THEN n ELSE 0 END)::INTEGER AS differing_columns
FROM j WHERE NOT (in_k AND in_c) OR n > 0
"""

GREATEST_ROW_PER_ID = f"""
SELECT ID, {", ".join(_OTHERS)}, rows_in_key FROM (
  SELECT *, count(*) OVER (PARTITION BY ID) AS rows_in_key,
         row_number() OVER (PARTITION BY ID ORDER BY {_desc(_OTHERS)}) AS rn
  FROM guest_profiles WHERE ID IS NOT NULL
) WHERE rn = 1
"""

REPEATED_NATURAL_IDS = (
    "SELECT ID, count(*)::BIGINT AS source_rows, "
    f"count(DISTINCT struct_pack({', '.join(GUEST_COLUMNS)}))::BIGINT AS distinct_rows "
    "FROM guest_profiles WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) >= 2"
)

HASHED_KEY_COLLISIONS = f"""
SELECT {_key_bytes("h")} AS rowkey, count(DISTINCT t)::BIGINT AS texts, count(*)::BIGINT AS source_rows
FROM (SELECT {_KEY_TEXT} AS t, {_hash(_KEY_TEXT)} AS h FROM guest_profiles)
GROUP BY h HAVING count(DISTINCT t) >= 2
"""

BLANK_COUNTS_BY_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS qualifier, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_blank(c)})::BIGINT AS blank_values, "
    f"count(*) FILTER (WHERE NOT {_blank(c)})::BIGINT AS filled_values FROM guest_profiles"
    for c in GUEST_COLUMNS
)

_DISTINCT_HASHES = f"SELECT DISTINCT {_hash(_KEY_TEXT)} AS h FROM guest_profiles"

HASHED_KEY_REGIONS = (
    f"SELECT {_key_bytes('h')} AS rowkey, {_region(_key_bytes('h'), 'guest_hashed_4')} AS region "
    f"FROM ({_DISTINCT_HASHES})"
)

HASHED_KEY_BUCKETS = f"""
SELECT rowkey, region, bucket, region * 2 + bucket AS partition FROM (
  SELECT {_key_bytes('h')} AS rowkey, {_region(_key_bytes('h'), 'guest_hashed_4')} AS region,
         {_bucket('h', 2)} AS bucket
  FROM ({_DISTINCT_HASHES}))
"""

_KEPT_HASHED_ROWS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY {_desc(GUEST_COLUMNS)}) AS rn
  FROM (SELECT *, {_hash(_KEY_TEXT)} AS h FROM guest_profiles)
) WHERE rn = 1
"""

_ROW_VALUE_BYTES = " + ".join(
    f"octet_length(encode(CASE WHEN {_blank(c)} THEN '' ELSE {c} END))" for c in GUEST_COLUMNS
)

HASHED_LOAD_BY_REGION = f"""
SELECT region, count(*)::BIGINT AS keys, (33 * count(*))::BIGINT AS cells,
       sum(bytes)::BIGINT AS value_bytes, min(rowkey) AS min_key, max(rowkey) AS max_key
FROM (SELECT {_key_bytes('h')} AS rowkey, {_region(_key_bytes('h'), 'guest_hashed_4')} AS region,
             {_ROW_VALUE_BYTES} AS bytes FROM ({_KEPT_HASHED_ROWS}))
GROUP BY region
"""

HASHED_LOAD_BY_BUCKET = f"""
SELECT region, bucket, (33 * count(*))::BIGINT AS cells, sum(bytes)::BIGINT AS value_bytes
FROM (SELECT {_region(_key_bytes('h'), 'guest_hashed_4')} AS region, {_bucket('h', 2)} AS bucket,
             {_ROW_VALUE_BYTES} AS bytes FROM ({_KEPT_HASHED_ROWS}))
GROUP BY region, bucket
"""

EVEN_SPLIT_KEYS = f"""
WITH k AS (SELECT {_key_bytes('h')} AS rowkey, row_number() OVER (ORDER BY h) - 1 AS pos,
                  count(*) OVER () AS n FROM ({_DISTINCT_HASHES})),
     j AS (SELECT range::INTEGER AS j FROM range(1, 8))
SELECT j.j, k.rowkey AS start_key FROM j JOIN k ON k.pos = (j.j * k.n) // 8
"""

FIRST_TEN_GUEST_ROWS = (
    f"SELECT {', '.join(GUEST_COLUMNS)} FROM guest_profiles ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in ["ID"] + _OTHERS)
    + " LIMIT 10"
)

GUEST_ROWS = f"SELECT {', '.join(GUEST_COLUMNS)} FROM guest_profiles"

KEYED_ROWS = f"SELECT {', '.join(GUEST_KEYED_COLUMNS)} FROM guest_master"

GUEST_PROJECTION = "SELECT ID, NAME, ZIP, FAMILY, MOBILE FROM guest_profiles"

GUEST_QUALIFIER_COLUMNS = (
    f"SELECT {', '.join(sorted(_OTHERS))} FROM guest_profiles"
)

SEQUENCES_AS_TEXT = (
    "SELECT seq_name, start_with::VARCHAR AS start_with, increment_by::VARCHAR AS increment_by, "
    "min_value::VARCHAR AS min_value, max_value::VARCHAR AS max_value, "
    "CASE WHEN cycle THEN 'true' WHEN NOT cycle THEN 'false' END AS cycle, "
    "cache_size::VARCHAR AS cache_size, current_value::VARCHAR AS current_value FROM key_sequences"
)

GUEST_SEQUENCE_BY_ID = (
    "SELECT ID, 1000 + ((row_number() OVER (ORDER BY ID) - 1) % 999999000) AS seq_value "
    "FROM guest_master"
)

_LOWER_COLUMNS = ", ".join(f"'{c.lower()}'" for c in GUEST_KEYED_COLUMNS)

_UNIQUE_CHANGES = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS dup FROM keyed_changes) WHERE dup = 1)
"""

_CHANGE_REASON = f"""CASE
  WHEN ID IS NULL THEN 'null_id'
  WHEN op IS NULL OR op NOT IN ('UPSERT', 'DELETE') THEN 'bad_op'
  WHEN op = 'UPSERT' AND len(list_filter(coalesce(fields, []),
       lambda f: f.name IS NULL OR lower(f.name) NOT IN ({_LOWER_COLUMNS}))) > 0 THEN 'unknown_field'
END"""

REJECTED_CHANGES = f"""
SELECT change_id, batch_id, ID, reason FROM (
  SELECT *, {_CHANGE_REASON} AS reason FROM {_UNIQUE_CHANGES}) WHERE reason IS NOT NULL
"""

CHANGE_BATCH_SUMMARY = f"""
SELECT batch_id, count(*)::BIGINT AS changes,
  count(*) FILTER (WHERE reason IS NULL AND op = 'UPSERT')::BIGINT AS upserts,
  count(*) FILTER (WHERE reason IS NULL AND op = 'DELETE')::BIGINT AS deletes,
  count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
  count(DISTINCT ID) FILTER (WHERE reason IS NULL)::BIGINT AS distinct_ids,
  min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT *, {_CHANGE_REASON} AS reason FROM {_UNIQUE_CHANGES}) GROUP BY batch_id
"""

LATE_CHANGES = f"""
SELECT change_id, ID, ts, prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(ts))::BIGINT AS lateness_us
FROM (SELECT change_id, ID, ts, max(ts) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
      FROM {_UNIQUE_CHANGES})
WHERE ts < prior_max_ts
"""

BAD_TEXT_LINES = """
SELECT file_name, line_no, field_count, reason FROM (
  SELECT file_name, line_no, l, fc AS field_count,
    CASE WHEN fc = 0 THEN 'empty' WHEN fc <> 33 THEN 'field_count'
         WHEN string_split(l, chr(5))[33] IN ('', '\\N') THEN 'null_id' END AS reason
  FROM (SELECT file_name, line_no, l,
          CASE WHEN l = '' THEN 0 ELSE len(string_split(l, chr(5))) END::INTEGER AS fc
        FROM (SELECT file_name, line_no,
                CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
              FROM profile_lines)))
WHERE reason IS NOT NULL
"""

KEYED_ROWS_FROM_CELLS = "SELECT decode(rowkey) AS ID, " + ", ".join(
    f"nullif(max(CASE WHEN qualifier = '{c}' THEN decode(value) END), '') AS {c}"
    for c in GUEST_KEYED_COLUMNS if c != "ID"
) + " FROM cell_store WHERE family = 'info' GROUP BY rowkey"

_NATURAL_ROWS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY {_desc(GUEST_COLUMNS)}) AS rn
  FROM guest_profiles WHERE ID IS NOT NULL AND ID <> ''
) WHERE rn = 1
"""

NATURAL_LOAD_BY_REGION = f"""
SELECT region, count(*)::BIGINT AS keys, (33 * count(*))::BIGINT AS cells, sum(bytes)::BIGINT AS value_bytes,
       min(rowkey) AS min_key, max(rowkey) AS max_key
FROM (SELECT encode(ID) AS rowkey, {_region("encode(ID)", "guest_natural")} AS region,
             {" + ".join(f"coalesce(octet_length(encode({c})), 0)" for c in GUEST_COLUMNS)} AS bytes
      FROM ({_NATURAL_ROWS}))
GROUP BY region
"""

# Query name -> reference SQL.
ALL = {
    "count_rows": COUNT_GUEST_ROWS,
    "key_concat": GUEST_KEY_TEXT,
    "rowkey_hashed": GUEST_HASHED_ROWKEY,
    "rowkey_natural": GUEST_NATURAL_ROWKEY,
    "blank_to_empty": GUEST_BLANKS_EMPTIED,
    "encode_values": GUEST_VALUES_UTF8,
    "rows_to_cells": KEYED_ROWS_AS_CELLS,
    "mutations_to_cells": CELL_TABLE_CELLS,
    "cells_to_rows": CELL_ROWS,
    "lookup_rows_by_key": CHANGED_KEY_CELL_ROWS,
    "scan_cell_range": CELLS_IN_KEY_RANGE,
    "cell_size_by_qualifier": CELL_SIZES_BY_QUALIFIER,
    "cell_table_diff": CELL_TABLE_CHANGES,
    "reconcile_keyed_cells": KEYED_CELL_MISMATCHES,
    "dedupe_profiles_by_key": GREATEST_ROW_PER_ID,
    "natural_key_duplicates": REPEATED_NATURAL_IDS,
    "hashed_key_collisions": HASHED_KEY_COLLISIONS,
    "blank_cells_by_qualifier": BLANK_COUNTS_BY_COLUMN,
    "assign_region": HASHED_KEY_REGIONS,
    "bucket_region": HASHED_KEY_BUCKETS,
    "region_load_profile": HASHED_LOAD_BY_REGION,
    "bucket_file_sizes": HASHED_LOAD_BY_BUCKET,
    "split_keys_even": EVEN_SPLIT_KEYS,
    "limit_rows": FIRST_TEN_GUEST_ROWS,
    "repartition_by_count": GUEST_ROWS,
    "project_columns": GUEST_PROJECTION,
    "select_qualifiers": GUEST_QUALIFIER_COLUMNS,
    "conform_strings": SEQUENCES_AS_TEXT,
    "sequence_assign": GUEST_SEQUENCE_BY_ID,
    "keyed_change_rejects": REJECTED_CHANGES,
    "keyed_changes_summary": CHANGE_BATCH_SUMMARY,
    "late_changes_report": LATE_CHANGES,
    "quarantine_bad_lines": BAD_TEXT_LINES,
    "keyed_from_cells": KEYED_ROWS_FROM_CELLS,
    "natural_region_profile": NATURAL_LOAD_BY_REGION,
}
