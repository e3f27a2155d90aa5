"""keycell: bulk loading and maintenance of keyed tables and wide-column cell tables on Spark.

The package turns wide source rows into row keys and cells, lays cells out as sorted files
aligned to key ranges, and keeps keyed tables current with upserts, deletes, change logs and
sequence-generated keys. Everything is expressed as DataFrame operations so that Catalyst plans
the work and it runs distributed.

Sub-packages:

* ``functions``  column expressions: row keys, key hashes, blank tests, UTF-8 encoding.
* ``operators``  DataFrame -> DataFrame steps: cells, layout, dedupe, change logs, sequences.
* ``sources``    readers for delimited text and catalog tables (ORC, RCFile, Parquet).
* ``tables``     keyed tables and cell tables with atomic, versioned writes.
* ``plans``      end-to-end jobs and reports over a folder of source tables.
* ``streaming``  Structured Streaming loaders that survive restarts.
"""

from keycell.columns import GUEST_COLUMNS, GUEST_KEYED_COLUMNS

__all__ = ["GUEST_COLUMNS", "GUEST_KEYED_COLUMNS"]
