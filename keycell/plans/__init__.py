"""End-to-end jobs and reports over a folder of source tables (one Parquet file per table).

Each public function here takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
use fresh folders under the session's checkpoint directory.
"""
