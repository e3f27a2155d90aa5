"""Folders for tables, staging and checkpoints.

Tables written by this package are external Parquet tables whose location is a version folder.
A write produces a complete new version folder and then points the table at it with one
``ALTER TABLE ... SET LOCATION``, so readers see either the old or the new contents, never a
mix, and a failed write leaves the table as it was.

Work folders live under the session's checkpoint directory (``spark.checkpoint.dir``), the
shared folder a cluster names for lineage cuts. Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders created by this process; only these may be deleted by the package.
_MADE_HERE: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for staging, "
            "tables and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="keycell-run-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A new, unique folder path for one run's staging or table data (not yet created)."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    path = f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file of metadata."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The contents of a small file, None if there is none."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder this process created; any other path is left alone."""
    path = path.rstrip("/")
    owned = any(path == p or path.startswith(p + "/") for p in _MADE_HERE)
    if not owned:
        return False
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
    return True


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly under a folder (names only), skipping hidden and marker files."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            names.append(name)
    return sorted(names)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a folder."""
    fs, jpath = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def quote_ident(name: str) -> str:
    """Quote a (possibly qualified) table or column name for SQL text."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
