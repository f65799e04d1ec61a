"""Reading raw tables and writing result tables.

A dataset root is a folder holding one Parquet table per name
(``<root>/<name>.parquet``, a file or a folder of part files). Raw tables are
always read with their declared schema, so column pruning and filter pushdown
reach the Parquet scan and type drift is caught at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under dataset root ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of raw table ``name`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


# Entries a folder written by Spark's Parquet writer may hold.
_TABLE_ENTRY_PREFIXES = ("part-", "_SUCCESS", "_temporary", "_spark_metadata", ".")


def _is_replaceable(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is absent or holds only what a Spark table write leaves."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return True
    if not fs.getFileStatus(hpath).isDirectory():
        return False
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return all(name.startswith(_TABLE_ENTRY_PREFIXES) for name in names)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``, whole.

    Only a folder that holds nothing but a previous table write is replaced;
    any other file or folder at ``path`` makes the write fail instead of
    being deleted. Never call this with a path that ``df`` itself reads
    from: Spark would delete the input before reading it.
    """
    if not _is_replaceable(df.sparkSession, path):
        raise FileExistsError(f"{path} exists and is not a table this library wrote; not replacing it")
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table` or a file sink."""
    return spark.read.parquet(path)
