"""Writing several independent results of one run side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import read_table, write_table

# Result writes submitted to Spark at the same time. Each write is its own
# Spark job; running a few at once keeps the executors busy while a small
# job's last tasks or its commit are still running.
CONCURRENT_WRITES = 4


def write_results(spark: SparkSession, results: dict[str, Callable[[], DataFrame]], out: str,
                  concurrent: int = CONCURRENT_WRITES) -> DataFrame:
    """Write each result to ``out/<name>`` (replacing it); return result, n_rows.

    Rows are counted from the written files, in the order of ``results``.
    """
    def one(name: str) -> tuple[str, int]:
        path = f"{out}/{name}"
        write_table(results[name](), path)
        return name, read_table(spark, path).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        written = list(pool.map(one, results))
    return spark.createDataFrame(written, "result string, n_rows bigint")
