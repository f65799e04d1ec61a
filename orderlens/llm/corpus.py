"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructType

from orderlens.session import checkpoint_root
from orderlens.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus under ``root``."""
    return spark.read.parquet(table_path(root, name))


def _folder(spark: SparkSession, name: str) -> str:
    """A new folder's path under ``spark.checkpoint.dir``, which all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/orderlens/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage and keeps costly rows from being computed twice. The
    folder is on storage that all executors share, so a lost executor costs
    nothing that was written.
    """
    path = _folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_for(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`written`, for results that are written before the block ends; then the folder goes."""
    spark = df.sparkSession
    path = _folder(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key's text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def map_rows(df: DataFrame, rows: Callable[[Iterable[tuple]], Iterator[tuple]], schema: StructType | str,
             block: int = 256) -> DataFrame:
    """Pass the rows of ``df`` through ``rows``, a function from tuples to tuples.

    Each partition is one call, fed row by row from Arrow batches. Results leave
    in batches of ``block`` rows, so memory holds one input batch and one block.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tuples():
            for batch in batches:
                for start in range(0, batch.num_rows, block):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, block).columns))

        out: list[tuple] = []
        for row in rows(tuples()):
            out.append(row)
            if len(out) == block:
                yield pack(out)
                out = []
        if out:
            yield pack(out)

    def pack(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), arrow.types)], schema=arrow)

    return df.mapInArrow(run, schema)


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """Texts as Zstandard frames; null stays null."""
    packer = zstandard.ZstdCompressor(level=3)
    return texts.map(lambda t: packer.compress(t.encode()), na_action="ignore")


@F.pandas_udf(StringType())
def decompressed(frames: pd.Series) -> pd.Series:
    """The texts that :func:`compressed` took."""
    unpacker = zstandard.ZstdDecompressor()
    return frames.map(lambda f: unpacker.decompress(f).decode(), na_action="ignore")


def unpacked_text(frame: bytes | None) -> str:
    """The text of one frame of :func:`compressed`; null is empty."""
    return zstandard.ZstdDecompressor().decompress(frame).decode() if frame is not None else ""
