"""Raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, and is written
before the next one starts, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import mixing, packing, secrets, simhash, toxicity
from orderlens.llm.corpus import compressed, decompressed, fold, kept_for, read_corpus, written
from orderlens.llm.jobs import tokenizer_file


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; null and empty texts aren't toxic."""
    model = toxicity.train(docs.where(fold("doc_id", 4) != 2), read_corpus(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Null ids count as largest, and null texts as empty ones, which are all copies.
    """
    # Ids may be null or repeated, so each row gets a key, written to stay the same.
    keyed = written(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_key")), "keyed")
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "row.doc_id"), "row_key")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first")).select("first.row_key")
    return keyed.join(first, "row_key", "left_semi").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, and null texts stay null."""
    cleaned = secrets.redact_secrets(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents their places in the mixture, as the last column, ``position``; every document stays.

    Null sources count as one. A column of that name in ``docs`` stays, and the
    places are then called ``mixture_position``.
    """
    place = "mixture_position" if "position" in docs.columns else "position"
    # Texts cross a shuffle, so they travel compressed.
    rows = docs.withColumn("text", compressed("text")).select("doc_id", "source", F.struct("*").alias("row"))
    mixed = mixing.mix_sources(rows).select("row.*", F.col("position").alias(place))
    return mixed.withColumn("text", decompressed("text"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the token ids of the documents in training sequences that follow the mixture, the last column.

    Each row is a piece of a document with its ids, sequence and offset;
    :func:`orderlens.llm.packing.sequences` joins them to whole sequences.
    """
    return packing.pack_documents(docs, tokenizer_file(), order=docs.columns[-1], with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixture", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the corpus under ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    with ExitStack() as folders:
        for name, stage in STAGES[:-1]:
            docs = folders.enter_context(kept_for(stage(spark, docs, sf_dir), name.replace(" ", "-")))
        # Packing writes its own tables, so the texts aren't needed after it.
        return STAGES[-1][1](spark, docs, sf_dir)
