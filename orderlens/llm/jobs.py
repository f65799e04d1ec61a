"""Jobs over a corpus folder, each a function of (spark, corpus root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    language, licenses, mixing, neighbours, outliers, packing, passages, repeats, secrets, simhash, toxicity)
from orderlens.llm.corpus import fold, read_corpus

#: File of the tokenizer whose ids are packed, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_corpus(spark, root, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents = read_corpus(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    found = language.identify(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(read_corpus(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Scorer:
    """The toxicity classifier, trained on three quarters of the labelled documents."""
    documents = read_corpus(spark, root, "documents").where(fold("doc_id", 4) != 2)
    return toxicity.train(documents, read_corpus(spark, root, "labels"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it is toxic enough to reject."""
    found = toxicity.score_documents(read_corpus(spark, root, "documents"), toxicity_model(spark, root))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _listed(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = secrets.find_secrets(read_corpus(spark, root, "documents"))
    counts = [F.size(F.expr(f"filter(plain, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("plain"), 256).alias("base_sha256"),
                        _listed("all").alias("spans"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan_licenses(read_corpus(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a mixture that favours small sources."""
    mixed = mixing.mix_sources(read_corpus(spark, root, "documents").select("doc_id", "source"))
    return mixed.select("position", "slot", "doc_id", "source")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether its quality is good enough to keep."""
    return outliers.judge_quality(read_corpus(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without passages that occur elsewhere, and a digest of it."""
    found = repeats.drop_repeats(read_corpus(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def earlier_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stood in an earlier one, and a digest of the others."""
    found = passages.drop_repeated_passages(read_corpus(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
