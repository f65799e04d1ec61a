"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import packing
from orderlens.llm.jobs import tokenizer_file


def test_pipeline_delivers_token_ids(spark, small):
    packed = corpus_pipeline.run(spark, small).cache()
    pieces = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert 100 < len(pieces) < len(texts)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    same = [[*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0] == np.concatenate(own).tolist()
            for i, own in pieces.items()]
    # Only texts with secrets differ.
    assert sum(same) > 0.8 * len(same)
    sizes = [len(r["ids"]) // 4 for r in packing.sequences(packed).collect()]
    assert max(sizes) <= 2048 and sum(sizes) == sum(len(p) for own in pieces.values() for p in own)


def test_stages_keep_columns_with_their_own_names(spark):
    rows = [(i, f"text number {i} of the table", "en", "ab"[i % 2], 1, i * 10, i * 100) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key long, position long")
    kept = corpus_pipeline.without_near_copies(spark, table, "")
    mixed = corpus_pipeline.mixed_by_source(spark, kept, "")
    assert mixed.columns == [*table.columns, "mixture_position"]
    assert all(r.row_key == 10 * r.doc_id and r.position == 100 * r.doc_id for r in mixed.collect())
    packed = corpus_pipeline.packed(spark, mixed, "")
    assert packed.agg(F.count_distinct("doc_id")).first()[0] == mixed.count()
