"""The corpus pipeline and every corpus query on whole tables, odd rows and empty tables."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hourlypanel.llm import queries
from hourlypanel.llm.hard_negatives import mine_hard_negatives
from hourlypanel.llm.secrets import scan_documents

NAMES = ["documents", "labels", "embeddings", "pages"]


def test_each_stage_takes_effect(spark, data_root):
    data = tempfile.mkdtemp(prefix="corpus-")
    own = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    long = own.orderBy(F.desc("n_chars")).limit(40)
    # Made-up additions: copies, a null text, a text with a made-up secret, nulls beside it, and a repeated row.
    secret = F.concat("text", F.lit(" token = 'abcdefgh12345678'"))
    odd = own.limit(1).select((F.col("doc_id") + 9_000_000).alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")
    more = long.withColumn("doc_id", F.col("doc_id") + 1_000_000).union(
        long.limit(5).withColumns({"doc_id": F.col("doc_id") + 2_000_000, "text": secret, "lang": F.lit(None).cast("string")}))
    every = own.union(more).union(odd).union(odd)
    pq.write_table(every.toArrow(), os.path.join(data, "documents.parquet"))
    pq.write_table(pq.read_table(os.path.join(data_root, "sf0.001", "labels.parquet")), os.path.join(data, "labels.parquet"))

    docs, kept = spark.read.parquet(os.path.join(data, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, path = docs, f"{tempfile.mkdtemp(prefix='stage-')}/{name}"
        stage(spark, docs, data).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == before.columns and docs.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["secrets"] == kept["near_duplicates"] < kept["toxicity"] <= kept["quality"] < {r.doc_id for r in every.select("doc_id").collect()}
    pairs = {(r.doc_id, r.doc_id + 1_000_000) for r in long.collect()}
    assert not any(a in kept["near_duplicates"] and b in kept["near_duplicates"] for a, b in pairs)
    assert scan_documents(docs).where("size(secrets) > 0").count() == 0

    packed = corpus_pipeline.run(spark, data).toPandas()
    assert set(packed.doc_id) == kept["secrets"]
    for _, pieces in packed.sort_values("start").groupby("doc_id"):
        assert pieces.start.tolist() == np.append(0, pieces.length.cumsum()[:-1]).tolist() and pieces.length.sum() == pieces.doc_tokens.iloc[0]


@pytest.fixture(scope="module")
def empty_tables(data_root):
    data = tempfile.mkdtemp(prefix="empty-")
    for name in NAMES:
        pq.write_table(pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet")).slice(0, 0), os.path.join(data, f"{name}.parquet"))
    return data


@pytest.mark.parametrize("job", [queries.secrets, queries.byte_tokens, queries.near_duplicates, queries.toxicity, queries.nearest_vectors,
                                 queries.line_quality, queries.packed_sequences, queries.languages, queries.web_archives,
                                 queries.token_files, queries.piece_tokens, queries.source_divergence, corpus_pipeline.run])
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_no_vectors_have_no_negatives(spark, empty_tables):
    vectors = spark.read.parquet(os.path.join(empty_tables, "embeddings.parquet"))
    assert mine_hard_negatives(vectors, F.lit(True)).count() == 0
