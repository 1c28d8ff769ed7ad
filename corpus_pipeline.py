"""A corpus from raw documents to packed training sequences, one written stage after the other.

Every stage reads what the stage before it wrote. The filtering stages return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel.llm.line_quality import judge_quality, learn_chain, sample_for_chain
from hourlypanel.llm.near_dups import find_near_duplicates
from hourlypanel.llm.packing import pack_documents
from hourlypanel.llm.secrets import redact, scan_documents
from hourlypanel.llm.toxicity import learn_lexicon, sample_for_lexicon, score_toxicity
from hourlypanel.session import table_path, work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word counts or whose lines are mostly boilerplate."""
    chain = learn_chain(sample_for_chain(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")))
    return judge_quality(docs, chain, keep=COLUMNS).where("kept").select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    lexicon = learn_lexicon(sample_for_lexicon(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")))
    return score_toxicity(docs, lexicon, keep=COLUMNS).where("score < 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    removed = find_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document is dropped."""
    found = scan_documents(docs)
    clean = redact(F.col("text"), F.col("secrets"))
    return found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length(clean).cast("long")).otherwise(F.col("n_chars"))) \
        .withColumn("text", clean).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining documents into training sequences, their token ids included."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below the shared checkpoint folder and read again."""
    folder, docs = work_dir(spark, "corpus"), _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
