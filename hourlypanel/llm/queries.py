"""The corpus operators with their production settings, applied to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlypanel.llm.byte_bpe import encode_round_trip
from hourlypanel.llm.language_profiles import identify_languages, learn_profiles, sample_for_profiles
from hourlypanel.llm.line_quality import judge_quality, learn_chain, sample_for_chain
from hourlypanel.llm.near_dups import find_near_duplicates
from hourlypanel.llm.packing import pack_documents
from hourlypanel.llm.secrets import scan_documents
from hourlypanel.llm.sentence_pieces import encode_pieces_round_trip
from hourlypanel.llm.shared import fold_number
from hourlypanel.llm.source_audit import audit_sources
from hourlypanel.llm.token_files import read_token_files, write_token_files
from hourlypanel.llm.top_k import nearest_by_product
from hourlypanel.llm.toxicity import learn_lexicon, sample_for_lexicon, score_toxicity
from hourlypanel.llm.warc_index import look_up, write_archives, write_index
from hourlypanel.session import table_path, work_dir


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts by kind and all spans."""
    found = scan_documents(_read(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def _digests(coded: DataFrame) -> DataFrame:
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text that they decode to."""
    return _digests(encode_round_trip(_read(spark, data_dir, "documents")))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for SentencePiece ids."""
    return _digests(encode_pieces_round_trip(_read(spark, data_dir, "documents")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped at a similarity of 0.85 of their three-word runs."""
    return find_near_duplicates(_read(spark, data_dir, "documents"), width=3, threshold=0.85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(_read(spark, data_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, size and checksum, read back from the token files written for the corpus."""
    folder = work_dir(spark, "token-files")
    files = write_token_files(_read(spark, data_dir, "documents"), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels outside the held-out fold."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    lexicon = learn_lexicon(sample_for_lexicon(docs, labels.where(fold_number(F.col("doc_id")) != 0)))
    return score_toxicity(docs, lexicon).select(
        "doc_id", (fold_number(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document."""
    docs = _read(spark, data_dir, "documents")
    return judge_quality(docs, learn_chain(sample_for_chain(docs, _read(spark, data_dir, "labels"))))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the documents outside the held-out fold."""
    docs = _read(spark, data_dir, "documents")
    held_out = fold_number(F.col("doc_id")) == 0
    profiles = learn_profiles(sample_for_profiles(docs.where(~held_out)))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return nearest_by_product(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, looked up and read back from the archives written for the table."""
    pages, folder = _read(spark, data_dir, "pages"), work_dir(spark, "warc")
    directory = write_index(write_archives(pages, folder), folder)
    return look_up(pages, directory, folder).drop("payload")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the word shares of each source differ from the other sources of its language, and in which words."""
    return audit_sources(_read(spark, data_dir, "documents"))
