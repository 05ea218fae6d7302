"""The operators applied to whole tables, one function ``(spark, tables_dir)`` each.

``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet. A fifth of the documents, by the checksum of their id, is held out of
all learning, so that the results show the accuracy on unseen texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.llm.backoff_score import score_documents
from dayline.llm.contamination import shared_passages
from dayline.llm.filter_audit import audit_filters
from dayline.llm.language_id import held_out, identify_languages
from dayline.llm.metric_tree import nearest_by_product, whole_vectors
from dayline.llm.piece_codec import token_digests
from dayline.llm.quality_rules import COUNTS, judge_quality
from dayline.llm.shingle_join import similar_documents
from dayline.llm.source_mix import mix_sources
from dayline.llm.toxicity import score_toxicity
from dayline.llm.url_filter import judge_urls
from dayline.llm.warc import archived_records
from dayline.sources.tables import read_table


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in an order in which small sources are not drowned by large ones."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable each document is, given all others."""
    return score_documents(read_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of each document's ids and of what they decode to."""
    return token_digests(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(documents).select("doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the documents not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    predicted = identify_languages(documents.drop("lang"), documents.where(~held_out()))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of a WARC archive of all pages, read back from it."""
    return archived_records(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the largest inner products."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest_by_product(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark texts, and of which."""
    found = shared_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return audit_filters(spark, f"{tables_dir}/documents.parquet", read_table(spark, tables_dir, "labels"))
