"""From raw documents to token ids: a training corpus in five stages.

Low-quality texts and texts without a language go, one document of each group
of near-duplicates stays, the sources are mixed, and the texts are encoded.
Each stage's result is written before the next one reads it, so a failed run
can go on from the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.llm.language_id import UNDETERMINED, identify_languages
from dayline.llm.piece_codec import encode_documents
from dayline.llm.quality_rules import judge_quality
from dayline.llm.scratch import stored
from dayline.llm.shingle_join import similar_documents
from dayline.llm.source_mix import mix_sources
from dayline.session import ship_package
from dayline.sources.tables import read_table

#: A language must weigh this much among all known ones for a text to stay.
LEAST_LANGUAGE_SCORE = 0.35
#: The columns that the stages read.
READ = ("doc_id", "text", "lang", "source")


def _aside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` of ``docs``, with all columns that it does not read kept safe from its own ones."""
    names = {c: c if c in READ else f"input {c}" for c in docs.columns}
    done = step(docs.withColumnsRenamed(names))
    return done.select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.

    Null and empty texts go, as they have too few words. Repeated rows are judged
    alike. All columns stay as they are, and an empty table stays empty.
    """
    ship_package(spark)
    return _aside(docs, lambda rows: judge_quality(rows).where("kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told from their words.

    Texts that are null or without letters go. Columns stay as they are, also those
    named like the language or score found. Without any known ``lang`` no text has one,
    and all go.
    """
    ship_package(spark)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _aside(docs, lambda rows: identify_languages(rows, rows).where(known))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Of rows with equal ids one stays. Texts that are null or empty resemble nothing and
    stay, as do rows without an id, which cannot be told apart.
    """
    ship_package(spark)
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    many = docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi")
    # only the texts of repeated ids are moved
    once = kept.join(many, "doc_id", "left_anti")
    return once.union(kept.join(many, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns).union(
        docs.where("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that mixes the sources. Every row and column stays; a
    null source is a source of its own."""
    ship_package(spark)
    return _aside(docs, mix_sources)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and its slot and place in the mixture.

    A table of several files is not read in the order it was written. Sorted by
    slot and place, the result has the mixed order again.
    """
    ship_package(spark)
    return encode_documents(mix_sources(docs)).select("doc_id", "lang", "source", "slot", "place", "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_similar),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
