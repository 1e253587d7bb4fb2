"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return documents, with the columns of the table `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import langid, mixing, ngram_join, packing, suffix_dedup
from paysift.llm.storage import stored
from paysift.session import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: those with no text or no letter.

    Texts with a letter stay, also where no document is labelled to learn from.
    """
    named = langid.identify(docs, langid.fit(docs))
    return named.where((F.col("lang_pred") != langid.UNKNOWN) | F.col("text").rlike("\\p{L}")).select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar word shingles, keep that of the smallest id."""
    groups = ngram_join.join_similar(docs)
    gone = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents left without text."""
    left = suffix_dedup.remove_repeats(docs.select(COLUMNS))
    left = left.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources come near their target weights.

    A document drawn twice has two rows.
    """
    return mixing.drawn(mixing.mix(docs)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 words; no sequence has one twice."""
    docs = docs.select("doc_id", "source", mixing.word_count().alias("n_words"))
    return packing.pack(docs, "n_words", "source", "doc_id")


STAGES = [
    ("language_id", keep_identified),
    ("similar_documents", keep_one_of_similar),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("packed_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`; each stage's result is stored and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
