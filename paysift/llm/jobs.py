"""Corpus jobs: each takes (spark, data_dir), reads its whole table and returns
a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import alignment, fingerprints, langid, mixing, ngram_join, nn_descent, packing, suffix_dedup, token_counts, token_files, toxicity, warc
from paysift.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return fingerprints.compare_neighbours(_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = langid.is_fold(4, 2)
    model = langid.fit(docs.where(~held_out))
    return langid.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as written to WARC archives and read back."""
    files = warc.write_archives(warc.mark_revisits(_table(spark, data_dir, "pages")))
    return warc.records(warc.read_archives(files, payload=False)).drop("url")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = langid.is_fold(5, 0)
    languages = langid.fit(docs.where(~held_out))
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out), languages)
    return toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def count_tokens(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed limit."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words; copies never share one."""
    text = F.lower(F.trim(F.regexp_replace("text", "\\s+", " ")))
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("n_words"), F.xxhash64(text).alias("copies"))
    return packing.pack(docs, "n_words", "source", "copies")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return ngram_join.join_similar(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    return suffix_dedup.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of cosine 0.9 or more."""
    return nn_descent.link_similar(_table(spark, data_dir, "embeddings"))[0]


def store_token_ids(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Where each document's token ids lie in the corpus' token files, as read from these."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_documents(token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer, end_id))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.with_agreement(*aligned)
