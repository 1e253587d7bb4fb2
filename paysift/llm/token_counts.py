"""Token counts with a cache keyed by content digest and tokenizer version."""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.storage import run_folder, stored
from paysift.session import ship_package

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
MEMO_WORDS = 1_000_000

# How the tokenizer splits lower-cased text; each piece is encoded on its own.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordCounter:
    """Counts tokens by summing over words, remembering words already encoded.

    For tokenizers that drop white space and never join tokens across it, a
    text has as many tokens as its words have together.  The memory of words
    is emptied when it grows beyond MEMO_WORDS.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        if len(self.pieces) > MEMO_WORDS:
            self.pieces.clear()
        plain = {w: _PIECES.findall(w.lower()) for w in new if w.isascii() and "<|" not in w or _plain(w)}
        odd = [w for w in new if w not in plain]
        self.words.update(zip(odd, self._encode(odd)))
        unseen = list({p for ps in plain.values() for p in ps} - self.pieces.keys())
        self.pieces.update(zip(unseen, self._encode(unseen)))
        for w, ps in plain.items():
            self.words[w] = sum(map(self.pieces.__getitem__, ps))

    def count(self, texts: list[str]) -> list[int]:
        split = [re.split("[ \n\t\r]+", t) if "\n" in t or "\t" in t or "\r" in t else t.split(" ") for t in texts]
        new = list({w for ws in split for w in ws} - self.words.keys())
        if new:
            self._learn(new)
            if len(self.words) < len(new):  # cannot happen, as the memory is emptied before
                raise RuntimeError("the memory of words lost words in use")
        get = self.words.get
        out = []
        for ws in split:
            try:
                out.append(sum(map(get, ws)))
            except TypeError:  # words forgotten when the memory was emptied
                self._learn([w for w in set(ws) if w not in self.words])
                out.append(sum(map(get, ws)))
        return out


def _plain(word: str) -> bool:
    """Whether a non-ASCII word splits into pieces as it stands."""
    return "<|" not in word and unicodedata.is_normalized("NFC", word) and len(word.lower()) == len(word) and "Σ" not in word


_counters: dict[str, WordCounter] = {}


def _count_misses(version: str, content: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if version not in _counters:
            _counters[version] = WordCounter(content)
        counter = _counters[version]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                n = counter.count(part.column("content").to_pylist())
                yield pa.RecordBatch.from_pydict({"digest": part.column("digest"), "tokenizer": pa.array([version] * len(n), pa.string()), "n_tokens": pa.array(n, pa.int64())})
    return run


def _read_cache(spark, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str | None = None, text: str = "text") -> DataFrame:
    """docs with n_tokens, the number of tokens of the whole text.

    tokenizer_file is a tokenizer that ignores the kind and amount of white
    space and splits words as _PIECES does.  The content of a text is the text
    with runs of white space as one blank; texts of equal content share one
    digest and are encoded once.  Counts stored in `cache` for the same digest
    and tokenizer file are used again, and new ones are appended to it.
    Without a cache folder, one for this run is made under the shared folder.

    A null text counts as empty and has no tokens.  Special strings inside a
    text count as the one token they stand for.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    version = hashlib.sha256(content).hexdigest()[:32]
    cache = cache or run_folder(spark, "token-counts")

    normal = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[ \\t\\n\\r]+", " ")
    digest = F.unhex(F.sha2(normal, 256))
    held = _read_cache(spark, cache).where(F.col("tokenizer") == version)
    distinct = docs.select(digest.alias("digest"), normal.alias("content")).groupBy("digest").agg(F.first("content").alias("content"))
    (distinct.join(held, "digest", "left_anti")
     .mapInArrow(_count_misses(version, content), CACHE_SCHEMA)
     .write.mode("append").parquet(cache))
    counts = (_read_cache(spark, cache).where(F.col("tokenizer") == version)
              .select(F.col("digest").alias("__digest"), F.col("n_tokens").alias("__n")).dropDuplicates(["__digest"]))
    counts = stored(counts, "token-counts-used")  # so that the join can split the rows of a text with very many copies
    known = docs.drop("n_tokens").withColumn("__digest", digest)
    return known.join(counts, "__digest", "left").withColumnRenamed("__n", "n_tokens").drop("__digest")
