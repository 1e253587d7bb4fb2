"""Language identification: known words first, then character n-grams.

A word the model knows is scored by its log frequency in each language.  Any
other word is scored by its longest known character n-grams, backing off from
four bytes to one at every position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm import bytetext
from paysift.llm.storage import stored
from paysift.session import ship_package

UNKNOWN = "und"
MAX_DOCS = 2000  # training documents of each language
MAX_WORDS = 50_000
MIN_COUNT = 3
LENGTHS = (4, 3, 2, 1)
_SLOT_BITS = 18
_GRAM_BYTES = 1 << 19  # bytes of words whose n-grams are held at a time


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """For each n the hash of the n bytes from every position of the words,
    each word closed by a blank (0: it ends before), and the word of each position."""
    sizes = ends - starts + 1
    word = np.repeat(np.arange(len(starts)), sizes)
    first = np.cumsum(sizes) - sizes
    inner = np.arange(len(word)) - first[word]
    at = inner + starts[word]
    code = np.where(at < ends[word], bytetext._LOWER[data[np.minimum(at, len(data) - 1)]], 32).astype(np.uint64)
    left, packed, out = sizes[word] - inner, np.zeros(len(word), np.uint64), {}
    for n in range(1, max(LENGTHS) + 1):
        packed = packed << np.uint64(8)
        packed[:len(packed) - n + 1] |= code[n - 1:]
        out[n] = np.where(left >= n, bytetext.mix(packed + np.uint64(n << 40)), np.uint64(0))
    return out, word


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Words of these sizes in runs of about _GRAM_BYTES, so that the memory for
    their n-grams does not depend on the length of a text."""
    at, ends = 0, np.cumsum(sizes)
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _GRAM_BYTES)))
        yield slice(at, to)
        at = to


@dataclass
class Table:
    """Log frequencies by hash, found through one slot for each hash prefix."""

    keys: np.ndarray
    scores: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> Table:
        """counts: a row for each key, a column for each language.  Of keys that
        share a slot, the most frequent stays."""
        order = np.lexsort((keys, counts.sum(1)))
        held = np.zeros(1 << _SLOT_BITS, np.uint64)
        scores = np.zeros((1 << _SLOT_BITS, counts.shape[1]), np.float32)
        logs = np.log((counts + 0.1) / (counts.sum(0) + 0.1 * max(1, len(counts))))
        slots = keys[order] >> np.uint64(64 - _SLOT_BITS)
        held[slots], scores[slots] = keys[order], logs[order]
        return cls(held, scores)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        return slots, (self.keys[slots] == keys) & (keys != 0)


@dataclass
class Model:
    languages: list[str]
    words: Table
    grams: dict[int, Table]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log likelihood of each document (rows) in each language."""
        starts, ends, first = bytetext.words(data, offsets, bytetext.LETTER)
        total = np.zeros((len(starts) + 1, len(self.languages)))
        if len(starts):
            slots, known = self.words.find(bytetext.word_hashes(data, starts, ends))
            each = np.where(known[:, None], self.words.scores[slots], 0)
            unseen = np.flatnonzero(~known)
            for part in _slices((ends - starts)[unseen]):
                new = unseen[part]
                hashes, word = _grams(data, starts[new], ends[new])
                open_, points = np.ones(len(word), bool), np.zeros((len(word), len(self.languages)), np.float32)
                for n in LENGTHS:
                    slots, hit = self.grams[n].find(hashes[n])
                    hit &= open_
                    points[hit] = self.grams[n].scores[slots[hit]]
                    open_ &= ~hit
                size = np.bincount(word)
                for j in range(points.shape[1]):
                    each[new, j] = np.bincount(word, points[:, j]) / np.sqrt(size)
            np.cumsum(each, axis=0, out=total[1:])
        return total[first[1:]] - total[first[:-1]]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        data, offsets = bytetext.utf8(column)
        logs = self.scores(data, offsets)
        logs = np.exp(logs - logs.max(1, keepdims=True)) if len(logs) else logs
        best = logs.argmax(1)
        score = logs.max(1) / logs.sum(1)
        names = [self.languages[i] for i in best.tolist()]
        low = offsets[0]
        data = data[low:offsets[-1]]  # the column may be a slice of a much longer one
        plain = np.flatnonzero(bytetext.LETTER[data] & (data < 128))
        letters = np.searchsorted(plain, offsets - low)
        for i in np.flatnonzero(letters[1:] == letters[:-1]).tolist():
            if not any(c.isalpha() for c in column[i].as_py() or ""):
                names[i], score[i] = UNKNOWN, 0.0
        return names, score


def _count(languages: list[str]):
    """Counts of word and n-gram hashes by language; kind 0 is words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.blocks(batches):
            data, offsets = bytetext.utf8(batch.column("text"))
            starts, ends, first = bytetext.words(data, offsets, bytetext.LETTER)
            langs = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            of_word = np.repeat(langs, np.diff(first))
            for part in _slices(ends - starts):
                grams, word = _grams(data, starts[part], ends[part])
                of = of_word[part]
                for kind, (hashes, lang) in {0: (bytetext.word_hashes(data, starts[part], ends[part]), of), **{n: (grams[n], of[word]) for n in LENGTHS}}.items():
                    for j in np.unique(lang).tolist():
                        keys, n = np.unique(hashes[lang == j], return_counts=True)
                        keys, n = keys[keys != 0], n[keys != 0]
                        yield pa.RecordBatch.from_pydict({
                            "kind": pa.array(np.full(len(keys), kind, np.int32)), "lang": pa.array(np.full(len(keys), j, np.int32)),
                            "key": pa.array(keys.view(np.int64)), "n": pa.array(n)})
    return run


def fit(docs: DataFrame, max_docs: int = MAX_DOCS, max_words: int = MAX_WORDS) -> Model:
    """A model of the languages in docs (text, lang); rows without either are left out.

    It is fitted on at most about max_docs documents of each language, chosen by
    a hash of their text, and keeps the max_words most frequent words and as
    many n-grams of each length.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row for each language
    languages = sorted(sizes)
    chance = F.lit(0.0)
    for lang in languages:
        chance = F.when(F.col("lang") == lang, F.lit(min(1.0, max_docs / sizes[lang]))).otherwise(chance)
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < chance)
    counts = (sample.mapInArrow(_count(languages), "kind int, lang int, key long, n long")
              .groupBy("kind", "key").agg(*[F.sum(F.when(F.col("lang") == j, F.col("n")).otherwise(0)).alias(f"n{j}") for j in range(len(languages))],
                                          F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)) if languages else None
    counts = stored(counts, "word-counts") if languages else None
    tables = {}
    for kind in (0, *LENGTHS):
        rows = counts.where(F.col("kind") == kind).orderBy(F.desc("n"), "key").limit(max_words).toPandas() if languages else None
        keys = rows["key"].to_numpy().view(np.uint64) if languages else np.zeros(0, np.uint64)
        tables[kind] = Table.build(keys, rows[[f"n{j}" for j in range(len(languages))]].to_numpy(float) if languages else np.zeros((0, 1)))
    return Model(languages, tables.pop(0), tables)


def _apply(get: Callable[[], Model]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = get()
        for batch in bytetext.blocks(batches):
            names, score = model.predict(batch.column("text"))
            keep = [i for i, f in enumerate(batch.schema) if f.name not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep] + [pa.array(names, pa.string()), pa.array(score, pa.float64())],
                [batch.schema.names[i] for i in keep] + ["lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """docs with lang_pred, one of the model's languages, and score, its probability.

    Only text is read for the prediction.  lang_pred is `und`, with score 0, for
    a text that is null or has no letter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)  # bounded by MAX_WORDS and the number of languages
    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_apply(lambda: sent.value), f"{fields}, lang_pred string, score double")


def is_fold(modulus: int, remainder: int, doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(modulus)) == remainder, F.lit(False))
