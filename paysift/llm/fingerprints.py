"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the k smallest shingle hashes of a text.  Fingerprints of
parts merge into that of the whole, and estimate how alike two texts are, how
much of one the other contains, and how many distinct shingles a text has.
They are exact for texts of at most k shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm import bytetext
from paysift.llm.storage import partitions
from paysift.session import ship_package

K = 128
_BITS = 48


def sketch(shingles: np.ndarray, k: int = K) -> np.ndarray:
    """The k smallest of sorted distinct 64-bit hashes, cut to 48 bits."""
    return np.unique(shingles[:k] >> np.uint64(64 - _BITS))


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of two parts taken together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0 ** _BITS / float(a[k - 1])


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity; 1 for two texts without words."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.concatenate([a, b])
    both.sort()
    twice = both[1:] == both[:-1]
    lowest = np.concatenate([both[:1], both[1:][~twice]])[:k]
    return float(np.count_nonzero(both[1:][twice] <= lowest[-1]) / len(lowest))


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def encode(a: np.ndarray) -> str:
    """A sketch as text (base64 of its hashes, six big-endian bytes each)."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.concatenate([np.zeros((len(raw), 2), np.uint8), raw], axis=1).copy().view(">u8").ravel().astype(np.uint64)


def sketches(texts: list[str], k: int = K) -> list[np.ndarray]:
    return [sketch(s, k) for s in bytetext.shingle_sets(*bytetext.utf8(pa.array(texts, pa.large_string())))]


def edited(text: str, following: str) -> str:
    """text with its last half replaced by the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_distinct double"


def _compare(rows: list[tuple], k: int) -> pa.RecordBatch:
    """Fingerprints of all rows but the last, each against the row after it."""
    texts = [t for _, t in rows]
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, other = sketches(texts, k), sketches(changed, k)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([i for i, _ in rows[:-1]], pa.int64()),
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": [encode(a) for a in own[:-1]],
        "edited_fingerprint": [encode(a) for a in other],
        "near_edited": [resemblance(a, b, k) for a, b in zip(own, other)],
        "near_next": [resemblance(a, b, k) for a, b in zip(own, own[1:])],
        "n_distinct": [distinct_shingles(a, k) for a in own[:-1]],
    })


def _walk(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # rows of one stretch that wait for their follower
        stretch, done = None, False
        for batch in bytetext.blocks(batches):
            for to, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("stretch", "guest", "doc_id", "text"))):
                if to != stretch:
                    stretch, done, held = to, False, []
                if done:
                    continue
                held.append((doc_id, text or ""))
                if guest:  # it only closes the stretch
                    yield _compare(held, k)
                    held, done = [], True
            if len(held) > 1:
                yield _compare(held, k)
                held = held[-1:]
    return run


def compare_neighbours(docs: DataFrame, k: int = K) -> DataFrame:
    """Fingerprint every text and its edited text, in descending doc_id order.

    docs needs doc_id and text; other columns are ignored.  The edited text has
    the last half of its code points replaced by the start of the next
    document's text; the last document is followed by the first.  A null text
    counts as empty, null ids come last, and rows that share an id are ordered
    by text.  A single row follows itself; an empty table gives no rows.

    The order is cut into stretches of similar length at quantiles of doc_id.
    The first row of each stretch also goes to the stretch before it, so texts
    are shuffled once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = partitions(spark, docs.count(), 20_000)
    ids = F.coalesce("doc_id", F.lit(-2 ** 63))
    found = docs.select(F.percentile_approx(ids, [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    cuts = np.array(sorted(set(found or [])), np.int64)

    @F.pandas_udf("int")
    def stretch_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, doc_id.to_numpy(), "right"), dtype="int32")

    heads = sorted(tuple(r) for r in docs.select(ids.alias("i")).groupBy(stretch_of("i").alias("s")).agg(F.max("i")).collect())
    before = {head: heads[j - 1][0] for j, (_, head) in enumerate(heads)}  # one entry for each stretch
    head_ids = np.array(sorted(before), np.int64)
    head_to = np.array([before[i] for i in head_ids.tolist()], np.int32)

    @F.pandas_udf("int")
    def closes(doc_id: pd.Series) -> pd.Series:
        x = doc_id.to_numpy()
        at = np.minimum(np.searchsorted(head_ids, x), len(head_ids) - 1)
        return pd.Series(np.where(head_ids[at] == x, head_to[at], -1), dtype="int32")

    if not heads:
        return spark.createDataFrame([], _RESULT)
    own = F.struct(stretch_of(ids).alias("stretch"), F.lit(False).alias("guest"))
    guest = F.struct(closes(ids).alias("stretch"), F.lit(True).alias("guest"))
    placed = docs.withColumn("place", F.explode(F.array(own, guest))).where("place.stretch >= 0")
    return (placed.select("place.stretch", "place.guest", "doc_id", "text")
            .repartition(len(heads), "stretch")
            .sortWithinPartitions("stretch", "guest", F.col("doc_id").desc_nulls_last(), "text")
            .mapInArrow(_walk(k), _RESULT))
