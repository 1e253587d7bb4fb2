"""Which tokens of two tokenizers cover the same bytes of a text.

Where tokens of both end at the same byte, the text is cut; the tokens between
two such cuts form a group.  A byte range of a document yields a Fragment: the
open prefix up to its first cut, whole groups, and the open suffix after its last
cut.  Fragments of neighbouring ranges join into that of both, in whatever order
they are paired, so long documents are aligned range by range in many tasks and
put together along a tree.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm import bytetext, pieces
from paysift.llm.storage import partitions, stored
from paysift.session import ship_package

RANGE_BYTES = 1 << 16
FAN_IN = 8
_REMEMBERED = 300_000

_NO_PAIRS = np.zeros(0, np.int64)


def _listed(a: list[int], b: list[int]) -> bytes:
    return b"%s|%s" % (",".join(map(str, a)).encode(), ",".join(map(str, b)).encode())


def merge_pairs(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with the sum of their counts."""
    pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)


@dataclass
class Fragment:
    """The alignment of a byte range.  Without a cut, all its tokens are in the
    prefix.  pairs holds a * width + b for ids a and b linked in whole groups,
    counts how often."""

    cut: bool = False
    prefix: tuple[list[int], list[int]] = ((), ())
    suffix: tuple[list[int], list[int]] = ((), ())
    groups: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=lambda: _NO_PAIRS)
    counts: np.ndarray = field(default_factory=lambda: _NO_PAIRS)

    def join(self, after: Fragment, width: int) -> Fragment:
        """The fragment of this range and the one after it."""
        n = self.n_a + after.n_a, self.n_b + after.n_b
        if not (self.cut and after.cut):
            left, right = (self.suffix if self.cut else self.prefix), after.prefix
            open_ = [*left[0], *right[0]], [*left[1], *right[1]]
            whole = self if self.cut else after
            return Fragment(self.cut or after.cut, self.prefix if self.cut else open_, open_ if self.cut else after.suffix, whole.groups, *n, whole.n_groups, whole.pairs, whole.counts)
        a, b = [*self.suffix[0], *after.prefix[0]], [*self.suffix[1], *after.prefix[1]]
        between = [_listed(a, b)] if a else []
        links = np.array([x * width + y for x in a for y in b], np.int64)
        pairs = merge_pairs([(self.pairs, self.counts), (links, np.ones(len(links), np.int64)), (after.pairs, after.counts)])
        return Fragment(True, self.prefix, after.suffix, b";".join([g for g in (self.groups, *between, after.groups) if g]), *n, self.n_groups + len(between) + after.n_groups, *pairs)


def _groups(a: list[int], ends_a: list[int], b: list[int], ends_b: list[int]) -> tuple[list[tuple[list[int], list[int]]], tuple[list[int], list[int]]]:
    """The ids up to each byte where tokens of both end, and those left over."""
    i, j, out = 0, 0, []
    for end in sorted(set(ends_a).intersection(ends_b)):
        to_a, to_b = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        out.append((a[i:to_a], b[j:to_b]))
        i, j = to_a, to_b
    return out, (a[i:], b[j:])


def open_fragment(a: list[tuple[int, int]], b: list[tuple[int, int]], low: int, high: int, width: int) -> Fragment:
    """The fragment of the tokens (end, id) that end within (low, high]."""
    a, b = ([t for t in x if low < t[0] <= high] for x in (a, b))
    groups, rest = _groups([i for _, i in a], [e for e, _ in a], [i for _, i in b], [e for e, _ in b])
    if not groups:
        return Fragment(prefix=rest, n_a=len(a), n_b=len(b))
    links = np.array([x * width + y for own_a, own_b in groups[1:] for x in own_a for y in own_b], np.int64)
    return Fragment(True, groups[0], rest, b";".join(_listed(*g) for g in groups[1:]), len(a), len(b), len(groups) - 1, *merge_pairs([(links, np.ones(len(links), np.int64))]))


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _Store:
    """What is known of each piece, by its number."""

    def __init__(self):
        self.groups: list[str] = []
        self.sizes = pieces.Lists()  # tokens of both, groups, and whether the tokens don't spell the piece
        self.pairs = pieces.Lists()


class _Spelling:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pieces.Lists()
        self.bytes.extend(np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64, len(tokens)))

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of tokens, one after another, and where each token ends."""
        spelt, at = self.bytes.take(ids)
        return spelt.astype(np.uint8), at[1:]


def _joined_by(values: pa.Array, sizes: np.ndarray, mark: str) -> pa.Array:
    """Strings joined in groups of these sizes."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values), mark)


class Aligner:
    """Aligns the pieces of texts by two tokenizers, each distinct one once."""

    def __init__(self, bytes_file: bytes, pieces_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(bytes_file.decode())
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        values = _byte_values()
        vocabulary = {i: token for token, i in self.first.get_vocab().items()}
        self.a = _Spelling([bytes(values.get(c, 0) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)])
        self.second = SentencePieceProcessor(model_proto=pieces_file)
        self.width = self.second.get_piece_size()
        names = [self.second.id_to_piece(i) for i in range(self.width)]
        self.b = _Spelling([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)])
        self.blank = self.second.piece_to_id("▁")
        self.memory = pieces.Memory(_Store, self._learn, _REMEMBERED)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for pieces of a text.  The second puts a blank
        before what it gets, so it gets pieces without theirs; to pieces without
        one, it gets the whole of a marked piece, less the mark."""
        a = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        mark = self.second.encode("\n", num_threads=1)
        b = self.second.encode([t[1:] if t[0] == " " else "\n" + t for t in texts], num_threads=1)
        return a, [[self.blank] if t == " " else ids if t[0] == " " else ids[len(mark):] for t, ids in zip(texts, b)]

    def _learn(self, store: _Store, new: list[str]) -> None:
        texts = [t.encode() for t in new]
        ids = self.encode(new)
        spelt = np.ones(len(new), bool)
        for own, spelling in zip(ids, (self.a, self.b)):
            if spelling.spell(pieces.flat(own)[0])[0].tobytes() != b"".join(texts):
                spelt &= [spelling.spell(np.array(i, np.int64))[0].tobytes() == t for i, t in zip(own, texts)]
        (a, size_a), (b, size_b) = (pieces.flat([i if ok else [] for i, ok in zip(own, spelt.tolist())]) for own in ids)
        # Both spell the same bytes, one piece after another, and all pieces end in a cut.
        ends_a, ends_b = self.a.spell(a)[1], self.b.spell(b)[1]
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(of_a, minlength=len(cuts)), np.bincount(of_b, minlength=len(cuts))
        partners = in_b[of_a]
        links = np.repeat(a, partners) * self.width + b[np.repeat((np.cumsum(in_b) - in_b)[of_a] - np.cumsum(partners) + partners, partners) + np.arange(partners.sum())]
        each = np.cumsum(np.where(spelt, [len(t) for t in texts], 0))
        groups = np.diff(np.searchsorted(cuts, each, "right"), prepend=0)
        listed = [_joined_by(pa.array(i).cast(pa.string()), n, ",") for i, n in ((a, in_a), (b, in_b))]
        store.groups += _joined_by(pc.binary_join_element_wise(*listed, "|"), groups, ";").to_numpy(zero_copy_only=False).tolist()
        store.sizes.extend(np.column_stack([size_a, size_b, groups, ~spelt]).ravel(), np.full(len(new), 4))
        linked = np.concatenate([[0], np.cumsum(partners)])[np.concatenate([[0], np.cumsum(size_a)])]
        store.pairs.extend(links, np.diff(linked))

    def fragments(self, column: pa.Array, lows: np.ndarray, highs: np.ndarray) -> list[Fragment | None]:
        """The fragment of each text between two of its bytes, None if the tokens
        don't spell the text.  A range may start inside the first piece of its
        text and end inside the last."""
        data, offsets = bytetext.utf8(column)
        names, codes, first, at = pieces.split(data, offsets)
        numbers = self.memory.numbers(names)
        store = self.memory.store
        groups = [store.groups[i] for i in numbers.tolist()]
        totals = np.zeros((len(codes) + 1, 4), np.int64)
        np.cumsum(store.sizes.take(numbers)[0].reshape(-1, 4)[codes], axis=0, out=totals[1:])
        # The pieces that lie in the range as a whole, and their pairs.
        low = first[:-1] + (at[first[:-1]] - offsets[:-1] < lows)
        high = np.maximum(first[1:] - (at[first[1:]] - offsets[:-1] > highs), low)
        inner = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        pairs, ends = store.pairs.take(numbers[codes[inner]])
        known, place = np.unique(pairs, return_inverse=True)
        keys, counts = np.unique(np.repeat(np.repeat(np.arange(len(low)), high - low), np.diff(ends)) * len(known) + place, return_counts=True)
        of = np.searchsorted(keys, np.arange(len(low) + 1) * len(known))
        pairs = known[keys % max(len(known), 1)]
        out = []
        for d, (a, b, p, q) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), low.tolist(), high.tolist())):
            n_a, n_b, n_groups, _ = (totals[q] - totals[p]).tolist()
            middle = Fragment(True, groups=";".join([groups[i] for i in codes[p:q].tolist()]).encode(), n_a=n_a, n_b=n_b, n_groups=n_groups, pairs=pairs[of[d]:of[d + 1]], counts=counts[of[d]:of[d + 1]])
            edges = {piece: self._edge(names[codes[piece]], int(lows[d] - at[piece] + offsets[d]), int(highs[d] - at[piece] + offsets[d])) for piece in {a, b - 1} if a <= piece < b and not p <= piece < q}
            if totals[b, 3] > totals[a, 3] or None in edges.values():
                out.append(None)
                continue
            parts = [edges[i] for i in sorted(edges) if i < p], [edges[i] for i in sorted(edges) if i >= p]
            out.append(reduce(lambda x, y: x.join(y, self.width), [*parts[0], *([middle] if p < q or not edges else []), *parts[1]]))
        return out

    def _edge(self, text: str, low: int, high: int) -> Fragment | None:
        """The fragment of a piece of which only the bytes from low to high count."""
        tokens = []
        for (ids,), spelling in zip(self.encode([text]), (self.a, self.b)):
            spelt, ends = spelling.spell(np.array(ids, np.int64))
            if spelt.tobytes() != text.encode():
                return None
            tokens.append(list(zip(ends.tolist(), ids)))
        return open_fragment(*tokens, low, high, self.width)


def whole(fragment: Fragment | None, width: int) -> dict:
    """What is returned for a document; zeros if its tokens don't spell it."""
    end = Fragment(cut=True)
    f = end if fragment is None else end.join(fragment, width).join(end, width)
    return {"n_a": f.n_a, "n_b": f.n_b, "n_groups": f.n_groups, "n_links": int(f.counts.sum()),
            "groups_sha256": hashlib.sha256(f.groups).hexdigest() if f.groups else "", "pairs": f.pairs, "counts": f.counts}


KEYS = "row long, doc_id long"
ALIGNED = f"{KEYS}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, counts array<long>"
_RANGES = f"{KEYS}, part int, low long, high long, text string"
_FRAGMENTS = f"{KEYS}, part int, spelt boolean, cut boolean, prefix array<array<int>>, suffix array<array<int>>, groups binary, n_a long, n_b long, n_groups long, pairs array<long>, counts array<long>"
_IDS = pa.list_(pa.list_(pa.int32()))
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<array<int>>": _IDS}

_aligners: dict[str, Aligner] = {}


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    fields = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, schema.split(", "))])
    return pa.record_batch([pa.array([r[f.name] for r in rows], f.type) for f in fields], schema=fields)


def _record(fragment: Fragment | None) -> dict:
    return {"spelt": fragment is not None} | vars(fragment or Fragment())


def _fragment(record: dict) -> Fragment | None:
    held = {name: record[name] for name in Fragment.__dataclass_fields__}
    return Fragment(**held | {name: np.array(held[name], np.int64) for name in ("pairs", "counts")}) if record["spelt"] else None


def ranges(text: bytes, size: int) -> Iterator[tuple[int, int, bytes]]:
    """A text in ranges of about `size` bytes, each with the whole pieces it
    touches: where the range starts and ends in them, and their bytes.

    Ranges end anywhere, also inside tokens; only a piece longer than `size` lies
    in the range where it starts."""
    at = np.append(np.flatnonzero(pieces.cuts(np.frombuffer(text, np.uint8))), len(text))
    low, low_piece = 0, 0
    while low < len(text):
        k = int(np.searchsorted(at, min(low + size, len(text))))
        start, end = int(at[k - 1]) if k else 0, int(at[k])
        high = end if end - start > size else min(low + size, len(text))
        yield low - low_piece, high - low_piece, text[low_piece:end]
        low, low_piece = high, end if high == end else start


def _split(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.blocks(batches, limit=1):
            row, doc_id, text = (batch[c][0].as_py() for c in ("row", "doc_id", "text"))
            for part, (low, high, piece) in enumerate(ranges(text.encode(), size)):
                yield _batch([{"row": row, "doc_id": doc_id, "part": part, "low": low, "high": high, "text": piece.decode()}], _RANGES)
    return run


def _align(files: tuple[bytes, bytes], parts: bool):
    key = hashlib.sha256(b"".join(files)).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners[key] = Aligner(*files)
        aligner = _aligners[key]
        for batch in bytetext.blocks(batches, limit=1 << 20):
            sizes = np.diff(bytetext.utf8(batch["text"])[1])
            low, high = (batch[c].to_numpy() for c in ("low", "high")) if parts else (sizes * 0, sizes)
            found = aligner.fragments(batch["text"], low, high)
            rows = [_record(f) if parts else whole(f, aligner.width) for f in found]
            for name in ("row", "doc_id", *(["part"] if parts else [])):
                for r, value in zip(rows, batch[name].to_pylist()):
                    r[name] = value
            yield _batch(rows, _FRAGMENTS if parts else ALIGNED)
    return run


def _joined(width: int):
    """Joins neighbouring fragments of a document into one."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        keys = {"row": rows[0]["row"], "doc_id": rows[0]["doc_id"], "part": rows[0]["part"] // FAN_IN}
        parts = [_fragment(r) for r in rows]
        out = None if None in parts else reduce(lambda x, y: x.join(y, width), parts)
        return pa.Table.from_batches([_batch([keys | _record(out)], _FRAGMENTS)])
    return run


def _finished(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([{"row": r["row"], "doc_id": r["doc_id"]} | whole(_fragment(r), width) for r in batch.to_pylist()], ALIGNED)
    return run


def align(docs: DataFrame, bytes_file: str, pieces_file: str, range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, int]:
    """The alignment of each row of docs (doc_id, text), and the number that
    separates the two ids of a pair: pair = a * width + b.

    bytes_file is a byte-level BPE tokenizer for the library tokenizers, which
    gets the text after a blank; pieces_file a sentencepiece model, which adds that
    blank itself.  Special strings in a text are plain text.  pairs and counts
    say which ids share groups, and how often.  Null and empty texts, and those
    that either tokenizer doesn't spell exactly, have no tokens.

    Texts of up to range_bytes are aligned as they are.  Longer ones are dealt out
    in ranges of that size, whose fragments are joined FAN_IN at a time.  In the
    end one task holds the groups of a whole document, as it would its text.
    """
    from sentencepiece import SentencePieceProcessor

    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path in (bytes_file, pieces_file):
        with open(path, "rb") as f:
            files.append(f.read())
    width = SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    longest, total = docs.agg(F.max(size), F.sum(F.when(size >= range_bytes, size))).first()
    text = F.when(size > 0, F.concat(F.lit(" "), "text")).otherwise("")
    out = docs.where(size < range_bytes).select("row", "doc_id", text.alias("text")).mapInArrow(_align(files, False), ALIGNED)
    if total:
        parts = docs.where(size >= range_bytes).select("row", "doc_id", text.alias("text")).mapInArrow(_split(range_bytes), _RANGES)
        parts = parts.repartition(partitions(spark, total, 16 * range_bytes), "row", "part")
        fragments = stored(parts.mapInArrow(_align(files, True), _FRAGMENTS), "fragments")
        n = longest // range_bytes + 1
        while n > 1:
            fragments = stored(fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("place")).applyInArrow(_joined(width), _FRAGMENTS), "fragments")
            n = -(-n // FAN_IN)
        out = out.unionByName(fragments.mapInArrow(_finished(width), ALIGNED))
    return stored(out, "alignment"), width


def with_agreement(aligned: DataFrame, width: int) -> DataFrame:
    """aligned with n_best and count_sum in place of pairs and counts.

    The count of a pair is the number of rows that hold it.  count_sum adds it up
    over all links of a document; n_best is how many of these have the highest
    count of all pairs with the same first id.
    """
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    counted = stored(counted.withColumn("a", F.floor(F.col("pair") / width)), "pair-counts")
    best = counted.groupBy("a").agg(F.max("held").alias("most"))
    rated = stored(counted.join(best, "a").select("pair", "held", (F.col("held") == F.col("most")).alias("is_best")), "pair-counts")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "n"))
    sums = links.join(rated, "pair").groupBy("row").agg(F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("held")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "counts").join(sums, "row", "left").withColumns({c: F.coalesce(c, zero) for c in ("n_best", "count_sum")}).drop("row")
