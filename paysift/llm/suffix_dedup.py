"""Remove passages that an earlier document has already, with suffix arrays.

A passage is any run of LENGTH bytes.  Texts lie in shards.  Every run of LENGTH
bytes holds an anchor: a place whose next few bytes hash lowest nearby, found
alike wherever the run occurs.  Anchors seen in one document only rule out most
text.  Around the others, segments of text go to the shard of their anchor, where
all occurrences of a passage meet.  A suffix array and the common prefixes of its
neighbours tell which are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm import bytetext
from paysift.session import ship_package

LENGTH = 50
_SEED = 16  # bytes of an anchor
_SPAN = LENGTH - _SEED + 1
SHARD_BYTES = 4 << 20
BLOCK_BYTES = (1 << 21) - 2
_NO_ID = np.iinfo(np.int64).max  # a null doc_id comes after all others


def _sort(first: np.ndarray, second: np.ndarray, places: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """places sorted by both keys, then by place; and where the keys change.

    Sorting whole numbers is much faster than sorting their positions, so keys and
    place share one if they fit.
    """
    if 3 * bits <= 64:
        return _sort_packed(first.astype(np.uint64) << np.uint64(bits) | second.astype(np.uint64), places, bits)
    order = np.lexsort((places, second, first))
    first, second, places = first[order], second[order], places[order]
    return places, np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])


def _sort_packed(keys: np.ndarray, places: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """As _sort, for a key that leaves `bits` bits for the place."""
    packed = keys << np.uint64(bits)
    packed |= places.astype(np.uint64)
    packed.sort()
    places = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
    packed >>= np.uint64(bits)
    return places, np.concatenate([[True], packed[1:] != packed[:-1]])


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sorted positions of all suffixes of the segments that end at `ends`.

    A suffix ends with its segment; equal ones keep the order of their positions.
    Prefix doubling after Larsson and Sadakane: each step sorts only groups that
    are still equal, by the rank of what follows.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    bits = max(18, (n + 1).bit_length())
    left = (np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)).astype(np.int32 if bits < 32 else np.int64)
    # First by as many bytes as fit into one number, numbering only those that occur.
    used = np.bincount(data, minlength=256) > 0
    base, depth = max(2, int(used.sum()) + 1), 1
    while base ** (depth + 1) <= 1 << 64 - bits:
        depth += 1
    code, keys = np.cumsum(used).astype(np.uint64)[data], np.zeros(n, np.uint64)
    for j in range(depth):
        keys *= np.uint64(base)
        keys[:max(n - j, 0)] += code[j:] * (left[:max(n - j, 0)] > j)
    order, new = _sort_packed(keys, np.arange(n), bits)
    rank, places, at = np.empty(n, left.dtype), np.arange(n), order
    while True:
        starts = np.flatnonzero(new)
        size = np.diff(np.append(starts, len(at)))
        rank[at] = np.repeat(places[starts].astype(rank.dtype), size)
        more = np.logical_or.reduceat(left[at] > depth, starts) if len(at) else np.zeros(0, bool)
        open_ = np.repeat((size > 1) & more, size)
        places, at = places[open_], at[open_]
        if not len(at):
            return order
        at, new = _sort(rank[at], np.where(left[at] > depth, rank[np.minimum(at + depth, n - 1)] + 1, 0), at, bits)
        order[places] = at
        depth *= 2


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """By position: bytes, up to `most`, that a suffix shares with the one before
    it in the suffix array.

    Kasai's method, for all segments side by side: the next suffix of a segment
    shares at most one byte less, so comparing goes on from there.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(n + 1, "<u8", padded, strides=(1,)).copy()
    out = np.zeros(n, np.int64)
    at, shared = np.concatenate([[0], ends[:-1]]), np.zeros(len(ends), np.int64)
    at, stop = at[ends > at], ends[ends > at]
    shared = shared[:len(at)]
    while len(at):
        with_ = before[at]
        limit = np.where(with_ >= 0, np.minimum(left[at], left[with_]), 0)
        shared = np.minimum(shared, limit)
        busy = np.flatnonzero(shared < np.minimum(limit, most))
        while len(busy):
            apart = eight[at[busy] + shared[busy]] ^ eight[with_[busy] + shared[busy]]
            same = np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)).astype(np.int64) >> 3
            shared[busy] = np.minimum(shared[busy] + same, limit[busy])
            busy = busy[(same == 8) & (shared[busy] < np.minimum(limit[busy], most))]
        out[at] = np.minimum(shared, most)
        shared = np.maximum(shared - 1, 0)
        at = at + 1
        live = at < stop
        at, stop, shared = at[live], stop[live], shared[live]
    return out


def first_owners(data: np.ndarray, ends: np.ndarray, owners: np.ndarray, block_bytes: int = BLOCK_BYTES) -> np.ndarray:
    """By position: the smallest owner among the segments that hold the LENGTH
    bytes which start there (a segment's own at its last LENGTH - 1 bytes).

    Segments of more than block_bytes get a suffix array for each block; binary
    search then brings equal passages of all blocks together.
    """
    out, blocks, start = np.repeat(owners, np.diff(ends, prepend=0)), [], 0
    while start < len(ends):
        base = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + block_bytes, "right")))
        part, part_ends = data[base:int(ends[stop - 1])], ends[start:stop] - base
        order = suffix_array(part, part_ends)
        fresh = common_prefixes(part, part_ends, order)[order] < LENGTH
        fresh[:1] = True
        left = np.repeat(part_ends, np.diff(part_ends, prepend=0)) - np.arange(len(part))
        whole = left[order] >= LENGTH
        order, fresh = base + order[whole], fresh[whole]
        groups = np.flatnonzero(fresh)  # passages in ascending order
        if len(groups):
            blocks.append((order, groups, np.minimum.reduceat(out[order], groups)))
        start = stop
    if len(blocks) > 1:
        heads = [_passages(data, order[groups]) for order, groups, _ in blocks]
        every = np.unique(np.concatenate(heads))
        places = [np.searchsorted(every, h) for h in heads]
        least = np.full(len(every), _NO_ID)
        for at, (_, _, own) in zip(places, blocks):
            least[at] = np.minimum(least[at], own)
        blocks = [(order, groups, least[at]) for at, (order, groups, _) in zip(places, blocks)]
    for order, groups, least in blocks:
        out[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return out


def _passages(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The passages at these positions as byte strings (closed by a one, as NumPy
    drops zeros at the end)."""
    rows = np.ones((len(at), LENGTH + 1), np.uint8)
    rows[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
    return rows.view(f"S{LENGTH + 1}").ravel()


def _slide(x: np.ndarray, size: int, best) -> np.ndarray:
    """The best of every `size` neighbours."""
    have = 1
    while have * 2 <= size:
        x = best(x[:-have], x[have:])
        have *= 2
    return best(x[:len(x) - (size - have)], x[size - have:]) if have < size else x


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors, lowest by their leading half: every passage within a document holds
    the one whose hash is lowest in it."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    h = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    high = (h >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.zeros(len(high) + _SPAN - 1, np.uint32)
    least[_SPAN - 1:len(high)] = _slide(high, _SPAN, np.minimum)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):  # passages end with their document
        least[_SPAN - 1 + max(a, b - LENGTH + 1):_SPAN - 1 + b] = 0
    at = np.flatnonzero(_slide(least, _SPAN, np.maximum) == high)
    return at, h[at]


def _ordered(table: pa.Table) -> pa.Table:
    """Rows of a shard in the same order each time."""
    return table.take(pa.array(np.argsort(table["__row_key"].to_numpy(), kind="stable"))).combine_chunks()


def _bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytetext.utf8(table["text"].combine_chunks() if len(table) else pa.array([], pa.string()))
    return np.ascontiguousarray(data[offsets[0]:offsets[-1]]), offsets - offsets[0]


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(_NO_ID).to_numpy()


_ANCHORS = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("anchors", pa.binary()), ("shared", pa.binary())])
_SEGMENTS = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("text", pa.binary()), ("sizes", pa.binary()), ("owners", pa.binary()), ("rows", pa.binary()), ("starts", pa.binary())])
_RUNS = pa.schema([("shard", pa.int32()), ("rows", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary())])


def _by_bucket(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(bucket, start, stop) of sorted keys, by their leading bits."""
    cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
    return [(b, int(cuts[b]), int(cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts)).tolist()]


def _list_anchors(bits: int):
    """A shard's different anchors, and whether several of its documents have them."""
    def run(table: pa.Table) -> pa.Table:
        data, offsets = _bytes(table)
        at, h = anchors(data, offsets)
        h = bytetext.mix(h)
        owner = _ids(table)[np.searchsorted(offsets, at, "right") - 1]
        order = np.argsort(h)
        h, owner = h[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.int64)
        several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts) if len(h) else np.zeros(0, bool)
        h = h[starts]
        short = (h << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        parts, shard = _by_bucket(h, bits), table["__shard"][0].as_py()
        return pa.Table.from_pydict({"bucket": [b for b, *_ in parts], "shard": [shard] * len(parts), "anchors": [short[i:j].tobytes() for _, i, j in parts], "shared": [several[i:j].tobytes() for _, i, j in parts]}, _ANCHORS)
    return run


def _keep_shared(table: pa.Table) -> pa.Table:
    """For each shard, which of its anchors of this bucket other documents have too."""
    lists = [np.frombuffer(x, np.uint32) for x in table["anchors"].to_pylist()]
    every = np.concatenate(lists)
    several = np.frombuffer(b"".join(table["shared"].to_pylist()), bool)
    order = np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    keep = several.copy()
    keep[order[1:][same]] = True
    keep[order[:-1][same]] = True
    keep |= np.isin(every, every[several])
    parts = np.split(keep, np.cumsum([len(x) for x in lists])[:-1])
    return pa.Table.from_pydict({"bucket": table["bucket"], "shard": table["shard"], "anchors": [x[k].tobytes() for x, k in zip(lists, parts)], "shared": [b""] * len(lists)}, _ANCHORS)


def _cut_segments(bits: int, segment_bits: int):
    """The text around a shard's shared anchors, by anchor.

    Of equal segments of a shard only those of the smallest doc_id leave it;
    in the others every passage is known to be repeated.
    """
    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return _SEGMENTS.empty_table()
        table, shard = _ordered(table), table["__shard"][0].as_py()
        data, offsets = _bytes(table)
        at, raw = anchors(data, offsets)
        h, rank = bytetext.mix(raw), raw >> np.uint64(32) | np.uint64(1)
        known = np.concatenate([np.frombuffer(a, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, a in zip(shared["bucket"].to_pylist(), shared["anchors"].to_pylist())])
        found = np.isin(h >> np.uint64(32 - bits), known)
        at, h, rank = at[found], h[found], rank[found]
        if not len(at):
            return _SEGMENTS.empty_table()
        row = np.searchsorted(offsets, at, "right") - 1
        # Passages that hold this anchor and no lower one among its neighbours.
        low, high = np.maximum(at + _SEED - LENGTH, offsets[row]), np.minimum(at, offsets[row + 1] - LENGTH)
        for step in (1, 2):
            lower = rank[:-step] < rank[step:]
            low[step:] = np.where(lower, np.maximum(low[step:], at[:-step] + 1), low[step:])
            lower = rank[step:] < rank[:-step]
            high[:-step] = np.where(lower, np.minimum(high[:-step], at[step:] + _SEED - LENGTH - 1), high[:-step])
        some = low <= high
        low, high, h, row = low[some], high[some], h[some], row[some]
        size, owner = high - low + LENGTH, _ids(table)[row]
        exact = _digest(data, low, size)
        order = np.lexsort((owner, exact, h))
        later = _copied(order, owner, exact, h)
        again, sent = order[later], order[~later]
        out = {k: [] for k in _SEGMENTS.names}

        def add(bucket: int, text: bytes, chosen: np.ndarray) -> None:
            for k, v in zip(_SEGMENTS.names, (bucket, shard, text, size[chosen].astype(np.uint8).tobytes(), owner[chosen].tobytes(), row[chosen].astype(np.uint32).tobytes(), (low - offsets[row])[chosen].astype(np.uint32).tobytes())):
                out[k].append(v)

        if len(again):
            add(shard % (1 << segment_bits), b"", again)
        flat = np.repeat(low[sent] - np.cumsum(size[sent]) + size[sent], size[sent]) + np.arange(int(size[sent].sum()))
        text, ends = data[flat], np.concatenate([[0], np.cumsum(size[sent])])
        for b, i, j in _by_bucket(h[sent], segment_bits):
            add(b, text[ends[i]:ends[j]].tobytes(), sent[i:j])
        return pa.Table.from_pydict(out, _SEGMENTS)
    return run


def _digest(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of short stretches of data."""
    padded = np.concatenate([data, np.zeros(2 * LENGTH + 8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    out = sizes.astype(np.uint64)
    for k in range(0, int(sizes.max(initial=0)), 8):
        spare = np.clip(8 - (sizes - k), 0, 8).astype(np.uint64) * np.uint64(8)
        word = np.where(spare < 64, eight[np.minimum(starts + k, len(eight) - 1)] << np.minimum(spare, np.uint64(63)), np.uint64(0))
        out = bytetext.mix(out * np.uint64(3) ^ word)
    return out


def _copied(order: np.ndarray, owner: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Of segments put in order by their keys, then owner: those that equal one of a
    smaller owner."""
    first = np.ones(len(order), bool)
    first[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    lead = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    return owner[order] > owner[lead]


def _find_repeats(table: pa.Table) -> pa.Table:
    """Stretches of text that smaller documents have too, for each shard.

    A segment that a smaller document of another shard has as well is repeated from
    end to end; the suffix array holds only the others.
    """
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    blank = [not t for t in table["text"].to_pylist()]
    known, table = table.filter(pa.array(blank)), table.filter(pa.array([not b for b in blank]))
    out = [{"shard": s, "rows": r, "starts": a, "sizes": np.frombuffer(n, np.uint8).astype(np.int32).tobytes()} for s, r, a, n in zip(*(known[k].to_pylist() for k in ("shard", "rows", "starts", "sizes")))]
    if len(table):
        sizes = join("sizes", np.uint8).astype(np.int64)
        owners, ends, text = join("owners", np.int64), np.cumsum(sizes), join("text", np.uint8)
        of = np.repeat(np.arange(len(sizes)), sizes)
        exact = _digest(text, ends - sizes, sizes)
        order = np.lexsort((owners, exact))
        new = np.ones(len(sizes), bool)
        new[order[_copied(order, owners, exact)]] = False
        sought = new[of]
        hit = ends[of] - np.arange(len(of)) >= LENGTH
        hit[sought] = first_owners(text[sought], np.cumsum(sizes[new]), owners[new]) < owners[of[sought]]
        first, last = hit.copy(), hit.copy()
        first[1:] &= ~(hit[:-1] & (of[1:] == of[:-1]))
        last[:-1] &= ~(hit[1:] & (of[1:] == of[:-1]))
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        segment = of[first]
        rows, starts = join("rows", np.uint32)[segment], join("starts", np.uint32)[segment] + (first - ends[segment] + sizes[segment]).astype(np.uint32)
        covered = (last - first + LENGTH).astype(np.int32)
        cuts = np.searchsorted(segment, np.cumsum([0] + [len(x) for x in table["sizes"].to_pylist()]))
        out += [{"shard": s, "rows": rows[i:j].tobytes(), "starts": starts[i:j].tobytes(), "sizes": covered[i:j].tobytes()} for s, i, j in zip(table["shard"].to_pylist(), cuts, cuts[1:]) if j > i]
    return pa.Table.from_pylist(out, _RUNS)


def _remove(columns: list[str], keep_text: bool):
    """Each document without its repeated stretches."""
    def run(table: pa.Table, runs: pa.Table) -> pa.Table:
        table = _ordered(table)
        data, offsets = _bytes(table)
        rows, starts, sizes = (np.frombuffer(b"".join(runs[k].to_pylist()), kind).astype(np.int64) for k, kind in (("rows", np.uint32), ("starts", np.uint32), ("sizes", np.int32)))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, offsets[rows] + starts, 1)
        np.add.at(change, offsets[rows] + starts + sizes, -1)
        gone = np.cumsum(change[:-1]) > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = gone[begins]
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
        removed = total(gone)
        kept, ends = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).tolist()
        parts = [kept[i:j] for i, j in zip(ends, ends[1:])]
        out = {c: table[c] for c in columns}
        if keep_text:
            out["text"] = pa.array([None if not there else p.decode(errors="ignore") for p, there in zip(parts, table["text"].is_valid().to_pylist())], pa.string())
        return pa.table(out | {
            "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed.astype(np.int64)), "n_spans": pa.array(total(first).astype(np.int64)),
            "kept_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string())})
    return run


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """docs (doc_id, text and any others) without repeated passages.

    A byte goes if it lies in LENGTH bytes of UTF-8 text that also start in a
    document of a smaller doc_id; what counts is the text as given, not what is
    left of it.  Adds n_bytes, n_removed, n_spans (maximal runs of removed bytes)
    and kept_sha256.  In the returned text, characters cut in two are left out.
    A null text stays null and counts as empty; a null doc_id comes after all
    others; rows of one doc_id don't count against each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256").withColumn("doc_id", F.col("doc_id").cast("long"))
    columns = [c for c in docs.columns if keep_text or c != "text"]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (size // SHARD_BYTES).bit_length())
    key = F.xxhash64("doc_id", "text")
    docs = docs.withColumn("__row_key", key).withColumn("__shard", F.pmod(F.xxhash64("__row_key"), F.lit(size // SHARD_BYTES + 1)).cast("int"))
    shards = docs.groupBy("__shard")  # all three uses below read one shuffle of the texts

    listed = shards.applyInArrow(_list_anchors(bits), "bucket int, shard int, anchors binary, shared binary")
    shared = listed.groupBy("bucket").applyInArrow(_keep_shared, "bucket int, shard int, anchors binary, shared binary")
    segments = shards.cogroup(shared.groupBy("shard")).applyInArrow(
        _cut_segments(bits, bits + 2), "bucket int, shard int, text binary, sizes binary, owners binary, rows binary, starts binary")
    runs = segments.groupBy("bucket").applyInArrow(_find_repeats, "shard int, rows binary, starts binary, sizes binary")
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in columns if c != "text"] + ["text string"] * keep_text + ["n_bytes long", "n_removed long", "n_spans long", "kept_sha256 string"])
    return shards.cogroup(runs.groupBy("shard")).applyInArrow(_remove([c for c in columns if c != "text"], keep_text), schema)
