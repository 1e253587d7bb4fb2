"""Documents of similar word shingles, by parity sketches.

The distinct shingles of a text are XOR-ed into the words of a long sketch: a
shingle's hash says which word.  Two sets that differ in d shingles have
sketches that differ in d words at most, so similar sets agree in most words.
Sets of similar size use sketches of equal length (a size band).  By the
pigeonhole principle, two similar sets of a band share one of the few words that
each puts forward; sets that share a word are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm import bytetext
from paysift.llm.components import connected
from paysift.llm.storage import partitions, stored
from paysift.session import ship_package

WIDTH = 5
PERCENT = 75
_FILL = 2.2  # shingles in a sketch word, for the largest sets of a band
_PARITY_BITS = 512
_FLUSH = 1 << 21
_BUCKET_WORDS = 1 << 18
_CHUNK = 1024


def most_apart(a, b, percent: int = PERCENT):
    """The largest symmetric difference of linked sets of sizes a and b."""
    return (a + b) * (100 - percent) // (100 + percent)


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets have at least this Jaccard similarity."""
    if not len(a) or not len(b):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def parity(shingles: np.ndarray) -> bytes:
    """A sketch in which each shingle flips one bit.  The Hamming distance of two
    is at most the number of shingles in which the sets differ.

    It has at least four bits for each shingle, and a power of two of them, so
    that `fold` brings a longer one to the length of a shorter.
    """
    bits = max(_PARITY_BITS, 2 << int(len(shingles) - 1).bit_length() if len(shingles) else 0)
    return np.packbits((np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def fold(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches (a row each) brought to a smaller width."""
    while sketches.shape[1] > width:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def sketch_words(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The sketch words that a set puts forward, hashed with their band.

    A linked set has at most a 100 / percent times as many shingles, so the two
    differ in no more than `apart` words.  Of the words in an order common to
    all sets (fullest first), each puts forward apart + 1.  A set with fewer
    words than that puts forward single shingles too; if both sets of a pair are
    such, they meet there.
    """
    n = len(shingles)
    apart = int(most_apart(n, n * 100 // percent, percent))
    out, short = [], False
    for band in {n.bit_length(), (-(-n * percent // 100)).bit_length()}:
        length = int(((1 << band) - 1) * 100 / percent / _FILL) + 1
        at = (shingles >> np.uint64(32)) * np.uint64(length) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        held = np.minimum(np.diff(np.append(starts, n)), 63).astype(np.uint64)
        words = bytetext.mix(np.bitwise_xor.reduceat(shingles, starts))
        words = (np.uint64(63) - held) << np.uint64(58) | words >> np.uint64(6)
        if len(words) > apart + 1:
            words = np.partition(words, apart)[:apart + 1]
        short |= len(words) <= apart
        out.append(bytetext.mix(words + np.uint64(band << 52)))
    if short:
        out.append(bytetext.mix(shingles[:apart + 1]))
    return np.concatenate(out)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Blocks of rows with their shingle sets and an identity for each set."""
    for batch in bytetext.blocks(batches):
        sets = list(bytetext.shingle_sets(*bytetext.utf8(batch.column("text")), WIDTH))
        ids = np.array([np.add.reduce(bytetext.mix(s)) for s in sets], np.uint64).view(np.int64)
        yield batch, sets, ids


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets, ids in _sets(batches):
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array(ids), "parity": pa.array([parity(s) for s in sets], pa.binary())})


def _put_forward(bits: int):
    """Sketch words in packed form, by the leading bits of their hash."""
    def pack(words: list[np.ndarray], ids: list[int]) -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.array(ids, np.int64), [len(w) for w in words])
        flat = np.concatenate(words)
        order = np.argsort(flat)
        flat, owner = flat[order], owner[order]
        cuts = np.searchsorted(flat >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        short = (flat << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        full = np.flatnonzero(np.diff(cuts)).tolist()
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array(full, pa.int32()), "words": pa.array([short[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
            "sets": pa.array([owner[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        words, ids, held = [], [], 0
        for _, sets, found in _sets(batches):
            for s, i in zip(sets, found.tolist()):
                if len(s) and i not in seen:  # copies put the same words forward
                    seen.add(i)
                    words.append(sketch_words(s))
                    ids.append(i)
                    held += len(words[-1])
                    if held >= _FLUSH:
                        yield from pack(words, ids)
                        words, ids, held = [], [], 0
        if words:
            yield from pack(words, ids)
    return run


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different groups of sets that share a sketch word; rows come by bucket."""
    def groups(words: list[bytes], sets: list[bytes]) -> pa.RecordBatch:
        word, owner = np.frombuffer(b"".join(words), np.uint32), np.frombuffer(b"".join(sets), np.int64)
        order = np.argsort(word, kind="stable")
        word, owner = word[order], owner[order]
        same = np.concatenate([[False], word[1:] == word[:-1], [False]])
        some = same[1:] | same[:-1]
        word, owner = word[some], owner[some]
        order = np.lexsort((owner, word))
        word, owner = word[order], owner[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
        word, owner = word[new], owner[new]
        if not len(word):
            return pa.RecordBatch.from_pydict({"sets": pa.array([], pa.list_(pa.int64()))})
        starts = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1])
        _, first = np.unique(np.add.reduceat(bytetext.mix(owner.view(np.uint64)), starts), return_index=True)
        ends = np.append(starts, len(word))
        return pa.RecordBatch.from_pydict({"sets": pa.array([owner[ends[i]:ends[i + 1]] for i in first.tolist() if ends[i + 1] > ends[i] + 1], pa.list_(pa.int64()))})

    at, words, sets = None, [], []
    for batch in batches:
        for bucket, w, s in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != at and words:
                yield groups(words, sets)
                words, sets = [], []
            at = bucket
            words.append(w)
            sets.append(s)
    if words:
        yield groups(words, sets)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between each lead and the rows after it."""
    lead = None
    for batch, sets, ids in _sets(batches):
        out = []
        for s, i, wanted, to in zip(sets, ids.tolist(), batch.column("set_id").to_pylist(), batch.column("lead").to_pylist()):
            if i != wanted:  # another row of the same doc_id
                continue
            if i == to:
                lead = (to, s)
            elif lead and lead[0] == to and linked(lead[1], s):
                out.append((to, i))
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def _within_reach(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose parity sketches allow a link."""
    for batch in batches:
        left, right = batch.column("pa").to_pylist(), batch.column("pb").to_pylist()
        widths = np.array([(len(x) // 8, len(y) // 8) for x, y in zip(left, right)]).reshape(-1, 2)
        apart = np.zeros(len(batch), np.int64)
        for both in np.unique(widths, axis=0):
            use = np.flatnonzero((widths == both).all(1))
            a, b = (fold(np.frombuffer(b"".join(side[i] for i in use.tolist()), np.uint64).reshape(len(use), -1), both.min()) for side in (left, right))
            apart[use] = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
        keep = apart <= most_apart(batch.column("na").to_numpy(), batch.column("nb").to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _candidates(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that sizes and parity sketches allow to be linked.

    The Hamming distance of two sketches never exceeds the symmetric difference of
    their sets, so this loses no link and spares most texts the way to a comparison.
    """
    sketches = classes.select("set_id", "n_shingles", "parity")
    near = (pairs.join(sketches.select("set_id", "n_shingles").toDF("a", "na"), "a").join(sketches.toDF("b", "nb", "pb"), "b")
            .where(f"100 * least(na, nb) >= {PERCENT} * greatest(na, nb)")
            .join(sketches.select("set_id", "parity").toDF("a", "pa"), "a"))
    return stored(near.select("a", "b", "na", "nb", "pa", "pb").mapInArrow(_within_reach, "a long, b long"), "candidates")


def _verify(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are linked; pairs is a stored table.

    Members go to their lead's shingles in portions, so a lead with very many is
    no task's burden.
    """
    portions = pairs.groupBy("a").agg(F.ceil(F.count("*") / 256).cast("int").alias("n"))
    leads = portions.select(F.col("a").alias("lead"), F.col("a").alias("member"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("portion"))
    portions = stored(portions, "portions").withColumnRenamed("a", "lead")
    members = (pairs.withColumnRenamed("a", "lead").join(portions, "lead")
               .select("lead", F.col("b").alias("member"), F.pmod(F.xxhash64("b"), F.col("n")).cast("int").alias("portion")))
    wanted = leads.unionByName(members).join(classes.select(F.col("set_id").alias("member"), "doc_id"), "member")
    wanted = stored(wanted.withColumnRenamed("member", "set_id"), "wanted")
    texts = docs.join(wanted, "doc_id").select("lead", "portion", "set_id", "text")
    n = partitions(docs.sparkSession, wanted.count(), 10_000)
    texts = texts.repartition(n, "lead", "portion").sortWithinPartitions("lead", "portion", F.col("set_id") != F.col("lead"))
    return stored(texts.mapInArrow(_compare, "a long, b long"), "verified")


def _near(ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, sketches: list[bytes], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a left and a right row, of different labels, that sizes and parity
    sketches allow to be linked."""
    width = np.array([len(x) // 8 for x in sketches])
    a, b = np.nonzero((labels[left][:, None] != labels[right]) & (np.abs(sizes[left][:, None] - sizes[right]) <= most_apart(sizes[left][:, None], sizes[right])))
    a, b = left[a], right[b]
    keep = np.zeros(len(a), bool)
    place = np.empty(len(ids), np.int64)
    for w in np.unique(width).tolist():  # pairs whose shorter sketch has this width
        wide = np.flatnonzero(width >= w)
        use = np.flatnonzero(np.minimum(width[a], width[b]) == w)
        if not len(use):
            continue
        wide = wide[np.isin(wide, a[use]) | np.isin(wide, b[use])]
        place[wide] = np.arange(len(wide))
        rows = np.concatenate([fold(np.frombuffer(sketches[i], np.uint64)[None], w) for i in wide.tolist()])
        step = max(1, (1 << 20) // w)
        for at in range(0, len(use), step):
            part = use[at:at + step]
            apart = np.bitwise_count(rows[place[a[part]]] ^ rows[place[b[part]]]).sum(1, dtype=np.int64)
            keep[part] = apart <= most_apart(sizes[a[part]], sizes[b[part]])
    a, b = ids[a[keep]], ids[b[keep]]
    return np.minimum(a, b), np.maximum(a, b)


def _across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Possible links within each (group, low, high); their rows come together."""
    held: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> pa.RecordBatch:
        group, low, high, chunk, ids, labels, sizes = (table[c].to_numpy() for c in ("group", "low", "high", "chunk", "set_id", "label", "n_shingles"))
        sketches = table["parity"].to_pylist()
        cuts = np.concatenate([[0], np.flatnonzero((group[1:] != group[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1, [len(ids)]]).tolist()
        found = []
        for i, j in zip(cuts, cuts[1:]):
            here = slice(i, j)
            found.append(_near(ids[here], labels[here], sizes[here], sketches[i:j], np.flatnonzero(chunk[here] == low[i]), np.flatnonzero(chunk[here] == high[i])))
        both = np.unique(np.concatenate([np.stack(f, 1) for f in found]), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        group = batch.column("group").to_numpy()
        last = int(np.flatnonzero(group != group[-1])[-1]) + 1 if (group != group[-1]).any() else 0
        if held and (last or held[-1].column("group")[0] != batch.column("group")[0]):
            held.append(batch.slice(0, last))
            yield pairs(pa.Table.from_batches(held))
            held = []
        elif last:
            yield pairs(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield pairs(pa.Table.from_batches(held))


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs (doc_id, text).

    n_shingles is the number of distinct five-word shingles.  Two documents are
    linked when their shingle sets have a Jaccard similarity of at least 0.75;
    component_id is the smallest doc_id that links reach.  A text that is null or
    has no word is linked with nothing; a text of fewer than five words has one
    shingle.  Documents of equal sets are one class, compared once.
    Rows without a doc_id link nothing, as no doc_id could stand for them.

    First every group of sets that share a sketch word is compared with one member,
    then with another.  Members of a group that still lie in different components are then
    compared with each other, if their sizes and parity sketches allow a link.  So
    every link is found or lies within a component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, parity binary"), "shingle-sets")
    classes = stored(described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")), "set-classes")

    words = (classes.agg(F.sum("n_shingles")).first()[0] or 0) // 2
    bits = max(4, (words // _BUCKET_WORDS).bit_length())
    forward = docs.mapInArrow(_put_forward(bits), "bucket int, words binary, sets binary")
    groups = stored(forward.repartition(partitions(spark, words, 8 * _BUCKET_WORDS), "bucket").sortWithinPartitions("bucket")
                    .mapInArrow(_meet, "sets array<long>").distinct().withColumn("group", F.xxhash64("sets")), "sketch-groups")

    stars = _candidates(classes, groups.select(F.col("sets")[0].alias("a"), F.explode("sets").alias("b")).where("a <> b").distinct())
    links = _verify(docs, classes, stars)
    labels = connected(links)

    members = groups.select("group", F.size("sets").alias("size"), F.posexplode("sets").alias("at", "set_id")).where("size > 2")

    def with_labels() -> tuple[DataFrame, DataFrame]:
        """Members with their components, and the groups that several have part in."""
        rows = members.join(labels, members["set_id"] == labels["node"], "left").withColumn("label", F.coalesce("label", "set_id"))
        lead = F.min(F.struct(F.xxhash64("set_id", "group"), "set_id", "label"))
        split = rows.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"), lead.alias("lead")).where("low <> high")
        return rows, stored(split.select("group", F.col("lead.set_id").alias("lead"), F.col("lead.label").alias("lead_label")), "split-groups")

    # Once more with another member as the lead of each group.
    labelled, split = with_labels()
    again = labelled.join(split, "group").where("label <> lead_label").select(F.least("set_id", "lead").alias("a"), F.greatest("set_id", "lead").alias("b")).distinct()
    again = _candidates(classes, again.join(stars, ["a", "b"], "left_anti"))
    links = links.unionByName(_verify(docs, classes, again))
    labels = connected(links)

    labelled, split = with_labels()
    # Chunks of large groups meet in pairs, each pair in a task of its own.
    chunks = F.sequence(F.lit(0), F.floor((F.col("size") - 1) / _CHUNK).cast("int"))
    rows = (labelled.join(split.select("group"), "group").withColumn("chunk", F.floor(F.col("at") / _CHUNK).cast("int")).withColumn("other", F.explode(chunks))
            .join(classes.drop("doc_id"), "set_id")
            .select("group", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "set_id", "label", "n_shingles", "parity"))
    cross = (rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
             .mapInArrow(_across, "a long, b long").distinct())
    more = _verify(docs, classes, stored(cross.join(stars.unionByName(again), ["a", "b"], "left_anti"), "candidates"))
    if more.limit(1).count():
        labels = connected(links.unionByName(more))

    # The smallest doc_id of each component, by class.
    named = classes.join(labels, classes["set_id"] == labels["node"], "left").select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    lowest = stored(named.groupBy("label").agg(F.min("doc_id").alias("component_id")), "component-ids")
    named = stored(named.select("set_id", "label").join(lowest, "label").select("set_id", "component_id"), "set-components")
    return (described.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
