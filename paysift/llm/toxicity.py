"""Toxicity scores from a small convolutional text classifier.

Hashed word embeddings, filters over one, two and three words, and the maximum
of each filter over the whole text feed a logistic output.  All labelled texts are
learned from: tasks train copies of the network on shards of the texts, and the
copies' mean starts the next round.  A threshold for each language, as identified
from the text, is calibrated on a quarter of the labelled texts that training
didn't see, and scores are shifted so that it lies at 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm import bytetext, langid
from paysift.llm.storage import stored
from paysift.session import ship_package

BUCKET_BITS = 17
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
SHARD_DOCS = 2500  # texts that a copy of the network is trained on, if they
SHARD_BYTES = 32 << 20  # take no more than this as buckets
ROUNDS = 2
EPOCHS = 3  # in each round
STEPS = 256  # logits are told apart by 1 / STEPS when thresholds are chosen
BATCH = 64
_PAD = 1 << BUCKET_BITS


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of all documents, each followed by padding, and their starts."""
    starts, ends, first = bytetext.words(data, offsets, bytetext.LETTER)
    buckets = (bytetext.word_hashes(data, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    begins = first + max(WIDTHS) * np.arange(len(first))
    out = np.full(begins[-1], _PAD, np.int32)
    out[np.arange(len(buckets)) + max(WIDTHS) * np.repeat(np.arange(len(first) - 1), np.diff(first))] = buckets
    return out, begins


@dataclass
class Network:
    embedding: np.ndarray  # a row for each bucket, the last for padding
    filters: dict[int, np.ndarray]  # by width: (width, dimensions, filters)
    output: np.ndarray  # a weight for each filter, then the bias
    tables: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, lean: np.ndarray, rng: np.random.Generator) -> Network:
        """Random weights, but for the first dimension: how far each
        bucket leans to the toxic texts, in standard errors."""
        embedding = rng.normal(0, 0.1, (_PAD + 1, DIMENSIONS)).astype(np.float32)
        embedding[:, 0] = np.append(lean, 0)
        embedding[_PAD] = 0
        filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
        for f in filters.values():
            f[:, 0] += 1 / len(f)
        return cls(embedding, filters, np.append(np.full(len(WIDTHS) * FILTERS, 0.1), -4).astype(np.float32))

    def rows(self) -> np.ndarray:
        """All weights in rows of DIMENSIONS: the embedding, then the others."""
        rest = np.concatenate([*(f.ravel() for f in self.filters.values()), self.output])
        return np.concatenate([self.embedding, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> Network:
        rest, filters = rows[_PAD + 1:].ravel(), {}
        for w in WIDTHS:
            size = w * DIMENSIONS * FILTERS
            filters[w], rest = rest[:size].reshape(w, DIMENSIONS, FILTERS).copy(), rest[size:]
        return cls(rows[:_PAD + 1].copy(), filters, rest[:len(WIDTHS) * FILTERS + 1].copy())

    def pooled(self, buckets: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The maximum of each filter over each document."""
        if not self.tables:
            self.tables = {w: np.einsum("vd,wdf->wvf", self.embedding, f) for w, f in self.filters.items()}
        out = []
        for w, table in self.tables.items():
            found = table[0][buckets]
            for j in range(1, w):
                found[:-j] += table[j][buckets[j:]]
                found[begins[1:] - j] = -np.inf  # would reach into the next document
            out.append(np.maximum.reduceat(found, begins[:-1]))
        return np.maximum(np.concatenate(out, 1), 0)

    def logits(self, buckets: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return self.pooled(buckets, begins) @ self.output[:-1] + self.output[-1]

    def train(self, docs: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator, rate: float = 0.05, epochs: int = EPOCHS) -> None:
        """Logistic loss by Adagrad; only the words at a maximum get a gradient."""
        weights = [self.embedding, *self.filters.values(), self.output]
        seen = [np.full(x.shape, 1e-2, np.float32) for x in weights]

        def step(k: int, rows, gradient: np.ndarray) -> None:
            seen[k][rows] += gradient ** 2
            weights[k][rows] -= rate * gradient / np.sqrt(seen[k][rows])

        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for at in range(0, len(order), BATCH):
                batch = order[at:at + BATCH]
                words, sizes = np.concatenate([docs[i] for i in batch.tolist()]), np.array([len(docs[i]) for i in batch.tolist()])
                vectors, ends, of = self.embedding[words], np.cumsum(sizes), np.repeat(np.arange(len(batch)), sizes)
                top, value = [], []
                for w, f in self.filters.items():
                    each = vectors @ f.transpose(1, 0, 2).reshape(DIMENSIONS, -1)
                    found = each[:, :FILTERS].copy()
                    for j in range(1, w):
                        found[:-j] += each[j:, j * FILTERS:(j + 1) * FILTERS]
                    for j in range(1, max(WIDTHS)):
                        found[ends - j] = -np.inf  # would reach into the next document
                    value.append(np.maximum.reduceat(found, ends - sizes))
                    at_top, column = np.nonzero(found == value[-1][of])
                    top.append(np.zeros((len(batch), FILTERS), np.int64))
                    top[-1][of[at_top[::-1]], column[::-1]] = at_top[::-1]  # the first of equal ones stays
                hidden = np.maximum(np.concatenate(value, 1), 0)
                error = (1 / (1 + np.exp(-(hidden @ self.output[:-1] + self.output[-1]))) - labels[batch]) / len(batch)
                back = (error[:, None] * self.output[:-1] * (hidden > 0)).reshape(len(batch), len(WIDTHS), FILTERS)
                step(-1, slice(None), np.append(hidden.T @ error, error.sum()).astype(np.float32))
                moved, by = [], []
                for k, (w, f) in enumerate(self.filters.items()):
                    change = np.zeros_like(f)
                    for j in range(w):
                        moved.append(words[top[k] + j].ravel())
                        by.append((back[:, k, :, None] * f[j].T).reshape(-1, DIMENSIONS))
                        change[j] = np.einsum("bfd,bf->df", vectors[top[k] + j], back[:, k])
                    step(k + 1, slice(None), change)
                moved, by = np.concatenate(moved), np.concatenate(by)
                sort = np.argsort(moved, kind="stable")
                rows, first = np.unique(moved[sort], return_index=True)
                gradient = np.add.reduceat(by[sort], first).astype(np.float32)
                step(0, rows[rows != _PAD], gradient[rows != _PAD])
        self.tables = {}


@dataclass
class Model:
    network: Network
    languages: langid.Model
    thresholds: dict[str, float]  # by language, and "" for all others

    def score(self, column: pa.Array) -> np.ndarray:
        if not len(column):
            return np.zeros(0)
        names, _ = self.languages.predict(column)
        limit = np.array([self.thresholds.get(x, self.thresholds[""]) for x in names])
        return 1 / (1 + np.exp(np.clip(limit - self.network.logits(*_segments(*bytetext.utf8(column))), -500, 500)))


def _threshold(logits: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> float:
    """The limit of best F1, midway between the logits on either side of it, from
    the toxic and all texts at each logit."""
    order = np.argsort(-logits)
    hits, taken = np.cumsum(toxic[order]), np.cumsum(total[order])
    best = int(np.argmax(2 * hits / (taken + hits[-1])))
    s = logits[order]
    return float((s[best] + s[min(best + 1, len(s) - 1)]) / 2)


def _encode(get: Callable[[], langid.Model]):
    """Texts as word buckets, with the language of those held back."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.blocks(batches):
            buckets, begins = _segments(*bytetext.utf8(batch.column("text")))
            held = batch.column("held")
            names = iter(get().predict(batch.column("text").filter(held))[0])
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "toxic": batch.column("toxic"), "held": held,
                "name": pa.array([next(names) if h else None for h in held.to_pylist()], pa.string()),
                "buckets": pa.array([buckets[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary())})
    return run


def _texts(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, np.int32) for b in column.to_pylist()]


def _presence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class hold each bucket."""
    seen = np.zeros((2, _PAD + 1), np.int64)
    for batch in batches:
        for text, label in zip(_texts(batch.column("buckets")), batch.column("toxic").to_pylist()):
            seen[int(label == 1), np.unique(text)] += 1
    some = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(some), "clean": pa.array(seen[0, some]), "toxic": pa.array(seen[1, some])})


def _learn(get: Callable[[], Network], seed: int, turn: int):
    """The rows of weights that training on a shard changes."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("key")  # whatever order the rows came in
        before = get().rows()
        network = Network.of_rows(before)
        network.train(_texts(table["buckets"]), (table["toxic"].to_numpy() == 1).astype(float), np.random.default_rng([seed, turn, key[0].as_py()]))
        after = network.rows()
        changed = np.flatnonzero((after != before).any(1))
        return pa.table({"row": changed, **{f"w{j}": after[changed, j].astype(np.float64) for j in range(DIMENSIONS)}})
    return run


def _place(get: Callable[[], Network]):
    """The logit of each text, in steps."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                texts = _texts(batch.column("buckets"))
                logits = get().logits(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
                steps = np.rint(np.clip(logits, -100, 100) * STEPS).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"name": batch.column("name"), "step": pa.array(steps), "toxic": batch.column("toxic")})
    return run


def _train(fitted: DataFrame, seed: int) -> Network:
    """A network trained on all of fitted (key, toxic, buckets)."""
    context = fitted.sparkSession.sparkContext
    total, toxic, size = fitted.agg(F.count("*"), F.count_if(F.col("toxic") == 1), F.sum(F.octet_length("buckets"))).first()
    found = fitted.select("toxic", "buckets").mapInArrow(_presence, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()  # a row for each bucket
    seen = np.zeros((2, _PAD + 1))
    seen[:, found["bucket"]] = found[["clean", "toxic"]].to_numpy().T
    n = np.maximum([[total - toxic], [toxic]], 1)
    mean = (seen.sum(0) + 0.5) / (total + 1)
    lean = (seen[1] / n[1, 0] - seen[0] / n[0, 0]) / np.sqrt(mean * (1 - mean) * (1 / n).sum())
    network = Network.start((lean[:-1] / 4).astype(np.float32), np.random.default_rng(seed))
    shards = math.ceil(max(total / SHARD_DOCS, (size or 0) / SHARD_BYTES, 1))
    dealt = fitted.select("key", "toxic", "buckets", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(shards)).alias("shard")).repartition(shards, "shard")
    for turn in range(ROUNDS):
        sent = context.broadcast(network)  # of fixed size
        learned = dealt.groupBy("shard").applyInArrow(_learn(lambda sent=sent: sent.value, seed, turn), "row long, " + ", ".join(f"w{j} double" for j in range(DIMENSIONS)))
        # A bucket's weights are the mean of the copies that changed them.
        mixed = learned.groupBy("row").agg(*[F.avg(f"w{j}").alias(f"w{j}") for j in range(DIMENSIONS)]).toPandas()
        rows = network.rows()
        rows[mixed["row"]] = mixed.drop(columns="row").to_numpy(np.float32)
        network = Network.of_rows(rows)
    return network


def fit(docs: DataFrame, labels: DataFrame, languages: langid.Model, seed: int = 0) -> Model:
    """A model of labels (doc_id, toxic) on the texts of docs.

    Rows with a null label are left out; a document labelled both ways counts as
    toxic.  All labelled documents are used: three quarters, chosen by a hash, to
    train the network and the others to calibrate the thresholds.
    Without labels of both classes every score is below 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").select(
        F.xxhash64("doc_id", "text").alias("key"), "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4)) == 0).alias("held"), "text")
    known = spark.sparkContext.broadcast(languages)
    texts = stored(labelled.mapInArrow(_encode(lambda: known.value), "key long, toxic int, held boolean, name string, buckets binary"), "labelled-words")
    if texts.select("toxic").distinct().count() < 2:
        return Model(Network.start(np.zeros(_PAD, np.float32), np.random.default_rng(seed)), languages, {"": np.inf})
    network = _train(texts.where("not held"), seed)
    sent = spark.sparkContext.broadcast(network)
    at = texts.where("held").select("name", "toxic", "buckets").mapInArrow(_place(lambda: sent.value), "name string, step int, toxic int").groupBy("name", "step").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("total")).toPandas()  # bounded by the steps and languages
    thresholds = {"": 0.0}
    for name, own in [("", at.groupby("step", as_index=False)[["toxic", "total"]].sum()), *at.groupby("name")]:
        toxic, clean = own["toxic"].sum(), (own["total"] - own["toxic"]).sum()
        if min(toxic, clean) >= (20 if name else 1):
            thresholds[name] = _threshold(own["step"].to_numpy() / STEPS, own["toxic"].to_numpy(), own["total"].to_numpy())
    return Model(network, languages, thresholds)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """docs with score (0 to 1) and predicted (1 from a score of 0.5).

    Only text is read; a null text scores as an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)  # of fixed size
    docs = docs.drop("score", "predicted")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.blocks(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.score(batch.column("text")), pa.float64())], [*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
