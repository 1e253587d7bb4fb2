"""Corpus operators against brute force, on small tables that hold odd rows.

All texts here are made up for the tests."""

import gzip
import hashlib
import io
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysift.llm import (bytetext, components, fingerprints, langid, mixing, ngram_join, nn_descent, packing, suffix_dedup, token_counts,
                         toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, n: int, words: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) if rng.random() < 0.7 else f"w{rng.randrange(words)}" for _ in range(n))


def documents() -> list[tuple]:
    """Near copies, copies, shared passages, a very long text and odd rows."""
    rng = random.Random(5)
    base, passage = prose(1, 300), prose(2, 40)
    texts = [base, base, base.upper(), passage, None, "", " \n\t ", "one two", "ONE  two", "é ü 漢字", "12 34 !!", prose(3, 20_000), "=" * 300, "a\0b " * 40]
    for i in range(25):  # copies with some words changed
        w = base.split()
        for _ in range(rng.choice([1, 3, 8, 20])):
            w[rng.randrange(len(w))] = f"x{i}"
        texts.append(" ".join(w))
    texts += [prose(100 + i, rng.randint(4, 200)) + " " + passage + prose(200 + i, 9) for i in range(15)]
    rows = [(i * 3 % 101, t, None if i % 7 == 0 else ["en", "fr"][i % 2], None if i % 5 == 0 else f"s{i % 4}", None, "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "a text without an id " * 5, "en", "s1", 3, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_shingle_sets_are_exact():
    texts = [r[1] for r in documents()]
    found = list(bytetext.shingle_sets(*bytetext.utf8(pa.array(texts))))
    assert [len(s) for s in found] == [len(shingles(t)) for t in texts]
    for (a, s), (b, t) in itertools.combinations(zip(texts, found), 2):
        assert len(np.intersect1d(s, t)) == len(shingles(a) & shingles(b))


def test_similar_documents_match_brute_force(docs, empty):
    rows = [(i, shingles(t)) for i, t, *_ in documents() if i is not None]
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for (a, s), (b, t) in itertools.combinations(rows, 2):
            if s and t and 100 * len(s & t) >= 75 * len(s | t) and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    got = [r for r in ngram_join.join_similar(docs).collect() if r["doc_id"] is not None]
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in rows}
    assert len(set(group.values())) < len(rows) - 10
    assert ngram_join.join_similar(empty).count() == 0


def test_parity_sketch_never_exceeds_the_difference():
    rng = np.random.default_rng(0)
    for n in (1, 30, 700):
        a = np.sort(rng.integers(0, 2 ** 63, n, dtype=np.uint64))
        b = np.sort(np.concatenate([a[: n * 9 // 10], rng.integers(0, 2 ** 63, n // 3, dtype=np.uint64)]))
        x, y = (np.frombuffer(ngram_join.parity(s), np.uint64)[None] for s in (a, b))
        w = min(x.shape[1], y.shape[1])
        assert np.bitwise_count(ngram_join.fold(x, w) ^ ngram_join.fold(y, w)).sum() <= len(np.setxor1d(a, b))


def test_only_pairs_within_reach_are_compared():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.integers(0, 2 ** 63, n, dtype=np.uint64)) for n in (120, 130, 300)]
    sets += [np.sort(np.concatenate([s[len(s) // 12:], rng.integers(0, 2 ** 63, 5, dtype=np.uint64)])) for s in sets]
    pairs = [(a, b) for a, b in itertools.combinations(range(6), 2)]
    sketch, size = [ngram_join.parity(s) for s in sets], [len(s) for s in sets]
    batch = pa.RecordBatch.from_pydict({"a": [a for a, _ in pairs], "b": [b for _, b in pairs], "na": [size[a] for a, _ in pairs], "nb": [size[b] for _, b in pairs],
                                        "pa": pa.array([sketch[a] for a, _ in pairs], pa.binary()), "pb": pa.array([sketch[b] for _, b in pairs], pa.binary())})
    got = [(r["a"], r["b"]) for out in ngram_join._within_reach([batch, batch.slice(0, 0)]) for r in out.to_pylist()]
    assert got == [(a, b) for a, b in pairs if ngram_join.linked(sets[a], sets[b])] == [(0, 3), (1, 4), (2, 5)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["label"] for r in components.connected(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def without_repeats(documents):
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) by brute force."""
    rows = sorted(((float("inf") if r[0] is None else r[0], (r[1] or "").encode()) for r in documents), key=lambda r: r[0])
    first = {}
    for i, b in rows:
        for at in range(len(b) - 49):
            first.setdefault(b[at:at + 50], i)
    want = []
    for i, b in rows:
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 49):
            if first[b[at:at + 50]] < i:
                gone[at:at + 50] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want.append((None if i == float("inf") else i, len(b), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    return want


def test_repeated_passages_match_brute_force(docs, empty):
    want = without_repeats(documents())
    got = suffix_dedup.remove_repeats(docs)
    assert set(docs.columns) <= set(got.columns)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in got.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()), key=key) == sorted(want, key=key)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_passages_repeated_inside_documents_of_several_shards(spark, monkeypatch):
    passages = [prose(i, 30) for i in range(4)]
    rows = [(i, " ".join(f"{passages[(i + j) % 4]} {prose(1000 + 9 * i + j, 5)}" for j in (0, 0, 1, 0))) for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(12)]  # whole copies, most of them in another shard
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 4000)
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep_text=False)
    assert sorted(tuple(r) for r in got.collect()) == sorted(without_repeats(rows))


@pytest.mark.parametrize("block", [1 << 20, 150])
def test_first_owners(block):
    rng = np.random.default_rng(1)
    for _ in range(20):
        base = rng.integers(97, 99, 200).astype(np.uint8)
        parts = [base[a:a + rng.integers(1, 90)] for a in rng.integers(0, 100, 6)]
        data, ends, owners = np.concatenate(parts), np.cumsum([len(p) for p in parts]), rng.integers(0, 9, 6)
        suffixes = [bytes(data[i:e]) for s, e in zip([0, *ends], ends) for i in range(s, e)]
        assert suffix_dedup.suffix_array(data, ends).tolist() == sorted(range(len(data)), key=lambda i: (suffixes[i], i))
        of, least = np.repeat(owners, [len(p) for p in parts]), {}
        for s, o in zip(suffixes, of):
            least[s[:50]] = min(o, least.get(s[:50], 99))
        assert suffix_dedup.first_owners(data, ends, owners, block).tolist() == [least[s[:50]] if len(s) >= 50 else o for s, o in zip(suffixes, of)]


def test_fingerprints(docs, empty):
    rows = sorted(((r[0], r[1] or "") for r in documents()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(t) // 2
        want.append((i, len(t), hashlib.sha256((t[:len(t) - half] + after[:half]).encode()).hexdigest()))
    got = fingerprints.compare_neighbours(docs).collect()
    assert sorted(((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got), key=str) == sorted(want, key=str)
    assert fingerprints.compare_neighbours(empty).count() == 0
    a, b = (fingerprints.sketch(next(bytetext.shingle_sets(*bytetext.utf8(__import__("pyarrow").array([t]))))) for t in (rows[0][1], prose(3, 20_000)))
    assert fingerprints.decode(fingerprints.encode(b)).tolist() == b.tolist()
    assert fingerprints.resemblance(b, b) == 1 and fingerprints.containment(b, b) == pytest.approx(1)
    assert fingerprints.distinct_shingles(b) == pytest.approx(19_996, rel=0.3)
    assert fingerprints.merge(a, b).tolist() == fingerprints.merge(b, a).tolist()


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(150, 8))
    x[50:90] = x[0] + rng.normal(size=(40, 8)) * 0.25
    x[90:95] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, []), (202, [0.0] * 8), (203, [1.0, None]), (204, [float("nan")] * 8), (205, [1e300] * 8), (None, x[2].tolist())]
    got, recall = nn_descent.link_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    n = near.sum(1) - 1
    n[2] += 1
    n += near[:, 2] & (np.arange(150) != 2)
    found = {r["vec_id"]: r for r in got.collect()}
    assert recall >= 0.99 and len(found) == len(rows)
    assert sum(found[i]["n_links"] == n[i] or abs(unit[i] @ np.ones(8) / 8 ** 0.5) >= 0.9 for i in range(150)) >= 149
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (200, 201, 202, 203, 204))
    assert nn_descent.link_similar(spark.createDataFrame([], "vec_id long, embedding array<float>"))[0].count() == 0


def test_tight_groups_of_embeddings_are_linked_to_each_other(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 64)) * 0.005
    x[:, 0] += 1
    x[:20, 1] += 0.17
    x[20:, 1] -= 0.17
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert (unit @ unit.T).min() >= 0.9
    got, _ = nn_descent.link_similar(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    assert {(r["component_id"], r["n_links"]) for r in got.collect()} == {(0, 39)}


def test_lone_pairs_of_embeddings_are_found(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = x[400:800] - (x[400:800] * x[:400]).sum(1)[:, None] * x[:400]
    x[400:800] = 0.901 * x[:400] + (1 - 0.901 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1)[:, None]
    pq.write_table(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x))}), tmp_path / "vectors.parquet")
    vectors = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    got, chance = nn_descent.link_similar(vectors)
    assert chance == 1 and sorted(r["vec_id"] - r["component_id"] for r in got.where("not kept").collect()) == [400] * 400
    monkeypatch.setattr(nn_descent, "CHUNK", 2048)  # as a table of many chunks
    got, chance = nn_descent.link_similar(vectors)
    assert chance == 1 and sorted(r["vec_id"] - r["component_id"] for r in got.where("not kept").collect()) == [400] * 400
    assert got.where("n_links = 1").count() == 800


def test_language_of_held_out_texts(spark, docs, empty):
    def text(lang, seed):
        rng = random.Random(seed)
        common = {"en": ["the", "and", "of", "house"], "fr": ["le", "est", "une", "château"]}[lang]
        parts = {"en": ["th", "ing", "wh"], "fr": ["eau", "é", "oi"]}[lang]
        return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(parts, k=3)) for _ in range(15))

    rows = spark.createDataFrame([(i, text(lang := ["en", "fr"][i % 2], i), lang) for i in range(300)], "doc_id long, text string, lang string")
    model = langid.fit(rows.where("doc_id < 200"))
    assert langid.identify(rows.where("doc_id >= 200"), model).where("lang_pred <> lang").count() == 0
    odd = {r["text"]: (r["lang_pred"], r["score"]) for r in langid.identify(docs, model).collect()}
    assert odd[None] == odd[""] == odd["12 34 !!"] == ("und", 0.0) and odd["é ü 漢字"][0] in ("en", "fr")
    assert langid.identify(empty, model).count() == 0
    assert {r["lang_pred"] for r in langid.identify(docs, langid.fit(empty)).collect()} == {"und"}


def test_unlabelled_documents_with_a_letter_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified(spark, unlabelled, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(t for _, t, *_ in documents() if any(c.isalpha() for c in t or ""))


def test_toxicity_of_held_out_texts(spark, empty):
    rows = [(i, prose(i, 60) + (" grubnak " if i % 3 == 0 else " ") + prose(i + 999, 20), "en") for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    languages = langid.fit(docs)
    scored = toxicity.score(docs, toxicity.fit(docs, labels, languages))
    got = {r["doc_id"]: r for r in scored.collect()}
    assert np.mean([got[i]["predicted"] == int(i % 3 == 0) for i in range(400, 600)]) > 0.95
    assert got[1000]["score"] == got[1001]["score"] and got[1000]["predicted"] == 0
    plain = toxicity.fit(docs, labels.where("toxic = 0"), languages)
    assert toxicity.score(docs, plain).where("predicted = 1").count() == 0
    assert toxicity.score(empty, plain).count() == 0


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "plain words here" + " grubnak" * (i % 2), "en") for i in range(7000)], "doc_id long, text string, lang string")
    train, sizes = toxicity._train, []
    monkeypatch.setattr(toxicity, "_train", lambda fitted, seed: sizes.append(fitted.count()) or train(fitted, seed))
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")), langid.fit(docs))
    assert 5000 < sizes[0] < 5500  # three quarters of all, in several shards
    assert toxicity.score(docs, model).where("predicted <> doc_id % 2").count() == 0


def test_token_counts_equal_the_tokenizer(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's we'LL 'stop' İstanbul ΣΑΣ éa  x y", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "ño... ?!? 3rd 1234", "x" * 5000, "tab\tand\r\nline\x0bfeed\x1cend"]
    odd = docs.select("doc_id", "text", "size").unionByName(spark.createDataFrame([(900 + i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, size string"))
    cache = str(tmp_path / "cache")
    for _ in range(2):
        got = token_counts.count_tokens(odd, path, cache).collect()
        assert len(got) == odd.count()
        for r in got:
            assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False)), r["text"]
    held = spark.read.parquet(cache)
    assert held.count() == held.select("digest").distinct().count() < odd.count()
    assert token_counts.count_tokens(empty, path).count() == 0


def test_archives_are_read_by_many_tasks(spark):
    files = spark.createDataFrame([(f"file:///archive-{i}",) for i in range(40)], "path string")
    assert warc.read_archives(files).rdd.getNumPartitions() >= 40


def test_archives_round_trip(spark):
    big = "<p>" + "é" * 900_000
    pages = [(1, "u1", "x" * 2000), (7, "u7", "x" * 2000), (3, None, "x" * 2000), (4, "a\r\nb", "short"), (5, "u", "short"), (6, "u6", None), (8, "u8", big), (9, "u9", ""), (None, "n", "x" * 2000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(warc.mark_revisits(table))
    chunks = warc.read_archives(files)
    got = {r["page_id"]: r for r in warc.records(chunks).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        copy = len(payload) == 2000 and i != 7
        assert tuple(got[i])[:5] == (i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if copy else "response", 7 if copy else None)
    parts = sorted((r["chunk_no"], bytes(r["chunk"])) for r in chunks.where("page_id = 8").collect())
    assert len(parts) == 2 and b"".join(p for _, p in parts) == big.encode()
    empty = warc.write_archives(warc.mark_revisits(table.limit(0)))
    assert warc.records(warc.read_archives(empty)).count() == 0
    whole = b"".join(warc._members([("WARC-Type", "response")], b"", memoryview(b"abc")))
    assert gzip.open(io.BytesIO(whole)).read().endswith(b"Content-Length: 3\r\n\r\nabc\r\n\r\n")


def test_mix_meets_its_targets(spark, docs, empty):
    assert mixing.targets([100, 100, 100]) == pytest.approx([200, 166.6667, 83.3333])
    rows = spark.createDataFrame([(i, prose(i, 20 + i % 50), ["a", "b", "c", None][min(i % 6, 3)]) for i in range(3000)], "doc_id long, text string, source string")
    mixed = mixing.mix(rows).withColumn("taken", F.col("size") * F.size("shards"))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("target"), F.max(F.size("shards")).alias("most")).collect():
        assert abs(r["n"] - r["target"]) <= 80 and r["most"] <= 2
    again = mixing.mix(rows.repartition(7))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixing.mix(rows).collect()))
    assert mixing.drawn(mixing.mix(rows)).count() == mixed.agg(F.sum(F.size("shards"))).first()[0]
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).count() == 0
    quotas = np.array([5, 0, 90, 12])
    assert (mixing.split_quotas(quotas, 7, np.random.default_rng(0)).sum(0) == quotas).all()


def test_packing_keeps_its_limits(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, rng.choice([5, 40, 90, 100, 100, 230]), rng.choice(["a", "a", "b", None]), rng.choice([None, "x", str(i)])) for i in range(500)]
    table = spark.createDataFrame([*rows, rows[0], (None, 10, "a", None), (7777, 0, "a", None)], "doc_id long, n long, source string, copies string")
    got = packing.pack(table, "n", "source", "copies", capacity=100, per_source=3).toPandas()
    assert got["length"].sum() == sum(r[1] for r in rows) + rows[0][1] + 10
    assert got.groupby("sequence")["length"].sum().max() <= 100
    of = {r[0]: r for r in rows} | {None: (None, 10, "a", None)}
    for _, part in got[got["length"] < 100].groupby("sequence"):
        known = [of[None if i != i else int(i)] for i in part["doc_id"]]
        copies = [r[3] for r in known if r[3]]
        assert len(copies) == len(set(copies)) and max(sum(r[2] == s for r in known) for s in ("a", "b", None)) <= 3
    sized = docs.withColumn("n", mixing.word_count())
    assert packing.pack(sized, "n", "source", "doc_id").count() > 0
    assert packing.pack(empty.withColumn("n", F.lit(1)), "n", "source", "doc_id").count() == 0
    assert packing.best_fit([60, 50, 40, 40], [0, 0, 1, 1], [-1, 0, 0, -1], 100, 4) == [0, 1, 0, 1]


@pytest.mark.parametrize("n,letters", [(0, 2), (1, 1), (5, 1), (300, 2), (300, 256), (1000, 3)])
def test_suffix_array_matches_sorted_suffixes(n, letters):
    rng = np.random.default_rng(n + letters)
    data = rng.integers(0, letters, n).astype(np.uint8)
    ends = np.unique(np.append(rng.integers(0, n + 1, 4), n))
    suffixes = [bytes(data[i:ends[np.searchsorted(ends, i, "right")]]) for i in range(n)]
    assert suffix_dedup.suffix_array(data, ends).tolist() == sorted(range(n), key=lambda i: (suffixes[i], i))


def test_language_of_long_texts_is_scored_in_slices(spark, monkeypatch):
    words = {lang: prose(seed, 3000) for lang, seed in (("aa", 40), ("bb", 41))}
    table = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(list(words.items()) * 4)], "doc_id long, text string, lang string")
    unseen = pa.array([words["aa"][::-1] + " " + words["bb"], None, "", "x" * 9000])
    whole = langid.fit(table).predict(unseen)
    monkeypatch.setattr(langid, "_GRAM_BYTES", 100)
    names, scores = langid.fit(table).predict(unseen)  # counted whole by the workers, scored in slices here
    assert names == whole[0] and np.allclose(scores, whole[1])
    sizes = np.array([5, 200, 1, 1, 99, 3])
    assert [s.indices(6)[:2] for s in langid._slices(sizes)] == [(0, 1), (1, 2), (2, 4), (4, 5), (5, 6)]
