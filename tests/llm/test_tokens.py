"""Token files, aligned tokenizers and runs of periodic words against brute
force, on small tables that hold odd rows.  All texts here are made up."""

import bisect
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from paysift.llm import alignment, pieces, token_files, word_runs

SCHEMA = "doc_id long, text string, start string, n_a string"
BYTES_FILE, PIECES_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = [" ", " ", "  ", "\n", "\t", "a", "b", "é", "ж", "の", "　", "\xa0", "1", "'s", "!", "=", "<|endoftext|>", "\x85", "ह", "😀", "the", "\r", "ing", ", ", ".", "information", "$$", "<s>", "<0x41>"]


def odd_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(n)] + ["a▁b", "▁", "", " ", "  ", ".", "=" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 211, t, "clash", None) for i, t in enumerate(odd_texts(200))]
    rows += [(500, None, None, None), (501, "word " * 4000 + "end", None, None), (None, "a text without an id", None, None), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(read_bytes(BYTES_FILE), read_bytes(PIECES_FILE))


def test_pieces_encode_like_whole_texts():
    encoder = token_files.Encoder(read_bytes(BYTES_FILE))
    texts = odd_texts(5000) + [None]
    ids, ends = encoder.encode(pa.array(texts), 2)
    want = [e.ids + [2] for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in itertools.pairwise([0, *ends.tolist()])] == want


def test_remembered_pieces_are_forgotten_at_the_limit():
    memory = pieces.Memory(list, list.extend, limit=3)
    for new in (["a", "b"], ["b", "c"], ["d", "b"], ["x", "y", "z", "w"]):
        assert [memory.store[i] for i in memory.numbers(new)] == new


def test_token_files_hold_every_document(spark, docs):
    files = token_files.write_token_files(docs, BYTES_FILE, 2, length=16)
    encoder = token_files.Encoder(read_bytes(BYTES_FILE)).tokenizer
    want, start = [], 0
    for doc_id, text in sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_documents(files).collect()), key=lambda r: r[1]) == want

    for path in (r.path for r in files.collect()):
        sequences = token_files.Sequences(path)
        masks = [sequences[i][1] for i in range(len(sequences))]
        assert all(len(sequences[i][0]) == 16 for i in range(len(sequences)))
        assert all(m.all() for m in masks[:-1]) and masks[-1][0]
    ids, _ = sequences[len(sequences) - 1]
    assert not ids.flags.owndata and ids.dtype == np.uint16


def test_token_files_of_an_empty_table(docs):
    assert token_files.read_documents(token_files.write_token_files(docs.limit(0), BYTES_FILE, 2)).count() == 0


def aligned(aligner, text):
    """Tokens of both, groups, links and the groups' text, token by token."""
    if not text:
        return 0, 0, 0, 0, "", []
    a, b = aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    spelt = [[s.spell(np.array([i]))[0].tobytes() for i in ids] for s, ids in ((aligner.a, a), (aligner.b, b))]
    if not b"".join(spelt[0]) == b"".join(spelt[1]) == (" " + text).encode():
        return 0, 0, 0, 0, "", []
    ends = [list(itertools.accumulate(map(len, s))) for s in spelt]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side, ids in enumerate((a, b)):
        for i, end in zip(ids, ends[side]):
            groups[bisect.bisect_left(cuts, end)][side].append(i)
    listed = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
    links = [p for g in groups for p in itertools.product(*g)]
    return len(a), len(b), len(groups), len(links), hashlib.sha256(listed.encode()).hexdigest(), links


def test_ranges_of_any_size_join_to_the_whole(aligner):
    rng = random.Random(4)
    for text in filter(None, odd_texts(700, seed=2)):
        parts = list(alignment.ranges((" " + text).encode(), rng.randint(1, 12)))
        found = aligner.fragments(pa.array([p[2].decode() for p in parts]), *(np.array([p[i] for p in parts]) for i in (0, 1)))
        joined = None
        if None not in found:  # in an order of pairing that differs from text to text
            while len(found) > 1:
                i = rng.randrange(len(found) - 1)
                found[i:i + 2] = [found[i].join(found[i + 1], aligner.width)]
            joined = found[0]
        got = alignment.whole(joined, aligner.width)
        want = aligned(aligner, text)
        assert (got["n_a"], got["n_b"], got["n_groups"], got["n_links"], got["groups_sha256"]) == want[:5], text
        pairs = sorted(a * aligner.width + b for a, b in want[5])
        assert np.repeat(got["pairs"], got["counts"]).tolist() == pairs


@pytest.mark.parametrize("range_bytes", [alignment.RANGE_BYTES, 64])
def test_alignment_and_agreement_of_a_table(docs, aligner, range_bytes):
    result = alignment.with_agreement(*alignment.align(docs, BYTES_FILE, PIECES_FILE, range_bytes))
    rows = [(r.doc_id, aligned(aligner, r.text)) for r in docs.collect()]
    held, most = {}, {}
    for _, found in rows:
        for p in set(found[5]):
            held[p] = held.get(p, 0) + 1
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    want = [(d, *f[:5], sum(held[p] == most[p[0]] for p in f[5]), sum(held[p] for p in f[5])) for d, f in rows]
    got = result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, testing every period at every word."""
    out, seen = [], set()
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p) and (i, j + p) not in seen:
                seen.add((i, j + p))
                out.append((i, j + p - i, p))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def periodic_words(rng: random.Random) -> list[str]:
    kinds = rng.choice([1, 2, 3, 50])
    words = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(0, 120))]
    for _ in range(rng.randint(0, 3)):
        period = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 30))]
        at = rng.randint(0, len(words))
        words[at:at] = (period * 7)[:rng.randint(3, 6) * len(period) + rng.randint(0, 3)]
    return words


@pytest.mark.parametrize("size", [2, 64, 256, 1024, 65536])
def test_transform_is_exact(size):
    x = np.random.default_rng(size).integers(0, word_runs.MODULUS, (3, size))
    back = word_runs.transform(word_runs.transform(x.astype(float)), inverse=True).astype(np.int64)
    assert (back * pow(size, -1, word_runs.MODULUS) % word_runs.MODULUS == x).all()


@pytest.mark.parametrize("max_block", [word_runs.MAX_BLOCK, 4])
def test_runs_match_brute_force(max_block):
    rng = random.Random(3)
    for _ in range(60):
        texts = [periodic_words(rng) for _ in range(rng.randint(1, 12))]
        offsets = np.cumsum([0, *map(len, texts)])
        numbers = {w: i for i, w in enumerate({w for t in texts for w in t})}
        got = word_runs.find_runs(np.array([numbers[w] for t in texts for w in t], np.int64), offsets, max_block)
        assert got.tolist() == [[at + s, at + s + n, p] for at, t in zip(offsets.tolist(), texts) for s, n, p in runs_of(t)]


def test_runs_of_a_table(spark, docs):
    rng = random.Random(8)
    texts = [" \n".join(periodic_words(rng)) + rng.choice(["", "\t"]) for _ in range(100)]
    table = docs.unionByName(spark.createDataFrame([(1000 + i, t, None, None) for i, t in enumerate(texts)], SCHEMA))
    got = {(r.doc_id, r.collapsed_sha256): r for r in word_runs.describe_runs(table).drop("n_a").collect()}
    for doc_id, text in ((r.doc_id, r.text) for r in table.collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        row = got[doc_id, hashlib.sha256(left.encode()).hexdigest()]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *(best or (None,) * 3))
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()


def test_one_word_repeated_very_often():
    row, = word_runs._describe(pa.array(["= " * 50_000]))
    assert row[:5] == (1, 0, 50_000, 1, 50_000_000)
