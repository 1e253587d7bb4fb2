"""Texts in pieces that subword tokenizers encode independently of each other.

BPE tokenizers that split words from punctuation, or whose vocabulary holds no
token with both, never join a character with a blank after it, nor a letter or
digit with punctuation after it.  So a text can be cut there, and the tokens of
the pieces, one after another, are those of the text.  Pieces repeat often;
each distinct one is encoded once while it is remembered.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

REMEMBERED = 500_000

_WORD = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) != "|" for b in range(256)])  # special strings hold "|" after letters


def cuts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each position of UTF-8 bytes: at a blank after a
    character that is certainly no white space, and at ASCII punctuation after an
    ASCII letter or digit.

    White space beyond ASCII starts with one of the bytes C2, E1, E2 and E3, so
    the characters that start with them don't count, white or not.
    """
    out = np.zeros(len(data), bool)
    out[1:] = _WORD[data[:-1]] & _MARK[data[1:]]
    at = np.flatnonzero(data[1:] == 32) + 1
    one, two, three = (data[np.maximum(at - n, 0)] for n in (1, 2, 3))
    long = (two >= 0x80) & (two < 0xC0)
    clear = np.where(long, (three < 0xC0) | (three == 0xE0) | (three > 0xE3), two > 0xC2)
    out[at] = np.where(one < 0x80, (one > 32) & (one < 127), clear)
    return out


def split(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pieces of texts (see bytetext.utf8), the number of each piece
    in turn, the first piece of each text, with one entry more than texts, and
    where each piece starts, with the end of the last."""
    low, high = int(offsets[0]), int(offsets[-1])
    start = np.append(cuts(data[low:high]), True)
    start[offsets - low] = True
    at = np.flatnonzero(start) + low
    column = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    coded = column.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.searchsorted(at, offsets), at


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values of lists, one after another, and their sizes."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class Lists:
    """Lists of integers in one growing array."""

    def __init__(self):
        self.values, self.ends = np.zeros(1 << 16, np.int64), np.zeros(1 << 12, np.int64)
        self.n = 0

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Append lists of these sizes, given one after another."""
        held = int(self.ends[self.n])
        if held + len(values) > len(self.values):
            self.values = np.concatenate([self.values[:held], np.zeros(held + 2 * len(values), np.int64)])
        if self.n + len(sizes) >= len(self.ends):
            self.ends = np.concatenate([self.ends[:self.n + 1], np.zeros(self.n + 2 * len(sizes), np.int64)])
        self.values[held:held + len(values)] = values
        self.ends[self.n + 1:self.n + 1 + len(sizes)] = held + np.cumsum(sizes)
        self.n += len(sizes)

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen lists, one after another, and where each starts, with the end."""
        starts = self.ends[chosen]
        sizes = self.ends[chosen + 1] - starts
        at = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)], at


class Memory:
    """Numbers distinct pieces and has `learn` take in those not seen before.

    reset makes the store that learn(store, pieces) appends to, in order.  It is
    emptied when it would grow beyond `limit` pieces.
    """

    def __init__(self, reset: Callable, learn: Callable, limit: int = REMEMBERED):
        self.reset, self.learn, self.limit = reset, learn, limit
        self.known, self.store = {}, reset()

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The place of each of some distinct pieces in the store."""
        out = np.fromiter((self.known.get(p, -1) for p in pieces), np.int64, len(pieces))
        new = np.flatnonzero(out < 0)
        if len(self.known) + len(new) > self.limit and self.known:
            self.known, self.store = {}, self.reset()
            new = np.arange(len(pieces))
        if len(new):
            unseen = [pieces[i] for i in new.tolist()]
            out[new] = np.arange(len(new)) + len(self.known)
            self.known.update(zip(unseen, out[new].tolist()))
            self.learn(self.store, unseen)
        return out
