"""Byte-pair encoding of many words at once, with array operations.

All words lie in one flat array of symbols.  Each round finds, for every word, the pair of
neighbours with the best rank, merges it in all words at the same time, and closes the gaps.
Words without a pair left are finished and leave the array.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max


class PairTable:
    """Ranks and results of the pairs that merge, found by hashing.

    Pairs whose slot is taken go to a further table with another multiplier, until none is left.
    """

    MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = self.key(left, right)
        self.rank = np.append(rank, NONE).astype(np.int32)
        self.merged = np.append(merged, 0).astype(np.int32)
        self.bits = max(8, int(len(keys)).bit_length() + 2)
        self.tables = []
        rest = np.arange(len(keys))
        for multiplier in self.MULTIPLIERS:
            if not len(rest):
                break
            slots = self.slot(keys[rest], multiplier)
            _, first = np.unique(slots, return_index=True)
            found = np.full(1 << self.bits, len(keys), np.int32)
            found[slots[first]] = rest[first]
            self.tables.append((multiplier, found))
            rest = np.delete(rest, first)
        if len(rest):
            raise ValueError("pairs must be distinct")
        self.keys = np.append(keys, np.uint64(NONE) << np.uint64(32))
        # The best rank of any pair that a merge's result can go on to form: while it is worse than
        # the merge's own rank, all places of that merge in a word can be done in the same round.
        size = int(max(left.max(initial=0), right.max(initial=0), merged.max(initial=0))) + 1
        onward = np.full(size, NONE, np.int64)
        np.minimum.at(onward, left, rank)
        np.minimum.at(onward, right, rank)
        self.alone = np.append(np.isin(rank, rank[onward[merged] <= rank]), False)

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def slot(self, keys: np.ndarray, multiplier: int) -> np.ndarray:
        return ((keys * np.uint64(multiplier)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pairs' places in ``rank`` and ``merged``; pairs that don't merge get the last place."""
        keys = self.key(left, right)
        out = np.full(len(keys), len(self.keys) - 1, np.int32)
        rest = np.arange(len(keys))
        for multiplier, table in self.tables:
            at = table[self.slot(keys[rest], multiplier)]
            hit = self.keys[at] == keys[rest]
            out[rest[hit]] = at[hit]
            rest = rest[~hit & (at < len(self.keys) - 1)]
            if not len(rest):
                break
        return out


def merge_words(symbols: np.ndarray, starts: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode words: ``symbols[starts[i]:starts[i + 1]]`` are the first symbols of word ``i``.

    Returns the final symbols and their bounds in the same form.  In each word the pair of lowest
    rank merges first, and of equal ranks the leftmost.
    """
    lengths = np.diff(starts)
    word = np.repeat(np.arange(len(lengths)), lengths)
    symbols = symbols.astype(np.int32, copy=True)
    done_words, done_symbols = [], []
    last = len(pairs.keys) - 1
    place = np.full(len(symbols), last, np.int32)
    if len(symbols) > 1:
        place[:-1] = pairs.find(symbols[:-1], symbols[1:])
        place[:-1][word[:-1] != word[1:]] = last
    while len(symbols):
        begins = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        rank = pairs.rank[place]
        sizes = np.diff(np.append(begins, len(symbols)))
        best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
        live = best < NONE
        if not live.all():
            done_words.append(word[~live])
            done_symbols.append(symbols[~live])
            symbols, word, place, rank, best = (x[live] for x in (symbols, word, place, rank, best))
            if not len(symbols):
                break
        at = np.flatnonzero(rank == best)
        fresh = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
        # of overlapping places (a a a), every second one merges
        run = np.concatenate(([True], at[1:] != at[:-1] + 1)) | fresh
        odd = (np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))) % 2 == 1
        at = at[np.where(pairs.alone[place[at]], fresh, ~odd)]
        # a place that must merge alone ends the round for its word
        single = np.zeros(len(symbols), bool)
        single[at] = True
        symbols[at] = pairs.merged[place[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, word, place, single = symbols[keep], word[keep], place[keep], single[keep]
        again = single.copy()
        again[:-1] |= single[1:]
        again = np.flatnonzero(again)
        inner = again[again < len(symbols) - 1]
        place[again] = last
        inner = inner[word[inner] == word[inner + 1]]
        place[inner] = pairs.find(symbols[inner], symbols[inner + 1])
    if not done_words:
        return symbols, np.zeros(len(starts), np.int64)
    word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
    order = np.argsort(word, kind="stable")
    counts = np.bincount(word, minlength=len(lengths))
    return symbols[order], np.concatenate(([0], np.cumsum(counts)))
