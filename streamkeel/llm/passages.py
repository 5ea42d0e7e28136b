"""Removal of passages that stand in more than one place of a corpus.

A passage is a stretch of ``WINDOW`` words or more.  Passages are confirmed first, in two steps that
keep the numbers sent around small: every window is known by its smallest phrase, and only windows
whose phrase stands in two places are compared by their own hashes.  The confirmed windows go to the
blocks of documents in which they occur.  There the passages they form are compiled into Aho-Corasick
automata, one for each few megabytes of text, and the texts stream through them to find every
occurrence.  So automata stay small, and each text passes through one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.exchange import by_bucket, packed_rows, whole_buckets
from streamkeel.llm.words import (
    Words, covered, passes, per_text, polynomial, ragged_take, split_words, window_starts, word_hashes)

WINDOW = 35
#: Words in the phrase by which a window is first known.
PHRASE = 8
#: Bits of the filter that holds recurring phrases.  Its size is fixed; if more phrases recur than it
#: can tell apart, more windows are compared, with the same result.
FILTER_BITS = 1 << 26
#: Text that makes up one block of documents, and one bucket of phrases or windows.
BLOCK_BYTES = 32 << 20


def smallest_phrases(hashes: np.ndarray, firsts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest phrase hash in each window that starts at ``firsts``, and the place it stands at."""
    if not len(firsts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.arange(len(hashes) - PHRASE + 1)
    least, place = polynomial(hashes, starts, starts + PHRASE), starts
    span, width = window - PHRASE + 1, 1

    def best(least: np.ndarray, place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        left = least[:-step] <= least[step:]
        return np.where(left, least[:-step], least[step:]), np.where(left, place[:-step], place[step:])

    while 2 * width <= span:
        least, place = best(least, place, width)
        width *= 2
    if width < span:
        least, place = best(least, place, span - width)
    return least[firsts], place[firsts]


def windows_of(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, and the first word of each window with the windows' bounds by text."""
    words = split_words(texts)
    return words, word_hashes(words.words), *window_starts(words.starts, window)


def power_of_two(least: float) -> int:
    return 1 << max(3, int(np.ceil(np.log2(max(least, 1)))))


def recurring_phrases(docs: DataFrame, window: int, buckets: int) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits in which the smallest phrases that stand in two places are set."""
    per_bucket = FILTER_BITS // buckets

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch, "text"):
                _, hashes, firsts, _ = windows_of(part.column("text"), window)
                phrases, places = smallest_phrases(hashes, firsts, window)
                fresh = np.ones(len(places), bool)
                fresh[1:] = places[1:] != places[:-1]
                values, counts = np.unique(phrases[fresh], return_counts=True)
                if len(values):
                    slots = (values % np.uint64(FILTER_BITS)).astype(np.int64)
                    yield packed_rows(slots // per_bucket, {"phrase": values, "many": counts > 1})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, own in whole_buckets(batches, {"phrase": np.uint64, "many": bool}):
            values, counts = np.unique(np.concatenate((own["phrase"], own["phrase"][own["many"]])), return_counts=True)
            bits = np.zeros(per_bucket, bool)
            bits[(values[counts > 1] % np.uint64(FILTER_BITS)).astype(np.int64) - bucket * per_bucket] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bucket", "bits"])

    sent = docs.select("text").mapInArrow(send, "bucket int, phrase binary, many binary")
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    # At most FILTER_BITS bits reach the driver in all.
    for row in by_bucket(sent, buckets).mapInArrow(find, "bucket int, bits binary").toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        out[row["bucket"] * len(own):(row["bucket"] + 1) * len(own)] = own
    return out


def recurring_windows(docs: DataFrame, phrases: np.ndarray, window: int, buckets: int) -> DataFrame:
    """For each block of documents, the hashes of its windows that stand in two places: bucket, windows."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch, "text"):
                words, hashes, firsts, bounds = windows_of(part.column("text"), window)
                phrase, _ = smallest_phrases(hashes, firsts, window)
                slots = (phrase % np.uint64(FILTER_BITS)).astype(np.int64)
                maybe = np.flatnonzero((phrases[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1)
                if not len(maybe):
                    continue
                block = np.repeat(part.column("block").to_numpy(), np.diff(bounds))[maybe]
                own = polynomial(hashes, firsts[maybe], firsts[maybe] + window)
                order = np.lexsort((block, own))
                own, block = own[order], block[order]
                heads = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (block[1:] != block[:-1]))))
                many = np.diff(np.append(heads, len(own))) > 1
                own, block = own[heads], block[heads]
                yield packed_rows((own % np.uint64(buckets)).astype(np.int32),
                                  {"windows": own, "block": block.astype(np.int32), "many": many})

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in whole_buckets(batches, {"windows": np.uint64, "block": np.int32, "many": bool}):
            order = np.argsort(own["windows"], kind="stable")
            windows, block, many = own["windows"][order], own["block"][order], own["many"][order]
            heads = np.flatnonzero(np.concatenate(([True], windows[1:] != windows[:-1])))
            sizes = np.diff(np.append(heads, len(windows)))
            twice = np.repeat((sizes > 1) | np.logical_or.reduceat(many, heads), sizes)
            if twice.any():
                yield packed_rows(block[twice], {"windows": windows[twice]})

    sent = docs.select("block", "text").mapInArrow(send, "bucket int, windows binary, block binary, many binary")
    return by_bucket(sent, buckets).mapInArrow(confirm, "bucket int, windows binary")


def find_passages(codes: np.ndarray, firsts: np.ndarray, bounds: np.ndarray, starts: np.ndarray,
                  confirmed: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a passage.

    The confirmed windows of each text join to passages; all passages form one automaton, and every
    text that can hold one streams through it.
    """
    inside = covered(firsts[confirmed], window, len(codes))
    taken = np.zeros(len(codes), bool)
    texts = np.flatnonzero(per_text(confirmed, bounds))
    if not len(texts):
        return taken
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts[texts]] = inside[starts[texts]]
    heads = np.flatnonzero(begins)
    gaps = np.flatnonzero(np.append(~inside, True) | np.append(begins, True))
    tails = gaps[np.searchsorted(gaps, heads, side="right")]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for head, tail in zip(heads.tolist(), tails.tolist(), strict=True):
        automaton.add_word(tuple(codes[head:tail].tolist()))
    automaton.make_automaton()
    for text in texts:
        first = int(starts[text])
        for end, length in automaton.iter(tuple(codes[first:starts[text + 1]].tolist())):
            taken[first + end + 1 - length:first + end + 1] = True
    return taken


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    ends = np.frombuffer(words.words.buffers()[1], np.int64)
    letters = np.frombuffer(words.words.buffers()[2] or b"", np.uint8)
    spaced = np.full(len(letters) + len(ends) - 1, 32, np.uint8)
    spaced[np.arange(len(letters)) + np.repeat(np.arange(len(ends) - 1), np.diff(ends))] = letters
    data, bounds = ragged_take(spaced, ends + np.arange(len(ends)), np.flatnonzero(keep))
    bounds = bounds[np.concatenate(([0], np.cumsum(keep)))[words.starts]]
    last = np.ones(len(data), bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = False
    bounds = np.concatenate(([0], np.cumsum(last)))[bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data[last]))


def remove_repeated_passages(docs: DataFrame, keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Remove each word that lies in ``window`` consecutive words found elsewhere too.

    Elsewhere is any other place in the texts of ``docs``, the same text included, and every place
    of a passage loses it.  Returns for each row the columns ``keep`` (doc_id by default), n_words,
    n_removed and kept_text, the remaining words joined by single spaces.  A null text has no words;
    repeated rows count as places of their own; columns of ``docs`` named like a result are replaced.
    """
    results = ["n_words", "n_removed", "kept_text"]
    keep = [c for c in (keep or ["doc_id"]) if c not in results]
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = power_of_two(volume / BLOCK_BYTES)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")
    placed = docs.select(block.alias("block"), F.col("text"))
    windows = recurring_windows(placed, recurring_phrases(docs, window, buckets), window, buckets)
    rows = docs.select(block.alias("bucket"), F.lit(None).cast("binary").alias("windows"), F.struct(
        *keep, F.col("text").alias("_text")).alias("row"))
    schema = docs.select(*keep).selectExpr(
        "*", "cast(0 as long) n_words", "cast(0 as long) n_removed", "'' kept_text").schema

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, known = None, [], np.zeros(0, np.uint64)
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            news = batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (news[1:] != news[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
                if first == last:
                    continue
                if bucket[first] != now:
                    now, parts, known = bucket[first], [], np.zeros(0, np.uint64)
                if news[first]:
                    parts += batch.column("windows")[first:last].to_pylist()
                    continue
                if parts:
                    known, parts = np.unique(np.frombuffer(b"".join(parts), np.uint64)), []
                rows = pa.RecordBatch.from_struct_array(batch.column("row")[first:last])
                for part in passes(rows, "_text"):
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], *cleaned(part.column("_text"), known)],
                                                     [*keep, *results])

    def cleaned(texts: pa.Array, known: np.ndarray) -> list[pa.Array]:
        words, hashes, firsts, bounds = windows_of(texts, window)
        taken = np.zeros(len(hashes), bool)
        if len(known) and len(firsts):
            own = polynomial(hashes, firsts, firsts + window)
            confirmed = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
            codes = words.words.dictionary_encode().indices.to_numpy()
            taken = find_passages(codes, firsts, bounds, words.starts, confirmed, window)
        return [pa.array(np.diff(words.starts)), pa.array(per_text(taken, words.starts)),
                joined_words(words, ~taken).cast(pa.string())]

    empty = F.lit(None).cast(rows.schema["row"].dataType).alias("row")
    together = windows.select("bucket", "windows", empty).unionByName(rows)
    together = together.repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("windows").isNull())
    return together.mapInArrow(remove, schema)
