"""Nearest neighbours by inner product, through multi-index hashing of learned binary codes.

Vectors are rotated so that signs of the coordinates lose as little as possible; several rotations
give a longer code.  Codes are cut into bytes, and each byte has an index from its value to the codes
that hold it.  If two codes differ in at most ``r`` bits, then in some byte they differ in at most
``r / bytes`` bits, so looking up the near values of every byte finds all codes within ``r``.  The
radius grows until enough codes lie within it, and their vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkeel.llm.storage import saved

#: Vectors on which the rotations are fitted: those with the smallest hashes of their ids.
SAMPLE = 20_000
CODE_BITS = 256
TURNS = 25
#: First radius as a share of the bits, and by how many bits it grows.
RADIUS, STEP = 0.44, 8
#: Codes within the radius for each neighbour wanted, at least.
DEPTH = 20
#: Longest to shortest vector in one range of lengths.
LENGTH_RATIO = 1.25
#: Vectors in one block of the index.
BLOCK = 65_536

NEAR_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def fit_rotations(sample: np.ndarray, bits: int = CODE_BITS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and rotations side by side, each found by turning towards the nearest signs in turn."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    random = np.random.default_rng(seed)
    size = sample.shape[1]
    rotations = []
    for _ in range(-(-bits // size)):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(TURNS):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    return mean, np.concatenate(rotations, axis=1)[:, :bits]


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of bytes per vector, which depends on its direction only."""
    return np.packbits((directions(vectors) - model[0]) @ model[1] > 0, axis=1)


class CodeIndex:
    """A block of vectors, indexed by every byte of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.codes = encode(self.vectors, model)
        self.postings = []
        for column in self.codes.T:
            held = np.zeros((256, len(ids)), bool)
            held[column, np.arange(len(ids))] = True
            self.postings.append(np.packbits(held, axis=1))
        self.balls: dict[int, list[np.ndarray]] = {}

    def near_postings(self, reach: int) -> list[np.ndarray]:
        """For each byte and value: the codes whose byte differs from the value in at most ``reach`` bits."""
        if reach not in self.balls:
            self.balls[reach] = [np.stack([np.bitwise_or.reduce(held[NEAR_BITS[value] <= reach], axis=0)
                                           for value in range(256)]) for held in self.postings]
        return self.balls[reach]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every code that differs from ``code`` in at most ``radius`` bits."""
        near = self.near_postings(min(8, radius // len(code)))
        found = np.bitwise_or.reduce([held[value] for held, value in zip(near, code, strict=True)], axis=0)
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.ids)))
        apart = np.bitwise_count(self.codes[rows].view(np.uint64) ^ code.view(np.uint64)).sum(axis=1)
        return rows[apart <= radius]

    def search(self, own: int, vector: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest vectors found, without the one whose id is ``own``."""
        radius, most = int(RADIUS * 8 * len(code)), 8 * len(code)
        rows = self.within(code, radius)
        while len(rows) < min(count * DEPTH, len(self.ids)) and radius < most:
            radius += STEP
            rows = self.within(code, min(radius, most))
        rows = rows[self.ids[rows] != own]
        scores = (self.vectors[rows] * vector).sum(axis=1)
        best = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[best]], scores[best]


class LengthRanges:
    """A block of vectors with a code index for each range of lengths, longest first.

    Codes tell directions apart.  Among vectors of about one length, the nearest direction has the
    largest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]):
        lengths = np.linalg.norm(vectors, axis=1)
        ranges = np.floor(np.log(lengths) / np.log(LENGTH_RATIO) + 0.5)
        self.indexes = [(lengths[ranges == r].max(), CodeIndex(ids[ranges == r], vectors[ranges == r], model))
                        for r in np.unique(ranges)[::-1]]

    def search(self, own: int, vector: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """As in ``CodeIndex``, over all ranges that can still hold a larger inner product."""
        ids, scores, length = np.zeros(0, np.int64), np.zeros(0), np.linalg.norm(vector)
        for longest, index in self.indexes:
            if len(ids) == count and scores[-1] > longest * length * (1 + 1e-9):
                break
            found, more = index.search(own, vector, code, count)
            ids, scores = np.concatenate((ids, found)), np.concatenate((scores, more))
            best = np.lexsort((ids, -scores))[:count]
            ids, scores = ids[best], scores[best]
        return ids, scores


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    def value(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vector.isNotNull() & F.forall(vector, value) & F.exists(vector, lambda x: x != 0)


def nearest_vectors(table: DataFrame, queries: Column, count: int) -> DataFrame:
    """For each row that ``queries`` selects, the ``count`` other rows with the largest inner product.

    ``table`` has ``vec_id`` and ``embedding``, all of one length; other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score, ties in order of vec_id.  Rows without an id, and
    vectors that are null, zero or not finite throughout, take no part.  Of rows with the same id,
    the one with the smallest vector counts.  The search is approximate: see ``RADIUS`` and ``DEPTH``.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = saved(table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).filter(
        F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    total = rows.count()
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    model = fit_rotations(directions(np.array(sample))) if sample else None
    blocks = min(max(-(-total // BLOCK), table.sparkSession.sparkContext.defaultParallelism), total // 1024 + 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, vectors, index = None, [], [], None
        for batch in batches:
            out = []
            own = batch.column("vec_id").to_numpy()
            block = batch.column("block").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            matrix = batch.column("vector").flatten().to_numpy().reshape(len(own), -1)
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, len(own)], strict=True):
                if first == last:
                    continue
                if block[first] != now:
                    now, ids, vectors, index = block[first], [], [], None
                if not asks[first]:
                    ids.append(own[first:last])
                    vectors.append(matrix[first:last])
                    continue
                if not ids:
                    continue
                index = index or LengthRanges(np.concatenate(ids), np.concatenate(vectors), model)
                codes = encode(matrix[first:last], model)
                for i in range(first, last):
                    found, scores = index.search(own[i], matrix[i], codes[i - first], count)
                    out.append((np.full(len(found), own[i]), found, scores))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                                 ["query_id", "vec_id", "score"])

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    stored = rows.select(block.alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    # The queries meet every block; blocks grow in number only beyond BLOCK vectors each.
    asked = rows.filter(queries).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")
    found = stored.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
