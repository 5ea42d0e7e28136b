"""Hard negatives: for an anchor and a vector like it, those of other labels that come nearly as close.

Anchors are clustered by direction.  For an anchor no more than some angle away from the centre of its
cluster, a candidate's angle to the centre bounds its inner product with the anchor.  So each cluster
sorts the candidates by that bound once, and all its anchors walk the same list, each until no
candidate further on can change its result.  Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkeel.llm.storage import saved

#: Anchors on which cluster centres are fitted: those with the smallest hashes of their ids.
SAMPLE = 20_000
#: Anchors for each cluster, about, and clusters at most.
MEMBERS, MOST_CLUSTERS = 256, 256
ROUNDS = 10
#: Candidates that one task holds, and how many of them a walk compares at a time.
BLOCK, STRIDE = 65_536, 2_048
#: Anchors that walk together.
WALKERS = 512
#: Components are rounded down to this fraction, so scores are whole numbers and the same on every machine.
STEPS = 256


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; a zero vector stays."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def fit_centres(sample: np.ndarray, clusters: int, seed: int = 7) -> np.ndarray:
    """Directions around which the sample gathers."""
    units = directions(sample)
    centres = units[np.random.default_rng(seed).permutation(len(units))[:clusters]]
    for _ in range(ROUNDS):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums, axis=1, keepdims=True), directions(sums), centres)
    return centres


def angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions(vectors) @ centre, -1, 1))


class Wanted(NamedTuple):
    """Lists to fill.  List ``i`` belongs to anchor ``owner[i]`` and takes scores from ``low[i]`` to ``high[i]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Candidates:
    """A block of vectors that clusters of anchors search."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.linalg.norm(vectors, axis=1)

    def sorted_for(self, centre: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """The candidates' order for anchors within ``radius`` of ``centre``, and the bound of each.

        No inner product with such an anchor is larger than the bound times the anchor's length.
        """
        bounds = self.lengths * np.cos(np.maximum(angles(self.vectors, centre) - radius, 0))
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order]

    def walk(self, order: np.ndarray, bounds: np.ndarray, wanted: Wanted, same: bool,
             count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first ``count`` candidates of each list: the list's number, their ids and scores.

        Candidates have their anchor's label (``same``) or another one.  Larger scores come first,
        then smaller ids.
        """
        lengths = np.linalg.norm(wanted.vectors, axis=1)[wanted.owner]
        lists, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        # Score that a candidate must reach to count: that of a full list's last entry, or the lowest allowed.
        needed = wanted.low.copy()
        for first in range(0, len(order), STRIDE):
            # Bounds are rounded, so each is taken a little higher.
            walking = np.flatnonzero(needed <= bounds[first] * lengths + 1e-9 * self.lengths.max() * lengths + 1e-6)
            if not len(walking):
                break
            at = order[first:first + STRIDE]
            anchors, own = np.unique(wanted.owner[walking], return_inverse=True)
            product = wanted.vectors[anchors] @ self.vectors[at].T
            allowed = (self.labels[at] == wanted.labels[anchors, None]) == same
            allowed &= self.ids[at] != wanted.ids[anchors, None]
            found = product[own]
            rows, columns = np.nonzero(
                allowed[own] & (found >= needed[walking, None]) & (found <= wanted.high[walking, None]))
            lists = np.concatenate((lists, walking[rows]))
            ids = np.concatenate((ids, self.ids[at[columns]]))
            scores = np.concatenate((scores, found[rows, columns]))
            best = np.lexsort((ids, -scores, lists))
            place = np.arange(len(best)) - np.searchsorted(lists[best], lists[best])
            best, place = best[place < count], place[place < count]
            lists, ids, scores = lists[best], ids[best], scores[best]
            full = place == count - 1
            needed[lists[full]] = scores[full]
        return lists, ids, scores


FOUND = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


def search(rows: DataFrame, anchors: DataFrame, blocks: int, centres: np.ndarray, radii: dict[int, float],
           same: bool, count: int, percent: tuple[int, int] = (0, 0)) -> DataFrame:
    """The first ``count`` vectors for every list of every anchor, from each block.

    ``anchors`` has vec_id, label, vector, cluster and ``positives``.  With ``same`` each anchor has
    one list; otherwise it has one for each positive, for scores within ``percent`` of the positive's.
    """
    def vectors_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, labels = (batch.column(name).to_numpy() for name in ("vec_id", "label"))
        return ids, labels, batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)

    def lists_of(batch: pa.RecordBatch) -> tuple[Wanted, list[np.ndarray]]:
        ids, labels, vectors = vectors_of(batch)
        if same:
            every = np.arange(len(ids))
            limit = np.full(len(ids), np.inf)
            return Wanted(ids, labels, vectors, every, -limit, limit), [np.zeros_like(ids), np.zeros(len(ids))]
        positives = batch.column("positives")
        owner = np.repeat(np.arange(len(ids)), positives.value_lengths().to_numpy())
        positive_ids, scores = (c.to_numpy() for c in positives.flatten().flatten())
        low, high = (p * scores / 100 for p in percent)
        return Wanted(ids, labels, vectors, owner, low, high), [positive_ids, scores]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, candidates, cluster, sorting = None, [], None, None, None
        for batch in batches:
            block, group = (batch.column(name).to_numpy() for name in ("block", "cluster"))
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (group[1:] != group[:-1])) + 1
            for first, last in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if first == last:
                    continue
                if block[first] != now:
                    now, parts, candidates, cluster = block[first], [], None, None
                if group[first] < 0:
                    parts.append(vectors_of(batch.slice(first, last - first)))
                    continue
                if not parts:
                    continue
                candidates = candidates or Candidates(*map(np.concatenate, zip(*parts, strict=True)))
                if group[first] != cluster:
                    cluster = group[first]
                    sorting = candidates.sorted_for(centres[cluster], radii[cluster])
                for start in range(first, last, WALKERS):
                    wanted, about = lists_of(batch.slice(start, min(WALKERS, last - start)))
                    lists, ids, scores = candidates.walk(*sorting, wanted, same, count)
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                        wanted.ids[wanted.owner[lists]], *[column[lists] for column in about], ids, scores)],
                        ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    stored = rows.select(block.alias("block"), F.lit(-1).alias("cluster"), "vec_id", "label", "vector",
                         F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "cluster", "vec_id",
                           "label", "vector", "positives")
    found = stored.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "cluster").mapInArrow(
        run, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its positives, the first vectors of other labels nearly as close.

    ``table`` has vec_id, label and embedding (all of one length); other columns are ignored.  ``anchors``
    selects its anchors.  A score is the inner product of two vectors in steps of 1/256.  An anchor's positives are the
    ``positives`` other vectors of its label with the largest scores.  A negative scores between the two
    percentages of its positive.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score, at most
    ``negatives`` rows for each positive.  Rows without an id or label take no part, nor do vectors that are
    null or empty or hold a null or a number that is not finite.  Of rows with one id, that with the
    smallest label and vector counts.  Scores are exact up to 2^53.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * STEPS).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(table.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row")).select(
                "vec_id", "row.label", "row.vector"), "vectors")
    total = rows.count()
    blocks = min(max(-(-total // BLOCK), table.sparkSession.sparkContext.defaultParallelism), total // 1024 + 1)
    chosen = rows.filter(anchors)
    sample = [row["vector"] for row in chosen.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    centres = fit_centres(np.array(sample), min(MOST_CLUSTERS, chosen.count() // MEMBERS + 1)) if sample else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, len(centres[0]))
            cluster = (directions(vectors) @ centres.T).argmax(axis=1)
            apart = np.array([angles(v[None], centres[c])[0] for v, c in zip(vectors, cluster, strict=True)], float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster.astype(np.int32)), pa.array(apart)],
                                             [*batch.schema.names, "cluster", "apart"])

    members = saved(chosen.mapInArrow(assign, "vec_id long, label long, vector array<double>, cluster int, apart double"),
                    "anchors")
    # At most MOST_CLUSTERS rows.
    radii = {row["cluster"]: row["apart"] + 1e-6 for row in members.groupBy("cluster").agg(F.max("apart").alias("apart")).collect()}
    none = F.lit(None).cast("array<struct<positive_id: long, positive_score: double>>")
    alike = search(rows, members.withColumn("positives", none), blocks, centres, radii, True, positives)
    alike = alike.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives"))
    paired = members.join(saved(alike, "positives"), F.col("vec_id") == F.col("anchor_id"))
    found = search(rows, paired, blocks, centres, radii, False, negatives, percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                        F.col("positive_score").cast("long").alias("positive_score"),
                        F.col("score").cast("long").alias("negative_score"))
