"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.storage import saved

#: Edges that one task joins at a time, at most.
TASK_EDGES = 500_000


def join_in_task(edges: DataFrame) -> DataFrame:
    """Replace the edges that meet in one task by edges from each node to its smallest companion."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            top = node
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while parent[node] != top:
                parent[node], node = top, parent[node]
            return top

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
        tops = [root(node) for node in list(parent)]
        nodes, tops = np.array(list(parent), np.int64), np.array(tops, np.int64)
        moved = nodes != tops
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(tops[moved])], ["a", "b"])

    return edges.mapInArrow(run, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node with an edge to another: node and component, the smallest node it can reach.

    ``edges`` has the long columns a and b; direction, order and repeats don't matter.  Works by
    alternately tying all larger neighbours of a node, and then all smaller ones, to the smallest;
    the number of turns grows with the logarithm of the longest path.  Each turn is written down.
    Once the edges left are few enough to meet in one task, that task settles them without further turns.
    """
    now = saved(join_in_task(edges.filter("a <> b")), "edges")
    state, left = None, now.count()
    while True:
        if left <= TASK_EDGES:
            return components_of(saved(join_in_task(now.coalesce(1)), "edges"))
        # now: every edge goes from the larger to the smaller node
        around = now.unionByName(now.selectExpr("b AS a", "a AS b"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        wide = wide.filter("a <> b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        tied = wide.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select(larger_of("e.a", "e.b"), smaller_of("e.a", "e.b")).filter("a <> b").distinct()
        now = saved(tied, "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return components_of(now)
        state, left = seen, seen[0]


def components_of(stars: DataFrame) -> DataFrame:
    """Every node with its component, from edges that lead from each other node to the smallest."""
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def larger_of(a: str, b: str):
    return F.greatest(a, b).alias("a")


def smaller_of(a: str, b: str):
    return F.least(a, b).alias("b")
