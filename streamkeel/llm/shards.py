"""Documents dealt into shards of nearly equal size, without separating equal texts.

Documents are put in the order of their texts' hashes, so equal texts are neighbours, and the order
is cut into contiguous shards.  The cuts come from the smallest capacity with which a greedy walk
fills no more than the wanted number of shards; a group of equal texts beyond it has its own shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkeel.llm.storage import saved

#: Stretches of the hash order whose sizes the search works on.  A stretch is never cut, so shards
#: differ by at most one stretch, or by one group of equal texts where that is larger.
STRETCHES = 1 << 15
#: Parts of a shard in which slots are numbered side by side.
CELLS = 1 << 10


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ``sizes`` into at most ``shards`` runs so that the largest sum is smallest.

    Returns the end of each run.  Binary search over the capacity; a capacity is enough if runs that
    are each filled as far as it allows reach the end.  A single size beyond the capacity is a run of
    its own, so it does not set the measure for the others.  What lies between such runs is then
    spread evenly, within the capacity.
    """
    totals = [0, *accumulate(sizes)]

    def fill(capacity: int) -> list[int]:
        out = [bisect_right(totals, 0) - 1]
        while out[-1] < len(sizes) and len(out) <= shards:
            at = out[-1]
            out.append(bisect_right(totals, max(totals[at] + capacity, totals[at + 1])) - 1)
        return out

    low, high = 0, totals[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    ends = fill(low)
    stretches: list[list[int]] = []  # first, last, number of runs, and whether it is one size beyond the capacity
    for first, last in pairwise(ends):
        single = totals[last] - totals[first] > low
        if single or not stretches or stretches[-1][3]:
            stretches.append([first, last, 1, single])
        else:
            stretches[-1][1:3] = last, stretches[-1][2] + 1
    for _ in range(shards + 1 - len(ends)):
        wide = [s for s in stretches if sum(size > 0 for size in sizes[s[0]:s[1]]) > s[2]]
        if not wide:
            break
        max(wide, key=lambda s: (totals[s[1]] - totals[s[0]]) / s[2])[2] += 1
    cuts = [end for first, last, runs, single in stretches
            for end in ([last] if single else even_cuts(totals, first, last, runs, low))]
    return cuts + [len(sizes)] * (shards - len(cuts))


def even_cuts(totals: list[int], first: int, last: int, runs: int, capacity: int) -> list[int]:
    """Ends of ``runs`` runs from ``first`` to ``last``, as even as they can be with none beyond the capacity."""
    # the earliest places from which 0, 1, 2... runs reach the end
    earliest = [last]
    for _ in range(runs - 1):
        earliest.append(max(first, bisect_left(totals, totals[earliest[-1]] - capacity)))
    out, at = [], first
    for left in range(runs, 0, -1):
        aim = totals[at] + (totals[last] - totals[at]) / left
        end = bisect_left(totals, aim)
        if aim - totals[end - 1] < totals[end] - aim:
            end -= 1
        furthest = min(last, bisect_right(totals, totals[at] + capacity) - 1)
        at = min(max(end, earliest[left - 1], at + 1), furthest)
        at = bisect_right(totals, totals[at]) - 1
        out.append(at)
    return out


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard and a slot within it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document's size is the UTF-8
    length of its text plus one; a null text is taken as empty.  Returns doc_id, size, text_crc32,
    shard (from 0) and slot (from 0 without gaps) for every row, repeated rows included.  Shards can
    stay empty when there are fewer different texts than shards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    stretch = F.shiftrightunsigned(F.xxhash64(text), 64 - STRETCHES.bit_length() + 1).cast("int")
    sized = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        stretch.alias("stretch"), F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell")), "sized")
    # At most STRETCHES rows come to the driver, whatever the number of documents.
    found = {r["stretch"]: r["size"] for r in sized.groupBy("stretch").agg(F.sum("size").alias("size")).collect()}
    cuts = smallest_capacity_cuts([found.get(i, 0) for i in range(STRETCHES)], shards)
    shard = F.lit(0)
    for end in cuts[:-1]:
        shard = shard + (F.col("stretch") >= end).cast("int")
    placed = sized.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows")).select(
        "shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size"))
    # There are at most ``shards * CELLS`` cells.
    return placed.withColumn("within", within).join(F.broadcast(cells), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within") - 1).alias("slot"))
