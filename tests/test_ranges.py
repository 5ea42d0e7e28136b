"""Ranges of offsets against a plain count, with slices that cut every range."""

import random

from streamkeel.operators.ranges import merge_ranges, range_ledger

SCHEMA = "topic string, first_offset long, last_offset long, n_received long"


def plain(offsets):
    ledger, reached = [], None
    for place in sorted(set(offsets)):
        if reached is None or place > reached + 1:
            ledger.append([place, place, 0, 0 if reached is None else place - reached - 1])
        ledger[-1][1] = reached = place
        ledger[-1][2] += offsets.count(place) - 1
    return [tuple(row) for row in ledger]


def test_merging_in_any_order_equals_counting_offsets(spark):
    draw = random.Random(5)
    offsets = [draw.randrange(300) for _ in range(400)]
    parts = [spark.createDataFrame([("a", o, o, 1) for o in part], SCHEMA) for part in (offsets[:150], offsets[150:160], offsets[160:])]
    merged = spark.createDataFrame([], SCHEMA)
    for part in parts:
        merged = merge_ranges(part.unionByName(merged), ["topic"], slice_width=7)
    found = sorted(tuple(row)[1:] for row in range_ledger(merged, ["topic"], slice_width=7).collect())
    assert len(found) > 10 and found == plain(offsets)
