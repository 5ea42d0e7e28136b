"""The general sequence matcher against the specialised patterns and a plain search."""

import random

from pyspark.sql import functions as F

from streamkeel.functions.rules import keyed_values
from streamkeel.operators import patterns
from streamkeel.operators.patterns import Pattern, Step, match_sequence
from streamkeel.sources.tables import read_table
from tests.conftest import folder


def test_agrees_with_the_specialised_patterns(spark):
    readings = read_table(spark, folder("sf0.001"), "readings")
    t = "temperature"
    rising_falling = Pattern([Step("start", lambda r: r[t].isNotNull()), Step("up", lambda r, before: r[t] > before[t]),
                              Step("down", lambda r, before: r[t] < before[t])], 20_000, [t])
    high_low = Pattern([Step("high", lambda r: r[t] > 30.0), Step("low", lambda r: r[t] < 15.0, strict=False)],
                       30_000, [t])
    for pattern, special in ((rising_falling, patterns.rise_then_fall), (high_low, patterns.high_then_low)):
        found = match_sequence(keyed_values(readings), "sensor_id", ["ts_ms", "seq"], pattern)
        got = sorted(map(tuple, found.select("sensor_id", "first_id", "last_id").collect()))
        want = sorted(tuple(r)[:3] for r in special(readings).collect())
        assert got == want and got


def plain_search(letters, steps, start):
    """Positions of the rows that match from ``start`` on, or None."""
    at, found = start, []
    for letter, strict in steps:
        if found:
            at = found[-1] + 1
        while not strict and at < len(letters) and letters[at] != letter:
            at += 1
        if at >= len(letters) or letters[at] != letter:
            return None
        found.append(at)
    return found


def test_relaxed_steps_anywhere_and_repeated(spark):
    draw = random.Random(4)
    letters = {key: draw.choices("abc", k=40) for key in ("x", "y")}
    events = spark.createDataFrame([(k, 1000 * i, i, v) for k, row in letters.items() for i, v in enumerate(row)],
                                   "key string, ts_ms long, id long, letter string")

    def step(name, letter, **how):
        return Step(name, lambda r: r["letter"] == letter, **how)

    pattern = Pattern([step("one", "a"), step("two", "b", strict=False, times=2), step("three", "c"),
                       step("four", "a", strict=False)], within_ms=12_000, fields=["letter"])
    plain = [("a", True), ("b", False), ("b", False), ("c", True), ("a", False)]
    want_matches, want_timeouts = [], []
    for key, row in letters.items():
        for start in (i for i, v in enumerate(row) if v == "a"):
            found = plain_search(row, plain, start)
            if found and found[-1] - start < 12:
                want_matches.append((key, found))
            else:
                want_timeouts.append((key, start))
    # Slices of 7 seconds, so that matches run over several.
    got = match_sequence(events, "key", ["ts_ms", "id"], pattern, emit_timeouts=True, slice_ms=7_000).collect()
    order = ("one", "two", "three", "four")
    assert want_matches and sorted((r["key"], [m["id"] for name in order for m in r["steps"][name]])
                                   for r in got if r["status"] == "match") == sorted(want_matches)
    assert sorted((r["key"], r["first_id"]) for r in got if r["status"] == "timeout") == sorted(want_timeouts)
    assert all(r["last_ts_ms"] == r["first_ts_ms"] + 12_000 for r in got if r["status"] == "timeout")


def test_open_repetitions_give_every_hot_stretch(spark):
    readings = read_table(spark, folder("sf0.001"), "readings")
    hot = patterns.Step("hot", lambda row: row["temperature"] > 25, more=True)
    found = patterns.match_sequence(readings.where("sensor_id != '' AND temperature IS NOT NULL"), "sensor_id", ["ts_ms", "seq"],
                                    patterns.Pattern([hot], 15_000, ["temperature"]), slice_ms=10_000)
    found = found.select("sensor_id", "first_id", "last_id", F.size(F.col("steps")["hot"]).cast("long"))
    wanted = patterns.sustained_high(readings).select("sensor_id", "first_seq", "last_seq", "n")
    rows = sorted(map(tuple, found.collect()))
    assert rows and rows == sorted(map(tuple, wanted.collect()))


def test_open_repetitions_between_other_steps(spark):
    """Made-up values: one rise, any number of fails, then a calm row, at once or later."""
    values = "abbcbacabbxcaxbc"
    table = spark.createDataFrame([("k", i * 10, i, v) for i, v in enumerate(values)], "key string, at long, id long, v string")

    def letter(c):
        return lambda row: row["v"] == c

    def found(strict):
        steps = [patterns.Step(c, letter(c), strict=strict or c == "a", more=c == "b") for c in "abc"]
        out = patterns.match_sequence(table, "key", ["at", "id"], patterns.Pattern(steps, 70, ["v"]), slice_ms=30)
        return sorted(tuple(r["id"] for c in "abc" for r in row["steps"][c]) for row in out.collect())

    assert found(True) == [(0, 1, 2, 3)]
    assert found(False) == [(0, 1, 2, 3), (0, 1, 2, 4, 6), (0, 1, 3), (5, 8, 9, 11), (5, 8, 11), (7, 8, 9, 11), (7, 8, 11), (12, 14, 15)]
