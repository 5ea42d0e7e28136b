"""Sequence patterns per key: adjacent-row patterns, followed-by matches, timeouts.

Adjacent-row patterns ("next" steps) read the following rows of a key through
:func:`with_neighbors`.  "Followed by" steps take the first later row meeting a
condition, found with a reverse running minimum (:func:`with_following`).
Matches overlap: every starting row is tried.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from inspect import signature

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.rules import keyed_values
from streamkeel.sources.topics import one_per_key
from streamkeel.operators.sequence import (DEFAULT_SLICE_MS, slice_of, with_following, with_neighbors,
                                           with_running)

ORDER = ["ts_ms", "seq"]


def _rows(readings: DataFrame) -> DataFrame:
    return keyed_values(readings).select("seq", "sensor_id", "ts_ms", "temperature")


def _triples(readings: DataFrame, slice_ms: int) -> DataFrame:
    rows = with_neighbors(_rows(readings), "sensor_id", ORDER, ["seq", "ts_ms", "temperature"],
                          after=2, slice_ms=slice_ms)
    n1, n2 = F.get(F.col("next_rows"), 0), F.get(F.col("next_rows"), 1)
    return rows.where(F.size("next_rows") == 2).select(
        "sensor_id", F.col("seq").alias("first_seq"), n2["seq"].alias("last_seq"),
        F.col("ts_ms").alias("_ts1"), n2["ts_ms"].alias("_ts3"),
        F.col("temperature").alias("v1"), n1["temperature"].alias("v2"),
        n2["temperature"].alias("v3"))


_TRIPLE_COLS = ["sensor_id", "first_seq", "last_seq", "v1", "v2", "v3"]


def three_above_threshold(readings: DataFrame, threshold: float = 20.0, within_ms: int = 10_000,
                          slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Three adjacent readings all above ``threshold`` spanning less than ``within_ms``."""
    t = _triples(readings, slice_ms)
    cond = (F.col("v1") > threshold) & (F.col("v2") > threshold) & (F.col("v3") > threshold) \
        & (F.col("_ts3") - F.col("_ts1") < within_ms)
    return t.where(cond).select(*_TRIPLE_COLS)


def rise_then_fall(readings: DataFrame, within_ms: int = 20_000,
                   slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Three adjacent readings going up then down, spanning less than ``within_ms``."""
    t = _triples(readings, slice_ms)
    cond = (F.col("v2") > F.col("v1")) & (F.col("v3") < F.col("v2")) \
        & (F.col("_ts3") - F.col("_ts1") < within_ms)
    return t.where(cond).select(*_TRIPLE_COLS)


def match_rising(readings: DataFrame, start_above: float = 20.0,
                 slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Row pattern A B C with A > ``start_above``, B > A, C > B (adjacent, overlapping)."""
    t = _triples(readings, slice_ms)
    cond = (F.col("v1") > start_above) & (F.col("v2") > F.col("v1")) & (F.col("v3") > F.col("v2"))
    return t.where(cond).select("sensor_id", F.col("first_seq").alias("start_seq"),
                                F.col("v1").alias("start_temp"), F.col("v3").alias("end_temp"),
                                F.lit(3).cast("long").alias("n"))


def high_then_low(readings: DataFrame, high_above: float = 30.0, low_below: float = 15.0,
                  within_ms: int = 30_000, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """A reading above ``high_above`` whose first later reading below ``low_below`` is close enough."""
    t = F.col("temperature")
    low = F.when(t < low_below, F.struct("ts_ms", "seq", "temperature"))
    rows = with_following(_rows(readings), "sensor_id", ORDER, {"_low": ("min", low)}, slice_ms)
    return rows.where((t > high_above) & (F.col("_low.ts_ms") - F.col("ts_ms") < within_ms)) \
        .select("sensor_id", F.col("seq").alias("high_seq"), F.col("_low.seq").alias("low_seq"),
                F.col("temperature").alias("high_temp"), F.col("_low.temperature").alias("low_temp"))


def sustained_high(readings: DataFrame, above: float = 25.0, within_ms: int = 15_000,
                   slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Every stretch of adjacent readings above ``above`` spanning less than ``within_ms``.

    Runs of qualifying rows get an id (a running count of non-qualifying rows),
    positions and prefix sums within the run.  Stretches are pairs of rows in one
    run less than ``within_ms`` apart: the self-join matches each row only with
    rows of its own and the next ``within_ms`` time bucket, so its work is
    bounded by the rows of a ``within_ms`` span, however long the run.
    """
    t = F.col("temperature")
    rows = with_running(_rows(readings), "sensor_id", ORDER,
                        {"_run": ("sum", F.when(t > above, 0).otherwise(1))}, slice_ms)
    hot = rows.where(t > above)
    hot = with_running(hot, ["sensor_id", "_run"], ORDER,
                       {"_pos": ("count", F.lit(1)), "_cum": ("sum", t)}, slice_ms)
    bucket = F.floor(F.col("ts_ms") / F.lit(float(within_ms))).cast("long")
    left = hot.select("sensor_id", "_run", F.col("_pos").alias("_p1"), F.col("_cum").alias("_c1"),
                      F.col("ts_ms").alias("_t1"), F.col("seq").alias("first_seq"),
                      F.col("temperature").alias("first_temp"),
                      F.explode(F.array(bucket, bucket + 1)).alias("_b"))
    right = hot.select("sensor_id", "_run", F.col("_pos").alias("_p2"), F.col("_cum").alias("_c2"),
                       F.col("ts_ms").alias("_t2"), F.col("seq").alias("last_seq"),
                       F.col("temperature").alias("last_temp"), bucket.alias("_b"))
    pairs = left.join(right, ["sensor_id", "_run", "_b"], "inner") \
        .where((F.col("_p2") >= F.col("_p1")) & (F.col("_t2") - F.col("_t1") < within_ms))
    n = F.col("_p2") - F.col("_p1") + 1
    mean = (F.col("_c2") - F.col("_c1") + F.col("first_temp")) / n
    return pairs.select("sensor_id", "first_seq", "last_seq", n.alias("n"), mean.alias("mean_temp"),
                        "first_temp", "last_temp")


def login_failure_alerts(logins: DataFrame, within_ms: int = 300_000,
                         slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Three adjacent failed attempts of a user spanning less than ``within_ms`` (overlapping)."""
    fail = F.lower(F.trim(F.col("status"))) == F.lit("fail")
    rows = logins.select("attempt_id", "user_id", "ts_ms", fail.alias("_fail"))
    rows = with_neighbors(rows, "user_id", ["ts_ms", "attempt_id"],
                          ["attempt_id", "ts_ms", "_fail"], after=2, slice_ms=slice_ms)
    n1, n2 = F.get(F.col("next_rows"), 0), F.get(F.col("next_rows"), 1)
    cond = (F.size("next_rows") == 2) & F.col("_fail") & n1["_fail"] & n2["_fail"] \
        & (n2["ts_ms"] - F.col("ts_ms") < within_ms)
    return rows.where(cond).select(
        "user_id", F.col("attempt_id").alias("first_attempt_id"),
        n2["attempt_id"].alias("last_attempt_id"), F.col("ts_ms").alias("first_ts_ms"),
        n2["ts_ms"].alias("last_ts_ms"))


# ---------------------------------------------------------------- order life cycle


def order_events_clean(order_events: DataFrame) -> DataFrame:
    """One row per event id (copies merged) with a trimmed, lower-cased event type."""
    return one_per_key(order_events, ["event_id"]) \
        .withColumn("event_type", F.lower(F.trim(F.col("event_type"))))


def order_creates_with_payment(order_events: DataFrame, pay_within_ms: int = 900_000,
                               slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Every create event with the first later pay of its order and whether it was in time.

    Columns: order_id, create_event_id, user_id, amount, create_ts_ms,
    pay_event_id, pay_ts_ms, paid (pay less than ``pay_within_ms`` later).
    """
    ev = order_events_clean(order_events)
    pay = F.when(F.col("event_type") == "pay", F.struct("ts_ms", "event_id"))
    ev = with_following(ev, "order_id", ["ts_ms", "event_id"], {"_pay": ("min", pay)}, slice_ms)
    paid = F.col("_pay").isNotNull() & (F.col("_pay.ts_ms") - F.col("ts_ms") < pay_within_ms)
    return ev.where(F.col("event_type") == "create").select(
        "order_id", F.col("event_id").alias("create_event_id"), "user_id", "amount",
        F.col("ts_ms").alias("create_ts_ms"), F.col("_pay.event_id").alias("pay_event_id"),
        F.col("_pay.ts_ms").alias("pay_ts_ms"), F.coalesce(paid, F.lit(False)).alias("paid"))


def order_payment_matching(order_events: DataFrame, pay_within_ms: int = 900_000) -> DataFrame:
    """Creates paid in time, with amount and whole seconds taken to pay."""
    c = order_creates_with_payment(order_events, pay_within_ms)
    secs = F.floor((F.col("pay_ts_ms") - F.col("create_ts_ms")) / F.lit(1000.0)).cast("long")
    return c.where("paid").select("order_id", "create_event_id", "pay_event_id", "user_id",
                                  "amount", secs.alias("pay_seconds"))


def order_timeout_alerts(order_events: DataFrame, pay_within_ms: int = 900_000) -> DataFrame:
    """Creates not paid in time (cancelled ones included), with their deadline."""
    c = order_creates_with_payment(order_events, pay_within_ms)
    return c.where(~F.col("paid")).select(
        "order_id", "create_event_id", "user_id", "amount", "create_ts_ms",
        (F.col("create_ts_ms") + pay_within_ms).alias("deadline_ms"))


# ---------------------------------------------------------------- general matcher


@dataclass
class Step:
    """One step of a sequence pattern.

    ``where`` is a function from a struct column of the candidate row to a
    boolean column.  A ``strict`` step takes the row right after the one before
    it ("next"), and its ``where`` may also take the struct of that row (None
    where there is none).  Otherwise the step takes the first later row that
    fits ("followed by").  ``times`` repeats the step, each time in the same way; with ``more`` it
    may be repeated further, and every number of repetitions is a match of its own.
    """
    name: str
    where: Callable[..., Column]
    times: int = 1
    strict: bool = True
    more: bool = False


@dataclass
class Pattern:
    steps: list[Step]
    within_ms: int | None = None
    fields: list[str] = field(default_factory=list)


def _stretches(pattern: Pattern) -> list[list[Step]]:
    """The steps of a match row by row, cut before every row that need not follow at once."""
    stretches: list[list[Step]] = [[]]
    for step in pattern.steps:
        if step.times < 1:
            raise ValueError(f"step {step.name} must match at least one row")
        for _ in range(step.times):
            if not step.strict:
                stretches.append([])
            stretches[-1].append(step)
    if not stretches[0]:
        raise ValueError("the first step must be strict")
    return stretches


def _fits(step: Step, row: Column, before: Column | None) -> Column:
    takes_both = len(signature(step.where).parameters) > 1
    return F.coalesce(step.where(row, before) if takes_both else step.where(row), F.lit(False))


def match_sequence(events: DataFrame, key: str, order: list[str], pattern: Pattern,
                   emit_timeouts: bool = False, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Match ``pattern`` starting at every row of every key.

    Output: key, status ('match' or 'timeout'), first and last order values and
    event times of the match (a timeout reports its deadline as last time), and
    ``steps``, a map from step name to the list of its rows' structs.  With
    ``emit_timeouts``, a start whose steps up to the first relaxed one hold, but
    that has no complete match inside ``within_ms``, is a timeout; its map holds
    the rows matched up to there.

    Stretches of adjacent rows are matched from the last to the first.  Each row
    learns which rows complete the pattern from there on, so a relaxed step only
    looks up what the first fitting row has found.  Patterns with a step that may be
    repeated further need ``within_ms`` and have no timeouts; see :func:`_match_loops`.
    """
    if any(step.more for step in pattern.steps):
        if pattern.within_ms is None or emit_timeouts:
            raise ValueError("a pattern with an open number of repetitions needs within_ms and has no timeouts")
        return _match_loops(events, key, order, pattern, slice_ms)
    ts, tie = order[0], order[1]
    cols = list(dict.fromkeys([ts, tie] + pattern.fields))
    stretches = _stretches(pattern)
    rows = events.select(key, *cols)
    for number in reversed(range(len(stretches))):
        steps, more = stretches[number], number + 1 < len(stretches)
        reach = len(steps) if more else len(steps) - 1
        if reach:
            rows = with_neighbors(rows, key, order, cols + ["_later"] * more, after=reach, slice_ms=slice_ms)
        ahead = F.col("next_rows")
        taken = [F.struct(*cols)] + [F.struct(*[F.get(ahead, i)[c].alias(c) for c in cols])
                                     for i in range(len(steps) - 1)]
        holds = F.size(ahead) >= len(steps) - 1 if len(steps) > 1 else F.lit(True)
        for i, step in enumerate(steps):
            holds = holds & _fits(step, taken[i], taken[i - 1] if i else None)
        begun = F.when(holds, F.array(*taken))
        # Null where the rest of the pattern finds no rows.
        found = F.concat(begun, F.get(ahead, len(steps) - 1)["_later"]["found"]) if more else begun
        if number:
            first = F.when(_fits(steps[0], taken[0], None), F.struct(ts, tie, found.alias("found")))
            rows = rows.select(key, *cols, first.alias("_first"))
            rows = with_following(rows, key, order, {"_later": ("min", F.col("_first"))}, slice_ms)
        else:
            rows = rows.select(key, ts, tie, begun.alias("_begun"), found.alias("_found"))

    last = F.element_at("_found", -1)
    complete = F.col("_found").isNotNull()
    if pattern.within_ms is not None:
        complete = complete & (last[ts] - F.col(ts) < pattern.within_ms)

    def by_step(matched: str) -> Column:
        names, lists, start = [], [], 1
        for step in pattern.steps:
            names.append(F.lit(step.name))
            lists.append(F.slice(matched, start, step.times))
            start += step.times
        return F.map_from_arrays(F.array(*names), F.array(*lists)).alias("steps")

    matches = rows.where(complete).select(
        key, F.lit("match").alias("status"), F.col(tie).alias("first_id"), last[tie].alias("last_id"),
        F.col(ts).alias("first_ts_ms"), last[ts].alias("last_ts_ms"), by_step("_found"))
    if not emit_timeouts:
        return matches
    timeouts = rows.where(F.col("_begun").isNotNull() & ~complete).select(
        key, F.lit("timeout").alias("status"), F.col(tie).alias("first_id"),
        F.lit(None).cast(events.schema[tie].dataType).alias("last_id"), F.col(ts).alias("first_ts_ms"),
        (F.col(ts) + F.lit(pattern.within_ms or 0)).alias("last_ts_ms"), by_step("_begun"))
    return matches.unionByName(timeouts)


def _match_loops(events: DataFrame, key: str, order: list[str], pattern: Pattern, slice_ms: int) -> DataFrame:
    """Matches of a pattern with open repetitions, by carrying partial matches from row to row.

    Spark evaluates the steps' conditions; the scan only sees which steps each row fits.  A match
    spans less than ``within_ms``, so each slice of a key, with the rows up to that long after it,
    holds every match that starts in it.  A condition on the row before sees the key's previous row.
    """
    ts, tie = order[0], order[1]
    cols = list(dict.fromkeys([ts, tie] + pattern.fields))
    within, names = pattern.within_ms, [step.name for step in pattern.steps]
    # One place for each row that must match: its step, and whether more rows may follow for it.
    places = [(i, step.strict, step.more and n == step.times - 1)
              for i, step in enumerate(pattern.steps) for n in range(step.times)]
    rows = with_neighbors(events.select(key, *cols), key, order, cols, before=1, slice_ms=slice_ms)
    row = F.struct(*cols)
    fits = F.array(*[_fits(step, row, F.get("prev_rows", 0)) for step in pattern.steps])
    own = slice_of(ts, slice_ms)
    rows = rows.withColumn("_reach", F.col(ts) - within + 1).select(
        key, *cols, row.alias("_row"), fits.alias("_fits"), own.alias("_own"),
        F.explode(F.sequence(slice_of("_reach", slice_ms), own)).alias("_slice"))

    def scan(batches):
        now, partial = None, []
        for batch in batches:
            done = []
            for group, part, at, own_slice, fit, values in zip(
                    batch[key], batch["_slice"], batch[ts], batch["_own"], batch["_fits"], batch["_row"]):
                if (group, part) != now:
                    now, partial = (group, part), []
                # A partial match: its start, the next place, its rows, and whether it may repeat or go on.
                going = [(at, 0, (), False, True)] if own_slice == part else []
                after = []
                for start, place, taken, repeats, goes_on in partial + going:
                    if at - start >= within:
                        continue
                    if repeats:
                        step, strict, _ = places[place - 1]
                        repeats = not fit[step] and not strict
                        if fit[step]:
                            after.append((start, place, (*taken, (step, values)), True, place < len(places)))
                    if goes_on:
                        step, strict, loops = places[place]
                        goes_on = not fit[step] and not strict and place > 0
                        if fit[step]:
                            after.append((start, place + 1, (*taken, (step, values)), loops, place + 1 < len(places)))
                    if repeats or goes_on:
                        after.append((start, place, taken, repeats, goes_on))
                for start, place, taken, *_ in after:
                    if place == len(places) and taken[-1][1] is values:
                        steps = {name: [row for step, row in taken if step == i] for i, name in enumerate(names)}
                        done.append((group, "match", taken[0][1][tie], values[tie], start, at, steps))
                partial = [p for p in after if p[3] or p[4]]
            if done:
                yield pd.DataFrame(done, columns=fields)

    fields = [key, "status", "first_id", "last_id", "first_ts_ms", "last_ts_ms", "steps"]
    kinds = {name: events.schema[name].dataType.simpleString() for name in (key, *cols)}
    struct = ", ".join(f"`{c}`: {kinds[c]}" for c in cols)
    schema = (f"`{key}` {kinds[key]}, status string, first_id {kinds[tie]}, last_id {kinds[tie]}, first_ts_ms {kinds[ts]}, "
              f"last_ts_ms {kinds[ts]}, steps map<string, array<struct<{struct}>>>")
    return rows.repartition(key, "_slice").sortWithinPartitions(key, "_slice", *order).mapInPandas(scan, schema)
