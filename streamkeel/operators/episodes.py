"""Stretches of a key's events that belong together: bursts, flapping, pauses, runs of failures.

All of them are found with sliced scans (see :mod:`streamkeel.operators.sequence`), so a key that holds
much of the data is shared by many tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.operators.patterns import order_events_clean
from streamkeel.operators.running import ORDER, with_previous
from streamkeel.operators.sequence import DEFAULT_SLICE_MS, slice_of, with_neighbors, with_running


def tidy(text: str) -> Column:
    return F.lower(F.trim(F.col(text)))


# ---------------------------------------------------------------- logins

def with_busy_starts(attempts: DataFrame, users: int, within_ms: int, slice_ms: int) -> DataFrame:
    """Add ``busy``: whether at least ``users`` different users occur from a row on within ``within_ms``.

    ``attempts`` has ip, ts_ms, tie and user_id.  Each slice of an address also gets what follows it
    within the span, so slices are scanned apart.
    """
    own = slice_of("ts_ms", slice_ms)
    rows = attempts.withColumn("_reach", F.col("ts_ms") - within_ms + 1) \
        .withColumn("_slice", F.explode(F.sequence(slice_of("_reach", slice_ms), own))) \
        .withColumn("_own", F.col("_slice") == own).drop("_reach")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, latest, waiting, done = None, {}, deque(), []

        def decide(busy: bool) -> None:
            row = waiting.popleft()
            if row[-1]:
                done.append((*row[:-1], busy))

        for batch in batches:
            for ip, ts, tie, user, part, own_row in zip(*[batch[c] for c in ("ip", "ts_ms", "tie", "user_id", "_slice", "_own")]):
                if (ip, part) != now:
                    while waiting:
                        decide(False)
                    now, latest = (ip, part), {}
                while waiting and waiting[0][1] <= ts - within_ms:
                    decide(False)
                waiting.append((ip, ts, tie, user, own_row))
                if user is not None:
                    # The users seen last, the latest at the end; older ones can't complete a span any more.
                    latest.pop(user, None)
                    latest[user] = ts
                    if len(latest) > users:
                        del latest[next(iter(latest))]
                if len(latest) == users:
                    since = next(iter(latest.values()))
                    while waiting and waiting[0][1] <= since:
                        decide(True)
            if done:
                yield pd.DataFrame(done, columns=["ip", "ts_ms", "tie", "user_id", "busy"])
                done = []
        while waiting:
            decide(False)
        if done:
            yield pd.DataFrame(done, columns=["ip", "ts_ms", "tie", "user_id", "busy"])

    return rows.repartition("ip", "_slice").sortWithinPartitions("ip", "_slice", "ts_ms", "tie").mapInPandas(
        scan, "ip string, ts_ms long, tie long, user_id string, busy boolean")


def login_burst_sources(logins: DataFrame, gateway_logins: DataFrame, users: int = 3, within_ms: int = 300_000,
                        slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Per client address, bursts of failures that hit at least ``users`` users within ``within_ms``.

    Spans of that length with enough users that share a failure form one burst.
    """
    both = logins.select("ip", "ts_ms", (F.col("attempt_id") * 2).alias("tie"), "user_id", "status").unionByName(
        gateway_logins.select("ip", "ts_ms", (F.col("entry_id") * 2 + 1).alias("tie"), "user_id", "status"))
    failures = both.where((tidy("status") == "fail") & (tidy("ip") != "")).select(tidy("ip").alias("ip"), "ts_ms", "tie", "user_id")
    rows = with_busy_starts(failures, users, within_ms, slice_ms)
    busy = F.when(F.col("busy"), F.col("ts_ms"))
    rows = with_running(rows, "ip", ["ts_ms", "tie"], {"_before": ("max", busy)}, slice_ms, exclusive=True, keep=True)
    begins = F.col("busy") & (F.col("_before").isNull() | (F.col("ts_ms") - F.col("_before") >= within_ms))
    rows = with_running(rows.withColumn("_begins", begins), "ip", ["ts_ms", "tie"], {
        "_burst": ("max", F.when(F.col("_begins"), F.col("ts_ms"))), "_busy": ("max", busy)}, slice_ms)
    return rows.where(F.col("ts_ms") - F.col("_busy") < within_ms).groupBy("ip", "_burst").agg(
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"), F.count("*").alias("n_failures"),
        F.count_distinct("user_id").alias("n_users")).drop("_burst")


def account_takeover_review(logins: DataFrame, order_events: DataFrame, within_ms: int = 300_000, pay_ms: int = 900_000,
                            slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Successful logins right after three or more failures, and what the account paid for afterwards.

    Payments are matched by user and time: each login looks into the two stretches of ``pay_ms`` that
    its span touches, so a busy user's payments are not all compared with all logins.
    """
    order = ["ts_ms", "attempt_id"]
    fail = tidy("status") == "fail"
    rows = with_neighbors(logins.select("user_id", *order, fail.alias("_fail"), (tidy("status") == "success").alias("_success")),
                          "user_id", order, ["ts_ms", "_fail"], before=3, slice_ms=slice_ms, keep=True)
    taken = F.col("_success") & (F.size("prev_rows") == 3) & F.forall("prev_rows", lambda r: r["_fail"]) \
        & (F.col("ts_ms") - F.get("prev_rows", 0)["ts_ms"] < within_ms)
    rows = rows.withColumn("_taken", taken).drop("prev_rows")
    # A run is numbered by the attempts before it that were no failures; the attempt that ends it is in it too.
    rows = with_running(rows, "user_id", order, {"_run": ("sum", (~F.col("_fail")).cast("long"))}, slice_ms, exclusive=True)
    failed = F.when(F.col("_fail"), F.col("ts_ms"))
    takeovers = rows.groupBy("user_id", F.coalesce("_run", F.lit(0)).alias("_run")).agg(
        F.max(F.when(F.col("_taken"), F.struct("attempt_id", "ts_ms"))).alias("_login"),
        F.min(failed).alias("first_failure_ts_ms"), F.count(failed).alias("n_failures")).where("_login IS NOT NULL").select(
            "user_id", F.col("_login.attempt_id").alias("success_attempt_id"), F.col("_login.ts_ms").alias("success_ts_ms"),
            "first_failure_ts_ms", "n_failures")
    payments = order_events_clean(order_events).where("event_type = 'pay'").select(
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("user_id"), F.col("ts_ms").alias("_paid_ms"), "amount",
        slice_of("ts_ms", pay_ms).alias("_stretch"))
    stretch = slice_of("success_ts_ms", pay_ms)
    paid = takeovers.select("success_attempt_id", "success_ts_ms", "user_id", F.explode(F.array(stretch, stretch + 1)).alias("_stretch")).join(
        payments, ["user_id", "_stretch"]).where(
            (F.col("_paid_ms") >= F.col("success_ts_ms")) & (F.col("_paid_ms") - F.col("success_ts_ms") < pay_ms)).groupBy(
                "success_attempt_id").agg(F.count("*").alias("n_payments"), F.sum("amount").alias("paid_amount"))
    return takeovers.join(paid, "success_attempt_id", "left").select(
        *takeovers.columns, F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"))


# ---------------------------------------------------------------- readings

def flapping_episodes(readings: DataFrame, boundaries: tuple[float, ...] = (20.0, 30.0), crossings: int = 4,
                      within_ms: int = 60_000, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Stretches in which a sensor crosses a boundary at least ``crossings`` times within ``within_ms``.

    Groups of so many successive crossings that share one form an episode.
    """
    key = ["sensor_id", "boundary"]
    rows = with_previous(readings, slice_ms).withColumn("boundary", F.explode(F.array(*[F.lit(b) for b in boundaries])))
    rows = rows.where((F.col("temperature") >= F.col("boundary")) != (F.col("prev_temp") >= F.col("boundary"))).select(*key, *ORDER)
    rows = with_neighbors(rows, key, ORDER, ["ts_ms"], after=crossings - 1, slice_ms=slice_ms, keep=True)
    last = F.get("next_rows", crossings - 2)["ts_ms"]
    rows = rows.withColumn("_group", F.coalesce(last - F.col("ts_ms") < within_ms, F.lit(False))).drop("next_rows")
    rows = with_neighbors(rows, key, ORDER, ["_group"], before=crossings - 1, slice_ms=slice_ms, keep=True)
    goes_on = F.exists("prev_rows", lambda row: row["_group"])
    rows = rows.withColumn("_begins", (F.col("_group") & ~goes_on).cast("long")).withColumn("_inside", F.col("_group") | goes_on)
    rows = with_running(rows.drop("prev_rows"), key, ORDER, {"_episode": ("sum", F.col("_begins"))}, slice_ms)
    return rows.where("_inside").groupBy(*key, "_episode").agg(
        F.min_by("seq", F.struct(*ORDER)).alias("first_seq"), F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"), F.count("*").alias("n_crossings")).drop("_episode")


def sensor_pause_report(readings: DataFrame, pause_ms: int = 600_000, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Silences of at least ``pause_ms`` with the readings before and after them."""
    rows = with_neighbors(readings.where("sensor_id != '' AND temperature IS NOT NULL").select("sensor_id", *ORDER, "temperature"),
                          "sensor_id", ORDER, [*ORDER, "temperature"], before=1, slice_ms=slice_ms)
    before = F.get("prev_rows", 0)
    pause = F.col("ts_ms") - before["ts_ms"]
    return rows.where(pause >= pause_ms).select(
        "sensor_id", before["seq"].alias("before_seq"), before["ts_ms"].alias("before_ts_ms"),
        before["temperature"].alias("before_temperature"), F.col("seq").alias("after_seq"), F.col("ts_ms").alias("after_ts_ms"),
        F.col("temperature").alias("after_temperature"), pause.alias("pause_ms"))


def minute_temperature_series(readings: DataFrame, slice_ms: int = DEFAULT_SLICE_MS, minute_ms: int = 60_000) -> DataFrame:
    """Mean temperature of every minute from a sensor's first to its last reading; silent minutes keep the last mean.

    Each minute with readings makes the silent ones up to the next, so a gap is filled where it is.
    """
    one = readings.where((F.col("sensor_id") != "") & F.col("temperature").between(-50, 100)).groupBy("sensor_id", "ts_ms").agg(
        F.min_by("temperature", "seq").alias("temperature"))
    minutes = one.groupBy("sensor_id", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(minute_ms))).alias("at")).agg(
        F.count("*").alias("n"), F.avg("temperature").alias("avg_temp"))
    minutes = with_neighbors(minutes, "sensor_id", ["at"], ["at"], after=1, slice_ms=slice_ms)
    last = F.coalesce(F.get("next_rows", 0)["at"] - minute_ms, F.col("at"))
    filled = minutes.withColumn("_minute", F.explode(F.sequence("at", last, F.lit(minute_ms))))
    carried = F.col("_minute") > F.col("at")
    return filled.select("sensor_id", F.timestamp_millis("_minute").alias("minute"),
                         F.when(carried, 0).otherwise(F.col("n")).alias("n_readings"), "avg_temp", carried.alias("carried"))
