"""Results over complete stretches of event time, for :func:`streamkeel.streaming.incremental.handle_in_order`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.functions.time import ms_to_timestamp
from streamkeel.operators import timers
from streamkeel.operators.running import HISTOGRAM_BANDS, ORDER, change_alerts
from streamkeel.operators.sequence import Tasks, deal, tasks_for, with_neighbors, with_running
from streamkeel.operators.transforms import threshold_levels
from streamkeel.operators.windows import session_windows
from streamkeel.streaming.incremental import KNOWN

#: Minutes that a spike stays open without a recovery, in ms.
PERSIST_MS = 60_000
SPIKE = 5.0


class SensorAlerts:
    """Alerts of several detectors in one feed: each one when no later reading can change it any more.

    Detectors run on the new readings after those that they may still depend on: a sensor's last run of
    rising values, and what came since a jump whose end is open.  An alert belongs to the stretch of
    time that its own time lies in, so none is repeated.
    """

    results = "sensor_id string, alert_type string, alert_ts_ms long, value double"
    memory = KNOWN

    def __init__(self, *kinds: str):
        self.kinds = kinds or ("threshold", "change", "sustained_rise", "inactivity", "spike")

    def alerts(self, kind: str, rows: DataFrame, tasks: Tasks | None) -> DataFrame:
        if kind == "threshold":
            found, at, value = threshold_levels(rows, also=("ts_ms",)), "ts_ms", "temperature"
        elif kind == "change":
            found, at, value = change_alerts(rows, prepared=rows), "ts_ms", "change"
        elif kind == "sustained_rise":
            found, at, value = timers.sustained_rise(rows, prepared=rows, tasks=tasks), "alert_ts_ms", "value"
        elif kind == "inactivity":
            found, at, value = timers.inactivity_timeout(rows, prepared=rows).where("kind = 'timeout'"), "ts_ms", None
        else:
            found, at, value = timers.spike_recovery(rows, SPIKE, PERSIST_MS, prepared=rows, tasks=tasks), "event_ts_ms", "value"
        return found.select("sensor_id", (F.col("event") if kind == "spike" else F.lit(kind)).alias("alert_type"),
                            F.col(at).alias("alert_ts_ms"), (F.col(value) if value else F.lit(None).cast("double")).alias("value"))

    def __call__(self, rows: DataFrame, memory: DataFrame, since: int | None, until: int | None) -> tuple[DataFrame, DataFrame]:
        readings = memory.unionByName(rows)
        tasks = tasks_for(readings)
        every = timers.adjacent(readings, tasks=tasks)
        found = self.alerts(self.kinds[0], every, tasks)
        for kind in self.kinds[1:]:
            found = found.unionByName(self.alerts(kind, every, tasks))
        if since is not None:
            found = found.where(F.col("alert_ts_ms") >= since)
        if until is None:
            return found, memory
        return found.where(F.col("alert_ts_ms") < until), self.still_needed(every, until, tasks)

    def still_needed(self, rows: DataFrame, until: int, tasks: Tasks | None) -> DataFrame:
        """Each sensor's readings from the earliest one that a later alert can depend on."""
        change = F.col("temperature") - F.col("prev_temp")
        # A jump with none in the minute before it starts from a known state: nothing was open.
        jumps = with_neighbors(rows.where(change > SPIKE).select("sensor_id", "ts_ms", "seq", "prev_ts"),
                               "sensor_id", ORDER, ["ts_ms"], before=1, tasks=tasks)
        before = F.get("prev_rows", 0)["ts_ms"]
        known = F.when(before.isNull() | (F.col("ts_ms") >= before + PERSIST_MS), F.col("prev_ts"))
        jumps = jumps.groupBy("sensor_id").agg(F.max(known).alias("_jump"), F.max("ts_ms").alias("_last")).where(
            F.col("_last") + PERSIST_MS >= until)
        rises = rows.groupBy("sensor_id").agg(F.max(F.when(F.col("prev_temp").isNull() | (change <= 0), F.col("ts_ms"))).alias("_run"))
        first = rises.join(jumps, "sensor_id", "left").select("sensor_id", F.least("_run", "_jump").alias("_first"))
        return rows.join(first, "sensor_id").where(F.col("ts_ms") >= F.col("_first")).select(
            "seq", "sensor_id", "ts_ms", "temperature")


class SensorState:
    """For each reading its sensor's last values, readings per band so far, and statistics that expire when it is silent."""

    results = ("seq long, sensor_id string, recent array<double>, counts map<string,long>, is_first boolean, "
               "seconds_since_first long, avg_so_far double, n_so_far long")
    memory = ("sensor_id string, ts_ms long, seq long, recent array<double>, bands array<long>, first_ts_ms long, "
              "total double, n long")

    def __init__(self, values: int = 3, expire_ms: int = 600_000):
        self.values, self.expire_ms = values, expire_ms

    def __call__(self, rows: DataFrame, memory: DataFrame, since: int | None, until: int | None) -> tuple[DataFrame, DataFrame]:
        before = memory.select("sensor_id", *[F.col(c).alias(f"m_{c}") for c in memory.columns if c != "sensor_id"])
        rows = with_neighbors(rows, "sensor_id", ORDER, ["ts_ms", "temperature"], before=self.values - 1)
        rows = rows.join(before, "sensor_id", "left")
        values = F.concat(F.coalesce("m_recent", F.array().cast("array<double>")), "prev_rows.temperature", F.array("temperature"))
        last = F.coalesce(F.try_element_at("prev_rows", F.lit(-1))["ts_ms"], "m_ts_ms")
        rows = rows.withColumn("recent", F.slice(values, F.greatest(F.size(values) - self.values + 1, F.lit(1)), self.values)) \
            .withColumn("is_first", last.isNull() | (F.col("ts_ms") - last >= self.expire_ms)).drop("prev_rows")

        value = F.col("temperature")
        scans = {"_part": ("sum", F.col("is_first").cast("long"))}
        for i, (_, low, high) in enumerate(HISTOGRAM_BANDS):
            inside = (value >= low if low is not None else F.lit(True)) & (value < high if high is not None else F.lit(True))
            scans[f"_band{i}"] = ("sum", inside.cast("long"))
        rows = with_running(rows, "sensor_id", ORDER, scans)
        rows = with_running(rows, ["sensor_id", "_part"], ORDER, {
            "_total": ("sum", value), "_n": ("count", F.lit(1)), "_first": ("min", F.col("ts_ms"))})
        # Readings before the first restart go on from what was remembered.
        goes_on = F.col("_part") == 0
        state = rows.select(
            "sensor_id", "ts_ms", "seq", "recent",
            F.array(*[F.col(f"_band{i}") + F.coalesce(F.get("m_bands", i), F.lit(0))
                      for i in range(len(HISTOGRAM_BANDS))]).alias("bands"),
            F.when(goes_on, F.col("m_first_ts_ms")).otherwise(F.col("_first")).alias("first_ts_ms"),
            F.when(goes_on, F.col("m_total") + F.col("_total")).otherwise(F.col("_total")).alias("total"),
            F.when(goes_on, F.col("m_n") + F.col("_n")).otherwise(F.col("_n")).alias("n"), "is_first")
        bands = F.array(*[F.struct(F.lit(name).alias("key"), F.get("bands", i).alias("value"))
                          for i, (name, _, _) in enumerate(HISTOGRAM_BANDS)])
        results = state.select(
            "seq", "sensor_id", "recent", F.map_from_entries(F.filter(bands, lambda band: band["value"] > 0)).alias("counts"),
            "is_first", F.floor((F.col("ts_ms") - F.col("first_ts_ms")) / 1000).alias("seconds_since_first"),
            (F.col("total") / F.col("n")).alias("avg_so_far"), F.col("n").alias("n_so_far"))
        latest = F.max_by(F.struct(*memory.columns[1:]), F.struct("ts_ms", "seq")).alias("latest")
        return results, memory.unionByName(state.drop("is_first")).groupBy("sensor_id").agg(latest).select("sensor_id", "latest.*")


class Sessions:
    """Per sensor, stretches of activity without a gap of more than ``gap_ms``, each once no reading can extend it."""

    results = "sensor_id string, session_start timestamp, session_end timestamp, n_rows long, first_temperature double"
    memory = "sensor_id string, first_ms long, last_ms long, n_rows long, first_temperature double"

    def __init__(self, gap_ms: int = 5_000):
        self.gap_ms = gap_ms

    def __call__(self, rows: DataFrame, memory: DataFrame, since: int | None, until: int | None) -> tuple[DataFrame, DataFrame]:
        new = session_windows(rows, self.gap_ms).select(
            "sensor_id", F.unix_millis("session_start").alias("first_ms"),
            (F.unix_millis("session_end") - self.gap_ms).alias("last_ms"), "n_rows", "first_temperature")
        # Only a sensor's first new session can begin so soon after the one that was open.
        continues = (F.col("new.sensor_id") == F.col("old.sensor_id")) & (F.col("new.first_ms") - F.col("old.last_ms") <= self.gap_ms)
        joined = new.alias("new").join(memory.alias("old"), continues, "left").select(
            "new.sensor_id", F.coalesce("old.first_ms", "new.first_ms").alias("first_ms"), "new.last_ms",
            (F.col("new.n_rows") + F.coalesce("old.n_rows", F.lit(0))).alias("n_rows"),
            F.coalesce("old.first_temperature", "new.first_temperature").alias("first_temperature"))
        every = joined.unionByName(memory.alias("old").join(new.alias("new"), continues, "left_anti"))
        closed = F.lit(True) if until is None else F.col("last_ms") + self.gap_ms < until
        return every.where(closed).select(
            "sensor_id", ms_to_timestamp(F.col("first_ms")).alias("session_start"),
            ms_to_timestamp(F.col("last_ms") + self.gap_ms).alias("session_end"), "n_rows", "first_temperature"), every.where(~closed)


class FirstArrivals:
    """Of readings with the same sensor and event time, the one that arrived first."""

    results = "sensor_id string, ts_ms long, seq long, temperature double"
    memory = "sensor_id string"

    def __call__(self, rows: DataFrame, memory: DataFrame, since: int | None, until: int | None) -> tuple[DataFrame, DataFrame]:
        return deal(rows, tasks_for(rows), "sensor_id", "ts_ms").groupBy("sensor_id", "ts_ms").agg(
            F.min("seq").alias("seq"), F.min_by("temperature", "seq").alias("temperature")), memory
