"""Ready-to-run jobs over a folder of event tables.

Each job takes a session and the folder holding the tables
(``readings.parquet``, ``sensor_meta.parquet``, ...) and returns a DataFrame;
nothing runs until the caller acts on it.  Jobs with default parameters are the
documented uses of the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeel.functions.accumulators import Percentiles, accumulate
from streamkeel.operators import (aggregates, enrich, episodes, exposure, lateness, notifications, patterns,
                                  ranking, routing, running, timers, transforms, upserts, windows)
from streamkeel.plans import reports
from streamkeel.session import fresh_folder
from streamkeel.sources import topics
from streamkeel.sources.tables import read_table


def _delivered(rows: DataFrame, purpose: str, *outputs: str) -> DataFrame:
    """Write rows to a new folder, one output per value of ``outputs``, and return what was written."""
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.partitionBy(*outputs).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _meta(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_meta")


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payloads")


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


# ---------------------------------------------------------------- row-level

def filter_threshold(spark, folder):
    return transforms.filter_threshold(_readings(spark, folder))


def flat_map_warnings(spark, folder):
    return transforms.flat_map_warnings(_readings(spark, folder))


def value_bands(spark, folder):
    return transforms.value_bands(_readings(spark, folder))


def key_to_area(spark, folder):
    return transforms.key_to_area(_readings(spark, folder))


def cleanse_readings(spark, folder):
    return transforms.cleanse_readings(_readings(spark, folder))


def threshold_alerts(spark, folder):
    return transforms.threshold_alerts(_readings(spark, folder))


def above_global_mean(spark, folder):
    return transforms.above_global_mean(_readings(spark, folder))


def calibrate(spark, folder):
    return transforms.calibrate(_readings(spark, folder))


def reading_normalize(spark, folder):
    return transforms.reading_normalize(_readings(spark, folder))


def json_encode(spark, folder):
    return transforms.json_encode(_readings(spark, folder))


def csv_encode(spark, folder):
    return transforms.csv_encode(_readings(spark, folder))


def unified_event_feed(spark, folder):
    return transforms.unified_event_feed(_readings(spark, folder), _orders(spark, folder),
                                         read_table(spark, folder, "logins"))


def limit_rows(spark, folder):
    return transforms.limit_rows(_readings(spark, folder))


# ---------------------------------------------------------------- routing

def split_by_range(spark, folder):
    return _delivered(routing.split_by_range(_readings(spark, folder)), "range-routes", "route")


def alert_levels(spark, folder):
    return _delivered(routing.alert_levels(_readings(spark, folder)), "alert-levels", "level")


def route_by_key(spark, folder):
    return _delivered(routing.route_by_key(_readings(spark, folder)), "key-routes", "route")


def quality_gate_routing(spark, folder):
    return _delivered(routing.quality_gate(_readings(spark, folder)), "quality-routes", "route")


def strict_validation_gate(spark, folder):
    return routing.strict_validation_gate(_readings(spark, folder))


# ---------------------------------------------------------------- enrichment

def join_metadata(spark, folder):
    return enrich.join_metadata(_readings(spark, folder), _meta(spark, folder))


def lookup_with_default(spark, folder):
    return enrich.lookup_with_default(_readings(spark, folder), _meta(spark, folder))


def dimension_lookup_enrich(spark, folder):
    return enrich.dimension_lookup(_readings(spark, folder), _meta(spark, folder))


# ---------------------------------------------------------------- aggregates

def grouped_stats(spark, folder):
    return aggregates.grouped_stats(_readings(spark, folder))


def grouped_having(spark, folder):
    return aggregates.grouped_having(_readings(spark, folder))


def global_stats(spark, folder):
    return aggregates.global_stats(_readings(spark, folder))


def last_value_per_key(spark, folder):
    return aggregates.last_value_per_key(_readings(spark, folder))


def page_pv_uv(spark, folder):
    return aggregates.page_pv_uv(read_table(spark, folder, "user_behavior"))


def approx_page_uv(spark, folder):
    return aggregates.approx_page_uv(read_table(spark, folder, "user_behavior"))


def dashboard_metrics(spark, folder):
    return aggregates.dashboard_metrics(_readings(spark, folder))


# ---------------------------------------------------------------- ranking

def top_n_per_key(spark, folder):
    return ranking.top_n_per_key(_readings(spark, folder))


def dedup_keep_latest(spark, folder):
    return ranking.dedup_keep_latest(_readings(spark, folder))


def global_leaderboard(spark, folder):
    return ranking.global_leaderboard(_readings(spark, folder))


def top_n_per_area(spark, folder):
    return ranking.top_n_per_area(_readings(spark, folder))


def window_top_n(spark, folder):
    return ranking.window_top_n(_readings(spark, folder))


# ---------------------------------------------------------------- running state

def rolling_max_by(spark, folder):
    return running.rolling_max_by(_readings(spark, folder))


def rolling_reduce(spark, folder):
    return running.rolling_reduce(_readings(spark, folder))


def running_max(spark, folder):
    return running.running_max(_readings(spark, folder))


def running_avg(spark, folder):
    return running.running_avg(_readings(spark, folder))


def running_histogram(spark, folder):
    return running.running_histogram(_readings(spark, folder))


def recent_values(spark, folder):
    return running.recent_values(_readings(spark, folder))


def lag_change_rate(spark, folder):
    return running.lag_change_rate(_readings(spark, folder))


def change_alerts(spark, folder):
    return running.change_alerts(_readings(spark, folder))


def running_stats_ttl(spark, folder):
    return running.running_stats_ttl(_readings(spark, folder))


# ---------------------------------------------------------------- windows

def tumbling_halving_fold(spark, folder):
    return windows.tumbling_halving_fold(_readings(spark, folder))


def tumbling_avg(spark, folder):
    return windows.tumbling_avg(_readings(spark, folder))


def tumbling_with_bounds(spark, folder):
    return windows.tumbling_with_bounds(_readings(spark, folder))


def sliding_max(spark, folder):
    return windows.sliding_max(_readings(spark, folder))


def session_windows(spark, folder):
    return windows.session_windows(_readings(spark, folder))


def count_tumbling(spark, folder):
    return windows.count_tumbling(_readings(spark, folder))


def count_sliding(spark, folder):
    return windows.count_sliding(_readings(spark, folder))


def hop_avg(spark, folder):
    return windows.hop_avg(_readings(spark, folder))


def event_time_tumble(spark, folder):
    return windows.event_time_tumble(_readings(spark, folder))


def cumulate_windows(spark, folder):
    return windows.cumulate_windows(_readings(spark, folder))


# ---------------------------------------------------------------- watermarks

def watermark_lateness_audit(spark, folder):
    return lateness.watermark_lateness_audit(_readings(spark, folder))


def out_of_order_audit(spark, folder):
    return lateness.out_of_order_audit(_readings(spark, folder))


def watermark_progress(spark, folder):
    return lateness.watermark_progress(_readings(spark, folder))


def window_firing_audit(spark, folder):
    return lateness.window_firing_audit(_readings(spark, folder))


def late_window_max(spark, folder):
    """Window maxima; rows past the allowed lateness are written to a late-data output."""
    _delivered(late_readings(spark, folder), "late-readings")
    return lateness.late_window_max(_readings(spark, folder))


# ---------------------------------------------------------------- timers

def sustained_rise(spark, folder):
    return timers.sustained_rise(_readings(spark, folder))


def inactivity_timeout(spark, folder):
    return timers.inactivity_timeout(_readings(spark, folder))


def spike_recovery(spark, folder):
    return timers.spike_recovery(_readings(spark, folder))


# ---------------------------------------------------------------- patterns

def three_above_threshold(spark, folder):
    return patterns.three_above_threshold(_readings(spark, folder))


def rise_then_fall(spark, folder):
    return patterns.rise_then_fall(_readings(spark, folder))


def high_then_low(spark, folder):
    return patterns.high_then_low(_readings(spark, folder))


def sustained_high(spark, folder):
    return patterns.sustained_high(_readings(spark, folder))


def match_rising(spark, folder):
    return patterns.match_rising(_readings(spark, folder))


def login_failure_alerts(spark, folder):
    return patterns.login_failure_alerts(read_table(spark, folder, "logins"))


def order_payment_matching(spark, folder):
    return patterns.order_payment_matching(_orders(spark, folder))


def order_timeout_alerts(spark, folder):
    """Orders not paid in time, delivered to an output of their own."""
    return _delivered(patterns.order_timeout_alerts(_orders(spark, folder)), "order-timeouts")


# ---------------------------------------------------------------- reports

def hourly_sensor_report(spark, folder):
    return reports.hourly_sensor_report(_readings(spark, folder))


def order_funnel_report(spark, folder):
    return reports.order_funnel_report(_orders(spark, folder))


def area_window_dashboard(spark, folder):
    return reports.area_window_dashboard(_readings(spark, folder), _meta(spark, folder))


def alert_digest(spark, folder):
    return reports.alert_digest(_readings(spark, folder))


# ---------------------------------------------------------------- topics

def payload_json_decode(spark, folder):
    return topics.payload_json_decode(_payloads(spark, folder))


def payload_csv_decode(spark, folder):
    """Decoded lines; rejected ones are also written, with their text, to a quarantine output."""
    _delivered(topics.csv_quarantine(_payloads(spark, folder)), "csv-quarantine")
    return topics.payload_csv_decode(_payloads(spark, folder))


def payload_topic_routing(spark, folder):
    return _delivered(topics.payload_topic_routing(_payloads(spark, folder)), "topic-routes", "dest_topic", "bucket")


def topic_replay_from_time(spark, folder):
    return topics.topic_replay_from_time(_payloads(spark, folder))


# ---------------------------------------------------------------- keyed tables

def latest_reading_upsert(spark, folder):
    return upserts.merge_latest(read_table(spark, folder, "sensor_latest"), _readings(spark, folder))


def reading_value_update(spark, folder):
    return upserts.update_matched(read_table(spark, folder, "sensor_latest"), _readings(spark, folder))


def sensor_stats_upsert(spark, folder):
    return upserts.sensor_stats(_readings(spark, folder))


def valid_reading_append(spark, folder):
    return upserts.valid_with_ids(_readings(spark, folder))


# ---------------------------------------------------------------- general matcher

def _three_above(threshold: float = 20.0) -> patterns.Pattern:
    def hot(r):
        return r["temperature"] > threshold
    return patterns.Pattern([patterns.Step("first", hot), patterns.Step("second", hot),
                             patterns.Step("third", hot)], within_ms=10_000,
                            fields=["temperature"])


def _paid_in_time() -> patterns.Pattern:
    return patterns.Pattern([patterns.Step("create", lambda r: r["event_type"] == "create"),
                             patterns.Step("pay", lambda r: r["event_type"] == "pay", strict=False)],
                            within_ms=900_000, fields=["event_type"])


def _failed_logins() -> patterns.Pattern:
    return patterns.Pattern([patterns.Step("fail", lambda r: r["_fail"], times=3)],
                            within_ms=300_000, fields=["_fail"])


def match_sequence(spark, folder):
    """The general matcher on three patterns: hot triples, paid orders (with timeouts), failed logins."""
    from streamkeel.functions.rules import keyed_values
    readings = keyed_values(_readings(spark, folder)).select(
        F.col("sensor_id").alias("key"), "ts_ms", F.col("seq").alias("id"), "temperature")
    orders = patterns.order_events_clean(_orders(spark, folder)).select(
        F.col("order_id").alias("key"), "ts_ms", F.col("event_id").alias("id"), "event_type")
    logins = read_table(spark, folder, "logins").select(
        F.col("user_id").alias("key"), "ts_ms", F.col("attempt_id").alias("id"),
        (F.lower(F.trim(F.col("status"))) == "fail").alias("_fail"))
    runs = [("three_above_20", readings, _three_above(), False),
            ("paid_within_15_min", orders, _paid_in_time(), True),
            ("three_failed_logins", logins, _failed_logins(), False)]
    out = None
    for name, events, pattern, timeouts in runs:
        m = patterns.match_sequence(events, "key", ["ts_ms", "id"], pattern, emit_timeouts=timeouts)
        m = m.select(F.lit(name).alias("pattern"), "key", "status", "first_id", "last_id",
                     "first_ts_ms", "last_ts_ms", F.to_json("steps").alias("steps"))
        out = m if out is None else out.unionByName(m)
    return out


# ---------------------------------------------------------------- external lookups

def async_weather_enrich(spark, folder):
    """Every reading with weather from the configured service (fallback on error or timeout)."""
    from streamkeel.operators.enrich import async_enrich, service_lookup
    lookup = service_lookup(spark.conf.get("spark.streamkeel.weather.url", None))
    return async_enrich(_readings(spark, folder).select("seq", "sensor_id", "ts_ms", "temperature"),
                        lookup, ["sensor_id", "ts_ms"], fallback=None, timeout_s=5.0, capacity=100)


def async_enrich_ordered(spark, folder):
    """The weather enrichment with every task's rows emitted in input order."""
    from streamkeel.operators.enrich import async_enrich, service_lookup
    lookup = service_lookup(spark.conf.get("spark.streamkeel.weather.url", None))
    return async_enrich(_readings(spark, folder).select("seq", "sensor_id", "ts_ms", "temperature"),
                        lookup, ["sensor_id", "ts_ms"], fallback=None, timeout_s=5.0, capacity=100,
                        ordered=True)


# ---------------------------------------------------------------- added

def late_readings(spark, folder):
    """The late-data output of the allowed-lateness windows: rows past the allowed lateness."""
    return lateness.late_rows(_readings(spark, folder)).select(
        "seq", "sensor_id", "ts_ms", "temperature", "wm_ms",
        F.timestamp_millis("window_start_ms").alias("window_start"))


def tumbling_sql_5s(spark, folder):
    return windows.tumbling_sql(_readings(spark, folder), 5_000)


def sensor_dropouts(spark, folder):
    return windows.silences(_readings(spark, folder))


# ---------------------------------------------------------------- episodes and audits

def login_burst_sources(spark, folder):
    return episodes.login_burst_sources(read_table(spark, folder, "logins"), read_table(spark, folder, "gateway_logins"))


def account_takeover_review(spark, folder):
    return episodes.account_takeover_review(read_table(spark, folder, "logins"), _orders(spark, folder))


def flapping_episodes(spark, folder):
    return episodes.flapping_episodes(_readings(spark, folder))


def sensor_pause_report(spark, folder):
    return episodes.sensor_pause_report(_readings(spark, folder))


def minute_temperature_series(spark, folder):
    return episodes.minute_temperature_series(_readings(spark, folder))


def late_window_corrections(spark, folder):
    return lateness.late_window_corrections(_readings(spark, folder))


def item_conversion_funnel(spark, folder):
    return aggregates.item_conversion_funnel(read_table(spark, folder, "user_behavior"))


def order_refund_audit(spark, folder):
    return aggregates.order_refund_audit(_orders(spark, folder), read_table(spark, folder, "desk_refunds"))


def payload_decode_quality(spark, folder):
    return topics.payload_decode_quality(_payloads(spark, folder))


# ---------------------------------------------------------------- sensors over time

def thermal_stress_report(spark, folder):
    return exposure.thermal_stress_report(_readings(spark, folder))


def confirmed_heat_incidents(spark, folder):
    return exposure.confirmed_heat_incidents(_readings(spark, folder), _meta(spark, folder))


def sensor_drift_report(spark, folder):
    return exposure.sensor_drift_report(_readings(spark, folder), _meta(spark, folder))


def sensor_fault_report(spark, folder):
    return exposure.sensor_fault_report(_readings(spark, folder))


def alert_notifications(spark, folder):
    """Alerts worth sending; they are written once, as they are scanned twice."""
    alerts = _delivered(reports.sensor_alerts(_readings(spark, folder)), "sensor-alerts", "alert_type")
    return notifications.notify_once(alerts, ["sensor_id", "alert_type"])


def temperature_percentiles(spark, folder):
    """Per sensor, temperature percentiles within half a percent of their value."""
    return accumulate(_readings(spark, folder).where("sensor_id != ''").select("sensor_id", "temperature"), ["sensor_id"], Percentiles("temperature"))


def topic_workshop_report(spark, folder, quarantine: str | None = None):
    """The report; records that can't be used go to the new folder ``quarantine`` with their value and the reason."""
    path = fresh_folder(spark, "topic-readings")
    topics.topic_readings(_payloads(spark, folder)).write.parquet(path)
    read = spark.read.parquet(path)
    read.where("reason IS NOT NULL").select(*topics.RECORD_ID, "value", "reason").write.parquet(quarantine or f"{path}-quarantine")
    return reports.topic_workshop_report(read, _meta(spark, folder))
