"""Small hand-built inputs with known answers, including the edge cases of each rule."""

from pyspark.sql import functions as F

from streamkeel.operators import lateness, patterns, running, timers, upserts, windows
from streamkeel.sources import topics

BASE = 1_609_459_200_000  # 2021-01-01T00:00:00Z in epoch ms
READINGS = "seq long, sensor_id string, ts_ms long, temperature double, ingest_ts timestamp"


def readings(spark, rows):
    """Rows of (sensor_id, seconds after BASE, value); seq is the list order."""
    data = [(i, k, BASE + int(round(t * 1000)), None if v is None else float(v), None)
            for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, READINGS)


def series(spark, pairs, key="s"):
    return readings(spark, [(key, t, v) for t, v in pairs])


GOLDEN = [("sensor_1", 0, 35.8), ("sensor_2", 1, 15.4), ("sensor_1", 2, 32.1), ("sensor_3", 3, 18.2),
          ("sensor_2", 4, 23.5), ("sensor_1", 5, 38.3), ("sensor_3", 6, 25.7)]


def by_key(df, key, value):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(r[value])
    return out


def test_lateness_labels_follow_window_end_and_allowed_lateness(spark):
    df = series(spark, [(1, 1.0), (14, 1.0), (3, 1.0), (15, 1.0), (4, 1.0), (17, 1.0), (5, 1.0)])
    got = {(r.ts_ms - BASE) // 1000: r.status for r in lateness.lateness_status(df).collect()}
    assert got[3] == "on_time" and got[4] == "late_accepted" and got[5] == "dropped"


def test_sustained_rise_equal_value_cancels(spark):
    assert timers.sustained_rise(series(spark, [(0, 1), (1, 2), (5, 2)])).count() == 0


def test_sustained_rise_chains_timers(spark):
    got = sorted((r.alert_ts_ms - BASE, r.value) for r in
                 timers.sustained_rise(series(spark, [(0, 1), (1, 2), (11, 3)])).collect())
    assert got == [(11_000, 2.0), (21_000, 3.0)]


def test_spike_then_recovery(spark):
    got = sorted((r.event, r.event_ts_ms - BASE) for r in
                 timers.spike_recovery(series(spark, [(0, 20), (1, 27), (2, 26)])).collect())
    assert got == [("recovered", 2000), ("spike", 1000)]


def test_spike_then_persistent(spark):
    got = sorted((r.event, r.event_ts_ms - BASE, r.value) for r in
                 timers.spike_recovery(series(spark, [(0, 20), (1, 27), (2, 20)])).collect())
    assert got == [("persistent", 61_000, 27.0), ("spike", 1000, 27.0)]


def test_running_max_is_a_true_maximum(spark):
    got = [r.max_so_far for r in running.running_max(series(spark, [(0, -5), (1, -3)])).orderBy("seq").collect()]
    assert got == [-5.0, -3.0]


def test_count_windows_on_twelve_rows(spark):
    df = series(spark, [(i, float(i)) for i in range(1, 13)])
    assert windows.count_tumbling(df).count() == 2
    got = sorted((r.row_number, r.max_temp) for r in windows.count_sliding(df).collect())
    assert got == [(5, 5.0), (10, 10.0)]


def test_cumulate_single_row(spark):
    got = sorted((r.window_start, r.window_end) for r in
                 windows.cumulate_windows(series(spark, [(90, 1.0)])).collect())
    ends = [(e - got[0][0]).total_seconds() for _, e in got]
    assert ends == [120, 180, 240, 300]


def test_pay_exactly_fifteen_minutes_later_times_out(spark):
    events = spark.createDataFrame([(1, "o", 7, "create", 10.0, BASE), (2, "o", 7, "pay", 10.0, BASE + 900_000)],
                                   "event_id long, order_id string, user_id long, event_type string, amount double, ts_ms long")
    assert patterns.order_payment_matching(events).count() == 0
    assert patterns.order_timeout_alerts(events).count() == 1


def test_match_rising_overlaps(spark):
    df = series(spark, [(0, 21), (1, 22), (2, 23), (3, 24)])
    assert patterns.match_rising(df).count() == 2


def test_zero_previous_value_gives_null_rate(spark):
    rows = running.lag_change_rate(series(spark, [(0, 0.0), (1, 5.0)])).orderBy("seq").collect()
    assert rows[0].pct_change == 0.0 and rows[1].pct_change is None


def test_last_arrival_wins_even_if_older(spark):
    target = spark.createDataFrame([("a", BASE, 1.0, None)], "sensor_id string, ts_ms long, temperature double, updated_at timestamp")
    df = readings(spark, [("a", 10, 2.0), ("a", 5, 3.0)])
    row = upserts.merge_latest(target, df).collect()[0]
    assert (row.ts_ms, row.temperature) == (BASE + 5000, 3.0)


def test_csv_lines_with_wrong_shape_are_rejected(spark):
    # made-up topic records for the test
    p = spark.createDataFrame([("sensor-csv", 0, i, None, None, v) for i, v in
                               enumerate(["a,1", "a,x,2.0", "a,1,2.0,9", "a,1,2.0,", " a,7, 3.5 "])],
                              "topic string, partition int, offset long, broker_ts timestamp, msg_key string, value string")
    got = [(r.ok, r.sensor_id, r.temperature) for r in topics.payload_csv_decode(p).orderBy("offset").collect()]
    assert got == [(False, None, None)] * 3 + [(True, "a", 2.0), (True, " a", 3.5)]


def test_gap_of_exactly_five_seconds_does_not_split(spark):
    assert windows.session_windows(series(spark, [(0, 1.0), (5, 1.0), (10.001, 1.0)])).count() == 2


# ---------------------------------------------------------------- seven-row golden input

def test_golden_fold_and_change_alerts(spark):
    df = readings(spark, GOLDEN)
    fold = {r.sensor_id: r.fold_value for r in windows.tumbling_halving_fold(df).collect()}
    assert fold["sensor_1"] == 36.125
    changes = by_key(running.change_alerts(df).orderBy("seq"), "sensor_id", "change")
    assert [round(c, 6) for c in changes["sensor_1"]] == [-3.7, 6.2]
    assert [round(c, 6) for c in changes["sensor_2"]] == [8.1]


def test_golden_timers(spark):
    df = readings(spark, GOLDEN)
    idle = timers.inactivity_timeout(df).where(F.col("kind") == "timeout")
    assert sorted((r.sensor_id, (r.ts_ms - BASE) // 1000) for r in idle.collect()) == \
        [("sensor_1", 15), ("sensor_2", 14), ("sensor_3", 16)]
    rise = timers.sustained_rise(df)
    assert sorted((r.sensor_id, (r.alert_ts_ms - BASE) // 1000) for r in rise.collect()) == \
        [("sensor_1", 15), ("sensor_2", 14), ("sensor_3", 16)]
    spikes = timers.spike_recovery(df)
    assert sorted((r.sensor_id, r.event, (r.event_ts_ms - BASE) // 1000) for r in spikes.collect()) == [
        ("sensor_1", "persistent", 65), ("sensor_1", "spike", 5), ("sensor_2", "persistent", 64),
        ("sensor_2", "spike", 4), ("sensor_3", "persistent", 66), ("sensor_3", "spike", 6)]


def test_golden_patterns(spark):
    df = readings(spark, GOLDEN)
    three = patterns.three_above_threshold(df).collect()
    assert [(r.v1, r.v2, r.v3) for r in three] == [(35.8, 32.1, 38.3)]
    high = patterns.sustained_high(df)
    assert by_key(high, "sensor_id", "n").keys() == {"sensor_1", "sensor_3"}
    assert high.count() == 7


def test_golden_sessions_and_windows(spark):
    df = readings(spark, GOLDEN)
    got = sorted(((r.session_start.timestamp() * 1000 - BASE) / 1000,
                  (r.session_end.timestamp() * 1000 - BASE) / 1000, r.n_rows)
                 for r in windows.session_windows(df).collect())
    assert got == [(0, 10, 3), (1, 9, 2), (3, 11, 2)]
    hop = windows.hop_avg(df).where(F.col("sensor_id") == "sensor_1").orderBy("window_start").collect()
    assert [round(r.avg_temp, 2) for r in hop] == [33.95, 35.4, 38.3]
