"""Timer operators against a direct per-key simulation, and invariance to slicing."""

import os

from pyspark.sql import functions as F

from streamkeel.functions.rules import keyed_values
from streamkeel.operators import running, timers, windows
from streamkeel.sources.tables import read_table
from tests.conftest import data_root, folder


def _series(spark, scale="sf0.01"):
    rows = keyed_values(read_table(spark, folder(scale), "readings")) \
        .select("sensor_id", "ts_ms", "seq", "temperature").toPandas()
    rows = rows.sort_values(["sensor_id", "ts_ms", "seq"])
    return {k: list(zip(g["ts_ms"], g["temperature"])) for k, g in rows.groupby("sensor_id")}


def simulate_sustained_rise(rows, interval=10_000):
    out, last, timer = [], None, None
    for ts, v in rows:
        if timer is not None and timer <= ts:
            out.append((timer, last))
            timer = None
        if last is not None and v > last and timer is None:
            timer = ts + interval
        elif last is not None and v <= last:
            timer = None
        last = v
    if timer is not None:
        out.append((timer, last))
    return out


def simulate_spikes(rows, threshold=5.0, persist=60_000):
    out, prev, spike, timer = [], None, None, None
    for ts, v in rows:
        if timer is not None and timer <= ts:
            out.append(("persistent", timer, spike))
            spike, timer = None, None
        if timer is None:
            if prev is not None and v - prev > threshold:
                out.append(("spike", ts, v))
                spike, timer = v, ts + persist
        elif abs(v - spike) < threshold / 2:
            out.append(("recovered", ts, v))
            spike, timer = None, None
        prev = v
    if timer is not None:
        out.append(("persistent", timer, spike))
    return out


def test_sustained_rise_matches_simulation(spark):
    want = sorted((k, int(t), float(v)) for k, rows in _series(spark).items()
                  for t, v in simulate_sustained_rise(rows))
    got = sorted((r.sensor_id, r.alert_ts_ms, r.value) for r in
                 timers.sustained_rise(read_table(spark, folder("sf0.01"), "readings")).collect())
    assert got == want


def test_spike_recovery_matches_simulation(spark):
    want = sorted((k, e, int(t), float(v)) for k, rows in _series(spark).items()
                  for e, t, v in simulate_spikes(rows))
    got = sorted((r.sensor_id, r.event, r.event_ts_ms, r.value) for r in
                 timers.spike_recovery(read_table(spark, folder("sf0.01"), "readings")).collect())
    assert got == want


def _rounded(df):
    """Doubles rounded: running sums add slices in a different order per slice width."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_results_do_not_depend_on_slice_width(spark):
    df = read_table(spark, folder("sf0.001"), "readings")
    for op in (running.running_stats_ttl, windows.session_windows, timers.spike_recovery,
               timers.sustained_rise, windows.count_sliding):
        coarse, fine = _rounded(op(df, slice_ms=86_400_000)), _rounded(op(df, slice_ms=60_000))
        assert coarse.exceptAll(fine).count() == 0 and fine.exceptAll(coarse).count() == 0, op.__name__


def test_odd_rows_run_through_every_timer(spark):
    df = read_table(spark, os.path.join(data_root(), "odd"), "readings")
    for op in (timers.sustained_rise, timers.spike_recovery, timers.inactivity_timeout):
        out = op(df)
        assert out.count() > 0
        assert out.where(F.col("sensor_id").isNull() | (F.col("sensor_id") == "")).count() == 0
