"""Concurrent external lookups: one output per row, fallbacks on errors and timeouts."""

import time

from pyspark.sql import functions as F

from streamkeel.operators.enrich import async_enrich


def slow_lookup(row):
    """A made-up service for the test: slow for some keys, failing for others."""
    k = row["k"]
    if k % 10 == 3:
        raise RuntimeError("service error")
    if k % 10 == 7:
        time.sleep(1.0)
    else:
        time.sleep(0.01)
    return f"v{k}"


def test_every_row_once_with_fallbacks(spark):
    df = spark.range(0, 200).select(F.col("id").alias("k")).repartition(4)
    t0 = time.monotonic()
    out = async_enrich(df, slow_lookup, ["k"], fallback="none", timeout_s=0.3, capacity=20).collect()
    assert time.monotonic() - t0 < 30
    assert sorted(r.k for r in out) == list(range(200))
    status = {r.k: (r.enrich_status, r.enrich_value) for r in out}
    assert all(status[k] == ("error", "none") for k in range(3, 200, 10))
    assert all(status[k] == ("timeout", "none") for k in range(7, 200, 10))
    assert all(status[k] == ("ok", f"v{k}") for k in range(0, 200, 10))


def test_ordered_keeps_input_order_per_task(spark):
    df = spark.range(0, 100).select(F.col("id").alias("k")).coalesce(1)
    out = async_enrich(df, slow_lookup, ["k"], fallback="none", timeout_s=0.3, capacity=20,
                       ordered=True).collect()
    assert [r.k for r in out] == list(range(100))
