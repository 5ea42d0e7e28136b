"""Notifications against a plain walk through all alerts in order."""

import random

import pytest

from streamkeel.operators.notifications import notify_once
from streamkeel.plans import jobs, reports
from streamkeel.sources.tables import read_table
from tests.conftest import folder

KEYS = ["sensor_id", "alert_type"]


def plain(alerts, silence_ms):
    sent = {}
    for *key, at in sorted(alerts):
        chain = sent.setdefault(tuple(key), [])
        if chain and at - chain[-1][0] < silence_ms:
            chain[-1][1] += 1
        else:
            chain.append([at, 0])
    return sorted((*key, *row) for key, chain in sent.items() for row in chain)


@pytest.mark.parametrize("slice_ms", [7, 100, 5_000])
def test_chains_cross_narrow_slices(spark, slice_ms):
    """Made-up alerts: dense, sparse, at the same time, and before 1970."""
    draw = random.Random(3)
    alerts = [(f"s{i % 3}", "x", draw.randrange(-500, 3_000 if i % 3 else 30_000)) for i in range(900)]
    found = notify_once(spark.createDataFrame(alerts, "sensor_id string, alert_type string, at long"), KEYS, 60, slice_ms)
    assert sorted(map(tuple, found.collect())) == plain(alerts, 60)


def test_job_sends_what_a_plain_walk_sends(spark):
    where = folder("sf0.001")
    alerts = [tuple(r) for r in reports.sensor_alerts(read_table(spark, where, "readings")).select(*KEYS, "at").collect()]
    found = sorted(map(tuple, jobs.alert_notifications(spark, where).select(*KEYS, "ts_ms", "n_suppressed").collect()))
    assert found and found == plain(alerts, 600_000)
