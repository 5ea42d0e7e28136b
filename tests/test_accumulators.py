"""Aggregates with merged states against numpy on whole groups."""

import math

import numpy as np

from streamkeel.functions.accumulators import Percentiles, accumulate, partial_states
from streamkeel.plans import jobs
from streamkeel.sources.tables import read_table
from tests.conftest import folder


def test_percentiles_are_within_their_error(spark):
    where = folder("sf0.01")
    readings = read_table(spark, where, "readings").where("sensor_id != ''").select("sensor_id", "temperature").toPandas()
    found = {row["sensor_id"]: row for row in jobs.temperature_percentiles(spark, where).collect()}
    assert len(found) == readings["sensor_id"].nunique()
    for sensor, values in readings.groupby("sensor_id")["temperature"]:
        values, row = np.sort(values.dropna()), found[sensor]
        assert row["n_values"] == len(values)
        for p in (5, 50, 95):
            exact = values[max(1, math.ceil(p / 100 * len(values))) - 1]
            assert abs(row[f"p{p}"] - exact) <= 0.00501 * abs(exact) + 1e-6


def test_a_group_with_most_rows_is_combined_before_the_shuffle(spark):
    rows = spark.range(0, 200_000, numPartitions=6).selectExpr("if(id % 10 = 0, null, 'busy') AS key", "if(id % 7 = 0, null, id - 5e4) AS value")
    median = Percentiles("value", (50,))
    assert partial_states(rows, ["key"], median).count() <= 6 * 2
    found = {row["key"]: row for row in accumulate(rows, ["key"], median).collect()}
    assert set(found) == {None, "busy"} and abs(found["busy"]["p50"] - 50_000) < 300


def test_groups_without_values(spark):
    rows = spark.createDataFrame([("a", None), ("b", 0.0), ("b", float("nan"))], "key string, value double")
    found = sorted(map(tuple, accumulate(rows, ["key"], Percentiles("value", (50,))).collect()))
    assert found == [("a", 0, None), ("b", 1, 0.0)]
    assert accumulate(rows.limit(0), ["key"], Percentiles("value")).count() == 0
