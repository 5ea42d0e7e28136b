"""Extension-point examples agree with the built-in forms."""

from pyspark.sql import functions as F

from streamkeel.functions import udfs
from streamkeel.functions.rules import keyed_values
from streamkeel.operators import transforms, windows
from streamkeel.sources.tables import read_table
from tests.conftest import folder


def _readings(spark):
    return read_table(spark, folder("sf0.001"), "readings")


def test_scalar_pandas_udf(spark):
    df = _readings(spark).where("temperature is not null")
    bad = df.where(F.abs(udfs.fahrenheit()("temperature") - (F.col("temperature") * 1.8 + 32)) > 1e-9)
    assert bad.count() == 0


def test_table_function_equals_flat_map(spark):
    df = _readings(spark)
    lines = df.lateralJoin(udfs.warning_lines()(F.col("sensor_id").outer(), F.col("temperature").outer()).alias("w")) \
        .select("seq", "w.line_no", "w.message")
    want = transforms.flat_map_warnings(df)
    assert lines.exceptAll(want).count() == 0 and want.exceptAll(lines).count() == 0


def test_grouped_fold_equals_column_fold(spark):
    df = keyed_values(_readings(spark)).withColumn("w", F.col("ts_ms") - F.pmod("ts_ms", F.lit(10_000)))
    got = udfs.fold_ordered(df, ["sensor_id", "w"], ["ts_ms", "seq"], "temperature")
    want = windows.tumbling_halving_fold(_readings(spark)).select(
        "sensor_id", F.unix_millis("window_start").alias("w"), "fold_value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_window_apply_equals_tumbling_stats(spark):
    df = keyed_values(_readings(spark))
    got = udfs.window_apply(df, "sensor_id", 10_000, udfs.window_summary(10_000), udfs.WINDOW_SUMMARY_SCHEMA)
    want = windows.tumbling_with_bounds(_readings(spark)).select(
        "sensor_id", F.unix_millis("window_start").alias("window_start_ms"),
        F.unix_millis("window_end").alias("window_end_ms"), "n_rows", "avg_temp")
    diff = got.join(want, ["sensor_id", "window_start_ms"], "full_outer")
    assert diff.count() == want.count() == got.count()
