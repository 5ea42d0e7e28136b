"""User-function extension points, one worked example each.

Built-in column expressions come first everywhere in the library; these are
the shapes to use when a rule cannot be written with them:

* a vectorised scalar function (``pandas_udf``, Arrow batches),
* a table function returning zero or more rows per input row (``udtf``),
* a grouped aggregate over a whole group (``pandas_udf`` returning a scalar;
  it has no partial aggregation, so use it only on bounded groups),
* a per-window function receiving all rows of one key and window
  (``applyInPandas`` grouped by key and window start).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from streamkeel.functions.time import floor_to


def _fahrenheit(celsius: pd.Series) -> pd.Series:
    return celsius * 9.0 / 5.0 + 32.0


def fahrenheit():
    """Celsius to Fahrenheit as a vectorised scalar function over Arrow batches.

    Spark functions are built on call: they need a live session.
    """
    return pandas_udf(_fahrenheit, "double")


class WarningLines:
    """Two warning lines for a reading above the threshold, none otherwise.

    Register with :func:`warning_lines` (table functions need a live session).
    """

    def eval(self, sensor_id: str, temperature: float, threshold: float = 20.0):
        if temperature is not None and temperature > threshold:
            yield 1, f"high temperature warning: {sensor_id if sensor_id is not None else 'null'}"
            yield 2, f"temperature: {temperature!r}"


def warning_lines():
    """The :class:`WarningLines` table function, for ``lateralJoin`` or SQL ``LATERAL``."""
    return udtf(WarningLines, returnType="line_no: int, message: string")


def fold_ordered(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Grouped-aggregate form of the halving fold: rows sorted inside each group first."""
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        acc = None
        for v in pdf[value]:
            acc = v if acc is None else (acc + v) / 2.0
        return pdf[keys].head(1).assign(fold_value=acc)
    schema = ", ".join(f"{k} {t}" for k, t in df.select(*keys).dtypes) + ", fold_value double"
    return df.groupBy(*keys).applyInPandas(fold, schema)


def window_apply(df: DataFrame, key: str, size_ms: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` once per (key, tumbling window) with all rows of that window.

    ``fn`` receives the rows plus ``window_start_ms`` and returns rows of ``schema``.
    Each group holds one key's rows of one window, so groups stay bounded.
    """
    return df.withColumn("window_start_ms", floor_to(F.col("ts_ms"), size_ms)) \
        .groupBy(key, "window_start_ms").applyInPandas(fn, schema)


def window_summary(size_ms: int = 10_000) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Example window function: bounds, row count and mean of one window's rows."""
    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        start = int(pdf["window_start_ms"].iloc[0])
        return pd.DataFrame({"sensor_id": [pdf["sensor_id"].iloc[0]], "window_start_ms": [start],
                             "window_end_ms": [start + size_ms], "n_rows": [len(pdf)],
                             "avg_temp": [float(pdf["temperature"].mean())]})
    return summary


WINDOW_SUMMARY_SCHEMA = "sensor_id string, window_start_ms long, window_end_ms long, n_rows long, avg_temp double"


def format_message(template: str, *cols: Column) -> Column:
    """A message from a ``printf``-style template (``%s``, ``%d``, ``%.2f``) and columns."""
    return F.format_string(template, *cols)
