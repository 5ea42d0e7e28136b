"""Text forms of readings: decimal formatting, CSV lines and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column) -> Column:
    """Shortest decimal that reads back as the same double (``35.8``, ``100.0``)."""
    return value.cast("string")


def two_decimals(value: Column) -> Column:
    """The value with exactly two digits after the point, rounded half up.

    Null stays null.
    """
    return F.when(value.isNotNull(), F.format_string("%.2f", value))


def csv_line(key: Column, ts: Column, value: Column) -> Column:
    """``key,ts,value`` with the value to two decimals; nulls are written ``null``."""
    return F.concat_ws(",", F.coalesce(key, F.lit("null")), F.coalesce(ts.cast("string"), F.lit("null")),
                       F.coalesce(two_decimals(value), F.lit("null")))


def json_reading(key: Column, ts: Column, value: Column) -> Column:
    """Compact JSON object ``{"sensorId":..,"timestamp":..,"temperature":..}``.

    Null fields are written as ``null`` rather than omitted.
    """
    body = F.struct(key.alias("sensorId"), ts.alias("timestamp"), value.alias("temperature"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def utf8(text: Column) -> Column:
    return F.encode(text, "UTF-8")
