"""Validity rules for sensor readings, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Physically possible temperature range in degrees Celsius, bounds included.
MIN_TEMPERATURE = -50.0
MAX_TEMPERATURE = 100.0


def has_key(key: str = "sensor_id") -> Column:
    """The key is present: neither null nor empty text."""
    return F.col(key).isNotNull() & (F.col(key) != F.lit(""))


def in_range(value: str = "temperature") -> Column:
    return F.col(value).between(MIN_TEMPERATURE, MAX_TEMPERATURE)


def is_valid(key: str = "sensor_id", value: str = "temperature") -> Column:
    """A reading passes every rule: key present, value present and in range."""
    return has_key(key) & F.col(value).isNotNull() & in_range(value)


def first_broken_rule(key: str = "sensor_id", value: str = "temperature") -> Column:
    """Name of the first rule the row breaks, or null when it passes all of them."""
    return (F.when(~has_key(key) | F.col(key).isNull(), F.lit("missing_key"))
            .when(F.col(value).isNull(), F.lit("missing_value"))
            .when(~in_range(value), F.lit("out_of_range")))


def keyed_values(df: DataFrame, key: str = "sensor_id", value: str = "temperature") -> DataFrame:
    """Rows usable by per-key time-series operators: key and value present.

    Out-of-range values stay; those operators treat them as data.
    """
    return df.where(has_key(key) & F.col(value).isNotNull())
