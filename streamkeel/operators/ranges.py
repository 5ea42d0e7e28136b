"""Ranges of successive numbers: merging them, and finding what is missing between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.operators.sequence import with_running

# Width in offsets of the slices in which one key's ranges are scanned.
OFFSETS_PER_SLICE = 1_000_000


def merge_ranges(ranges: DataFrame, keys: list[str], slice_width: int = OFFSETS_PER_SLICE) -> DataFrame:
    """Join ranges of a key that overlap or touch, and add up their ``n_received``.

    ``ranges`` has the keys, ``first_offset``, ``last_offset`` (both included) and ``n_received``, the
    number of records in the range, repeated ones counted each time.  A single record is a range of one
    offset, and merged ranges can be merged again, in any order.  Keys are scanned in slices of offsets.
    """
    order = ["first_offset", "last_offset"]
    d = with_running(ranges, keys, order, {"_reached": ("max", F.col("last_offset"))}, slice_width, exclusive=True, keep=True)
    begins = F.col("_reached").isNull() | (F.col("first_offset") > F.col("_reached") + 1)
    d = with_running(d.withColumn("_begin", F.when(begins, F.col("first_offset"))), keys, order,
                     {"_range": ("max", F.col("_begin"))}, slice_width)
    return d.groupBy(*keys, "_range").agg(F.max("last_offset").alias("last_offset"), F.sum("n_received").alias("n_received")) \
        .select(*keys, F.col("_range").alias("first_offset"), "last_offset", "n_received")


def range_ledger(ranges: DataFrame, keys: list[str], slice_width: int = OFFSETS_PER_SLICE) -> DataFrame:
    """Merged ranges with the records repeated in each and the offsets missing before it."""
    d = with_running(ranges, keys, ["first_offset"], {"_reached": ("max", F.col("last_offset"))}, slice_width, exclusive=True)
    return d.select(*keys, "first_offset", "last_offset",
                    (F.col("n_received") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("n_redelivered"),
                    F.coalesce(F.col("first_offset") - F.col("_reached") - 1, F.lit(0)).alias("n_missing_before"))
