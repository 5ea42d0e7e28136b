"""Tables that a job writes on its way, and joins whose small side is checked before it is sent out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.session import fresh_folder


def saved(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder of the shared checkpoint storage and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    spark = table.sparkSession
    path = fresh_folder(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def join_small(rows: DataFrame, small: DataFrame, on: Column | str | list[str], how: str,
               most_rows: int = 50_000) -> DataFrame:
    """Join a large table with one that is mostly small.

    The small side is sent to every executor only if it has at most ``most_rows`` rows; otherwise
    both sides are shuffled, and adaptive execution splits partitions with a hot key.
    """
    fits = small.limit(most_rows + 1).count() <= most_rows
    return rows.join(F.broadcast(small) if fits else small, on, how)
