"""Ordered scans over keyed event sequences that stay parallel under key skew.

Spark's analytic windows put a whole ``partitionBy`` group into one task.  When one
sensor holds a third of all rows that task becomes the job.  The helpers here
split every key's sequence into time slices (``slice_ms`` of event time), do the
ordered work inside each ``(key, slice)`` group, and stitch the slices together
with a small table holding one row per non-empty slice:

* :func:`with_neighbors` gives each row the values of up to ``before`` preceding
  and ``after`` following rows of its key, as arrays.
* :func:`with_running` gives each row running aggregates (sum, count, max, min)
  over all earlier rows of its key, itself included.
* :func:`with_prior_max` gives each row the largest value among all rows that
  arrived before it, over the whole table (a global watermark).

The stitch table is keyed like the data, so joins back onto the rows reuse the
``(key, slice)`` partitioning; adaptive execution broadcasts it when its measured
size is small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Default width of a time slice: one hour of event time.
DEFAULT_SLICE_MS = 3_600_000
# Rows that one task sorts, about.  Its memory follows this number, not the size of the table.
ROWS_PER_TASK = 250_000
# Groups of keys whose rows are counted together to find the busy ones.
KEY_GROUPS = 1024


class Tasks(NamedTuple):
    """How a scan deals out a large table.

    ``busy`` says into how many parts the slices of a group of keys are cut, for groups that have more
    rows in one hour than a task should sort.
    """

    number: int
    key: str
    busy: dict[int, int]


def key_group(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(KEY_GROUPS))


def tasks_for(rows: DataFrame, key: str = "sensor_id", ts: str = "ts_ms") -> Tasks | None:
    """How to deal out a scan over as many rows as ``rows`` has; None where Spark's own choice will do.

    ``rows`` is counted, so give the table that a scan starts from, not what was computed from it.
    """
    number = _tasks(rows.sparkSession, rows.count())
    if number is None:
        return None
    hours = rows.groupBy(key_group(key).alias("group"), slice_of(ts, DEFAULT_SLICE_MS).alias("hour")).agg(F.count("*").alias("n"))
    busy = hours.where(F.col("n") > ROWS_PER_TASK).groupBy("group").agg(F.max("n").alias("n")).collect()
    return Tasks(number, key, {r["group"]: math.ceil(r["n"] / ROWS_PER_TASK) for r in busy})


def narrowed(slice_ms: int, rows: DataFrame, ts: str = "ts_ms") -> int:
    """A width for slices that many keys share, at which a slice of all ``rows`` has about as many as a task should sort."""
    most = rows.groupBy(slice_of(ts, slice_ms).alias("slice")).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    return max(1, slice_ms // max(1, math.ceil(most / ROWS_PER_TASK)))


def _tasks(spark: SparkSession, n_rows: int) -> int | None:
    tasks = math.ceil(n_rows / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def deal(rows: DataFrame, tasks: Tasks | None, *cols: str) -> DataFrame:
    """Deal out rows by ``cols`` among the given number of tasks, which Spark does not merge into larger ones."""
    return rows if tasks is None else rows.repartition(tasks.number, *cols)


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def slice_of(ts: str, slice_ms: int) -> Column:
    """Index of the time slice holding ``ts`` (epoch ms), non-decreasing in ``ts``."""
    return F.floor(F.col(ts) / F.lit(float(slice_ms))).cast("long")


_ZERO = {"string": "", "boolean": False, "date": "1970-01-01", "timestamp": "1970-01-01"}


def _surrogate_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Never-null stand-ins for the key columns: ``struct(is_null, value or zero)``.

    Windows, aggregates and the stitching join all use the same stand-ins, so
    the join is a plain equi-join on ``(key, slice)`` that reuses the hash
    partitioning of the window, and null keys still form one group of their own.
    """
    names = []
    for i, k in enumerate(keys):
        name = f"_sk_key{i}_{k}"
        names.append(name)
        if name in df.columns:
            continue  # kept by an earlier scan: reusing it keeps that scan's partitioning
        kind = df.schema[k].dataType.typeName()
        zero = F.lit(_ZERO.get(kind, 0)).cast(df.schema[k].dataType)
        df = df.withColumn(name, F.struct(F.col(k).isNull().alias("n"),
                                          F.coalesce(F.col(k), zero).alias("v")))
    return df, names


def _with_slice(df: DataFrame, ts: str, slice_ms: int, key: list[str], tasks: Tasks | None) -> tuple[DataFrame, str]:
    name = f"_sk_slice_{slice_ms}_{ts}"
    if name not in df.columns:
        own = slice_of(ts, slice_ms)
        if tasks is not None and tasks.busy and tasks.key in key:
            parts = F.create_map(*[F.lit(x) for pair in tasks.busy.items() for x in pair])[key_group(tasks.key)]
            own = F.floor(F.col(ts) / (F.lit(float(slice_ms)) / F.coalesce(parts, F.lit(1)))).cast("long")
        df = df.withColumn(name, own)
    return df, name


def _deal_slices(rows: DataFrame, tasks: Tasks | None, key: list[str], keys: list[str], slice_col: str) -> DataFrame:
    """Deal out rows by slice.

    The ``key`` columns are not sent but made again from ``keys``, their stand-ins.  Readers that need
    the key and those that only need its stand-in then share one shuffle of the rows.
    """
    if tasks is None:
        return rows
    made = {k: F.when(~F.col(name)["n"], F.col(name)["v"]).alias(k) for k, name in zip(key, keys, strict=True)}
    return deal(rows.drop(*key), tasks, *keys, slice_col).select(*[made.get(c, c) for c in rows.columns])


def partition_columns(df: DataFrame) -> list[str]:
    """Helper columns kept by scans called with ``keep=True``; drop them when done."""
    return [c for c in df.columns if c.startswith("_sk_key") or c.startswith("_sk_slice_")]


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def with_neighbors(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   fields: Sequence[str], before: int = 0, after: int = 0,
                   slice_ms: int = DEFAULT_SLICE_MS,
                   prev_col: str = "prev_rows", next_col: str = "next_rows",
                   keep: bool = False, tasks: Tasks | None = None) -> DataFrame:
    """Attach the ``fields`` of neighbouring rows of the same key.

    Rows of a key are ordered by ``order``; its first column is the event time in
    epoch ms and defines the slices.  ``prev_col`` holds up to ``before`` preceding
    rows (oldest first) and ``next_col`` up to ``after`` following rows (nearest
    first), each an array of structs with the ``fields``.  Null keys form a group.
    ``tasks`` comes from :func:`tasks_for`.
    """
    df, keys = _surrogate_keys(df, _as_list(key))
    order = list(order)
    ts = order[0]
    rec = F.struct(*[F.col(f) for f in fields])
    src, slice_col = _with_slice(df, ts, slice_ms, _as_list(key), tasks)
    part = keys + [slice_col]
    w = Window.partitionBy(*part).orderBy(*order)
    d = dealt = _deal_slices(src, tasks, _as_list(key), keys, slice_col)
    # Offset functions on plain columns (lag/lead per field, plus a presence flag)
    # read neighbouring rows of the sorted slice cheaply; the structs are built
    # after the window, which is much faster than shifting whole structs.
    def shifted(fn, i: int):
        present = fn(F.lit(True), i).over(w).isNotNull()
        return F.when(present, F.struct(*[fn(F.col(f), i).over(w).alias(f) for f in fields]))

    if before:
        d = d.withColumn("_sk_prev_in", F.array_compact(F.array(
            *[shifted(F.lag, i) for i in range(before, 0, -1)])))
    if after:
        d = d.withColumn("_sk_next_in", F.array_compact(F.array(
            *[shifted(F.lead, i) for i in range(1, after + 1)])))

    # Edge rows of every slice: its first `after` and last `before` rows.  They are found in
    # rows dealt out by slice, so no task sorts a whole file.  An edge row holds all columns:
    # both readers then need the same ones, and Spark shuffles the rows only once.
    tagged = F.struct(*order, F.struct(*[c for c in src.columns if c not in part]).alias("v"))
    sides = {}
    if after:
        sides["_sk_head"] = F.lag(F.lit(True), after).over(w).isNull()
    if before:
        sides["_sk_tail"] = F.lead(F.lit(True), before).over(w).isNull()
    edges = dealt.select(*part, tagged.alias("_sk_v"), *[c.alias(name) for name, c in sides.items()]) \
        .where(" OR ".join(sides)).groupBy(*part).agg(*[
            F.transform(F.array_sort(F.collect_list(F.when(F.col(name), F.col("_sk_v")))),
                        lambda x: F.struct(*[x["v"][f].alias(f) for f in fields])).alias(name) for name in sides])
    w2 = Window.partitionBy(*keys).orderBy(slice_col)
    carry = []
    if before:
        edges = edges.withColumn(
            "_sk_carry_prev",
            _last_n(F.flatten(F.collect_list("_sk_tail").over(w2.rowsBetween(-before, -1))), before))
        carry.append("_sk_carry_prev")
    if after:
        edges = edges.withColumn(
            "_sk_carry_next",
            F.slice(F.flatten(F.collect_list("_sk_head").over(w2.rowsBetween(1, after))), 1, after))
        carry.append("_sk_carry_next")
    out = d.join(edges.select(*part, *carry), part, "left")

    empty = F.array_except(F.array(rec), F.array(rec))  # typed empty array
    if before:
        out = out.withColumn(prev_col, _last_n(
            F.concat(F.coalesce(F.col("_sk_carry_prev"), empty), F.col("_sk_prev_in")), before))
    if after:
        out = out.withColumn(next_col, F.slice(
            F.concat(F.col("_sk_next_in"), F.coalesce(F.col("_sk_carry_next"), empty)), 1, after))
    out = out.drop("_sk_prev_in", "_sk_next_in", "_sk_carry_prev", "_sk_carry_next")
    return out if keep else out.drop(slice_col, *keys)


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def with_running(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                 aggs: dict[str, tuple[str, Column]],
                 slice_ms: int = DEFAULT_SLICE_MS, exclusive: bool = False,
                 keep: bool = False, tasks: Tasks | None = None) -> DataFrame:
    """Running aggregates per key over all rows up to and including each row.

    With ``exclusive`` the row itself is left out (rows strictly before it).
    ``keep`` leaves the partition helper columns, as in :func:`with_neighbors`; they spare the next scan
    ``tasks``, as its rows are dealt out already.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind one of
    ``sum``, ``count``, ``max``, ``min``.  ``max``/``min`` accept struct
    expressions, which compare field by field (useful for arg-max by record).
    Work inside a slice is a windowed scan; the carry from earlier slices is a
    running aggregate over the per-slice totals.
    """
    df, keys = _surrogate_keys(df, _as_list(key))
    order = list(order)
    d, slice_col = _with_slice(df, order[0], slice_ms, _as_list(key), tasks)
    part = keys + [slice_col]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    totals = d.groupBy(*part).agg(*[_AGG[kind](expr).alias(f"_sk_t_{name}")
                                    for name, (kind, expr) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    for name, (kind, _) in aggs.items():
        total = F.col(f"_sk_t_{name}")
        carry_fn = F.sum if kind in ("sum", "count") else _AGG[kind]
        totals = totals.withColumn(f"_sk_c_{name}", carry_fn(total).over(before))
    totals = totals.select(*part, *[f"_sk_c_{name}" for name in aggs])
    d = _deal_slices(d, tasks, _as_list(key), keys, slice_col)
    for name, (kind, expr) in aggs.items():
        d = d.withColumn(f"_sk_i_{name}", _AGG[kind](expr).over(w))
    out = d.join(totals, part, "left")
    for name, (kind, _) in aggs.items():
        inner, carry = F.col(f"_sk_i_{name}"), F.col(f"_sk_c_{name}")
        if kind in ("sum", "count"):
            # Either part is null where it holds no values, as before the first row of a slice.
            value = F.coalesce(inner + carry, inner, carry) if kind == "sum" \
                else inner + F.coalesce(carry, F.lit(0))
        elif kind == "max":
            value = F.greatest(inner, carry)
        else:
            value = F.least(inner, carry)
        out = out.withColumn(name, value)
    out = out.drop(*[f"_sk_i_{n}" for n in aggs], *[f"_sk_c_{n}" for n in aggs])
    return out if keep else out.drop(slice_col, *keys)


# Rows per arrival range in the global prefix scan.  A task sorts a few ranges.
DEFAULT_ROWS_PER_RANGE = 100_000
# Upper bound on the number of ranges, which bounds the broadcast carry table.
MAX_RANGES = 1 << 20


def with_prior_max(df: DataFrame, order: str = "seq", value: str = "ts_ms",
                   out: str = "prior_max", inclusive: bool = False,
                   rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Largest ``value`` over all rows with a smaller ``order`` (a global scan).

    ``order`` is a unique integer arrival number.  The table is cut into arrival
    ranges of about ``rows_per_range`` rows; each range is scanned by one
    task, and the maximum of all earlier ranges comes from a running maximum over
    the per-range maxima.  That table has at most ``MAX_RANGES`` rows, so it is
    broadcast with a known bound.  With ``inclusive`` the row itself counts.
    """
    spark = df.sparkSession
    lo, hi, n = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if n == 0 or lo is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    parallel = spark.sparkContext.defaultParallelism
    ranges = min(MAX_RANGES, max(parallel, math.ceil(n / rows_per_range)))
    width = max(1, math.ceil((hi - lo + 1) / ranges))
    rng = ((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long")
    d = df.withColumn("_sk_range", rng)
    per_range = d.groupBy("_sk_range").agg(F.max(value).alias("_sk_rmax"))
    earlier = Window.orderBy("_sk_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_sk_range", F.max("_sk_rmax").over(earlier).alias("_sk_carry"))
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("_sk_range").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                     frame_end)
    tasks = _tasks(spark, n)
    d = (d if tasks is None else d.repartition(tasks, "_sk_range")).withColumn("_sk_inner", F.max(value).over(w))
    d = d.join(F.broadcast(carry), "_sk_range", "left")
    return d.withColumn(out, F.greatest(F.col("_sk_inner"), F.col("_sk_carry"))) \
            .drop("_sk_range", "_sk_inner", "_sk_carry")


def with_following(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   aggs: dict[str, tuple[str, Column]],
                   slice_ms: int = DEFAULT_SLICE_MS, tasks: Tasks | None = None) -> DataFrame:
    """Aggregates per key over each row and all rows after it (a reverse running scan).

    The ``order`` columns must be numeric; the scan runs over their negation.
    """
    neg = [f"_sk_neg{i}" for i in range(len(order))]
    d = df
    for n, c in zip(neg, order):
        d = d.withColumn(n, -F.col(c))
    return with_running(d, key, neg, aggs, slice_ms, tasks=tasks).drop(*neg)
