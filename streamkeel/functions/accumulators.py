"""Aggregates written in Python that are combined before the shuffle.

A grouped pandas function sees a whole group at once, so a group with most of the rows ends up in one task.
An :class:`Accumulator` turns rows into a small state and merges states.  Each task first merges what it
has read of every key, so only states are shuffled.  Use it where no built-in aggregate fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Keys whose states a task holds before it passes them on, and rows that it groups at a time.
KEYS_HELD = 10_000
ROWS_GROUPED = 500_000


class Accumulator(Protocol):
    """States are tuples with the columns of ``state``; merging them in any order gives the same result."""

    state: str
    result: str

    def add(self, rows: pd.DataFrame) -> tuple: ...

    def merge(self, one: tuple, other: tuple) -> tuple: ...

    def finish(self, state: tuple) -> tuple: ...


def _larger(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of about ``ROWS_GROUPED`` rows, so that a key's rows are met together."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= ROWS_GROUPED:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if size:
        yield pd.concat(held, ignore_index=True)


def partial_states(df: DataFrame, keys: list[str], accumulator: Accumulator) -> DataFrame:
    """One state per key and task, or a few where a task meets more than ``KEYS_HELD`` keys."""
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple] = {}
        for batch in _larger(batches):
            # Keys are read from the rows: pandas turns a null key into NaN, which doesn't equal itself.
            for _, rows in batch.groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(k) else k for k in rows[keys].iloc[0])
                state = accumulator.add(rows)
                held[key] = accumulator.merge(held[key], state) if key in held else state
            if len(held) > KEYS_HELD:
                yield pd.DataFrame([(*key, *state) for key, state in held.items()])
                held = {}
        if held:
            yield pd.DataFrame([(*key, *state) for key, state in held.items()])

    return df.mapInPandas(_named(combine, keys, accumulator.state), _schema(df, keys, accumulator.state))


def accumulate(df: DataFrame, keys: list[str], accumulator: Accumulator) -> DataFrame:
    """The accumulator's result for every key; null keys form a group of their own."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False, name=None):
                now, part = tuple(None if pd.isna(k) else k for k in row[:len(keys)]), row[len(keys):]
                if now == key:
                    state = accumulator.merge(state, part)
                    continue
                if key is not None:
                    done.append((*key, *accumulator.finish(state)))
                key, state = now, part
            if done:
                yield pd.DataFrame(done)
        if key is not None:
            yield pd.DataFrame([(*key, *accumulator.finish(state))])

    states = partial_states(df, keys, accumulator).repartition(*keys).sortWithinPartitions(*keys)
    return states.mapInPandas(_named(merge, keys, accumulator.result), _schema(df, keys, accumulator.result))


def _schema(df: DataFrame, keys: list[str], fields: str) -> str:
    return "".join(f"{name} {kind}, " for name, kind in df.select(*keys).dtypes) + fields


def _named(step, keys: list[str], fields: str):
    names = [*keys, *[field.split()[0] for field in fields.split(", ")]]
    return lambda batches: (out.set_axis(names, axis=1) for out in step(batches))


class Percentiles:
    """Percentiles of a column that are off by at most ``error`` of their own value.

    Values are counted in buckets whose bounds grow by a constant factor (Masson and others, 2019), so a
    state holds a few hundred numbers.  Null and NaN are left out; without other values the result is null.
    """

    state = "buckets array<long>, counts array<long>"

    def __init__(self, column: str, percents: tuple[int, ...] = (5, 50, 95), error: float = 0.005):
        self.column, self.percents = column, percents
        self.factor = (1 + error) / (1 - error)
        # Values closer to zero than this count as zero.
        self.smallest = 1e-6
        self.result = "n_values long, " + ", ".join(f"p{p} double" for p in percents)

    def add(self, rows: pd.DataFrame) -> tuple:
        values = rows[self.column].dropna().to_numpy(dtype="float64")
        size = np.maximum(np.abs(values) / self.smallest, 1.0)
        buckets, counts = np.unique((np.sign(values) * np.ceil(np.log(size) / math.log(self.factor))).astype("int64"), return_counts=True)
        return buckets, counts

    def merge(self, one: tuple, other: tuple) -> tuple:
        buckets, places = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
        counts = np.zeros(len(buckets), dtype="int64")
        np.add.at(counts, places, np.concatenate([one[1], other[1]]).astype("int64"))
        return buckets.astype("int64"), counts

    def finish(self, state: tuple) -> tuple:
        buckets, reached = np.asarray(state[0]), np.cumsum(state[1])
        if not len(buckets):
            return (0, *[None] * len(self.percents))
        found = buckets[np.searchsorted(reached, [max(1, math.ceil(p / 100 * reached[-1])) for p in self.percents])]
        middle = np.sign(found) * self.smallest * 2 * self.factor ** np.abs(found) / (self.factor + 1)
        return (int(reached[-1]), *middle.tolist())
