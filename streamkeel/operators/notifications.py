"""Turning a flood of alerts into notifications: after one is sent, its kind stays silent for a while.

Which alert is sent depends on the one sent before, so a key's alerts form a chain.  Slices of time are
still handled apart: within a slice, chains that start at different alerts soon run together, so a few rows
tell for every possible start which alert of the slice is sent last.  Only those rows are walked through in
order; then every slice knows where its chain begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.operators.sequence import DEFAULT_SLICE_MS, slice_of

# Stands for the time of the last notification where there was none yet.
NEVER = -(1 << 62)


def _key_schema(rows: DataFrame, keys: list[str]) -> str:
    return "".join(f"{name} {kind}, " for name, kind in rows.select(*keys).dtypes)


def _new_groups(rows: pd.DataFrame, group: list[str]) -> np.ndarray:
    """Which rows begin a group; the rows of a group stand together."""
    new = np.ones(len(rows), bool)
    if len(rows):
        new[1:] = np.any([rows[c].to_numpy()[1:] != rows[c].to_numpy()[:-1] for c in group], axis=0)
    return new


def _by_group(rows: DataFrame, group: list[str], order: list[str], step: Callable, schema: str) -> DataFrame:
    """Call ``step`` with many whole groups at a time, in order, and with which of their rows begin one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            if held and not _new_groups(pd.concat([held[-1].tail(1), batch.tail(1)]), group)[1]:
                held.append(batch)
                continue
            whole = pd.concat([*held, batch], ignore_index=True)
            new = _new_groups(whole, group)
            cut = int(np.flatnonzero(new)[-1])
            if cut:
                yield step(whole[:cut], new[:cut])
            held = [whole[cut:]]
        if held:
            whole = pd.concat(held, ignore_index=True)
            yield step(whole, _new_groups(whole, group))

    return rows.repartition(*group).sortWithinPartitions(*group, *order).mapInPandas(run, schema)


def _line_up(at: np.ndarray, new: np.ndarray, silence_ms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Put the groups one after another on one line of time, further apart than a silence.

    Returns each row's place on it, the first row after its silence, its group, and the length of a group.
    """
    number, span = np.cumsum(new) - 1, int(at.max() - at.min()) + silence_ms + 1
    line = number * span + (at - at.min())
    return line, np.searchsorted(line, line + silence_ms), number, span


def _last_sent(keys: list[str], silence_ms: int, slice_ms: int):
    """Per slice: ``(upto, sent)``, the last alert sent when the first one sent is at or before ``upto``."""
    def summarise(rows: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
        at = rows["at"].to_numpy()
        _, following, number, _ = _line_up(at, new, silence_ms)
        own = np.arange(len(at))
        last = np.where(np.append(number, -1)[following] == number, following, own)
        while not np.array_equal(last, last[last]):
            last = last[last]
        # An earlier notification silences the start of the slice only, so later alerts are never the first.
        starts = np.flatnonzero(new | (np.roll(at, 1) < rows["_slice"].to_numpy() * slice_ms + silence_ms))
        ends = starts[np.append(last[starts[1:]] != last[starts[:-1]], True)]
        return rows.iloc[ends][[*keys, "_slice"]].assign(upto=at[ends], sent=at[last[ends]])
    return summarise


def _carry(keys: list[str], silence_ms: int):
    """Per key: the last notification before each slice."""
    def walk(rows: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
        places, before, sent, part, done = [], [], NEVER, None, False
        columns = (new, rows["_slice"], rows["upto"], rows["sent"])
        for place, (first, own, upto, last) in enumerate(zip(*(c.tolist() for c in columns), strict=True)):
            if first:
                sent, part = NEVER, None
            if own != part:
                places.append(place)
                before.append(sent)
                part, done = own, False
            if not done and upto >= sent + silence_ms:
                sent, done = last, True
        return rows.iloc[places][[*keys, "_slice"]].assign(_before=before)
    return walk


def _assign(keys: list[str], silence_ms: int):
    """Per slice: the alerts that each notification stands for."""
    def follow(rows: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
        at, before = rows["at"].to_numpy(), rows["_before"].to_numpy()
        line, following, _, span = _line_up(at, new, silence_ms)
        firsts = np.flatnonzero(new)
        heard = np.clip(before[firsts] + silence_ms - at.min(), 0, span - 1)
        places = np.searchsorted(line, np.arange(len(firsts)) * span + heard)
        sent, following = np.zeros(len(at), bool), following.tolist()
        for place, end in zip(places.tolist(), [*firsts[1:].tolist(), len(at)], strict=True):
            while place < end:
                sent[place] = True
                place = following[place]
        starts = np.flatnonzero(new | sent)
        return rows.iloc[starts][keys].assign(ts_ms=np.where(sent, at, before)[starts], n=np.add.reduceat(rows["n"].to_numpy(), starts))
    return follow


def notify_once(alerts: DataFrame, keys: list[str], silence_ms: int = 600_000, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Alerts sent when each keeps the next ones of its key silent for ``silence_ms``.

    ``alerts`` has the keys, which are never null, and the time ``at``.  Returns the keys, ``ts_ms`` of every
    notification and ``n_suppressed``, the alerts after it that were not sent.
    """
    part, fields = [*keys, "_slice"], _key_schema(alerts, keys)
    times = alerts.groupBy(*keys, "at").agg(F.count("*").alias("n")).withColumn("_slice", slice_of("at", slice_ms))
    chains = _by_group(times, part, ["at"], _last_sent(keys, silence_ms, slice_ms), f"{fields}_slice long, upto long, sent long")
    carried = _by_group(chains, keys, ["_slice", "upto"], _carry(keys, silence_ms), f"{fields}_slice long, _before long")
    sent = _by_group(times.join(carried, part), part, ["at"], _assign(keys, silence_ms), f"{fields}ts_ms long, n long")
    return sent.groupBy(*keys, "ts_ms").agg((F.sum("n") - 1).alias("n_suppressed"))
