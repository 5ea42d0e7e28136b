"""Keyed state machines for ``transformWithStateInPandas``.

:class:`OrderedProcessor` is the common frame.  It keeps each key's incoming
rows in a buffer value and, once the event-time watermark has passed them, feeds
them to the machine in ``(time, tie)`` order - rows that arrive out of order but
within the watermark delay are processed as if the input had been sorted.  The
machine may hold one pending timer: it fires before the first row at or after
its time, or when the watermark passes it.  All state lives in the state store
(RocksDB) and is checkpointed with the query; the list buffer only ever holds
rows newer than the watermark, so state is bounded by the delay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

def _frame(rows: list[tuple], schema: T.StructType) -> pd.DataFrame:
    # Plain objects: Arrow gives them their types, and most keys have only a row or two.
    return pd.DataFrame(rows, columns=schema.names, dtype=object)


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _values(column: pd.Series, kind: T.DataType) -> list:
    """A column's plain values; whole numbers beside nulls come as floats."""
    values = map(_clean, column.tolist())
    return [None if v is None else int(v) for v in values] if isinstance(kind, T.LongType) else [*values]


class OrderedProcessor(StatefulProcessor):
    """Buffers a key's rows and replays them to a state machine in event-time order."""

    # Columns buffered per row; the first is the event time (ms), the second the tie-break.
    row_schema: T.StructType
    # Fields of the machine's own state.
    state_schema: T.StructType
    # Rows emitted by the machine.
    output_schema: T.StructType
    # Wait for the watermark before processing (event-time order), or process at once.
    ordered: bool = True
    # Whether the machine uses timers (needs an event-time query).
    uses_timers: bool = True

    # ------------------------------------------------------------ machine interface
    def initial_state(self) -> dict:
        return {f.name: None for f in self.state_schema.fields}

    def on_row(self, key: tuple, st: dict, row: dict) -> list[tuple]:
        raise NotImplementedError

    def timer(self, st: dict) -> int | None:
        return None

    def on_timer(self, key: tuple, st: dict, at: int) -> list[tuple]:
        return []

    # ------------------------------------------------------------ frame
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The buffer is one value holding an array per column: one read and one
        # write per key and call, however many rows wait for the watermark.
        self.buffer = handle.getValueState("buffer", T.StructType(
            [T.StructField(f.name, T.ArrayType(f.dataType)) for f in self.row_schema.fields]))
        self.state = handle.getValueState("machine", self.state_schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        incoming = []
        for pdf in rows:
            if key[0] is not None:
                incoming.extend(zip(*[_values(pdf[f.name], f.dataType) for f in self.row_schema.fields], strict=True))
        if incoming:
            yield from self._advance(key, timerValues.getCurrentWatermarkInMs(), incoming)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance(key, timerValues.getCurrentWatermarkInMs(), [], expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass

    def _wake(self, waiting: list[tuple], st: dict) -> set[int]:
        """Times at which a key with these waiting rows and this state has to be looked at again."""
        due = self.timer(st)
        wake = set() if due is None else {int(due)}
        return wake | {min(r[0] for r in waiting) + 1} if waiting else wake

    def _advance(self, key, wm: int, incoming: list[tuple], expired: int | None = None) -> Iterator[pd.DataFrame]:
        # Every call to the state store is a round trip, and most keys have few rows: ask only for what is needed.
        names = self.row_schema.names
        buffered, kept = self.buffer.get(), self.state.get()
        pending = list(zip(*buffered)) if buffered else []
        st = dict(zip(self.state_schema.names, kept)) if kept else self.initial_state()
        known = self._wake(pending, st) - {expired} if self.uses_timers else set()
        pending.extend(incoming)
        if self.ordered:
            ready = [r for r in pending if r[0] < wm]
            rest = [r for r in pending if r[0] >= wm]
        else:
            ready, rest = pending, []
        ready.sort(key=lambda r: (r[0], r[1]))
        out: list[tuple] = []
        for r in ready:
            row = dict(zip(names, r))
            due = self.timer(st)
            while due is not None and due <= row[names[0]]:
                out.extend(self.on_timer(key, st, due))
                due = self.timer(st)
            out.extend(self.on_row(key, st, row))
        due = self.timer(st)
        while due is not None and due <= wm:
            out.extend(self.on_timer(key, st, due))
            due = self.timer(st)
        if any(v is not None and v != [] for v in st.values()):
            self.state.update(tuple(st[n] for n in self.state_schema.names))
        elif kept:
            self.state.clear()
        if rest and (ready or incoming):
            self.buffer.update(tuple(list(col) for col in zip(*rest)))
        elif buffered and not rest:
            self.buffer.clear()
        if out:
            yield _frame(out, self.output_schema)
        if not self.uses_timers:
            return
        wake = self._wake(rest, st)
        for t in known - wake:
            self.handle.deleteTimer(t)
        for t in wake - known:
            self.handle.registerTimer(t)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


L, D, S, B = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()


_CREATE = T.StructType([T.StructField("event_id", L), T.StructField("user_id", L),
                        T.StructField("amount", D), T.StructField("ts_ms", L)])


class OrderTimeoutProcessor(OrderedProcessor):
    """Per order: each create is paid by the first later pay within ``pay_within_ms``, else times out.

    Copies of an event (same event id) count once; event types come trimmed and in lower case.  Output rows carry a status,
    'paid' or 'timeout', so paid matches and timeouts go to separate outputs.
    An order's state goes once nothing is open and its latest event is as old as the limit.
    """
    row_schema = _fields(("ts_ms", L), ("event_id", L), ("event_type", S), ("user_id", L),
                         ("amount", D))
    state_schema = T.StructType([T.StructField("seen", T.ArrayType(L)),
                                 T.StructField("open", T.ArrayType(_CREATE)),
                                 T.StructField("latest", L)])
    output_schema = _fields(("order_id", S), ("create_event_id", L), ("user_id", L), ("amount", D),
                            ("create_ts_ms", L), ("deadline_ms", L), ("status", S),
                            ("pay_event_id", L), ("pay_ts_ms", L))

    def __init__(self, pay_within_ms: int = 900_000):
        self.within = pay_within_ms

    def initial_state(self):
        return {"seen": [], "open": [], "latest": None}

    def on_row(self, key, st, row):
        seen = list(st["seen"] or [])
        if row["event_id"] in seen:
            return []
        st["seen"] = seen + [row["event_id"]]
        st["latest"] = row["ts_ms"]
        opened = [tuple(c) for c in (st["open"] or [])]
        out = []
        if row["event_type"] == "create":
            opened.append((row["event_id"], row["user_id"], row["amount"], row["ts_ms"]))
        elif row["event_type"] == "pay":
            for eid, uid, amt, ts in opened:
                out.append((key[0], eid, uid, amt, ts, ts + self.within, "paid",
                            row["event_id"], row["ts_ms"]))
            opened = []
        st["open"] = opened
        return out

    def timer(self, st):
        opened = st["open"] or []
        since = min(c[3] for c in opened) if opened else st["latest"]
        return None if since is None else since + self.within

    def on_timer(self, key, st, at):
        out, keep = [], []
        for eid, uid, amt, ts in (tuple(c) for c in st["open"]):
            if ts + self.within <= at:
                out.append((key[0], eid, uid, amt, ts, ts + self.within, "timeout", None, None))
            else:
                keep.append((eid, uid, amt, ts))
        st["open"] = keep
        if not keep and st["latest"] + self.within <= at:
            st["seen"], st["latest"] = [], None
        return out


class LoginFailureProcessor(OrderedProcessor):
    """Three adjacent failed attempts of a user within ``within_ms``; overlapping matches count.

    State is the last two attempts only (flag, id, time as parallel arrays).  It goes
    ``within_ms`` after the latest of them, as no later attempt can match with them.
    """
    row_schema = _fields(("ts_ms", L), ("attempt_id", L), ("status", S))
    state_schema = T.StructType([T.StructField("fails", T.ArrayType(L)),
                                 T.StructField("ids", T.ArrayType(L)),
                                 T.StructField("times", T.ArrayType(L))])
    output_schema = _fields(("user_id", S), ("first_attempt_id", L), ("last_attempt_id", L),
                            ("first_ts_ms", L), ("last_ts_ms", L))

    def __init__(self, within_ms: int = 300_000):
        self.within = within_ms

    def initial_state(self):
        return {"fails": [], "ids": [], "times": []}

    def on_row(self, key, st, row):
        fail = 1 if str(row["status"]).strip().lower() == "fail" else 0
        fails, ids, times = list(st["fails"] or []), list(st["ids"] or []), list(st["times"] or [])
        out = []
        if fail and len(fails) == 2 and all(fails) and row["ts_ms"] - times[0] < self.within:
            out.append((key[0], ids[0], row["attempt_id"], times[0], row["ts_ms"]))
        st["fails"] = (fails + [fail])[-2:]
        st["ids"] = (ids + [row["attempt_id"]])[-2:]
        st["times"] = (times + [row["ts_ms"]])[-2:]
        return out

    def timer(self, st):
        return st["times"][-1] + self.within if st["times"] else None

    def on_timer(self, key, st, at):
        st.update(self.initial_state())
        return []


class PageViewProcessor(StatefulProcessor):
    """Per item: page views and exact distinct viewers, with viewers kept in map state."""
    output_schema = _fields(("item_id", L), ("pv", L), ("uv", L))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getValueState("counts", _fields(("pv", L), ("uv", L)))
        self.viewers = handle.getMapState("viewers", _fields(("user_id", L)), _fields(("seen", B)))

    def handleInputRows(self, key, rows, timerValues):
        pv, uv = self.counts.get() if self.counts.exists() else (0, 0)
        changed = False
        for pdf in rows:
            views = pdf[pdf["behavior"].str.strip().str.lower() == "pv"]
            pv += len(views)
            changed = changed or len(views) > 0
            for u in pd.unique(views["user_id"]):
                k = (int(u),)
                if not self.viewers.containsKey(k):
                    self.viewers.updateValue(k, (True,))
                    uv += 1
        if changed:
            self.counts.update((pv, uv))
            yield _frame([(int(key[0]), pv, uv)], self.output_schema)

    def close(self) -> None:
        pass


class TimeContextProcessor(StatefulProcessor):
    """Each row with its event time, the processing time and the watermark when handled."""
    output_schema = _fields(("seq", L), ("sensor_id", S), ("ts_ms", L), ("processing_time_ms", L),
                            ("watermark_ms", L))

    def init(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues):
        now = timerValues.getCurrentProcessingTimeInMs()
        wm = timerValues.getCurrentWatermarkInMs()
        out = []
        for pdf in rows:
            for seq, ts in zip(pdf["seq"], pdf["ts_ms"]):
                out.append((_clean(seq), key[0], _clean(ts), now, wm))
        if out:
            yield _frame(out, self.output_schema)

    def close(self) -> None:
        pass
