"""Numbers dealt to buckets in packed form.

Tasks that send many numbers to each other pack them into one binary row per bucket and pass, so a
shuffle handles a few large rows instead of one row per number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def packed_rows(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket: its number, and for each column the bucket's values as bytes."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    firsts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1]))) if len(buckets) else np.zeros(0, int)
    bounds = np.append(firsts, len(buckets))
    arrays = [pa.array(buckets[firsts].astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(firsts),
            [None, pa.py_buffer((bounds * values.itemsize).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Bring the rows of each bucket together, one bucket after the other."""
    return rows.repartition(buckets, "bucket").sortWithinPartitions("bucket")


def whole_buckets(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Unpack rows sorted by bucket: each bucket's number with its values."""
    now, parts = None, {name: [] for name in types}
    for batch in batches:
        for i, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket != now and now is not None:
                yield now, {n: np.frombuffer(b"".join(p), types[n]) for n, p in parts.items()}
                parts = {name: [] for name in types}
            now = bucket
            for name, part in parts.items():
                part.append(batch.column(name)[i].as_buffer())
    if now is not None:
        yield now, {n: np.frombuffer(b"".join(p), types[n]) for n, p in parts.items()}
