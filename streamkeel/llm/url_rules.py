"""Allow and block rules for page addresses.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits the host and all its
subdomains.  Rules are kept as a sorted array of 64-bit hashes that every executor maps into memory.
An address is looked up under each of its parent hosts that is no longer than a rule's, with each path length that rules have, by
binary search for a whole batch at once; a hit counts only if the stored rule is equal, letter for letter.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write (verdict, rule) pairs as a sorted index and hand it to all executors; returns its name."""
    entries = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict == "block") for verdict, rule in rules)
    name = f"url-rules-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="url-rules-")
    texts = [text for _, text, _ in entries]
    arrays = {
        "keys": np.array([key for key, _, _ in entries], np.uint64),
        "blocks": np.array([block for _, _, block in entries], bool),
        "ends": np.cumsum([0, *map(len, texts)], dtype=np.int64),
        "labels": np.array([max((t[:t.index(b"/")].count(b".") + 1 for t in texts), default=0)]),
        "texts": np.frombuffer(b"".join(texts), np.uint8),
        "paths": np.unique([len(t) - t.index(b"/") for t in texts]).astype(np.int64),
    }
    for part, values in arrays.items():
        path = os.path.join(folder, f"{name}-{part}.npy")
        np.save(path, values)
        spark.sparkContext.addFile(path)
    return name


def longest_rules(hosts: list[str], paths: list[str], index: dict[str, np.ndarray]) -> np.ndarray:
    """The place in the index of the longest rule that fits each address, or -1."""
    owners, candidates = [], []
    lengths, labels = index["paths"].tolist(), int(index["labels"][0])
    for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
        starts = [path[:n] for n in lengths if len(path) >= n]
        # No rule has more labels, so a host of many costs no more than its last ones.
        host = ".".join(host.rsplit(".", labels)[-labels:])
        while host and starts:
            for start in starts:
                owners.append(row)
                candidates.append((host + start).encode())
            host = host.partition(".")[2]
    best = np.full(len(hosts), -1)
    keys, ends, texts = index["keys"], index["ends"], index["texts"]
    if not len(keys) or not candidates:
        return best
    wanted = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
    at = np.searchsorted(keys, wanted)
    longest = np.zeros(len(hosts), np.int64)
    for i in np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == wanted):
        place = at[i]
        while place < len(keys) and keys[place] == wanted[i]:
            if texts[ends[place]:ends[place + 1]].tobytes() == candidates[i] and len(candidates[i]) > longest[owners[i]]:
                best[owners[i]], longest[owners[i]] = place, len(candidates[i])
            place += 1
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """Judge every page by its address.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  ``rules`` are pairs of
    ``allow`` or ``block`` and a host with the start of a path.  Returns page_id, host, path, rule
    (the longest that fits, else null) and verdict for each row.  Addresses that no rule fits, nulls
    among them, get the verdict ``otherwise``.  Of two rules of equal length that both fit, the one
    with the longer host counts.
    """
    name = publish_rules(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {part: np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r")
                 for part in ("keys", "blocks", "ends", "paths", "labels", "texts")}
        for batch in batches:
            best = longest_rules(batch.column("host").to_pylist(), batch.column("path").to_pylist(), index)
            found = [None if i < 0 else index["texts"][index["ends"][i]:index["ends"][i + 1]].tobytes().decode()
                     for i in best]
            verdicts = [otherwise if i < 0 else "block" if index["blocks"][i] else "allow" for i in best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return parsed.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
