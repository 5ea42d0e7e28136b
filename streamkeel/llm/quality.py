"""Quality rules for documents, and verdicts on the hosts they come from.

A document fails for itself when it is very short or repeats itself.  A host fails when too many of
its documents do.  The share of failures of a host with few documents says little, so it is drawn
towards the share of all hosts, by as much as a beta prior fitted to the hosts asks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.storage import join_small, saved
from streamkeel.llm.words import (
    BYTE_VALUES, covered, mix, passes, per_text, polynomial, split_words, text_bytes, window_starts, windows,
    word_hashes)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
#: Words in a phrase whose repetition counts.
PHRASE = 5
FEWEST_WORDS = 10
#: Percentage of words in repeated phrases above which a document fails.
MOST_REPEATED = 20
#: Expected share of failing documents above which a host is rejected.
MOST_FAILURES = 0.5


def again(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of several texts: which have an equal in their text, and which an equal before them."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    own = mix(hashes + mix(text + 1))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    later, either = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:]] = same
    either[order[1:]] = same
    either[order[:-1]] |= same
    return either, later


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The values of ``MEASURES`` for each text; a null text has zeros."""
    words, starts = split_words(texts)
    bounds = np.frombuffer(words.buffers()[1], np.int64)
    letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    data, offsets = text_bytes(texts)

    breaks = data == 10
    firsts = np.union1d(np.flatnonzero(breaks) + 1, offsets[:-1])
    firsts = firsts[firsts < len(data)]
    lasts = np.append(firsts, len(data))[1:]
    lasts = np.where(breaks[lasts - 1], lasts - 1, lasts)
    filled = np.concatenate(([0], np.cumsum((data != 32) & ((data < 9) | (data > 13)))))
    full = filled[lasts] > filled[firsts]
    firsts, lasts = firsts[full], lasts[full]
    line_bounds = np.searchsorted(firsts, offsets)
    _, repeated_line = again(polynomial(BYTE_VALUES[data], firsts, lasts) + (lasts - firsts).astype(np.uint64),
                             line_bounds)

    phrases, phrase_bounds = windows(word_hashes(words), starts, PHRASE)
    repeated, _ = again(phrases, phrase_bounds)
    in_phrase = covered(window_starts(starts, PHRASE)[0][repeated], PHRASE, len(words))
    return [np.diff(starts), per_text((letters & 0xC0) != 0x80, bounds[starts]),
            per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
            per_text(repeated_line, line_bounds), per_text(in_phrase, starts)]


def measure_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, the measures of its texts, and ``base_failed``."""
    keep = [c for c in keep if c not in (*MEASURES, "base_failed", "kept")]
    source = docs.select(*keep, F.col("text").alias("_measured"))
    schema = docs.select(*keep, *[F.lit(0).cast("long").alias(m) for m in MEASURES]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch, "_measured"):
                values = [pa.array(v, pa.int64()) for v in measure(part.column("_measured"))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *values], [*keep, *MEASURES])

    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return source.mapInArrow(run, schema).withColumn("base_failed", failed)


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """For each host: documents, failures, and the expected share of failures under the fitted prior."""
    hosts = saved(measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")), "hosts")
    share = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_failed") / F.sum("n_docs"), F.var_samp(share), F.avg(1 / F.col("n_docs"))).first()
    mean, spread, noise = (x or 0.0 for x in total)
    # Of the spread between hosts, chance alone explains mean * (1 - mean) / n_docs.
    spread = max(spread - mean * (1 - mean) * noise, 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, keep: list[str] | None = None, host: str = "source") -> DataFrame:
    """Measure every whole text and add ``kept``: neither the document nor its host failed.

    Returns the columns ``keep`` of ``docs`` (all by default) for every row, then ``MEASURES``,
    ``base_failed`` and ``kept``; columns of ``docs`` with these names are replaced.  A null text has
    no words and so fails; rows with a null host are judged together as one host; repeated rows
    count each time; an empty table gives an empty result.
    """
    keep = docs.columns if keep is None else keep
    rates = host_rates(measure_documents(docs.select(host, "text"), [host]), host)
    rejected = rates.filter(F.col("failure_rate") > MOST_FAILURES).select(
        F.col("host").alias("_host"), F.lit(True).alias("_rejected"))
    judged = measure_documents(docs.withColumn("_source", F.col(host)), [*keep, "_source"])
    judged = join_small(judged, rejected, F.col("_source").eqNullSafe(F.col("_host")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull()).drop(
        "_source", "_host", "_rejected")
