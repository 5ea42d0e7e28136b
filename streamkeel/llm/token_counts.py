"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamkeel.llm.byte_tokens import Encoder, load_vocabulary
from streamkeel.llm.words import passes


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Count the tokens of every whole text under the vocabulary file at ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id and n_tokens for
    each row.  A null or empty text has none; repeated rows give repeated results.
    """
    vocabulary = load_vocabulary(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in passes(batch, "text"):
                _, starts = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("n_bytes"), pa.array(np.diff(starts))],
                    ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.selectExpr("doc_id", "text", "cast(coalesce(octet_length(text), 0) as long) n_bytes")
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
