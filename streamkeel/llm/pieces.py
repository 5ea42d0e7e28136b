"""SentencePiece BPE for whole columns of text: ids, and the text that the ids stand for.

Spaces become ``▁`` and one is put in front, as the model's normaliser does.  No piece holds ``▁``
after another character or a line feed, so texts are cut there, each distinct part is encoded once,
and all parts of a batch are merged at the same time.  Characters without a piece become byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from streamkeel.llm.merges import PairTable, merge_words
from streamkeel.llm.words import passes, ragged_take, text_bytes

MARK = "▁"
MARK_BYTES = MARK.encode()


class PieceModel(NamedTuple):
    """Tables for encoding and decoding; made once on the driver by :func:`load_pieces`."""

    letters: np.ndarray  # code points that are pieces, ascending; other characters follow as bytes
    letter_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: PairTable
    piece_bytes: np.ndarray
    piece_starts: np.ndarray
    end_id: int


def load_pieces(path: str) -> PieceModel:
    """Read a BPE model with byte fallback and identity normalisation."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(len(model))]
    normal = {t: i for i, t in enumerate(texts)
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if model.normalize("a  \n\x00ﬁ ") != f"{MARK}a{MARK * 2}\n\x00ﬁ{MARK}":
        raise ValueError(f"{path} changes texts before it encodes them")
    if any("\n" in t or MARK in t.lstrip(MARK) for t in normal):
        raise ValueError(f"{path} has pieces that cross words")
    scores = np.array([model.get_score(i) for i in range(len(model))])
    order = {s: r for r, s in enumerate(np.unique(-scores))}
    rows = [(normal[t[:k]], normal[t[k:]], order[-scores[i]], i) for t, i in normal.items()
            for k in range(1, len(t)) if t[:k] in normal and t[k:] in normal]
    left, right, rank, merged = np.array(rows, np.int64).T
    singles = sorted((ord(t), i) for t, i in normal.items() if len(t) == 1)
    outputs = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
               else t.replace(MARK, " ").encode() for i, t in enumerate(texts)]
    return PieceModel(
        np.array([c for c, _ in singles]), np.array([i for _, i in singles], np.int32),
        np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32),
        PairTable(left, right, rank, merged), np.frombuffer(b"".join(outputs), np.uint8),
        np.concatenate(([0], np.cumsum([len(x) for x in outputs]))), model.eos_id())


def marked_parts(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Texts with marks for spaces, cut into parts that no piece crosses, and the texts' bounds."""
    joined = [b"" if not t else MARK_BYTES + t.replace(b" ", MARK_BYTES)
              for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]
    data, offsets = text_bytes(pa.array(joined, pa.large_binary()))
    mark = np.zeros(len(data), bool)
    if len(data) > 2:
        mark[:-2] = (data[:-2] == MARK_BYTES[0]) & (data[1:-1] == MARK_BYTES[1]) & (data[2:] == MARK_BYTES[2])
    begins = mark.copy()
    begins[3:] &= ~mark[:-3]
    feed = data == 10
    begins |= feed
    begins[1:] |= feed[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    ends = np.append(np.flatnonzero(begins), len(data)).astype(np.int64)
    parts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return parts, np.searchsorted(ends[:-1], offsets)


def first_symbols(parts: pa.LargeBinaryArray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """One id per character that is a piece, one per byte of any other character."""
    data, offsets = text_bytes(parts)
    lead = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.minimum(np.searchsorted(model.letters, points), len(model.letters) - 1)
    known = model.letters[at] == points
    owner = np.cumsum(lead) - 1
    symbols = np.where(known[owner], model.letter_ids[at][owner], model.byte_ids[data])
    keep = lead | ~known[owner]
    return symbols[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def encode_column(texts: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each followed by the end id, and each text's bounds."""
    parts, starts = marked_parts(texts)
    coded = parts.dictionary_encode()
    ids, bounds = merge_words(*first_symbols(coded.dictionary, model), model.pairs)
    ids, ends = ragged_take(ids, bounds, coded.indices.to_numpy())
    starts = ends[starts]
    return np.insert(ids, starts[1:], model.end_id), starts + np.arange(len(starts))


def decode_column(ids: np.ndarray, starts: np.ndarray, model: PieceModel) -> pa.Array:
    """The texts that ids stand for, without the space that encoding puts in front."""
    data, bounds = ragged_take(model.piece_bytes, model.piece_starts, ids)
    bounds = bounds[starts]
    full = bounds[1:] > bounds[:-1]
    first = bounds[:-1][full]
    keep = np.ones(len(data), bool)
    keep[first] = data[first] != 32
    bounds = np.concatenate(([0], np.cumsum(keep)))[bounds].astype(np.int64)
    out = data[keep]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(out))


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns, for each row, doc_id,
    ids (array of int, ending with the end id) and decoded (string).  A null text counts as empty
    and has the end id only; repeated rows give repeated results; an empty table gives none.
    """
    model = load_pieces(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch, "text"):
                ids, starts = encode_column(part.column("text"), model)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                decoded = decode_column(ids, starts, model).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
