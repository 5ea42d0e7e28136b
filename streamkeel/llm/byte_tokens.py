"""Token ids of byte-level BPE vocabularies (``tokenizers`` JSON files), for whole columns of text.

Two steps keep the work per token small:

* vocabulary strings that the tokenizer itself encodes alone as one token are listed beforehand, and
  pre-tokens equal to one of them take that id directly;
* of the remaining pre-tokens each distinct one goes through merges once, all at the same time.

A text that contains the string of a special token is encoded by the library itself.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streamkeel.llm.merges import PairTable, merge_words
from streamkeel.llm.words import ragged_take, text_bytes

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_kinds() -> np.ndarray:
    """For every code point: white space, letter, number or anything else."""
    names = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((names.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary(NamedTuple):
    """What tasks need to encode; made once on the driver by :func:`load_vocabulary`."""

    definition: str
    specials: list[str]
    byte_ids: np.ndarray
    pairs: PairTable
    kinds: np.ndarray
    whole: pa.LargeBinaryArray
    whole_ids: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file and find the strings that encode alone as one token."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    data = json.loads(definition)
    split = data["pre_tokenizer"] or {}
    if (data["model"]["type"], split.get("type"), split.get("add_prefix_space"), data["normalizer"]) != (
            "BPE", "ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    vocabulary = data["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    ids = [np.array([vocabulary[x] for x in part], np.int64)
           for part in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])]
    letters = byte_letters()
    byte_ids = np.zeros(256, np.int32)
    for letter, byte in letters.items():
        byte_ids[byte] = vocabulary[letter]
    texts, numbers = [], []
    for entry, number in vocabulary.items():
        try:
            texts.append(bytes(letters[c] for c in entry).decode())
            numbers.append(number)
        except (KeyError, UnicodeDecodeError):
            continue
    tokenizer = Tokenizer.from_str(definition)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    specials = [x["content"] for x in data["added_tokens"]]
    whole = {t.encode(): n for t, n, e in zip(texts, numbers, encoded, strict=True)
             if e.ids == [n] and t not in specials}
    return Vocabulary(
        definition, specials, byte_ids, PairTable(ids[0], ids[1], np.arange(len(merges)), ids[2]),
        character_kinds(), pa.array(whole.keys(), pa.large_binary()), np.array([*whole.values()], np.uint32))


def pre_tokens(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Texts cut as byte-level vocabularies ask, and the texts' bounds.

    A pre-token is a run of letters, of numbers or of other characters, with one space before it if
    there is one; an English contraction ending (``'s``, ``'re``); or white space that is left over.
    """
    data, offsets = text_bytes(texts)
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = kinds[points]
    firsts = np.searchsorted(places, offsets)
    n = len(points)
    begins = np.ones(n + 3, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    edge = np.zeros(n + 3, bool)
    edge[firsts] = True
    edge[n:] = True
    begins |= edge
    # the last white space before something else stands alone, or joins it if it is a space
    last = np.flatnonzero((kind == SPACE) & begins[1:n + 1] & ~edge[1:n + 1])
    begins[last] = True
    begins[last[points[last] == 32] + 1] = False
    marks = np.flatnonzero((points == 39) & begins[:n] & ~edge[1:n + 1])
    padded = np.append(points, [0, 0])
    one, two = padded[marks + 1], padded[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b)) & ~edge[marks + 2]
    begins[marks[short | long] + 1] = False
    begins[marks[short] + 2] = True
    begins[marks[long] + 3] = True
    at = np.flatnonzero(begins[:n])
    ends = np.append(places[at], len(data)).astype(np.int64)
    tokens = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return tokens, np.searchsorted(at, firsts)


class Encoder:
    """Encodes columns within one task and remembers the pre-tokens it has merged."""

    #: Pre-tokens remembered before the task starts afresh from the whole tokens.
    REMEMBERED = 600_000

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.library = Tokenizer.from_str(vocabulary.definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.forget()

    def forget(self) -> None:
        self.known = self.vocabulary.whole
        self.ids = self.vocabulary.whole_ids
        self.starts = np.arange(len(self.known) + 1)

    def look_up(self, tokens: pa.LargeBinaryArray) -> np.ndarray:
        """Where each distinct pre-token's ids are; those not yet known are merged first."""
        if len(self.known) > self.REMEMBERED:
            self.forget()
        places = pc.index_in(tokens, value_set=self.known).fill_null(-1).to_numpy().copy()
        rest = np.flatnonzero(places < 0)
        if len(rest):
            fresh = tokens.take(pa.array(rest))
            data, bounds = text_bytes(fresh)
            merged, bounds = merge_words(self.vocabulary.byte_ids[data], bounds, self.vocabulary.pairs)
            places[rest] = len(self.known) + np.arange(len(rest))
            self.known = pa.concat_arrays([self.known, fresh])
            self.ids = np.concatenate((self.ids, merged.astype(np.uint32)))
            self.starts = np.concatenate((self.starts, self.starts[-1] + bounds[1:]))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's bounds; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        special = pa.array(np.zeros(len(texts), bool))
        for string in self.vocabulary.specials:
            special = pc.or_(special, pc.match_substring(texts, string))
        tokens, starts = pre_tokens(pc.if_else(special, "", texts), self.vocabulary.kinds)
        coded = tokens.dictionary_encode()
        places = self.look_up(coded.dictionary)[coded.indices.to_numpy()]
        ids, ends = ragged_take(self.ids, self.starts, places)
        starts = ends[starts]
        rows = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        if len(rows):
            pieces = np.split(ids, starts[1:-1])
            for row, text in zip(rows, texts.take(pa.array(rows)).to_pylist(), strict=True):
                pieces[row] = np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
            ids = np.concatenate(pieces)
            starts = np.concatenate(([0], np.cumsum([len(x) for x in pieces])))
        return ids, starts
