"""Groups of documents with nearly the same text, by the Jaccard similarity of their word shingles.

If two sets are similar enough, their rarest members already meet: with ``T`` the least overlap a set
of ``n`` shingles can have with a similar one, the first ``n - T + k`` shingles of both, in one global
order from rare to frequent, share at least ``k``.  Each document chooses its own ``k``: more where the
estimated number of candidates is high.  A pair is a candidate if it shares as many prefix shingles as
the less demanding of the two asks for.

Shingles in more than ``CROWDED`` prefixes would give a number of pairs that grows with the square of
a group.  They tie their documents to one of them instead.  Candidate pairs and ties together form
families, which contain every similar pair, and inside a family all sets are compared exactly.  Large
families are cut into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from streamkeel.llm.components import connected_components
from streamkeel.llm.exchange import by_bucket, packed_rows, whole_buckets
from streamkeel.llm.storage import join_small, saved
from streamkeel.llm.words import mix, passes, polynomial, split_words, windows, word_hashes

SHINGLE = 5
#: Least similarity in percent.
SIMILAR = 75
#: Shingles are counted in slots, each bucket of slots for itself; enough that few shingles of a large corpus share one.
SLOT_BUCKETS = 1 << 11
BUCKET_SLOTS = 1 << 16
#: Frequent slots that are remembered of each bucket, the most frequent ones, and shingles counted before they are sent.
MOST_FREQUENT = 512
SENT_SHINGLES = 4_000_000
#: Prefix shingles that two documents must share: choices from which each document takes one.
SHARES = (3, 6, 10)
CROWDED = 32
#: Prefix entries in one bucket.
BUCKET_ENTRIES = 2_000_000
#: Shingles and sets in one block of a family.  A task holds two blocks, and a square table over their sets.
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 2000
#: Rows of a square table that are worked on at a time, and bytes of sets sent at a time.
TABLE_ROWS = 256
SENT_BYTES = 16 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending.

    A text with fewer words than a shingle has one, made of all its words; without words it has none.
    """
    words, starts = split_words(texts, lower=True)
    hashes = word_hashes(words)
    shingles, bounds = windows(hashes, starts, SHINGLE)
    counts = np.diff(starts)
    whole = polynomial(hashes, starts[:-1], starts[1:]) + counts.astype(np.uint64)
    for i, n in enumerate(counts):
        yield np.unique(shingles[bounds[i]:bounds[i + 1]]) if n >= SHINGLE else whole[i:i + 1][:n]


def set_key(shingles: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(polynomial(shingles, np.array([0]), np.array([len(shingles)]))[0].astype(np.int64))


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - (SLOT_BUCKETS * BUCKET_SLOTS).bit_length())).astype(np.uint32)


class Frequent(NamedTuple):
    """Slots with far more shingles than usual, ascending, and how many more; all other shingles count as rare."""

    slots: np.ndarray
    above: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.slots):
            return np.zeros(len(shingles), np.float32)
        slots = slots_of(shingles)
        place = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
        return np.where(self.slots[place] == slots, self.above[place], np.float32(0))


def frequent_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the slots of one bucket, given once per shingle, those that hold a frequent one, and its estimated frequency."""
    counts = np.bincount(slots, minlength=BUCKET_SLOTS)
    usual = float(np.median(counts))
    found = np.flatnonzero(counts > usual + 3 * usual ** 0.5 + 8)
    if len(found) > MOST_FREQUENT:
        found = np.sort(found[np.argsort(-counts[found], kind="stable")[:MOST_FREQUENT]])
    return found.astype(np.uint32), (counts[found] - usual).astype(np.float32)


def least_overlap(n: int) -> int:
    """Members that a set of ``n`` shares with any set similar to it, at least."""
    return -(-SIMILAR * n // 100)


def summarise(docs: DataFrame) -> tuple[DataFrame, Frequent]:
    """For each row doc_id, n_shingles and node (the key of its set), and the frequent shingles of all rows."""
    named = docs.schema["doc_id"].dataType == StringType()
    id_type, id_name = (pa.string(), "string") if named else (pa.int64(), "long")
    schema = pa.schema([("doc_id", id_type), ("n_shingles", pa.int64()), ("node", pa.int64()),
                        ("bucket", pa.int32()), ("slots", pa.binary())])

    def counted(slots: list[np.ndarray]) -> pa.RecordBatch:
        own = np.concatenate(slots)
        packed = packed_rows((own // BUCKET_SLOTS).astype(np.int32), {"slots": (own % BUCKET_SLOTS).astype(np.uint16)})
        none = pa.nulls(packed.num_rows, pa.int64())
        return pa.RecordBatch.from_arrays([none.cast(id_type), none, none, *packed.columns], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, held = [], 0
        for batch in batches:
            for part in passes(batch, "text"):
                sets = list(shingle_sets(part.column("text")))
                slots.append(slots_of(np.concatenate(sets)))
                held += len(slots[-1])
                none = pa.nulls(len(sets))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(id_type), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                     none.cast(pa.int32()), none.cast(pa.binary())], schema=schema)
                if held > SENT_SHINGLES:
                    yield counted(slots)
                    slots, held = [], 0
        if held:
            yield counted(slots)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, own in whole_buckets(batches, {"slots": np.uint16}):
            slots, above = frequent_slots(own["slots"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([slots.tobytes()]), pa.array([above.tobytes()])], ["bucket", "slots", "above"])

    rows = saved(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_name}, n_shingles long, node long, bucket int, slots binary"), "shingle-counts")
    counts = rows.filter("bucket IS NOT NULL").select("bucket", "slots").repartition("bucket").sortWithinPartitions("bucket")
    # A table of limited size, however many documents there are.
    found = sorted(counts.mapInArrow(total, "bucket int, slots binary, above binary").collect())
    slots = [np.frombuffer(r["slots"], np.uint32) + np.uint32(r["bucket"] * BUCKET_SLOTS) for r in found]
    frequent = Frequent(np.concatenate([np.zeros(0, np.uint32), *slots]),
                        np.concatenate([np.zeros(0, np.float32), *[np.frombuffer(r["above"], np.float32) for r in found]]))
    return rows.filter("bucket IS NULL").drop("bucket", "slots"), frequent


def prefix(shingles: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set, and how many of them a similar set must share."""
    n, least = len(shingles), least_overlap(len(shingles))
    frequency = frequent.of(shingles)
    order = np.lexsort((shingles, frequency))
    others = np.cumsum(frequency[order], dtype=np.float64)
    best, cost = 1, None
    for share in sorted({min(share, least) for share in SHARES}):
        length = min(n, n - least + share)
        # entries to send, and candidates to compare: the more shared entries, the fewer
        own = length + others[length - 1] * (1 + 10 / share)
        if cost is None or own < cost:
            best, cost = share, own
    return shingles[order[:n - least + best]], best


def candidate_edges(docs: DataFrame, frequent: Frequent, n_shingles: int) -> DataFrame:
    """Pairs of nodes that share enough prefix shingles, and ties for crowded shingles: a, b.

    ``n_shingles`` is the size of all sets together.
    """
    buckets = max(8, int(0.3 * n_shingles / BUCKET_ENTRIES) + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in passes(batch, "text"):
                tokens, nodes, sizes, shares = [], [], [], []
                for own in shingle_sets(part.column("text")):
                    key = set_key(own) if len(own) else None
                    if key is None or key in seen:
                        continue
                    seen.add(key)
                    first, share = prefix(own, frequent)
                    tokens.append(first)
                    nodes.append(key)
                    sizes.append(len(own))
                    shares.append(share)
                if nodes:
                    lengths = [len(t) for t in tokens]
                    token = np.concatenate(tokens)
                    yield packed_rows((mix(token) % np.uint64(buckets)).astype(np.int32), {
                        "token": token, "node": np.repeat(np.array(nodes, np.int64), lengths),
                        "size": np.repeat(np.array(sizes, np.int32), lengths),
                        "share": np.repeat(np.array(shares, np.int8), lengths)})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"token": np.uint64, "node": np.int64, "size": np.int32, "share": np.int8}
        for _, own in whole_buckets(batches, types):
            yield from pairs_of_bucket(**own)

    packed = by_bucket(docs.select("text").mapInArrow(
        send, "bucket int, token binary, node binary, size binary, share binary"), buckets)
    pairs = packed.mapInArrow(meet, "a long, b long, shared int, asked int")
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("asked").alias("asked")).filter(
        "shared >= asked").select("a", "b")


def pairs_of_bucket(token: np.ndarray, node: np.ndarray, size: np.ndarray, share: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes with a common token: how many, and how many they must have."""
    order = np.lexsort((node, token))
    token, node, size, share = token[order], node[order], size[order], share[order]
    fresh = np.ones(len(token), bool)
    fresh[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])  # tasks may have sent the same set
    token, node, size, share = token[fresh], node[fresh], size[fresh], share[fresh]
    firsts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    lengths = np.diff(np.append(firsts, len(token)))
    group = np.repeat(np.arange(len(firsts)), lengths)
    crowded = lengths[group] > CROWDED
    tied = np.flatnonzero(crowded)
    ties = np.unique(np.stack((node[tied], node[firsts[group[tied]]])), axis=1)
    a, b, asked = [ties[0]], [ties[1]], [np.zeros(ties.shape[1], np.int32)]
    rows = np.flatnonzero(~crowded & (lengths[group] > 1))
    node, size, share, group = node[rows], size[rows].astype(np.int64), share[rows], group[rows]
    for step in range(1, CROWDED):
        left = np.flatnonzero(group[step:] == group[:-step])
        if not len(left):
            break
        right = left + step
        close = 100 * np.minimum(size[left], size[right]) >= SIMILAR * np.maximum(size[left], size[right])
        left, right = left[close], right[close]
        a.append(node[left])
        b.append(node[right])
        asked.append(np.minimum(share[left], share[right]).astype(np.int32))
    a, b, asked = np.concatenate(a), np.concatenate(b), np.concatenate(asked)
    order = np.lexsort((b, a))
    a, b, asked = a[order], b[order], asked[order]
    if len(a):
        firsts = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
        shared = np.diff(np.append(firsts, len(a))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[firsts]), pa.array(b[firsts]), pa.array(shared), pa.array(np.minimum.reduceat(asked, firsts))],
            ["a", "b", "shared", "asked"])


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the given sets are similar, as a square table."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    fresh = np.concatenate(([True], tokens[1:] != tokens[:-1]))
    column = np.cumsum(fresh) - 1
    common = np.bincount(column)[column] > 1
    column, owner = np.cumsum(fresh & common)[common] - 1, owner[common]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[low:high], column[low:high] - first] = 1
        shared += member @ member.T
    links = np.empty(shared.shape, bool)
    for first in range(0, len(sets), TABLE_ROWS):
        part = slice(first, first + TABLE_ROWS)
        own = shared[part].astype(np.int64)
        links[part] = 100 * own >= SIMILAR * (sizes[part, None] + sizes[None, :] - own)
    return links


def compare_blocks(nodes: np.ndarray, copies: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray]) -> list[np.ndarray]:
    """Links among the sets of one task: node, the smallest node linked through others here, number of links.

    With two blocks in the task, only links between them count; each block has its own task too.
    """
    links = similar_pairs(sets)
    np.fill_diagonal(links, False)
    if blocks.min() != blocks.max():
        links &= blocks[:, None] != blocks[None, :]
    top = np.full(len(nodes), -1)
    for start in np.argsort(nodes):
        if top[start] < 0:
            edge = np.array([start])
            while len(edge):
                top[edge] = start
                edge = np.flatnonzero(links[edge].any(axis=0) & (top < 0))
    return [nodes, nodes[top], np.array([copies[own].sum() for own in links])]


def with_blocks(members: DataFrame) -> DataFrame:
    """Add the number of blocks that each set's family is cut into."""
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    return members.drop("n_shingles").join(blocks, "family")


def link_families(members: DataFrame) -> DataFrame:
    """Compare the sets of each family: node, top and n_links, in each task that the node is in.

    ``members`` has text, node, copies, family and blocks.
    """

    def table(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
            ["family", "i", "j", "block", "node", "copies", "shingles"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch, "text"):
                out, held = [], 0
                columns = [part.column(c).to_pylist() for c in ("node", "copies", "family", "blocks")]
                for own, node, copies, family, blocks in zip(shingle_sets(part.column("text")), *columns, strict=True):
                    if not len(own) or set_key(own) != node:
                        continue  # another text under the same id
                    block = int(mix(np.array([node]))[0] % np.uint64(blocks))
                    for other in range(blocks):
                        out.append((family, min(block, other), max(block, other), block, node, copies, own.tobytes()))
                        held += own.nbytes
                        if held > SENT_BYTES:
                            yield table(out)
                            out, held = [], 0
                if out:
                    yield table(out)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, {}

        def flush() -> pa.RecordBatch:
            block, copies, sets = zip(*rows.values(), strict=True)
            out = compare_blocks(np.array([*rows], np.int64), np.array(copies, np.int64), np.array(block), list(sets))
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["node", "top", "n_links"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("family", "i", "j", "block", "node", "copies")), strict=True)
            for k, (family, i, j, block, node, copies) in enumerate(keys):
                if (family, i, j) != now and rows:
                    yield flush()
                    rows = {}
                now = family, i, j
                rows[node] = block, copies, np.frombuffer(batch.column("shingles")[k].as_py(), np.uint64)
        if rows:
            yield flush()

    sent = members.select("text", "node", "copies", "family", "blocks").mapInArrow(
        send, "family long, i int, j int, block int, node long, copies long, shingles binary")
    return sent.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(
        compare, "node long, top long, n_links long")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least 0.75.

    ``docs`` has ``doc_id`` (a number or text) and ``text``; other columns are ignored.  Returns for every row doc_id,
    n_shingles, component_id (the smallest doc_id that links lead to, its own included) and n_links
    (documents linked to it directly).  Texts that are null or have no words have no shingles and no
    links.  Rows without an id are returned with a null component and link nothing.  Repeated rows
    are copies of each other.
    """
    rows, frequent = summarise(docs)
    nodes = saved(rows.filter("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles")), "sets")
    n_shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    families = connected_components(candidate_edges(docs.filter("doc_id IS NOT NULL"), frequent, n_shingles)).withColumnRenamed(
        "component", "family")
    members = with_blocks(saved(nodes.join(families, "node"), "families"))
    linked = saved(link_families(join_small(docs.select("doc_id", "text"), members, "doc_id", "inner")), "links")
    tops = connected_components(linked.selectExpr("node AS a", "top AS b"))
    links = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = nodes.select("node", "doc_id", "copies").join(tops, "node", "left").join(links, "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(least, "component").select(
        "node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
