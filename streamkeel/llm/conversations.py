"""Repair of conversations whose turns are missing, repeated, blank or cut off, or have a wrong role.

A sound conversation has an optional system turn and then user and assistant in turn.  The turns of
a conversation are aligned to every feasible length of that sequence by edit distance.  The best cost
so far bounds the lengths still worth trying and the band of the table that each of them needs.  Among
alignments of equal cost the one whose audit comes first in ASCII order counts.

Long conversations are aligned in blocks, from every place in the sequence that the turns before can
have reached.  So memory holds one block of turns, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Turns that are aligned at once.
BLOCK = 32
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Places in the sequence: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, OPENED, ASKED, ANSWERED = range(4)
ROLES = {"u": "user", "a": "assistant"}


class Turn(NamedTuple):
    """What the alignment needs to know of a turn."""

    initial: str
    unusable: bool
    truncated: bool


def targets(place: int, length: int) -> Iterator[tuple[str, int]]:
    """Continuations of the sequence by ``length`` turns from ``place``, and the place each leads to."""
    if not length:
        yield "", place
        return
    first = "a" if place == ASKED else "u"
    text = ("au" if first == "a" else "ua") * (length // 2 + 1)
    yield text[:length], ASKED if text[length - 1] == "u" else ANSWERED
    if place == NOTHING:
        yield ("s" + text)[:length], ASKED if length % 2 == 0 else ANSWERED if length > 1 else OPENED


def align(turns: tuple[Turn, ...], target: str, most: float) -> tuple[int, str] | None:
    """The least cost of turning ``turns`` into ``target`` and its audit, or None if it is beyond ``most``."""
    rows, length = len(turns), len(target)

    def least(missing: int) -> int:
        return INSERT * missing if missing > 0 else -DELETE * missing

    costs = {(rows, length): 0}
    for i in range(rows, -1, -1):
        for j in range(length, -1, -1):
            # Cells off the diagonal by more than the bound allows lie on no path worth taking.
            if (i, j) == (rows, length) or least(j - i) + least((length - j) - (rows - i)) > most:
                continue
            steps = [costs[at] + cost for _, at, cost in moves(turns, target, i, j) if at in costs]
            if steps:
                costs[i, j] = min(steps)
    total = costs.get((0, 0))
    if total is None or total > most:
        return None
    audit, at = [], (0, 0)
    while at != (rows, length):
        letter, at = min((letter, after) for letter, after, cost in moves(turns, target, *at)
                         if after in costs and costs[after] + cost == costs[at])
        audit.append(letter)
    return total, "".join(audit)


def moves(turns: tuple[Turn, ...], target: str, i: int, j: int) -> Iterator[tuple[str, tuple[int, int], int]]:
    """Edits possible before turn ``i`` and target position ``j``: letter, where it leads, cost."""
    if i < len(turns):
        yield "D", (i + 1, j), DELETE
    if j < len(target) and target[j] in ROLES:
        yield "I", (i, j + 1), INSERT
    if i < len(turns) and j < len(target) and not turns[i].unusable:
        kept = TRUNCATED if turns[i].truncated else 0
        if turns[i].initial == target[j]:
            yield "K", (i + 1, j + 1), kept
        elif target[j] in ROLES:
            yield "R", (i + 1, j + 1), REROLE + kept


@lru_cache(maxsize=20_000)
def align_block(turns: tuple[Turn, ...], place: int) -> dict[int, tuple[int, str]]:
    """For each place that ``turns`` can lead to from ``place``: the least cost, and its audit."""
    usable = sum(not turn.unusable for turn in turns)
    best: dict[int, tuple[int, str]] = {}

    def attempt(length: int) -> None:
        for target, end in targets(place, length):
            found = align(turns, target, best[end][0] if end in best else float("inf"))
            if found:
                best[end] = min(best.get(end, found), found)

    def worthwhile(length: int) -> bool:
        """Whether the edits that ``length`` needs at least can match the best cost so far."""
        edits = DELETE * (len(turns) - usable) + max(INSERT * (length - usable), DELETE * (usable - length))
        return any(end not in best or best[end][0] >= edits for end in (ASKED, ANSWERED))

    attempt(0)  # The only length that leads nowhere,
    attempt(1)  # and the only one that can end with the system turn.
    length = max(usable, 2)
    while worthwhile(length):
        attempt(length)
        length += 1
    length = usable - 1
    while length > 1 and worthwhile(length):
        attempt(length)
        length -= 1
    return best


class Draft:
    """The best repairs of a conversation so far, one for each place in the sequence."""

    def __init__(self):
        self.block: list[tuple[Turn, str, str]] = []
        self.shared: list[str] = []
        self.open = {NOTHING: (0, "", hashlib.sha256(), False)}

    def add(self, turn: Turn, role: str, text: str) -> None:
        self.block.append((turn, role, text))
        if len(self.block) == BLOCK:
            self.settle()

    def settle(self, ends: tuple[int, ...] = (NOTHING, OPENED, ASKED, ANSWERED)) -> None:
        """Align the block to all that the turns before it can have led to, up to one of ``ends``."""
        turns = tuple(turn for turn, _, _ in self.block)
        ways: dict[int, tuple[int, str, int, str]] = {}
        for place, (cost, audit, _, _) in self.open.items():
            for end, (more, letters) in align_block(turns, place).items():
                way = (cost + more, audit + letters, place, letters)
                ways[end] = min(ways.get(end, way), way)
        ways = {end: way for end, way in ways.items() if end in ends}
        if len(ends) == 2:
            ways = dict([min(ways.items(), key=lambda item: item[1])])
        kept = {}
        for end, (cost, audit, place, letters) in ways.items():
            _, _, digest, begun = self.open[place]
            digest = digest.copy()
            for line in repaired(self.block, letters, place):
                digest.update(b"\n" * begun + line.encode())
                begun = True
            kept[end] = (cost, audit, digest, begun)
        sources = {place for _, _, place, _ in ways.values()}
        if len(sources) == 1:
            # All go on from one repair, so what it did is settled.
            common = self.open[sources.pop()][1]
            self.shared.append(common)
            kept = {end: (cost, audit[len(common):], *rest) for end, (cost, audit, *rest) in kept.items()}
        self.open, self.block = kept, []

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the cheapest repair that ends after an answer or is empty."""
        self.settle((NOTHING, ANSWERED))
        (cost, audit, digest, _), = self.open.values()
        return cost, "".join(self.shared) + audit, digest.hexdigest()


def repaired(block: list[tuple[Turn, str, str]], audit: str, place: int) -> Iterator[str]:
    """The turns that ``audit`` makes of a block, each as ``role:text``."""
    left = iter(block)
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (None, "", "")
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES["a" if place == ASKED else "u"]
        place = OPENED if role[:1] == "s" else ASKED if role[:1] == "u" else ANSWERED
        yield f"{role}:{text}"


def last_character(text: Column) -> Column:
    """The last character that is not white space; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))


RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Count the faults of every conversation and find its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are taken in order of
    ``turn``, those without a number first, ties by role and a digest of the text.  A null role or text
    is one space, so such a role fits nowhere and such a text is blank.  The first fault of a turn
    counts: blank, duplicate (role and text stand earlier in the conversation), truncated (no final
    ``.``, ``!`` or ``?``).

    Returns one row per conv_id (null is one too): gaps, blank, duplicate, truncated, illegal (adjacent
    roles that cannot follow each other), cost, audit (a letter per edit: K keep, R new role, D delete,
    I insert) and repaired_sha256, a digest of the repaired ``role:text`` lines.  An empty table gives an
    empty result.

    The digest of a conversation is one running hash of all its text, so one task reads a conversation
    from first to last turn; it holds only ``BLOCK`` turns of it at a time.
    """
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    # The first of equal turns is announced by a row without text that comes right before it, so
    # finding repetitions takes neither a second shuffle of the texts nor a list of all turns seen.
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("at"))
    order = ["conv_id", "turn", "role", "digest", "announced"]
    both = rows.withColumn("announced", F.lit(1)).unionByName(firsts.select(
        "conv_id", "at.turn", "role", F.lit(None).cast("string").alias("text"), "digest", F.lit(0).alias("announced")))
    last = last_character(F.col("text"))
    sorted_turns = both.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "turn", "role", "text", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"),
        (F.col("announced") == 0).alias("first"))
    return sorted_turns.mapInArrow(repair_sorted, RESULT)


class Conversation:
    """Faults and repair of one conversation, taken in turn by turn."""

    def __init__(self):
        self.draft = Draft()
        self.numbers: list[int] = []
        self.counts = [0, 0, 0, 0]
        self.before: str | None = None
        self.first = False

    def add(self, number: int | None, role: str, text: str, blank: bool, truncated: bool) -> None:
        if number is not None:
            # first and last number, and how many different ones
            first, last, different = self.numbers or (number, None, 0)
            self.numbers = [first, number, different + (number != last)]
        duplicate, self.first = not blank and not self.first, False
        truncated = truncated and not blank and not duplicate
        initial = role[:1]
        illegal = self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        for kind, found in enumerate((blank, duplicate, truncated, illegal)):
            self.counts[kind] += found
        self.draft.add(Turn(initial if initial in ("s", "u", "a") else "", blank or duplicate, truncated), role, text)

    def result(self) -> tuple:
        first, last, different = self.numbers or (1, 0, 0)
        return last - first + 1 - different, *self.counts, *self.draft.result()


def repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns come one after the other."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(name, pa.int64()) for name in ["conv_id", *names]] + [
        (name, pa.string()) for name in ("audit", "repaired_sha256")])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    now, conversation = None, None
    for batch in batches:
        done = []
        for conv_id, number, role, text, blank, truncated, announces in zip(
                *[column.to_pylist() for column in batch.columns], strict=True):
            if conversation is None or conv_id != now:
                if conversation is not None:
                    done.append((now, *conversation.result()))
                now, conversation = conv_id, Conversation()
            if announces:
                conversation.first = True
            else:
                conversation.add(number, role, text, blank, truncated)
        if done:
            yield table(done)
    if conversation is not None:
        yield table([(now, *conversation.result())])
