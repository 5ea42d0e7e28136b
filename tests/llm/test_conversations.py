"""Conversation repair against a search over all edit sequences."""

import hashlib
import heapq
import random
import re

import pytest

from streamkeel.llm.conversations import BLOCK, Draft, Turn, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Least (cost, audit) by trying every edit, cheapest first; turns are (role, text, unusable, truncated)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        # What comes next depends on the turns read and on the last role only.
        state = (i, roles[-1:], roles == "s")
        if state in seen and not (i == len(turns) and SOUND.fullmatch(roles)):
            continue
        seen.add(state)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        ways = [("I", 2, role, "", i) for role in ("user", "assistant")]
        if i < len(turns):
            role, text, unusable, truncated = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, lines))
            if not unusable:
                ways += [("K", truncated, role, text, i + 1)] * bool(role)
                ways += [("R", 2 + truncated, other, text, i + 1) for other in ("user", "assistant")]
        for letter, price, role, text, after in ways:
            new = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + price, audit + letter, after, new, (*lines, f"{role}:{text}")))


def plain(rows):
    """The expected result for one conversation: rows of (turn, role, text) in order."""
    seen, counts, turns, before = set(), [0, 0, 0, 0], [], None
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        counts[3] += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        turns.append((role, text, fault in (0, 1), fault == 2))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, audit, text = cheapest(turns)
    return (gaps, *counts, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_repair_is_found_also_across_blocks(seed):
    rng = random.Random(seed)
    for _ in range(40):
        size = rng.choice([0, 1, 2, 5, 9, BLOCK - 1, BLOCK, BLOCK + 3, 2 * BLOCK + 5])
        turns = [(rng.choice(["system", "user", "assistant", "tool"] if rng.random() < .4 else [["user", "assistant"][i % 2]]),
                  str(i), rng.random() < .15, rng.random() < .2) for i in range(size)]
        turns = [(role, text, unusable, truncated and not unusable) for role, text, unusable, truncated in turns]
        draft = Draft()
        for role, text, unusable, truncated in turns:
            draft.add(Turn(role[0] if role[0] in "sua" else "", unusable, truncated), role, text)
        cost, audit, text = cheapest(turns)
        assert draft.result() == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_faults_and_repairs_of_odd_conversations(spark):
    # Chat turns made up for this test.
    conversations = {
        1: [(0, "user", "Hello."), (1, "assistant", "Hi!")],
        2: [(None, "assistant", "Lost."), (3, "user", "Why?"), (3, "user", "Why?"), (9, "assistant", "Because")],
        3: [(0, None, None), (1, "user", " \n\t")],
        4: [(0, "system", "Be kind."), (2, "user", "Go on. \n"), (3, "assistant", " "), (4, "", "No role.")],
        None: [(None, "user", "Who?")],
        5: [(i, ["user", "assistant"][i % 3 % 2], f"Turn {i // 2}.") for i in range(100)],
        6: [(0, "user", "word " * 300_000 + "end."), (1, "assistant", "Long.")],
    }
    rows = [(conv, turn, role, text, 0, 1) for conv, turns in conversations.items() for turn, role, text in turns]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest int, announced int")
    found = {row["conv_id"]: tuple(row)[1:] for row in repair_conversations(table).collect()}
    assert found == {conv: plain(turns) for conv, turns in conversations.items()}
    assert repair_conversations(table.limit(0)).count() == 0
