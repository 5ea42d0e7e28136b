"""Plain Python versions of what the document operators compute, one document at a time."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text):
    words = WORD.findall(text or "")
    lines, seen, repeated_lines = (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    phrases = defaultdict(list)
    for i in range(len(words) - 4):
        phrases[tuple(words[i:i + 5])].append(i)
    in_phrase = {i + k for at in phrases.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated_lines,
            len(in_phrase), len(words) < 10 or 100 * len(in_phrase) > 20 * len(words))


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def groups(docs):
    """doc_id -> (size of its set, smallest linked id, number of links), comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in docs]
    top = {i: i for i, _ in docs}
    links = Counter()

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    holders = defaultdict(set)
    for k, (_, own) in enumerate(sets):
        for s in own:
            holders[s].add(k)
    for k, (i, own) in enumerate(sets):
        for other, shared in Counter(o for s in own for o in holders[s] if o > k).items():
            j, theirs = sets[other]
            if 100 * shared >= 75 * (len(own) + len(theirs) - shared):
                links[i] += 1
                links[j] += 1
                a, b = root(i), root(j)
                top[max(a, b)] = min(a, b)
    return {i: (len(own), root(i), links[i]) for i, own in sets}


def without_passages(docs, window=35):
    """doc_id -> (words, words removed, digest of the rest)."""
    words = {i: WORD.findall(t or "") for i, t in docs}
    places = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for key, own in words.items():
        gone = {i + k for i in range(len(own) - window + 1) if places[tuple(own[i:i + window])] > 1 for k in range(window)}
        rest = " ".join(w for i, w in enumerate(own) if i not in gone)
        out[key] = len(own), len(gone), hashlib.sha256(rest.encode()).hexdigest()
    return out
