"""Plain one-machine versions of the document operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def kept_lines(docs: list[tuple]) -> list[tuple]:
    """(doc_id, lines, dropped lines, digest of the rest) with lines in three documents kept in the last one."""
    key = lambda line: lower(line.strip(SPACE))
    holders, last = Counter(), {}
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= 20:
                holders[k] += 1
                if doc_id is not None:
                    last[k] = max(last.get(k, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or holders[key(x)] < 3 or doc_id >= last[key(x)]]
        out.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


def groups(docs: list[tuple], least_percent: int = 85) -> list[tuple]:
    """(doc_id, shingles, least linked doc_id, kept), from a comparison of all pairs of documents."""
    sets, parent = {}, {}
    for doc_id, text in docs:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for n, b in enumerate(ids):
        for a in ids[:n]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= least_percent * max(len(x), len(y)) and 100 * len(x & y) >= least_percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [(i, len(sets[i]), root(i), root(i) == i) for i in ids]


def contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """(doc_id, words, hit words, items, digest of the item ids, verdict), from every window of every item."""
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size and item is not None else 0):
            windows[tuple(words[k : k + size])].add(str(item))
    out = []
    for doc_id, text in docs:
        words, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[window]
        out.append((doc_id, len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def statistics(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated runs of five."""
    text = text or ""
    words, seen, repeats = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often, covered = Counter(runs), set()
    for k, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(k, k + 5))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeats, len(covered)
