"""The text operators written plainly, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

SPACE = "\x20\x09-\x0d"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text or "")


def windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def repeated_passages(docs, size=20):
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        words = words_of(text)
        drop = set()
        for start, window in enumerate(windows(words, size)):
            if window in seen:
                drop.update(range(start, start + size))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in drop]
        out[doc] = (len(words), len(drop), sha(" ".join(kept)))
    return out


def repeated_lines(docs, least=10):
    def key(line):
        return lower(re.sub(f"^[{SPACE}]+|[{SPACE}]+\\Z", "", line))

    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def near_duplicates(docs, percent=75):
    sets = {}
    for doc, text in docs:
        words = words_of(lower(text or ""))
        sets[doc] = frozenset(windows(words, min(5, len(words)))) if words else frozenset()
    by_set, holders = {}, defaultdict(list)
    for doc in sorted(sets):
        if sets[doc]:
            by_set.setdefault(sets[doc], doc)
    for found, doc in by_set.items():
        for shingle in found:
            holders[shingle].append(doc)
    parent = {doc: doc for doc in sets}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(x, y):
        x, y = sorted((root(x), root(y)))
        parent[y] = x

    for found, doc in by_set.items():
        shared = defaultdict(int)
        for shingle in found:
            for other in holders[shingle]:
                shared[other] += 1
        for other, count in shared.items():
            if 100 * count >= percent * (len(found) + len(sets[other]) - count):
                join(doc, other)
    for doc, found in sets.items():
        if found:
            join(doc, by_set[found])
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def benchmark_hits(docs, items, size=10):
    def tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    wanted = defaultdict(set)
    for item, text in items:
        words = tokens(text)
        for window in windows(words, min(size, len(words))) if words else []:
            wanted[window].add(item)
    sizes = {len(w) for w in wanted}
    out = {}
    for doc, text in docs:
        words, hit, found = tokens(text), set(), set()
        for n in sizes:
            for start, window in enumerate(windows(words, n)):
                if window in wanted:
                    hit.update(range(start, start + n))
                    found |= wanted[window]
        ids = sorted(map(str, found))
        out[doc] = (len(words), len(hit), len(ids), sha(",".join(ids)), bool(hit))
    return out


def quality_counts(text):
    words = words_of(text)
    seen, repeated_lines = set(), 0
    for line in (text or "").split("\n"):
        if words_of(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = windows(words, 5)
    times = defaultdict(int)
    for run in runs:
        times[run] += 1
    again = {p for start, run in enumerate(runs) if times[run] > 1 for p in range(start, start + 5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(again), failed


def phrases(docs, least, top=2000, max_words=5):
    """(lang, rank, phrase, a, l, r, n, score) for documents given as (lang, text)."""
    counts, sizes = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for lang, text in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for gram in windows(words, size):
                    counts[lang or "und"][gram] += 1
    out = set()
    for lang, found in counts.items():
        often = {gram: a for gram, a in found.items() if a >= least}
        inside = {part for gram, a in often.items() for part in (gram[1:], gram[:-1]) if often.get(part) == a}
        rows = []
        for gram, a in often.items():
            if len(gram) > 1 and gram not in inside:
                pairs = [(found[gram[:k]], found[gram[k:]]) for k in range(1, len(gram))]
                score, _, left, right = min(
                    (1000 * a * sizes[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(pairs)
                )
                rows.append((-score, -a, " ".join(gram).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def vector_codes(vectors, parts=8, entries=16, rounds=6):
    """(code, error) by id, and all components of the codebooks in order."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        new = []
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], p)[1]].append(v[p])
            new.append([
                [sum(column) // len(column) for column in zip(*members[e])] if e in members else entry
                for e, entry in enumerate(books[p])
            ])
        books = new
    found = {i: [nearest(v[p], p) for p in range(parts)] for i, v in cut.items()}
    codes = {i: ("".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near)) for i, near in found.items()}
    return codes, [x for book in books for entry in book for x in entry]
