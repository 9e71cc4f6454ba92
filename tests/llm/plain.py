"""Plain single-machine versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def exact_copies(rows):
    """{doc_id: (keep_id, group_size, kept, text_sha256)} with the largest id kept."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def targets(sizes, weights=(5, 2, 1), share=1.5, epochs=2):
    """{source: target} by sharing the excess again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        got = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: epochs * sizes[s] for s in rest if got[s] > epochs * sizes[s]}
        if not above:
            return capped | got
        capped |= above


def fingerprint(text):
    found = words((text or "").translate(LOWER))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, links):
    """{id: smallest id reachable}."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def near_copies(rows, bits=2):
    """{doc_id: (fingerprint, component_id)} by comparing all pairs."""
    prints = {i: fingerprint(t) for i, t in rows}
    first = {}
    links = []
    for i, p in prints.items():
        links.append((i, first.setdefault(p, i)))
    values = list(first)
    links += [(first[a], first[b]) for n, a in enumerate(values) for b in values[:n] if (a ^ b).bit_count() <= bits]
    groups = components(prints, links)
    return {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def lower_bound(lengths, capacity):
    """Sequences that any packing needs: by volume, and by pieces too long to lie together."""
    return max(-(-sum(lengths) // capacity), sum(2 * w > capacity for w in lengths), 0)


def repeated_words(rows, window=20):
    """{doc_id: (n_words, kept words)} after removing windows that start earlier too."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        found = words(text)
        drop = set()
        for i in range(len(found) - window + 1):
            key = tuple(found[i:i + window])
            if key in seen:
                drop.update(range(i, i + window))
            seen.add(key)
        result[doc_id] = (len(found), [w for i, w in enumerate(found) if i not in drop])
    return result


