"""Two-stage suffix sorting of a byte text, vectorised over first-byte buckets."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    return np.ndarray((len(text),), ">u8", padded, 0, (1,)).astype(np.uint64)


def _rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor (the last one never is)."""
    n = len(text)
    differs = np.zeros(n, dtype=bool)
    differs[:-1] = text[:-1] != text[1:]
    differs[-1] = True
    at = np.where(differs, np.arange(n), n)
    at = np.minimum.accumulate(at[::-1])[::-1]
    up = np.zeros(n, dtype=bool)
    up[:-1] = text[:-1] < text[1:]
    return up[at]


def _sort_directly(suffixes: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, within groups that still tie."""
    if not len(suffixes):
        return suffixes
    order = suffixes[np.argsort(words[suffixes])]
    first = words[order]
    tied = np.concatenate([[False], first[1:] == first[:-1]])  # equal to the one before so far
    for step in range(8, depth, 8):
        member = tied.copy()
        member[:-1] |= tied[1:]
        at = np.flatnonzero(member)
        if not len(at):
            break
        place = order[at] + step
        nxt = np.where(place < len(words), words[np.minimum(place, len(words) - 1)], 0)
        group = np.cumsum(~tied[at])
        same = group[1:] == group[:-1]
        mixed = np.zeros(group[-1] + 1, dtype=bool)
        mixed[group[1:][same & (nxt[1:] != nxt[:-1])]] = True
        pick = np.flatnonzero(mixed[group])
        if len(pick):
            by = pick[np.lexsort((nxt[pick], group[pick]))]
            order[at[pick]] = order[at[by]]
            nxt[pick] = nxt[by]
        tied[at[1:]] = same & (nxt[1:] == nxt[:-1])
    return order


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes of ``text`` ordered by their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. Each other suffix starts
    with a byte at least as large as its successor's, so a scan over the finished buckets in
    byte order meets the successors in order and places the rest behind one another.
    Suffixes that agree in ``depth`` bytes stand together, in any order.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    direct = _sort_directly(np.flatnonzero(_rises(text)), words, depth)
    heads = text[direct]
    cuts = np.searchsorted(heads, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1], dtype=np.int64))
    done = []
    for byte in range(256):
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, dtype=np.int64)
        waiting[byte] = []
        induced = []
        while len(level):  # runs of one byte induce within their own bucket
            induced.append(level)
            before = level[level > 0] - 1
            level = before[text[before] == byte]
        bucket = np.concatenate([*induced, direct[cuts[byte] : cuts[byte + 1]]])
        if not len(bucket):
            continue
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        lead = text[before]
        before, lead = before[lead > byte], lead[lead > byte]
        by = np.argsort(lead, kind="stable")
        before, lead = before[by], lead[by]
        found, starts = np.unique(lead, return_index=True)
        for b, part in zip(found.tolist(), np.split(before, starts[1:])):
            waiting[b].append(part)
    return np.concatenate(done)


def equal_prefix_groups(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Group number of each suffix in ``order``: neighbours whose common prefix reaches ``depth`` share one.

    Every suffix given must be at least ``depth`` bytes long, and ``depth`` at least 8.
    """
    same = np.ones(max(len(order) - 1, 0), dtype=bool)
    for step in [*range(0, depth - 7, 8), depth - 8]:
        w = words[order + step]
        same &= w[1:] == w[:-1]
    return np.concatenate([[0], np.cumsum(~same)]) if len(order) else np.zeros(0, dtype=np.int64)
