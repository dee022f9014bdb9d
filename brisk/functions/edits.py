"""Shortest edits between two sequences of words.

The longest common subsequence is found a row at a time, one row per word of
the later sequence, each row packed into one integer with a bit per earlier
word. Only every so-many-th row is kept; the rows between are made again on the
way back. For n earlier and m later words this takes n * m / 64 machine steps
and about 2 * sqrt(m) rows of memory.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

Edit = tuple[int, int, list[str]]


def _kept(before: list[str], after: list[str]) -> list[tuple[int, int]]:
    """Positions in both sequences of the words of a longest common
    subsequence, in order."""
    places: dict[str, list[int]] = {}
    for i, word in enumerate(before):
        places.setdefault(word, []).append(i)
    full = (1 << len(before)) - 1

    @lru_cache(256)  # masks are as long as the sequence, so only frequent words keep theirs
    def mask(word: str) -> int:
        bits = bytearray(len(before) // 8 + 1)
        for i in places[word]:
            bits[i >> 3] |= 1 << (i & 7)
        return int.from_bytes(bits, "little")

    def following(row: int, word: str) -> int:
        """Bit i of a row is 0 if the common subsequence with the first i + 1
        earlier words is longer than that with the first i."""
        if word not in places:
            return row
        met = row & mask(word)
        return (row + met | row - met) & full

    step = isqrt(len(after)) + 1
    saved, row = [], full
    for j, word in enumerate(after):
        if j % step == 0:
            saved.append(row)
        row = following(row, word)
    pairs, i = [], len(before)
    for start in range((len(saved) - 1) * step, -1, -step):
        rows = [saved.pop()]
        for word in after[start : start + step]:
            rows.append(following(rows[-1], word))
        j = len(rows) - 1
        while i and j:
            if rows[j] >> i - 1 & 1:
                i -= 1
            elif rows[j - 1] >> i - 1 & 1:
                i, j = i - 1, j - 1
                pairs.append((i, start + j))
            else:
                j -= 1
    return pairs[::-1]


def shortest_edits(before: list[str], after: list[str]) -> list[Edit]:
    """The fewest removed and added words that turn ``before`` into ``after``,
    as steps (words kept since the last step, words removed, words added)."""
    shorter = min(len(before), len(after))
    head = next((i for i in range(shorter) if before[i] != after[i]), shorter)
    tail = next((i for i in range(shorter - head) if before[-1 - i] != after[-1 - i]), shorter - head)
    ends = len(before) - tail, len(after) - tail
    middle = [(head + i, head + j) for i, j in _kept(before[head : ends[0]], after[head : ends[1]])]
    edits, i, j, since = [], head, head, head
    for next_i, next_j in [*middle, ends]:
        if next_i > i or next_j > j:
            edits.append((since, next_i - i, after[j:next_j]))
            since = 0
        since, i, j = since + 1, next_i + 1, next_j + 1
    return edits


def apply_edits(before: list[str], edits: list[Edit]) -> list[str]:
    """The words that ``edits`` make of ``before``."""
    after, at = [], 0
    for kept, removed, added in edits:
        after += before[at : at + kept] + list(added)
        at += kept + removed
    return after + before[at:]
