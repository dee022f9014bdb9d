"""Fingerprints of texts and of edited versions of them."""

import random

from pyspark.sql import functions as F

from brisk.llm import fingerprints as fp


def _text(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(words))


def _slow(text, scale):
    """One signature, byte by byte."""
    ends = []
    for i in range(len(text)):
        value = int.from_bytes(text[max(0, i - 6) : i + 1], "big") * 0x9E3779B97F4A7C15 % 2**64
        value = (value ^ value >> 32) * 0xD6E8FEB86659FD93 % 2**64
        if value >> 32 < 1 << 32 - scale:
            ends.append(i + 1)
    edges = [0, *ends[: fp.MOST - 1]]
    edges += [len(text)] if edges[-1] < len(text) else []
    return "".join(fp.LETTERS[fp.xxhash.xxh32_intdigest(text[a:b]) & 63] for a, b in zip(edges, edges[1:]))


def test_signatures_equal_a_slow_version(monkeypatch):
    monkeypatch.setattr(fp, "_SLICE", 1000)
    rng = random.Random(5)
    for words in (0, 1, 3, 8, 50, 400, 2000):
        text = _text(rng, words).encode()
        scale, fine, coarse = fp.fingerprint_bytes(text).split(":")
        if text:
            assert (fine, coarse) == (_slow(text, int(scale)), _slow(text, int(scale) + 1))
        assert len(fine) <= fp.MOST


def _brute_likeness(a, b):
    if a == b:
        return 1.0
    (i, *x), (j, *y) = a.split(":"), b.split(":")
    best = 0.0
    for k, s in enumerate(x):
        for m, t in enumerate(y):
            if int(i) + k != int(j) + m or not s or not t:
                continue
            n = min(fp.SHARED, len(s), len(t))
            if any(s[p : p + n] in t for p in range(len(s) - n + 1)):
                row = list(range(len(t) + 1))
                for c, left in enumerate(s, 1):
                    last, row[0] = row[:], c
                    for d, right in enumerate(t, 1):
                        row[d] = min(last[d] + 1, row[d - 1] + 1, last[d - 1] + (left != right))
                best = max(best, 1 - row[-1] / max(len(s), len(t)))
    return best


def test_report(spark):
    rng = random.Random(9)
    rows = []
    for i in range(120):
        text = _text(rng, rng.choice([2, 20, 300, 3000]))
        cut = len(text) - len(text) // 4
        rows.append((i, text, text[:cut] + _text(rng, 900)[: len(text) // 4], (i + 1) % 124))
    rows += [(120, None, "", 121), (121, "", "é", 122), (122, "ha " * 9000, "ha " * 7000 + "hi " * 2000, 0), (123, rows[0][1], None, 500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long").repartition(3)
    found = {r.doc_id: r for r in fp.version_report(df).collect()}
    assert len(found) == len(rows)
    for i, text, edited, after in rows:
        r = found[i]
        assert r.n_chars == len(text or "")
        assert (r.fingerprint, r.edited_fingerprint) == tuple(fp.fingerprint_bytes((t or "").encode()) for t in (text, edited))
        assert abs(r.near_edited - _brute_likeness(r.fingerprint, r.edited_fingerprint)) < 1e-12
        if after == 500:
            assert r.near_next is None
        else:
            assert abs(r.near_next - _brute_likeness(r.fingerprint, found[after].fingerprint)) < 1e-12
        if i < 120 and len(text) > 100:
            assert r.near_edited > 0.4 and r.near_next < 0.3
    assert found[120].near_edited == 1.0 and found[121].near_edited == 0.0 and found[122].near_edited > 0.5
    assert found[123].fingerprint == found[0].fingerprint
    assert fp.version_report(df.where(F.lit(False))).count() == 0
