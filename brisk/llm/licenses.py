"""Licence notices in documents, found by patience alignment.

A notice is compared word by word with a template. Words that occur once in
both are the anchors; those in the same order on both sides (the longest
increasing subsequence) are kept, and the gaps between them are aligned in the
same way. The share of the template's words that find their place is the
notice's coverage, so notices with changed, missing or added words still count.
The words that name the licence and its version are marked with brackets in the
template. They must all be there, in one piece: "GNU Lesser General Public
License" is no notice of the GNU General Public License.

Only places that could reach the wanted coverage are aligned: those that hold a
marked name. In a template without marks, a notice that covers a share c lacks at
most 1 - c of the words, so it contains one of the template's longest words, just
more than may be lacking.

Short licences are also aligned as whole texts. Where several templates match at
one place, the one with the most words in place tells the licence, so a complete
text counts as such and its opening alone as the notice that it is.

A licence joined to a notice ("under the MIT License or the Apache License 2.0")
counts as well. SPDX-License-Identifier lines need no template; each licence they
list counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm.license_texts import TEXTS
from brisk.session import table_path

COVERAGE = 0.8
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_MARK = re.compile(r"[\[\]]")
_ID = r"[A-Za-z0-9]+(?:[.\-][A-Za-z0-9]+)*\+?"
_SPDX = re.compile(rf"(?i:spdx-license-identifier):[ \t]*(\(*{_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_ID}\)*)*)")
_SPDX_ID = re.compile(rf"(WITH[ \t]+)?({_ID})")
_ANY_VERSION = re.compile(r"(?:-only|-or-later|\+)$", re.IGNORECASE)
#: What stands between a notice and another licence that belongs to it.
_JOINED = re.compile(r"[\s,()\"]*(?:and/or|and|or|/|&)\s*(?:under\s+)?(?:the\s+|an?\s+)?")
#: Words of names that most texts contain, so that they say little about a place.
_FREQUENT = {"under", "the", "of"}

_OPENINGS = ("This work is licensed", "Licensed", "Released", "Distributed")


def _gnu(kind: str, short: str, version: str) -> list[str]:
    """How notices name a version of a GNU licence."""
    name = f"{kind}General Public License"
    return [
        f"under the [GNU {name}, version {version}]",
        f"under the [GNU {name} ({short}), version {version}]",
        f"under [the {name}, version {version}]",
        f"under [version {version} of the GNU {name}]",
        f"under the [GNU {short}, version {version}]",
        f"under the [GNU {kind}GPL, version {version}]",
        f"under [the {short}, version {version}]",
        f"[under {short}, version {version}]",
        f"under the [{short}v{version.removesuffix('.0')}]",
    ]


#: How the terms of Creative Commons licences are written out.
_TERMS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivatives", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": [
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
        "Attribution-Non-Commercial-No Derivatives",
        "Attribution-Noncommercial-No Derivative Works",
    ],
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}


def _creative_commons(terms: str, version: str) -> list[str]:
    """How notices name a version of a Creative Commons licence."""
    out = [f"under [CC {terms} {version}]", f"under a [Creative Commons {terms} {version}] License"]
    for name in _TERMS[terms]:
        out += [
            f"under a [Creative Commons {name} {version}] License",
            f"under a [Creative Commons {name} {version} {_CC_VERSIONS[version]}] License",
            f"under the [Creative Commons {name} License {version}]",
        ]
    return out


#: How notices name a licence after "licensed", by SPDX identifier.
_NAMES = {
    "MIT": ["under the [MIT License]", "under the [MIT (Expat) License]", "under the [MIT/X11 License]"],
    "Apache-2.0": ["under the [Apache License, Version 2.0]", "under the [Apache Software License, Version 2.0]", "under [Apache 2.0]"],
    "GPL-3.0": _gnu("", "GPL", "3.0"),
    "GPL-2.0": _gnu("", "GPL", "2.0"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3.0"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-2.0": _gnu("Library ", "LGPL", "2.0"),
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3.0"),
    "MPL-2.0": ["under the [Mozilla Public License, version 2.0]"],
    "BSD": ["under the [BSD License]", "under the [BSD 3-Clause License]", "under the [BSD 2-Clause License]"],
    "EPL-2.0": ["under the [Eclipse Public License 2.0]", "under the [Eclipse Public License (EPL), version 2.0]", "under [EPL 2.0]"],
    "EPL-1.0": ["under the [Eclipse Public License 1.0]", "under the [Eclipse Public License (EPL), version 1.0]", "under [EPL 1.0]"],
    "BSL-1.0": ["under the [Boost Software License, version 1.0]", "under the [Boost Software License]"],
    "EUPL-1.2": ["under the [European Union Public License, version 1.2]", "under the [EUPL, version 1.2]", "under [EUPL 1.2]"],
    "EUPL-1.1": ["under the [European Union Public License, version 1.1]", "under the [EUPL, version 1.1]", "under [EUPL 1.1]"],
    "ISC": ["under the [ISC License]"],
    "Zlib": ["under the [zlib License]", "under the [zlib/libpng License]"],
    "Unlicense": ["under the [Unlicense]"],
    "CC0-1.0": ["under [CC0 1.0]", "under the [Creative Commons Zero 1.0]", "under the [Creative Commons CC0 1.0]"],
    **{f"CC-{terms}-{version}": _creative_commons(terms, version) for terms in _TERMS for version in _CC_VERSIONS},
}

def _gnu_passages(kind: str, version: str, date: str, years: str) -> list[str]:
    """The headers of files under a GNU licence, and the opening of its text."""
    name = f"GNU {kind}General Public License"
    grant = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return [
        f"{grant} [{name}] as published by the Free Software Foundation, either [version {version} of the License]",
        f"{grant} [{name}] as published by the Free Software Foundation, either [version {version} of the License], "
        "or (at your option) any later version.",
        f"{grant} [{name}, version {version}], as published by the Free Software Foundation.",
        f"[{name} Version {version}], {date} Copyright (C) {years} Free Software Foundation, Inc.",
    ]


#: The texts of GPL-3.0 and AGPL-3.0 name each other here; the passage belongs
#: to the text that it stands in.
_COMBINED = "combine any covered work with a work licensed under version 3 of the [GNU {}General Public License into a single combined work]"

#: Passages that tell the licence by themselves: headers of files and the
#: openings of the licences' texts.
_PASSAGES = {
    "Apache-2.0": [
        "[Apache License Version 2.0], January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution",
    ],
    "GPL-3.0": [*_gnu_passages("", "3.0", "29 June 2007", "2007"), _COMBINED.format("Affero ")],
    "GPL-2.0": _gnu_passages("", "2.0", "June 1991", "1989, 1991"),
    "LGPL-3.0": _gnu_passages("Lesser ", "3.0", "29 June 2007", "2007"),
    "LGPL-2.1": _gnu_passages("Lesser ", "2.1", "February 1999", "1991, 1999"),
    "LGPL-2.0": _gnu_passages("Library ", "2.0", "June 1991", "1991"),
    "AGPL-3.0": [*_gnu_passages("Affero ", "3.0", "19 November 2007", "2007"), _COMBINED.format("")],
    "CC0-1.0": [
        "Creative Commons Legal Code [CC0 1.0 Universal] Creative Commons Corporation is not a law firm and does not provide legal services.",
    ],
    **{
        f"CC-{terms}-4.0": [
            f"[Creative Commons {names[0]} 4.0 International Public License] By exercising the Licensed Rights (defined below), "
            "You accept and agree to be bound by the terms and conditions",
        ]
        for terms, names in _TERMS.items()
    },
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "[is MIT licensed]",
        *[f"[{word} under MIT]" for word in ("licensed", "released", "distributed")],
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
        '[Mozilla Public License Version 2.0] 1. Definitions 1.1. "Contributor" means each individual or legal entity',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": ["This is [free and unencumbered software released into the public domain]."],
}

#: Notices and texts by SPDX identifier, with the words that name the licence in brackets.
NOTICES = {
    license: [
        *[f"{opening} {name}." for name in _NAMES.get(license, []) for opening in _OPENINGS],
        *_PASSAGES.get(license, []),
        *[text for name, text in TEXTS.items() if name == license],
    ]
    for license in {**_NAMES, **_PASSAGES, **TEXTS}
}


def _words(text: str) -> list[tuple[int, int, str]]:
    """Start, stop and plain form of the words of a lower-case text. Versions
    read the same however they are written: "version 2.0", "v2" and "2"."""
    out = []
    for m in _WORD.finditer(text):
        word = m[0]
        if word[0] == "v" and word[1:2].isdigit():
            word = word[1:]
        if word not in ("v", "version"):
            out.append((m.start(), m.end(), word.removesuffix(".0")))
    return out


_SPELLING = {name.lower(): name for name in NOTICES}


def _identifiers(text: str) -> list[dict]:
    """The licences in SPDX-License-Identifier lines; "only" and "or later" are
    left out of their names, as for other notices."""
    hits = []
    for line in _SPDX.finditer(text):
        start = line.start()  # the first licence's place includes the label
        for m in _SPDX_ID.finditer(text, line.start(1), line.end(1)):
            name = _ANY_VERSION.sub("", m[2])
            if m[1] or name in ("AND", "OR", "NONE", "NOASSERTION"):  # an exception is no licence
                continue
            hits.append({"license": _SPELLING.get(name.lower(), name), "coverage": 1.0, "start": m.start(2) if start is None else start, "stop": m.end(), "place": (m.start(2), m.end()), "matched": 0})
            start = None
    return hits


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which the words of ``text`` and ``template`` are
    matched, increasing on both sides."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        where = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here[w] == 1}
        anchors = _increasing([(i, where[w]) for i, w in enumerate(text[a:b], a) if w in where])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` whose second values increase."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [value], [i]
    out, at = [], piles[-1] if piles else -1
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


def _continued(text: str, hits: list[dict], names: set[tuple[int, int, str, int]]) -> list[dict]:
    """The licence names that are joined to a notice, or to a name joined to one."""
    ends, out = sorted(h["stop"] for h in hits), []
    for start, stop, name, size in sorted(names):
        at = bisect_right(ends, start) - 1
        if at >= 0 and _JOINED.fullmatch(text, ends[at], start):
            insort(ends, stop)
            out.append({"license": name, "coverage": 1.0, "start": start, "stop": stop, "place": (start, stop), "matched": size})
    return out


class Scanner:
    """Finds the notices of ``notices`` (name to texts) in a text."""

    def __init__(self, notices: dict[str, list[str]], coverage: float):
        self.coverage = coverage
        self.templates: list[tuple[str, list[str], list[tuple[int, int]]]] = []  # name, words, marked ranges
        self.seeds: dict[str, list[tuple[int, int, int, int]]] = {}  # word to (template, its position, range it stands for)
        for t, (name, text) in enumerate((name, text) for name, texts in notices.items() for text in texts):
            words: list[str] = []
            marked = []
            for i, part in enumerate(_MARK.split(text.lower().replace("licence", "license"))):
                new = [w for _, _, w in _words(part)]
                if i % 2 and new:
                    marked.append((len(words), len(words) + len(new)))
                words += new
            self.templates.append((name, words, marked))
            if marked:
                seeds = [(max(range(*marked[0]), key=lambda i: (words[i] not in _FREQUENT, len(words[i]))), *marked[0])]
            else:
                lacking = int(len(words) * (1 - coverage) + 1e-9)
                seeds = [(i, i, i + 1) for i in sorted(range(len(words)), key=lambda i: -len(words[i]))[: lacking + 1]]
            for i, a, b in seeds:
                self.seeds.setdefault(words[i], []).append((t, i, a, b))
        self.found = ahocorasick.Automaton()
        for word in self.seeds:
            self.found.add_word(word, len(word))
        self.found.make_automaton()

    def _aligned(self, words: list[str], start: int, t: int, a: int, b: int) -> list[tuple[int, int]]:
        """Matched positions of ``words`` and template ``t``, whose range from
        ``a`` to ``b`` stands at ``start``; none if marked words are missing."""
        _, template, marked = self.templates[t]
        slack, stop = len(template) // 4 + 1, start + b - a
        first = max(0, start - a - slack)
        pairs = [(first + i, j) for i, j in align(words[first:start], template[:a])]
        pairs += zip(range(start, stop), range(a, b), strict=True)
        pairs += [(stop + i, b + j) for i, j in align(words[stop : stop + len(template) - b + slack], template[b:])]
        where = {j: i for i, j in pairs}
        whole = all(where.get(j) == where.get(c, -len(words)) + j - c for c, d in marked for j in range(c, d))
        return pairs if whole else []

    def scan(self, text: str) -> list[dict]:
        """Notices as license, coverage, and start and stop in characters. Of
        those whose names overlap (without a marked name: which overlap), the one
        with the most words in place stays, then the one with the highest coverage.
        Notices of two licences can share their opening words."""
        lower = text.lower()
        if len(lower) != len(text):  # a letter with a longer lower case would shift what follows
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        lower = lower.replace("licence", "license")
        identified = _identifiers(text) if "spdx-license-identifier:" in lower else []
        starts = (end - size + 1 for end, size in self.found.iter(lower))
        if not any(at == 0 or lower[at].isdigit() or not "a" <= lower[at - 1] <= "z" for at in starts):
            return identified  # no word begins like a seed
        spots = _words(lower)
        words, hits, done = [w for _, _, w in spots], identified, {}
        names = set()  # places of names without a notice around them
        for at, word in enumerate(words):
            for t, i, a, b in self.seeds.get(word, ()):
                name, template, marked = self.templates[t]
                start = at - i + a
                if at < done.get(t, 0) or start < 0 or words[start : start + b - a] != template[a:b]:
                    continue
                pairs = self._aligned(words, start, t, a, b)
                covered = len(pairs) / len(template)
                if covered >= self.coverage:
                    first, last = pairs[0][0], pairs[-1][0]
                    done[t] = last + 1
                    named = [i for i, j in pairs if marked and marked[0][0] <= j < marked[-1][1]] or [first, last]
                    place = spots[named[0]][0], spots[named[-1]][1]
                    hits.append({"license": name, "coverage": covered, "start": spots[first][0], "stop": spots[last][1], "place": place, "matched": len(pairs)})
                elif pairs and len(marked) == 1:
                    names.add((spots[start][0], spots[start + b - a - 1][1], name, b - a))
        hits += _continued(lower, hits, names)
        kept: list[dict] = []
        for hit in sorted(hits, key=lambda h: (-h["matched"], -h["coverage"], h["start"] - h["stop"], h["start"], h["license"])):
            if all(hit["place"][1] <= k["place"][0] or hit["place"][0] >= k["place"][1] for k in kept):
                kept.append(hit)
        return sorted(kept, key=lambda h: h["place"])


_FOUND = "array<struct<license: string, coverage: double, start: int, stop: int>>"


def find_notices(
    df: DataFrame, notices: dict[str, list[str]] = NOTICES, coverage: float = COVERAGE, text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Rows (row, notices): every row of ``df`` as a struct of its columns (or
    those in ``carry``) and the licence notices in its text, in order; none for
    a null or empty text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, coverage)
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())])
        for batch in batches:
            found = [[{f.name: notice[f.name] for f in kind} for notice in scanner.scan(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(kind))], names=["row", "notices"])

    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in carry or df.columns]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(task, f"row {rows.schema['row'].dataType.simpleString()}, notices {_FOUND}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, with each notice's place and
    coverage."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    names = F.array_sort(F.array_distinct("notices.license"))
    return find_notices(docs, carry=["doc_id"]).select("row.doc_id", names.alias("licenses"), "notices")
