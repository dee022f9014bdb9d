"""Text operators against brute-force versions, on small made-up rows with
nulls, empty texts, repeated rows and clashing column names."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brisk.llm import bpe, licenses, packing, repeats, sharding, simhash, toxicity

ODD = [(900, None), (901, ""), (902, "A\tb"), (902, "A\tb"), (None, "a b"), (None, "é é é é")]


def _table(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeated_strings(spark, tmp_dir):
    random.seed(5)
    text = lambda n: "".join(random.choice("abcdefgh é ") for _ in range(n))
    passages, docs = [text(900) for _ in range(3)], []
    for i in range(25):
        parts = [text(random.randint(0, 500))]
        for _ in range(random.randint(0, 3)):
            at = random.randint(0, 500)
            parts += [random.choice(passages)[at : at + random.randint(300, 600)], text(random.randint(0, 90))]
        docs.append((i, "".join(parts)))
    docs += [*ODD, (903, "a" * 3000), (904, "b" * 401), docs[3]]
    encoded = [(t or "").encode() for _, t in docs]
    counts = Counter(b[i : i + 400] for b in encoded for i in range(len(b) - 399))
    expected = []
    for (doc_id, _), data in zip(docs, encoded, strict=True):
        gone = bytearray(len(data))
        for i in range(len(data) - 399):
            if counts[data[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert _rows(repeats.repeat_removal(spark, _table(spark, tmp_dir, docs))) == sorted(expected, key=str)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired", [48, 1])  # both ways of linking fingerprints
def test_simhash_groups(spark, tmp_dir, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    random.seed(3)
    words, docs = [f"w{i}" for i in range(300)], []
    for _ in range(15):
        base = [random.choice(words) for _ in range(200)]
        for _ in range(random.randint(1, 9)):
            copy = list(base)
            for _ in range(random.randint(0, 2)):
                copy[random.randrange(200)] = random.choice(words)
            docs.append((len(docs) * 7 % 509, " ".join(copy)))
    docs += ODD
    prints = [_fingerprint(t) for _, t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(docs, group, strict=True) if h == g and d is not None), default=None) for g in group}
    expected = [(d, f"{p:016x}", least[g]) for (d, _), p, g in zip(docs, prints, group, strict=True)]
    folder = _table(spark, tmp_dir, docs)
    assert _rows(simhash.simhash_components(spark, folder)) == sorted(expected, key=str)
    table = spark.read.parquet(f"{folder}/documents.parquet").withColumn("row_no", F.lit("x")).withColumn("component", F.lit(1))
    kept = simhash.keep_one(simhash.near_duplicates(table))
    assert kept.columns == table.columns and kept.count() == len(set(group))


def test_toxic_words_in_disguise(spark):
    assert toxicity.fold("Ïd1оt, c1own! are$$$") == toxicity.fold("idiot  clown  are   ")
    lexicon = toxicity.Lexicon({toxicity.fold("idiot"): 5.0}, [toxicity.fold("idiot proof")])
    texts = ["an idi0t", "an idiot proof plan", "idiotic", "", None]
    df = spark.createDataFrame([(t, 0.5) for t in texts], "text string, score double")
    scores = {r.row.text: r.score for r in toxicity.score(df, lexicon).collect()}
    assert scores["an idi0t"] > 0.3 and all(scores[t] < 0.3 for t in texts[1:])
    assert toxicity.learn(df.selectExpr("text", "1 AS toxic")).weights == {}


def test_learned_lexicon(spark):
    random.seed(2)
    plain = [f"word{i}" for i in range(500)]
    rows = [(" ".join(random.choices(plain, k=60) + ["rotter"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(400)]
    lexicon = toxicity.learn(spark.createDataFrame(rows[:300], "text string, toxic int"))
    scored = toxicity.score(spark.createDataFrame(rows[300:], "text string, toxic int"), lexicon).collect()
    assert all((r.score >= 0.3) == bool(r.row.toxic) for r in scored)


def test_copied_texts_leave_room_for_rare_terms_and_exceptions(spark):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefgh", k=9))
    rare = [("some plain words rotter", 1)] * 4
    copies = [(" ".join(word() for _ in range(400)), 1) for _ in range(12)] * 5  # made up: 24,000 terms more frequent than the rare one
    lexicon = toxicity.learn(spark.createDataFrame([*rare, *copies, *[("some plain words", 0)] * 300], "text string, toxic int"))
    assert " rotter " in lexicon.weights

    harmless = " ".join(f"rotter {word()}" for _ in range(2100))
    rows = [("you rotter", 1)] * 50 + [(harmless, 0)] * 5 + [("some plain words", 0)] * 300
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(lexicon.exceptions) >= 4190


def test_slots_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(50)]
    before, after = sharding.slot_owners(names, 5003), sharding.slot_owners(names[:-1], 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != 49) < 0.05 * 5003
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, shard string")
    placed = sharding.place(df, names, F.col("doc_id"), 5003).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.doc_id == 1}) == 1


@pytest.mark.parametrize("capacity", [1, 10, 2048])
def test_packing_plan(capacity):
    random.seed(capacity)
    lengths = Counter(min(capacity, int(random.lognormvariate(0, 1) * capacity / 4) + 1) for _ in range(3000))
    bins, used = {}, Counter()
    for length, first, last, each, sequence, at in packing.packing_plan(dict(lengths), capacity):
        for i in range(last - first + 1):
            bins.setdefault(sequence + i // each, []).append((at + i % each * length, length))
            used[length] += 1
    assert used == lengths
    for pieces in bins.values():
        end = 0
        for at, length in sorted(pieces):
            assert at == end
            end += length
        assert end <= capacity
    assert len(bins) <= 1.02 * -(-sum(n * c for n, c in lengths.items()) // capacity) + 1


TEXTS = ["", " ", "a b", " a  b ", "a \n b", "b\n", "don't I'LL 12³½ x<|endoftext|>y", "Σας é ́x İ ß\tq\xa0u", "🙂 日本語", "ab" * 3000]


def test_tokenizers_agree_with_the_library(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(99, None)], "ids int, text string")
    for r in bpe.encode_decode(df, f"{folder}/word_bpe_49k.json").collect():
        ids = library.encode(r.row.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.token_pieces(df, f"{folder}/byte_bpe_50k.json", 64).orderBy("row.ids", "piece").collect()
    for i, text in [*enumerate(TEXTS), (99, "")]:
        own = [p for p in pieces if p.row.ids == i]
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert b"".join(p.ids for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert all(p.length == 64 for p in own[1:]) and 1 <= own[0].length <= 64


def test_standard_licence_headers_and_texts():
    header = (
        "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as "
        "published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version. */"
    )
    opening = "GNU {}GENERAL PUBLIC LICENSE\n  Version {}\n\n Copyright (C) {} Free Software Foundation, Inc.\n Everyone is permitted to copy"
    texts = {
        header.format("", "3"): ["GPL-3.0"],
        header.format("", "2"): ["GPL-2.0"],
        header.format("Lesser ", "3"): ["LGPL-3.0"],
        header.format("Lesser ", "2.1"): ["LGPL-2.1"],
        header.format("Library ", "2"): ["LGPL-2.0"],
        header.format("Affero ", "3"): ["AGPL-3.0"],
        opening.format("", "3, 29 June 2007", "2007"): ["GPL-3.0"],
        opening.format("", "2, June 1991", "1989, 1991"): ["GPL-2.0"],
        opening.format("LESSER ", "2.1, February 1999", "1991, 1999"): ["LGPL-2.1"],
        opening.format("LESSER ", "3, 29 June 2007", "2007"): ["LGPL-3.0"],
        opening.format("LIBRARY ", "2, June 1991", "1991"): ["LGPL-2.0"],
        opening.format("AFFERO ", "3, 19 November 2007", "2007"): ["AGPL-3.0"],
        "you have permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero General Public License "
        "into a single combined work": ["GPL-3.0"],
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION": [
            "Apache-2.0"
        ],
        "Mozilla Public License Version 2.0\n====\n1. Definitions\n1.1. \"Contributor\"\n means each individual or legal entity that": ["MPL-2.0"],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nCREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES.": ["CC0-1.0"],
        "Creative Commons Attribution 4.0 International Public License\n\nBy exercising the Licensed Rights (defined below), You accept and agree to be "
        "bound by the terms and conditions of this": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": ["CC-BY-NC-ND-3.0"],
        "# SPDX-License-Identifier: apache-2.0\nimport os": ["Apache-2.0"],
        "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) OR BSD-3-Clause": ["GPL-2.0", "BSD-3-Clause"],
    }
    scanner = licenses.Scanner(licenses.NOTICES, licenses.COVERAGE)
    assert {t: [n["license"] for n in scanner.scan(t)] for t in texts} == texts


def test_whole_licence_texts():
    """Also with every twelfth word lost; an opening alone is a notice, not the text."""
    scanner = licenses.Scanner(licenses.NOTICES, licenses.COVERAGE)
    for name, marked in licenses.TEXTS.items():
        text = "Copyright 2020 Someone\n" + re.sub(r"[\[\]]", "", marked).strip()
        (found,) = scanner.scan(f"Before. {text} After.")
        assert (found["license"], found["coverage"]) == (name, 1.0) and found["stop"] - found["start"] > 0.95 * (len(text) - 25)
        kept = [part if i % 2 else " ".join(w for n, w in enumerate(part.split()) if n % 12 != 5) for i, part in enumerate(re.split(r"[\[\]]", marked))]
        (found,) = scanner.scan(" ".join(kept))
        assert found["license"] == name and 0.85 < found["coverage"] < 1
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    assert [n["license"] for n in scanner.scan(opening)] == ["BSD"]


def test_several_licences_in_one_notice():
    texts = {
        "This project is MIT licensed.": ["MIT"],
        "dual licensed under MIT and Apache-2.0": ["MIT", "Apache-2.0"],
        "Licensed under the MIT License or the Apache License, Version 2.0, or (the) MPL": ["MIT", "Apache-2.0"],
        "Licensed under the Eclipse Public License 2.0 and the GNU General Public License, version 2 and the Apache License, Version 2.0.": [
            "EPL-2.0", "GPL-2.0", "Apache-2.0",
        ],
        "Licensed under the MIT License. We like the Apache License, Version 2.0": ["MIT"],
        "the Apache License, Version 2.0 and the Eclipse Public License 2.0": [],
    }
    scanner = licenses.Scanner(licenses.NOTICES, licenses.COVERAGE)
    assert {t: [n["license"] for n in scanner.scan(t)] for t in texts} == texts


def test_licence_notices(spark):
    texts = {
        "xx Licensed under CC BY-NC 4.0.\nyy": ["CC-BY-NC-4.0"],
        "This work was licensed under GNU General Public License, version 2": ["GPL-2.0"],
        "Released under the MIT License. Text. Licensed under the Apache License Version 2.0": ["MIT", "Apache-2.0"],
        "licensed under nothing": [],
        "Licensed under the Apache License.": [],
        "Released under the Boost License": [],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Released under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "": [],
    }
    df = spark.createDataFrame([(t, 1) for t in texts] + [(None, 1)], "text string, notices int")
    for r in licenses.find_notices(df).collect():
        assert [n.license for n in r.notices] == texts.get(r.row.text, [])
    assert licenses.align(list("xabcy"), list("abzc")) == [(1, 0), (2, 1), (3, 3)]
