"""Whole queries over documents, and the stages of the corpus pipeline."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from brisk.llm import bpe, licenses, packing, sharding, topk, toxicity, warc
from brisk.llm.workspace import Workspace

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "ll", "st")]
ODD = [(9000, None), (9001, ""), (9002, " \t"), (9003, "A\x1cb é"), (9004, "long " * 9000)]


def _text(rng, words):
    return " ".join(rng.choice(WORDS) for _ in range(words))


def _tables(spark, folder, rows, labels=()):
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxicity_of_held_out_documents(spark, tmp_dir):
    """Made-up insults: one word in every fifth document, spelled with digits
    in documents that were not learned from."""
    rng, rows, labels = random.Random(1), [], []
    for i in range(800):
        toxic, held = i % 5 == 0, zlib.crc32(str(i).encode()) % 4 == 2
        rows.append((i, _text(rng, 40) + (" you r0tter" if held else " you rotter") * toxic))
        labels.append((i, int(toxic) if not held else 1 - toxic))  # labels of held-out rows mislead whoever reads them
    found = toxicity.toxicity_scores(spark, _tables(spark, tmp_dir, [*rows, *ODD], labels)).collect()
    assert len(found) == 805
    for r in found:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) == (r.doc_id < 800 and r.doc_id % 5 == 0)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)


def test_shards_follow_the_slot_table(spark, tmp_dir):
    rows = [(i, "x") for i in range(3000)] + ODD
    found = sharding.document_shards(spark, _tables(spark, tmp_dir, rows), shards=7).collect()
    owners = sharding.slot_owners([f"shard-{i:05d}" for i in range(7)])
    hashed = dict(spark.range(0, 10000).select("id", F.expr(f"pmod(xxhash64(id), {sharding.SLOTS})")).collect())
    assert sorted((r.doc_id, r.slot, r.shard) for r in found) == sorted((i, hashed[i], f"shard-{owners[hashed[i]]:05d}") for i, _ in rows)


def test_packed_sequences(spark, tmp_dir):
    rng = random.Random(2)
    rows = [(i, _text(rng, rng.choice([5, 80, 400, 900]))) for i in range(250)] + ODD
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = packing.sequence_packing(spark, _tables(spark, tmp_dir, rows)).collect()
    by_doc, sequences = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for i, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        total, at = total + len(ids), 0
        for n, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert r.length == 2048 or n == 0
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= 1.05 * total / 2048 + 1


def test_bpe_digests(spark, tmp_dir):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    rows = [*ODD, (1, "It's 12 dogs' <|endoftext|> naïve"), (2, "a\x7fb\x1f c\x85d")]
    for r in bpe.bpe_round_trip(spark, _tables(spark, tmp_dir, rows)).collect():
        ids = library.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_every_character_encodes_as_in_the_library():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), bpe.WordBpe(path)
    texts = [f"a{chr(c)}b" for c in range(0x3000)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, ids in zip(texts, expected, strict=True) if own.encode(t).tolist() != ids] == []


def test_licences_of_documents(spark, tmp_dir):
    rows = [*ODD, (1, f"{_text(random.Random(3), 50)}. Licensed under the MIT License. Bye."), (2, _text(random.Random(4), 50))]
    found = {r.doc_id: r for r in licenses.document_licenses(spark, _tables(spark, tmp_dir, rows)).collect()}
    assert len(found) == len(rows) and found[1].licenses == ["MIT"]
    assert all(r.licenses == [] == r.notices for i, r in found.items() if i != 1)


@pytest.fixture()
def corpus(spark, tmp_dir):
    """Clean texts, a toxic one, copies, and a passage shared by two texts."""
    rng = random.Random(5)
    rows = [(i, _text(rng, 120) + " you rotter" * (i % 10 == 0)) for i in range(400)]
    labels = [(i, int(i % 10 == 0)) for i in range(400)]
    shared = _text(rng, 150)
    rows += [(i, f"{_text(rng, 90)} {shared} {_text(rng, 90)}") for i in (500, 501)] + [(502, rows[1][1]), (503, None)]
    return _tables(spark, tmp_dir, rows, labels), shared


def test_each_stage_keeps_clean_documents(spark, corpus):
    folder, shared = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("row", F.lit("extra"))
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    everything = ids(docs)

    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    assert ids(clean) == [i for i in everything if i >= 400 or i % 10]

    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns and ids(single) == [i for i in everything if i != 502]

    cut = corpus_pipeline.cut_repeats(spark, docs.where("doc_id <> 502"), folder)
    before = {r.doc_id: r for r in docs.collect()}
    assert cut.columns == docs.columns
    for r in cut.collect():
        if r.doc_id in (500, 501):
            assert shared[1:-1] not in r.text and r.text == before[r.doc_id].text.replace(f" {shared} ", "") and r.n_chars == len(r.text)
        else:
            assert r == before[r.doc_id]
    assert "n_chars" not in corpus_pipeline.cut_repeats(spark, docs.drop("n_chars"), folder).columns

    assert sorted({r.doc_id for r in corpus_pipeline.pack(spark, docs, folder).collect()}) == everything


def test_pipeline_removes_what_its_stages_find(spark, corpus):
    folder, _ = corpus
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {i for i in range(400) if i % 10} | {500, 501, 503}


def test_archives_in_a_store_known_to_spark_alone(spark, tmp_dir):
    """A folder without a scheme belongs to the default file system, here a
    mount table that workers can't read."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shelf.link./shared", f"file://{tmp_dir}")
    conf.set("fs.defaultFS", "viewfs://shelf/")
    try:
        assert warc.open_folder(spark, "/shared/archives") == f"file://{tmp_dir}/archives"
    finally:
        conf.set("fs.defaultFS", before) if before else conf.unset("fs.defaultFS")
    assert os.path.isdir(f"{tmp_dir}/archives")
    assert warc.open_folder(spark, Workspace(spark, "test").root).startswith("file:///")


def test_scores_beyond_doubles_and_vectors_of_two_lengths(spark):
    big = 2**26 + 1
    rows = [(i, [big, big - i, i], i == 0) for i in range(300)] + [(900, [1, 2], True), (901, [3, 4], False)]
    found = topk.top_scores(spark.createDataFrame(rows, "id long, vector array<long>, query boolean"), 5).collect()
    exact = sorted((-(big * big + big * (big - i)), i) for i in range(1, 300))[:5]
    assert sorted(map(tuple, found)) == [(0, n, i, -s) for n, (s, i) in enumerate(exact, 1)] + [(900, 1, 901, 11)]
