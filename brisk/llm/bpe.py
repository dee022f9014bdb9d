"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Which merge comes next is kept in a segment tree over the ranks of adjacent
pairs: its root is the leftmost pair of the lowest rank, and a merge updates
the few leaves it touches, each in logarithmic time. A word of any length is
thus encoded in n log n steps.

Words repeat, so a worker remembers a bounded number of encoded chunks
(stretches of text between spaces). Splitting at spaces changes nothing: the
tokenizers this module accepts drop white space before merging.
"""

from __future__ import annotations

import json
import os
import re
import weakref
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brisk.session import table_path

#: Encoded chunks that a worker remembers.
REMEMBERED = 1 << 19
#: The same words as the file's split pattern finds in lower-cased text, where
#: that has no character beyond the Latin blocks; the digits that Python does
#: not count as such are listed.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+")
_BEYOND_LATIN = "\u0250"
_NONE = 1 << 62


def merge(ids: list[int], pairs: dict[int, tuple[int, int]]) -> list[int]:
    """Apply the merges ``pairs`` (see :func:`pair_key`; to rank and merged id)
    to ``ids``, always the leftmost of the lowest rank, until none is left."""
    n = len(ids)
    if n < 2:
        return ids
    size, find = 1 << (n - 2).bit_length(), pairs.get
    tree = [_NONE] * (2 * size)
    at = size
    for left, right in pairwise(ids):
        if found := find(left << 32 | right):
            tree[at] = found[0] * n + at - size
        at += 1
    for at in range(size - 1, 0, -1):
        left, right = tree[2 * at], tree[2 * at + 1]
        tree[at] = left if left < right else right
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while (root := tree[1]) < _NONE:
        left = root % n
        gone = after[left]
        right = after[left] = after[gone]
        token = ids[left] = find(ids[left] << 32 | ids[gone])[1]
        ids[gone] = -1
        changed = [(gone, _NONE), (left, _NONE)]
        if right < n:
            before[right] = left
            if found := find(token << 32 | ids[right]):
                changed[1] = (left, found[0] * n + left)
        if (leaf := before[left]) >= 0:
            found = find(ids[leaf] << 32 | token)
            changed.append((leaf, found[0] * n + leaf if found else _NONE))
        for leaf, value in changed:
            at = leaf + size
            if leaf == n - 1 or tree[at] == value:
                continue
            tree[at] = value
            while at > 1:
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
                if tree[at] == value:
                    break
                tree[at] = value
    return [i for i in ids if i >= 0]


def pair_key(left: int, right: int) -> int:
    return left << 32 | right


class WordBpe:
    """Encoder and decoder for a tokenizer file whose pre-tokenizer drops white
    space. Normalising and splitting into words are the file's own; merging
    and decoding are done here."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.library = spec["model"], Tokenizer.from_file(path)
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.pairs = {pair_key(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)")
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        # bytes that are no printable character stand for one beyond U+0100
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self._letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        own = weakref.proxy(self)  # so that the memory goes with the encoder, at the end of a task
        self.chunk = lru_cache(REMEMBERED)(partial(WordBpe._chunk, own))
        self.word = lru_cache(REMEMBERED)(partial(WordBpe._word, own))

    def _word(self, word: str) -> bytes:
        symbols = [*word[:-1], word[-1] + self.suffix]
        return np.array(merge([self.vocab[s] for s in symbols if s in self.vocab], self.pairs), np.int32).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if chunk and max(chunk) < _BEYOND_LATIN and "<|" not in chunk and "\x1f" < min(chunk) and "\x7f" not in chunk and "\x85" not in chunk:
            words = _WORDS.findall(chunk.lower())
            if chunk.isascii():
                return b"".join(map(self.word, words))
            return b"".join([self.word(w.encode().decode("latin-1").translate(self._letters)) for w in words])
        out = []
        for part in self._specials.split(chunk):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                out.extend(self.word(w) for w, _ in words)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.chunk, text.replace("\n", " ").split(" "))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by spaces, as a tokenizer file without a decoder has it."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _encode(path: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(path)
        for batch in batches:
            column, at = batch.column("text"), 0
            while at < batch.num_rows:  # so many texts at a time that the ids stay small
                ids, texts, size, start = [], [], 0, at
                while at < batch.num_rows and size < 1 << 22:
                    ids.append(bpe.encode(column[at].as_py()))
                    texts.append(bpe.decode(ids[-1]))
                    size, at = size + len(ids[-1]), at + 1
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                arrays = [
                    batch.column("row").slice(start, at - start),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                    pa.array(texts, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=["row", "ids", "decoded"])

    return task


def encode_decode(df: DataFrame, tokenizer: str, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Rows (row, ids, decoded): every row of ``df`` as a struct of its columns
    (or those in ``carry``), the token ids of its whole text by the tokenizer
    file at ``tokenizer``, without added special tokens, and the text that
    these ids decode to. A null text counts as empty and has no ids."""
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or df.columns]).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_encode(tokenizer), f"row {kind}, ids array<int>, decoded string")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    they decode to, for comparing vocabularies and encoders across runs."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_decode(docs, path, carry=["doc_id"]).select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
