"""Byte-level BPE encoding and decoding by speculation and verification.

Each distinct word first gets a greedy longest-match split into tokens. A
split is the true BPE result exactly when every two neighbouring tokens are
compatible, that is, merging would not have joined bytes across their border.
That test runs over the pairs of all new words of a batch at once, in numpy.
Only the words that fail it are merged step by step.
"""

from __future__ import annotations

import functools
import json
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwindows.llm.tables import read

#: The split of byte-level BPE vocabularies of this family into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the tokenizer defines it (the separators U+001C to U+001F are not in it).
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: A worker remembers the encodings of the first words it meets, up to so many
#: bytes: frequent words come early. Each also takes WORD_BYTES for its objects.
REMEMBERED_BYTES = 1 << 26
WORD_BYTES = 200
#: Texts are taken together up to about so many characters.
CHARS_AT_ONCE = 500_000
NEVER = np.iinfo(np.int64).max


def _byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary file (its text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = _byte_of_char()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        raw = {t: bytes(to_byte[c] for c in t) for t in vocab if t not in self.special}
        self.bytes_of = {vocab[t]: b for t, b in raw.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.id_of = {b: vocab[t] for t, b in raw.items()}
        # The length of the longest token with these first three bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.id_of:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))

        size = max(self.bytes_of) + 1
        # When merging makes a token (-1: a single byte), and from which two.
        self.born = np.full(size, -1, dtype=np.int64)
        self.left = np.zeros(size, dtype=np.int64)
        self.right = np.zeros(size, dtype=np.int64)
        self.byte_ids = np.array([self.id_of[bytes([b])] for b in range(256)])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        a, b, token = (np.array([vocab[x] for x in side]) for side in zip(*((a, b, a + b) for a, b in merges), strict=True))
        self.token_of_rank = token
        self.born[token], self.left[token], self.right[token] = np.arange(len(merges)), a, b
        self.pair_ranks = np.argsort(a << 32 | b)
        self.pair_keys = (a << 32 | b)[self.pair_ranks]

        pattern = WORDS.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")
        self.words = regex.compile(pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        out, split, length = [], [], 0
        for text in texts:
            split.append(self._split(text))
            length += len(text)
            if length >= CHARS_AT_ONCE:
                out += self._encode_split(split)
                split, length = [], 0
        return out + self._encode_split(split)

    def decode(self, ids: Iterable[bytes]) -> list[str]:
        """The text of each packed id sequence; bytes that are no UTF-8 become U+FFFD."""
        get = self.bytes_of.__getitem__
        return [b"".join(map(get, np.frombuffer(x, "<u4").tolist())).decode("utf-8", "replace") for x in ids]

    def _split(self, text: str) -> list[str]:
        if self.specials is None or not self.specials.search(text):
            return self.words.findall(text)
        parts = self.specials.split(text)
        return [w for p in parts for w in ([p] if p in self.special else self.words.findall(p))]

    def _encode_split(self, texts: list[list[str]]) -> list[bytes]:
        known = self.known
        new = list(set().union(*texts).difference(known))
        known.update(zip(new, self._encode_words(new), strict=True))
        out = [b"".join(map(known.__getitem__, words)) for words in texts]
        size = sum(len(w) + len(known[w]) + WORD_BYTES for w in new)
        if self.remembered + size > REMEMBERED_BYTES:
            for w in new:
                del known[w]
        else:
            self.remembered += size
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        proposals = [[self.special[w]] if w in self.special else self._longest_match(w.encode()) for w in words]
        counts = np.fromiter(map(len, proposals), dtype=np.int64, count=len(proposals))
        tokens = np.fromiter(chain.from_iterable(proposals), dtype=np.int64, count=int(counts.sum()))
        word = np.repeat(np.arange(len(words)), counts)
        inside = np.flatnonzero(word[1:] == word[:-1])
        fits = self.compatible(tokens[inside], tokens[inside + 1])
        failing = np.unique(word[inside[~fits]]).tolist()
        for i, merged in zip(failing, self.merge([words[i].encode() for i in failing]), strict=True):
            proposals[i] = merged
        return [struct.pack(f"<{len(p)}I", *p) for p in proposals]

    def _longest_match(self, word: bytes) -> list[int]:
        get, longest = self.id_of.get, self.longest.get
        if (token := get(word)) is not None:
            return [token]
        out, at, n = [], 0, len(word)
        while at < n:
            end = min(n, at + longest(word[at : at + 3], 2))
            while (token := get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging keeps the border between tokens a and b, for many pairs.

        Goes back in time over the pieces that touched the border: the last
        piece of a and the first of b. A merge of the two pieces would have
        happened if it ranks before each is absorbed by its own token; between
        equal merges the one further left goes first.
        """
        a, b = a.copy(), b.copy()
        a_ends, b_ends = np.full(len(a), NEVER), np.full(len(b), NEVER)
        fits, open_ = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self._ranks(x, y)
            clash = (rank < a_ends[open_]) & (rank <= b_ends[open_]) & (rank < NEVER)
            fits[open_[clash]] = False
            born_x, born_y = self.born[x], self.born[y]
            go = ~clash & ((born_x >= 0) | (born_y >= 0))
            back_a, back_b = go & (born_x > born_y), go & (born_x <= born_y)
            i, j = open_[back_a], open_[back_b]
            a_ends[i], a[i] = born_x[back_a], self.right[x[back_a]]
            b_ends[j], b[j] = born_y[back_b], self.left[y[back_b]]
            open_ = open_[go]
        return fits

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Exact merging of many words at once: in every round each word merges
        its pair of lowest rank, everywhere it stands, leftmost first."""
        out: list[list[int]] = [[] for _ in words]
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(parts):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            rank = np.full(len(parts), NEVER)  # of each part with the one after it
            rank[:-1] = np.where(word[1:] == word[:-1], self._ranks(parts[:-1], parts[1:]), NEVER)
            lowest = np.minimum.reduceat(rank, first)
            length = np.diff(np.r_[first, len(parts)])
            for i in np.flatnonzero(lowest == NEVER):
                out[word[first[i]]] = parts[first[i] : first[i] + length[i]].tolist()
            lowest = np.repeat(lowest, length)
            go = np.flatnonzero((rank == lowest) & (rank < NEVER))
            # In a run of equal tokens every other pair merges.
            run = np.flatnonzero(np.r_[True, np.diff(go) != 1])[: len(go)]
            go = go[(np.arange(len(go)) - np.repeat(run, np.diff(np.r_[run, len(go)]))) % 2 == 0]
            parts[go] = self.token_of_rank[rank[go]]
            keep = lowest < NEVER
            keep[go + 1] = False
            parts, word = parts[keep], word[keep]
        return out

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)


@functools.lru_cache(maxsize=2)
def codec_of(definition: str) -> BytePairCodec:
    """One codec per worker process, so that its known words serve later tasks too."""
    return BytePairCodec(definition)


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: the path given, or the default one in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _definition(spark: SparkSession, path: str | None) -> Broadcast[str]:
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())  # one vocabulary file, a few MB


def _codec_functions(spark: SparkSession, path: str | None):
    definition = _definition(spark, path)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(codec_of(definition.value).encode(t or "" for t in texts), dtype=object)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(codec_of(definition.value).decode(i or b"" for i in ids), dtype=object)

    return encode, decode


def encode_texts(df: DataFrame, text: str = "text", ids: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Adds the token ids of every whole text, packed as little-endian uint32.

    A null text counts as empty and has no tokens. A special token written in
    a text is encoded as that token. An existing column `ids` is replaced.
    """
    encode, _ = _codec_functions(df.sparkSession, tokenizer)
    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, ids: str = "token_ids", text: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """Adds the text of every packed id sequence; null counts as no tokens."""
    _, decode = _codec_functions(df.sparkSession, tokenizer)
    return df.withColumn(text, decode(F.col(ids)))


def code_and_decode(df: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Adds token_ids and decoded, both as above, from one Python worker a task.

    Existing columns of these names are replaced. The decoded text is the given one if
    the vocabulary covers all bytes.
    """
    definition = _definition(df.sparkSession, tokenizer)

    @F.pandas_udf("struct<token_ids: binary, decoded: string>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            codec = codec_of(definition.value)
            ids = codec.encode(t or "" for t in texts)
            yield pd.DataFrame({"token_ids": ids, "decoded": codec.decode(ids)}, dtype=object)

    coded = df.withColumn("_coded", both(F.col(text)))
    return coded.withColumns({c: F.col(f"_coded.{c}") for c in ("token_ids", "decoded")}).drop("_coded")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; one row each with its token count,
    the digest of its ids and the digest of its decoded text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return code_and_decode(docs).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
