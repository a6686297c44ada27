"""Byte-level BPE: texts to token ids and back, as the tiktoken library encodes ordinary text.

A split pattern cuts a text into words, and each is merged on its own: the adjacent pair
with the lowest rank first, and of equal ranks the leftmost. A segment tree over the byte
positions of a word holds the rank of the pair that starts at each, so its root is always the
next merge. A merge changes three positions (the part itself, the one it swallows and its live
neighbour to the left), each in logarithmic time. The words that are new to a worker are merged
side by side, one merge of each at a time, so that numpy does the work.

Workers keep the ids of the words they have met; nothing is shuffled.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.workers import once_per_worker, text_parts

#: How the public rank files of this kind expect texts to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of the words that a worker remembers, and of the texts it encodes at a time.
CACHE_CHARACTERS = 8_000_000
PART_CHARACTERS = 1_000_000

#: Byte positions whose trees are merged side by side.
FOREST_POSITIONS = 2**18

_NO_PAIR = (2**31 - 1) << 32
_UNASSIGNED = ""


def read_ranks(file: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 and rank on each line), which are also the ranks of their merges."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def newer_characters() -> str:
    """The characters that the split pattern would read by a later Unicode version than the library does."""
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([value]): value for value in range(256)}
    assigned = tiktoken.Encoding("assigned", pat_str=r"\P{Cn}+", mergeable_ranks=single, special_tokens={})
    known = set(bytes(assigned.encode_ordinary(everything)).decode())
    return "".join(c for c in regex.sub(r"\p{Cn}+", "", everything) if c not in known)


class Merges:
    """The merges of a vocabulary, for many words side by side."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if token[:cut] in ranks and token[cut:] in ranks:
                    pairs[ranks[token[:cut]] << 32 | ranks[token[cut:]]] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.rank_of = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The ranks of adjacent tokens, with ``place`` below them: of equal ranks the leftmost is least."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at] << 32 | place, _NO_PAIR)

    def of(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The packed token ids of each different word."""
        done = {word: np.array([self.ranks[word]], "<u4").tobytes() for word in words if word in self.ranks}
        rest = sorted((word for word in words if word not in done), key=len)
        start = 0
        while start < len(rest):
            depth = (len(rest[start]) - 1).bit_length()
            same = max(1, FOREST_POSITIONS >> depth)
            stop = start + 1
            while stop < len(rest) and stop - start < same and len(rest[stop]) <= 1 << depth:
                stop += 1
            done.update(zip(rest[start:stop], self._merged(rest[start:stop], depth), strict=True))
            start = stop
        return done

    def _merged(self, words: list[bytes], depth: int) -> list[bytes]:
        """The packed token ids of words with at most 2**depth bytes, each in a tree with that many leaves."""
        leaves = 1 << depth
        stride = leaves + 1  # an empty position behind each word has token -1, which pairs with none
        sizes = np.array([len(word) for word in words])
        inside = np.arange(stride) < sizes[:, None]
        token = np.full(len(words) * stride, -1, np.int64)
        token[inside.ravel()] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.arange(1, len(token) + 1)
        before = np.arange(-1, len(token))
        live = inside.ravel()
        tree = np.full((len(words), 2 * leaves), _NO_PAIR)
        place = np.broadcast_to(np.arange(leaves), (len(words), leaves))
        tokens = token.reshape(-1, stride)
        tree[:, leaves:] = self.rank(tokens[:, :-1], tokens[:, 1:], place)
        for level in reversed(range(depth)):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, 0::2], below[:, 1::2])
        tree = tree.ravel()
        first, root = np.arange(len(words)) * stride, np.arange(len(words)) * 2 * leaves
        while True:
            least = tree[root + 1]
            more = least < _NO_PAIR
            if not more.all():
                first, root, least = first[more], root[more], least[more]
            if not len(root):
                break
            part = first + (least & 0xFFFFFFFF)
            swallowed = after[part]
            end = after[swallowed]
            token[part], after[part], before[end], live[swallowed] = least >> 32, end, part, False
            left = np.maximum(before[part], first)  # the part itself if none is before it
            changed = np.concatenate([swallowed, part, left])
            node = changed - np.tile(first, 3)
            pair = np.concatenate([part, left])
            ranks = self.rank(token[pair], token[after[pair]], node[len(part) :])
            node += leaves
            trees = np.tile(root, 3)
            tree[trees + node] = np.concatenate([np.full(len(part), _NO_PAIR), ranks])
            for _ in range(depth):
                children = trees + (node & ~1)
                node >>= 1
                tree[trees + node] = np.minimum(tree[children], tree[children + 1])
        counts = live.reshape(-1, stride).sum(axis=1)
        stops = (4 * np.cumsum(counts)).tolist()
        packed = token[live].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]


class BytePairEncoder:
    """Encodes texts and remembers the ids of their words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, newer: str) -> None:
        self.merges = Merges(ranks)
        self.token_of = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.newer = dict.fromkeys(map(ord, newer), _UNASSIGNED)
        self.newer_characters = frozenset(newer)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def words(self, text: str) -> list[str]:
        """The parts of a text that are merged on their own."""
        if text.isascii() or self.newer_characters.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[slice(*match.span())] for match in self.pattern.finditer(text.translate(self.newer))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each whole text, as little-endian unsigned 32-bit integers."""
        if self.held > CACHE_CHARACTERS:
            self.known, self.held = {}, 0
        words = [self.words(text) for text in texts]
        new = {word: word.encode() for word in set(chain.from_iterable(words)).difference(self.known)}
        ids = self.merges.of(list(new.values()))
        self.known.update((word, ids[raw]) for word, raw in new.items())
        self.held += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.token_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(spark: SparkSession, documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id, ids and decoded of each row of ``documents`` (``doc_id``, ``text``).

    ``ids`` are the text's tokens packed as little-endian unsigned 32-bit integers, the form that
    trainers map into memory; ``decoded`` are the bytes they stand for. Special strings in a text are
    ordinary text. A null or empty text has no tokens. Repeated rows are encoded each; other columns are
    ignored. ``rank_file`` is read on the driver and broadcast; such files have a few megabytes."""
    shared = spark.sparkContext.broadcast((read_ranks(rank_file), pattern, newer_characters()))
    key = f"byte-pairs-{uuid.uuid4().hex}"

    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = once_per_worker(key, lambda: BytePairEncoder(*shared.value))
        for batch in batches:
            texts = [text or "" for text in batch]
            for part in text_parts(texts, PART_CHARACTERS):
                ids = encoder.encode(texts[part])
                yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(packed) for packed in ids]})

    return documents.select("doc_id", encode("text").alias("done")).select("doc_id", "done.ids", "done.decoded")
