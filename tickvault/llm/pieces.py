"""Sampled SentencePiece segmentations, and their lossless decoding.

A word can be cut into vocabulary pieces in many ways: the paths of a lattice over its
characters. Forward filtering adds up the weights of all paths that reach each character;
backward sampling then walks from the word's end to its start and picks each piece in
proportion to the paths through it. A word's lattice has all spaces before it, as no piece
continues after a word into the next space; together the lattices cover the text. So a segmentation comes up as often as the product of
its pieces' weights says, which makes models robust to how words are split.

The random numbers are a hash of the row's key and the piece's place, so a row gets the same
segmentation on every run, in whichever task and batch it is read. The lattice of a word is
built once for each worker; the walks of all words of a batch advance together in numpy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.workers import once_per_worker, text_parts

SPACE = "▁"

#: Characters after which the weights of a long word's paths are scaled up again, as their products get ever smaller.
SCALED_AFTER = 24

#: Weight of a character that is no piece and is written as its bytes.
BYTES_WEIGHT = 1e-5

#: Words, and states of their lattices, that a worker keeps, and characters of texts whose walks advance together.
CACHE_WORDS = 400_000
CACHE_STATES = 6_000_000
PART_CHARACTERS = 1_200_000

#: New words whose lattices are built at a time, which takes many times the memory of the lattices themselves.
NEW_WORDS = 10_000

_WORDS = re.compile(" *[^ ]+| +")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1B54A32D192ED03)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _uniform(values: np.ndarray) -> np.ndarray:
    """A number from 0 to just under 1 for each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return ((values ^ (values >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 * (1 - 2.0**-24)


class PieceSampler:
    """Segments texts with the pieces of one model.

    A word's lattice starts with the spaces before it; its key lacks the first of them. States are
    numbered through all words; a word owns one for each place between its characters."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as messages

        proto = messages.ModelProto()
        proto.ParseFromString(model)
        by_rank = proto.trainer_spec.model_type == proto.trainer_spec.BPE  # scores are merge ranks; frequency falls with rank
        self.pieces = {
            p.piece.replace(SPACE, " "): (i, 1 / (10 - p.score) if by_rank else float(np.exp(p.score)))
            for i, p in enumerate(proto.pieces)
            if p.type == p.NORMAL
        }
        self.longest = max(map(len, self.pieces), default=1)
        self.bytes_of = [p.piece.replace(SPACE, " ").encode() if p.type == p.NORMAL else b"" for p in proto.pieces]
        self.byte_ids = np.zeros(256, np.int64)
        for i, p in enumerate(proto.pieces):
            if p.type == p.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(p.piece[3:5], 16)])
        if not self.byte_ids.all():
            raise ValueError("the vocabulary has no pieces for single bytes, so it cannot write every text")
        beginnings: dict[int, tuple[int, float]] = {}
        for piece, found in self.pieces.items():
            value = 0
            for i, character in enumerate(piece):
                value = (value * int(_STEP) + ord(character) + 1) % 2**64
                if i == len(piece) - 1:
                    beginnings[value] = found
                else:
                    beginnings.setdefault(value, (-1, 0.0))
        hashes = sorted(beginnings)
        self.beginnings = np.array(hashes, np.uint64)  # hashes of all beginnings of pieces
        self.piece_at = np.array([beginnings[h][0] for h in hashes])  # the piece that ends there, or -1
        self.weight_at = np.array([beginnings[h][1] for h in hashes])
        # One entry for each piece that ends at a state; the arrays have room for more than there are.
        self.bounds = np.empty(0)  # the state plus the cumulative share of its paths
        self.ids = np.empty(0, np.int32)  # the piece, or the vocabulary's size plus a character to write as bytes
        self.before = np.empty(0, np.int32)  # the state where the piece starts, or -1 at the start of the word
        self.forget()

    def forget(self) -> None:
        """Drop all lattices."""
        self.last_state: dict[str, int] = {}
        self.states = self.entries = 0

    def _add(self, bounds: np.ndarray, ids: np.ndarray, before: np.ndarray) -> None:
        """Append entries. Arrays double when they are full, as copies of many sizes would leave gaps in memory."""
        start, self.entries = self.entries, self.entries + len(bounds)
        for name, new in (("bounds", bounds), ("ids", ids), ("before", before)):
            column = getattr(self, name)
            if self.entries > len(column):
                setattr(self, name, np.zeros(2 * self.entries, column.dtype))  # takes memory only where it is written
                getattr(self, name)[:start] = column[:start]
            getattr(self, name)[start : self.entries] = new

    def learn(self, words: list[str]) -> None:
        """Build the lattices of new words, all at once."""
        texts = [" " + word for word in words]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        bases = np.cumsum(lengths + 1) - lengths - 1
        base = np.repeat(bases, lengths)
        stop = np.repeat(np.cumsum(lengths), lengths)
        state = np.arange(len(codes)) + np.repeat(np.arange(len(texts)), lengths)
        found = []
        at, value, size = np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0
        while len(at):
            value = value * _STEP + codes[at + size] + np.uint64(1)
            size += 1
            entry = np.minimum(np.searchsorted(self.beginnings, value), len(self.beginnings) - 1)
            known = self.beginnings[entry] == value
            piece = np.where(known, self.piece_at[entry], -1)
            ends = piece >= 0
            found.append((at[ends], np.full(ends.sum(), size), piece[ends], self.weight_at[entry[ends]]))
            if size == 1:
                odd = at[~ends]
                found.append((odd, np.ones(len(odd), np.int64), len(self.bytes_of) + codes[odd].astype(np.int64), np.full(len(odd), BYTES_WEIGHT)))
            going = known & (at + size < stop[at])
            at, value = at[going], value[going]
        at, size, piece, weight = (np.concatenate(column) for column in zip(*found, strict=True))
        start, end = state[at], state[at] + size
        reach = (end - base[at]).astype(np.uint16 if lengths.max() < 2**16 else np.int64)  # characters from the start of the word
        order = np.argsort(end, kind="stable")  # quick, as the pieces of each size are in order already
        start, end, piece, weight, reach = (column[order] for column in (start, end, piece, weight, reach))
        by_reach = np.argsort(reach, kind="stable")
        source, target, weight = start[by_reach], end[by_reach], weight[by_reach]
        paths = np.zeros(len(codes) + len(texts))
        paths[bases] = 1.0
        own, first = np.empty(len(end)), np.flatnonzero(np.diff(target, prepend=-1))  # paths by last piece; the first one of each state
        levels = np.cumsum(np.bincount(reach, minlength=1))
        groups, reached = np.searchsorted(first, levels).tolist(), target[first]
        levels = levels.tolist()
        for level in range(1, len(levels)):  # forward: states nearer to the start are complete
            a, b, c, d = levels[level - 1], levels[level], groups[level - 1], groups[level]
            own[a:b] = paths[source[a:b]] * weight[a:b]
            paths[reached[c:d]] = np.add.reduceat(own[a:b], first[c:d] - a)
            if level % SCALED_AFTER == 0:
                last = bases[lengths > level] + level
                near = last[:, None] - np.arange(min(self.longest, level + 1))  # where the next pieces can start
                paths[near] /= paths[last][:, None]
        counts, total = np.diff(np.append(first, len(own))), np.add.reduceat(own, first)
        running = np.cumsum(own / np.repeat(total, counts))
        running -= np.repeat(running[first] - own[first] / total, counts)
        running[np.append(first[1:], len(own)) - 1] = 1.0
        share = np.empty(len(end))
        share[by_reach] = running
        begins = start == np.repeat(bases, lengths + 1)[start]
        self._add(self.states + end + share, piece, np.where(begins, -1, start + self.states))
        self.last_state.update(zip(words, (self.states + bases + lengths).tolist(), strict=True))
        self.states += len(codes) + len(texts)

    def encode(self, keys: np.ndarray, texts: list[str]) -> list[np.ndarray]:
        """The sampled piece ids of each text; ``keys`` (64-bit numbers) decide the sampling."""
        if len(self.last_state) > CACHE_WORDS or self.states > CACHE_STATES:
            self.forget()
        words: list[str] = []
        counts = []
        for text in texts:
            if text[:1] == " " or "  " in text:
                own = [word[1:] for word in _WORDS.findall(" " + text)]
            else:
                own = text.split(" ") if text else []
            counts.append(len(own))
            words += own
        new = list(set(words).difference(self.last_state))
        for start in range(0, len(new), NEW_WORDS):
            self.learn(new[start : start + NEW_WORDS])
        state = np.fromiter(map(self.last_state.__getitem__, words), np.int64, len(words))
        ends = np.cumsum(counts, dtype=np.int64)
        place = np.arange(len(words)) - np.repeat(ends - counts, counts)
        seeds = np.repeat(keys, counts) + place.astype(np.uint64) * _WORD_STEP
        walking, steps = np.argsort(state), []  # equal words side by side read the same part of the lattices
        state = state[walking]
        lengths = np.zeros(len(words), np.int64)
        while len(walking):
            at = np.searchsorted(self.bounds[: self.entries], state + _uniform(seeds[walking] + np.full(1, len(steps), np.uint64) * _STEP), "right")
            steps.append((walking, self.ids[at]))
            lengths[walking] += 1
            state = self.before[at].astype(np.int64)
            walking, state = walking[state >= 0], state[state >= 0]
        last = np.cumsum(lengths) - 1
        pieces = np.empty(lengths.sum(), np.int64)
        for back, (walked, found) in enumerate(steps):
            pieces[last[walked] - back] = found
        stops = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
        return [self._with_bytes(pieces[a:b]).astype(np.int32) for a, b in zip(stops[:-1], stops[1:], strict=True)]

    def _with_bytes(self, pieces: np.ndarray) -> np.ndarray:
        """``pieces`` with each character that is no piece written as its bytes."""
        size = len(self.bytes_of)
        odd = pieces >= size
        if not odd.any():
            return pieces
        characters = [chr(c).encode() for c in (pieces[odd] - size).tolist()]
        width = np.ones(len(pieces), np.int64)
        width[odd] = [len(c) for c in characters]
        written = np.repeat(pieces, width)
        written[np.repeat(odd, width)] = self.byte_ids[np.frombuffer(b"".join(characters), np.uint8)]
        return written

    def decode(self, pieces: np.ndarray) -> str:
        """The text that ``pieces`` were cut from."""
        return b"".join(map(self.bytes_of.__getitem__, pieces.tolist())).decode()[1:]


def sample_pieces(spark: SparkSession, documents: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """doc_id, pieces (a sampled segmentation), n_pieces and lossless of each row of ``documents``.

    ``lossless`` says that the pieces decode to the very text; it is checked for every row. The
    segmentation depends on doc_id, text and ``seed`` only, so repeated rows get the same one. A null
    or empty text has no pieces. Other columns are ignored. ``model_file`` is read on the driver and
    broadcast; such files have a few megabytes."""
    with open(model_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    worker_key = f"pieces-{uuid.uuid4().hex}"

    @F.pandas_udf("pieces array<int>, n_pieces long, lossless boolean")
    def segment(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sampler = once_per_worker(worker_key, lambda: PieceSampler(shared.value))
        for keys, batch in batches:
            numbers = keys.to_numpy().view(np.uint64)
            texts = [text or "" for text in batch]
            for part in text_parts(texts, PART_CHARACTERS):
                found = sampler.encode(numbers[part], texts[part])
                same = [sampler.decode(pieces) == text for pieces, text in zip(found, texts[part], strict=True)]
                yield pd.DataFrame({"pieces": found, "n_pieces": list(map(len, found)), "lossless": same})

    done = documents.select("doc_id", segment(F.xxhash64("doc_id", F.lit(seed)), "text").alias("done"))
    return done.select("doc_id", "done.pieces", "done.n_pieces", "done.lossless")
