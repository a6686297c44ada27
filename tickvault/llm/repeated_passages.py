"""Long passages that an earlier document already has, found with a logarithmic family of sorted key arrays.

Every 50-byte string counts. To avoid one index entry for each byte, the strings around the same
rarest 24 bytes (their anchor) share one: a key of the whole stretch they span,
beside one of the anchor. Equal strings always have equal anchors.

Documents are taken in batches, in the order of their ids. Each batch's keys are sorted into
an array. An owner task for each range of anchors scans the new arrays against its levels, the arrays of all earlier batches, for matches, then adds them as a new level; levels of equal
size merge, so there are only logarithmically many. This happens twice: for whole stretches, and
then, where stretches have the same anchor but differ (the ends of a repeated passage, or an edit in
a copy), for each of their 50-byte strings. A last pass marks the bytes in each batch.

A passage that many documents share costs one entry for each batch. Keys of stretches and of strings
have 64 bits each: among a billion different ones, two are taken for equal about once in 40 cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.storage import materialise
from tickvault.llm.workers import text_parts

MATCH_BYTES = 50
ANCHOR_BYTES = 24

#: Text of a batch, text whose keys are sent together (characters), text whose keys one owner task holds, text hashed
#: at a time (at most 2**22), and the fewest owners.
BATCH_BYTES = 4_000_000
PART_CHARACTERS = 2_000_000
OWNER_BYTES = 64_000_000
SLICE_BYTES = 2**17
FEWEST_OWNERS = 12

_FACTOR = 0x9E3779B97F4A7C15
_PLACE = np.uint64(2**22 - 1)
_BYTE_VALUES = np.random.default_rng(256).integers(0, 2**64, 256, np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse for the places of a slice."""
    size = SLICE_BYTES + MATCH_BYTES
    inverse = pow(_FACTOR, -1, 2**64)
    return tuple(np.multiply.accumulate(np.full(size, factor, np.uint64)) for factor in (_FACTOR, inverse))


class Strings:
    """The 50-byte strings of some texts, in order, and the stretches they belong to."""

    def __init__(self, texts: list[bytes]) -> None:
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.firsts = np.cumsum(self.sizes + 1) - self.sizes - 1  # texts stand one byte apart
        self.data = np.frombuffer(b"".join(text + b"\0" for text in texts), np.uint8)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes + 1)
        self.whole = np.ones(len(self.data) + MATCH_BYTES, bool)  # whether a string that starts there ends in its text
        for first, size in zip(self.firsts.tolist(), self.sizes.tolist(), strict=True):
            self.whole[max(first, first + size - MATCH_BYTES + 1) : first + size + 1] = False
        parts = [self._slice(at) for at in range(0, len(self.data), SLICE_BYTES)]
        kinds = (np.int64, np.uint64, np.uint64, np.uint64, np.int64)
        columns = ([np.empty(0, kind), *(part[i] for part in parts)] for i, kind in enumerate(kinds))
        #: Each string's place and key, and each stretch's key, anchor and number of strings.
        self.start, self.key, self.stretch, self.anchor, self.width = map(np.concatenate, columns)
        self.text = self.owner[self.start]

    def of(self, stretches: np.ndarray) -> np.ndarray:
        """Which strings belong to the stretches that a mask marks."""
        return np.repeat(stretches, self.width)

    def _slice(self, at: int) -> tuple[np.ndarray, ...]:
        data = self.data[at : at + SLICE_BYTES + MATCH_BYTES - 1]
        count = max(0, len(data) - MATCH_BYTES + 1)
        start = np.flatnonzero(self.whole[at : at + count])
        if not len(start):
            return start, *[np.empty(0, np.uint64)] * 3, start
        powers, inverse = _powers()
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
        key = _mixed((sums[MATCH_BYTES:] - sums[:-MATCH_BYTES]) * inverse[:count])
        anchors = _mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[: len(data) - ANCHOR_BYTES + 1])
        least, width = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64), 1
        reach = MATCH_BYTES - ANCHOR_BYTES + 1
        while 2 * width <= reach:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:count], least[reach - width : reach - width + count])
        key, anchor, owner = key[start], (least[start] & _PLACE).astype(np.int64), self.owner[start + at]
        change = np.ones(len(start), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(change)
        sizes = np.diff(np.append(first, len(start)))
        before = (anchor[first] - start[first] + sizes * 64).astype(np.uint64)
        stretch = _mixed(_mixed(key[first] + before) ^ key[first + sizes - 1])  # its first and last string cover it
        return start + at, key, stretch, _mixed(anchors[anchor[first]] ^ np.uint64(_FACTOR)), sizes


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``keys`` the sorted array ``known`` has; the time follows the keys, however many are known."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


class KeyLevels:
    """Sorted arrays of keys, each level at least twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` some level holds."""
        found = np.zeros(len(keys), bool)
        for level in self.levels:
            found |= _among(keys, level)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add an array of keys as the smallest level; merge levels while two are about equal."""
        if len(keys):
            self.levels.append(keys)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")  # merges the two sorted runs
            self.levels.append(merged)


def _keys(blobs: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), np.uint64)


def _distinct(keys: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys`` in order, and the anchor of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return keys[first], anchors[order[first]]


def match_stretches(owned: pd.DataFrame) -> pd.DataFrame:
    """Which stretches of each batch an earlier one has ("seen"), and which need a closer look ("partly")."""
    levels, known, new, shared = KeyLevels(), KeyLevels(), {}, []
    rows = []
    for batch, own in owned.groupby("batch"):
        keys, anchors = _distinct(_keys(own["keys"]), _keys(own["anchors"]))
        seen = levels.has(keys)
        rows.append((batch, "seen", keys[seen].tobytes()))
        new[batch] = keys[~seen], anchors[~seen]
        levels.add(keys[~seen])
        anchors = np.unique(anchors[~seen])
        old = known.has(anchors)
        shared.append(anchors[old])
        known.add(anchors[~old])
    several = np.unique(np.concatenate(shared))
    rows += [(batch, "partly", keys[_among(anchors, several)].tobytes()) for batch, (keys, anchors) in new.items()]
    return pd.DataFrame(rows, columns=["batch", "kind", "keys"])


def match_strings(owned: pd.DataFrame) -> pd.DataFrame:
    """Which strings of each batch an earlier one has."""
    levels, rows = KeyLevels(), []
    for batch, own in owned.groupby("batch"):
        keys = np.unique(_keys(own["keys"]))
        seen = levels.has(keys)
        rows.append((batch, "string", keys[seen].tobytes()))
        levels.add(keys[~seen])
    return pd.DataFrame(rows, columns=["batch", "kind", "keys"])


def _dealt(batch: int, keys: np.ndarray, anchors: np.ndarray, owners: int) -> pd.DataFrame:
    """``keys`` and their ``anchors``, dealt to the owners by ranges of anchors."""
    keys, anchors = _distinct(keys, anchors)
    owner = ((anchors >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(owner.astype(np.uint16) if owners < 2**16 else owner, kind="stable")  # quick for 16 bits
    cuts = np.searchsorted(owner[order], np.arange(1, owners))
    parts = ([part.tobytes() for part in np.split(column[order], cuts)] for column in (keys, anchors))
    return pd.DataFrame({"owner": range(owners), "batch": batch, **dict(zip(("keys", "anchors"), parts, strict=True))})


def _dealt_strings(batch: int, keys: np.ndarray, owners: int) -> pd.DataFrame:
    """``keys`` cut into the owners' ranges."""
    keys = np.unique(keys)
    cuts = np.searchsorted(keys >> np.uint64(32), np.arange(1, owners) * 2**32 // owners)
    return pd.DataFrame({"owner": range(owners), "batch": batch, "keys": [part.tobytes() for part in np.split(keys, cuts)]})


def _with_keys(dealt: pd.DataFrame) -> pd.DataFrame:
    """The rows of owners that get any keys."""
    return dealt[dealt["keys"].map(len) > 0]


def _kind(found: pd.DataFrame, kind: str) -> np.ndarray:
    return _keys(found.loc[found["kind"] == kind, "keys"])


def _bytes(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def mark_batch(documents: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The repeated spans of a batch's documents, and what is left of them."""
    documents = documents.sort_values("place")
    texts, places = _bytes(documents["text"]), documents["place"].to_numpy()
    strings = Strings(texts)
    seen = np.isin(strings.stretch, _kind(found, "seen"))
    repeated = strings.of(seen)
    closer = np.flatnonzero(strings.of(~seen & np.isin(strings.stretch, _kind(found, "partly"))))
    repeated[closer] = np.isin(strings.key[closer], _kind(found, "string"))
    anchors, counts = np.unique(strings.anchor, return_counts=True)
    within = np.flatnonzero(strings.of(~seen & np.isin(strings.anchor, anchors[counts > 1])))  # may repeat in this batch
    if len(within):
        within = within[np.argsort(strings.key[within])]
        key, place = strings.key[within], places[strings.text[within]]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        repeated[within] |= place > np.repeat(np.minimum.reduceat(place, first), np.diff(np.append(first, len(key))))
    starts = strings.start[repeated]
    change = np.bincount(starts, minlength=len(strings.data) + 1) - np.bincount(starts + MATCH_BYTES, minlength=len(strings.data) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    spans: list[list[dict]] = [[] for _ in texts]
    for a, b in zip(edges[0::2].tolist(), edges[1::2].tolist(), strict=True):
        text = int(np.searchsorted(strings.firsts, a, "right")) - 1
        spans[text].append({"start": a - int(strings.firsts[text]), "end": b - int(strings.firsts[text])})
    kept = []
    for text, own in zip(texts, spans, strict=True):
        stops = [0, *(x for span in own for x in (span["start"], span["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(stops[0::2], stops[1::2], strict=True)) if own else text)
    return pd.DataFrame({"doc_id": documents["doc_id"].astype("Int64"), "n_bytes": strings.sizes, "spans": spans, "kept": kept})


def remove_repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, spans and kept of each row of ``documents`` (``doc_id``, ``text``).

    Texts are UTF-8 bytes, a null text is empty. A byte is repeated if it lies in a 50-byte string that
    also starts in a document with a smaller doc_id; ``spans`` are the maximal runs of such bytes and
    ``kept`` the other bytes. Rows with one doc_id do not count as earlier than each other. Rows without
    a doc_id come after all others. Other columns are ignored."""
    place = F.coalesce("doc_id", F.lit(2**63 - 1))
    texts = documents.select("doc_id", "text", place.alias("place"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = math.ceil(total / BATCH_BYTES)
    owners = max(FEWEST_OWNERS, math.ceil(total / OWNER_BYTES))
    cuts = texts.agg(F.percentile_approx("place", [i / batches for i in range(1, batches)], 20 * batches)).first()[0] if batches > 1 else []
    ends = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def batch_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, places))

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, own in frame.groupby("batch"):
                texts = own["text"].fillna("").tolist()
                for part in text_parts(texts, PART_CHARACTERS):  # an Arrow batch can hold many times that
                    strings = Strings([text.encode() for text in texts[part]])
                    yield _with_keys(_dealt(batch, strings.stretch, strings.anchor, owners))

    def look_closer(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        strings = Strings(_bytes(own["text"]))
        keys = strings.key[strings.of(np.isin(strings.stretch, _kind(found, "partly")))]
        return _with_keys(_dealt_strings(int(own["batch"].iloc[0]) if len(own) else -1, keys, owners))

    def matched(keys: DataFrame, match, purpose: str) -> DataFrame:
        return materialise(spark, keys.groupBy("owner").applyInPandas(match, "batch int, kind string, keys binary"), purpose)

    dealt = "owner int, batch int, keys binary"
    placed = texts.withColumn("batch", batch_of("place"))
    stretches = matched(placed.select("text", "batch").mapInPandas(gather, f"{dealt}, anchors binary"), match_stretches, "stretches")
    closer = placed.select("text", "batch").groupBy("batch").cogroup(stretches.where("kind = 'partly'").groupBy("batch"))
    strings = matched(closer.applyInPandas(look_closer, dealt), match_strings, "strings")
    found = stretches.union(strings)
    result = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return placed.groupBy("batch").cogroup(found.groupBy("batch")).applyInPandas(mark_batch, result)
