"""Documents that contain benchmark items, so that they can be kept out of training.

The benchmark is the query set: it is indexed in parts of bounded size, and each part
is compared with every document where the document is read. For a document:

1. windows as long as an item are laid at every word shingle that the text shares with it, and
   where that shingle puts the item's start. Any other window can slide right to its first shared
   shingle without losing one, so none is missed. Windows with too few shared shingles to be
   similar enough are left out.
2. a window's SimHash is looked up among the items'. Fingerprints are cut into blocks of
   bits; two of them that differ in at most ``MAX_BITS`` bits must be nearly equal in one
   block, so probing the near values of every block finds all items within that radius. Only
   items that share the shingle for which the window was laid are looked for.
3. each candidate is confirmed by its exact similarity: the shingles that window and item
   share, over all that either has, each weighted by how often it occurs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tickvault.llm.workers import forget_kept

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

#: Shared shingles of a window and an item as similar as that, over the shingles of both together (a little less, for rounding).
LEAST_SHARED = MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9

#: A window and an item as similar as that differ in about 10 of 64 bits; this leaves over four standard deviations.
MAX_BITS = 23
BLOCK_BITS = 8
_PROBE_BITS = MAX_BITS // (64 // BLOCK_BITS)
_NONE: frozenset[int] = frozenset()
_PROBES = [mask for mask in range(2**BLOCK_BITS) if mask.bit_count() <= _PROBE_BITS]

#: Bytes of benchmark text that one pass over the documents looks for; a longer item has a pass of its own.
BYTES_PER_PASS = 4_000_000

#: Text bytes hashed at a time.
BATCH_BYTES = 4_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None) -> list[bytes]:
    """Words between blanks, with A-Z lower-cased."""
    return (text or "").encode().translate(_LOWER).split()


def shingles_of(words: list[bytes]) -> Counter[bytes]:
    """How often each shingle occurs; fewer words than a shingle has are one shingle."""
    size = min(SHINGLE_WORDS, len(words))
    return Counter(b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)) if words else Counter()


def similarity(a: Counter[bytes], b: Counter[bytes]) -> float:
    """Shared occurrences of shingles over all occurrences."""
    total = (a | b).total()
    return (a & b).total() / total if total else 0.0


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of lower-cased ``texts``, and how many words each text has."""
    data = np.frombuffer(b"".join(text + b" " for text in texts), np.uint8)
    inside = ~_IS_BLANK[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[0::2], edges[1::2]
    at = np.flatnonzero(inside)
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    longest = int(lengths.max(initial=0))
    powers = np.multiply.accumulate(np.full(longest, _FACTOR))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    values = np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * powers[place], first) if len(at) else np.empty(0, np.uint64)
    ends = np.cumsum([len(text) + 1 for text in texts])
    return _mixed(values), np.diff(np.searchsorted(starts, ends), prepend=0)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _FACTOR + hashes[i : i + count]
    return _mixed(total)


def simhash(hashes: np.ndarray) -> int:
    """The fingerprint whose bits are set in more than half of ``hashes``."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


class BenchmarkIndex:
    """Benchmark items by shingle and by fingerprint."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        self.items = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.shingles = [shingles_of(words) for _, words in self.items]
        self.sizes = sorted({min(SHINGLE_WORDS, len(words)) for _, words in self.items})
        self.prints: list[int] = []
        self.near = [defaultdict(set) for _ in range(64 // BLOCK_BITS)]
        # For each shingle, where it stands in items of which length, and in which items.
        where: dict[int, dict[int, dict[tuple[int, int], list[int]]]] = {size: defaultdict(dict) for size in self.sizes}
        for number, (_, words) in enumerate(self.items):
            size = min(SHINGLE_WORDS, len(words))
            hashes = shingle_hashes(word_hashes([b" ".join(words)])[0], size)
            for place, value in enumerate(hashes.tolist()):
                where[size][value].setdefault((place, len(words)), []).append(number)
            self.prints.append(simhash(hashes))
            for block, buckets in enumerate(self.near):
                buckets[self.prints[-1] >> block * BLOCK_BITS & 2**BLOCK_BITS - 1].add(number)
        self.windows = where
        self.known = {size: np.array(sorted(found), np.uint64) for size, found in where.items()}
        self.maybe = {}
        for size, known in self.known.items():  # one byte answers for most shingles that no item has
            self.maybe[size] = np.zeros(2**20, bool)
            self.maybe[size][known >> np.uint64(44)] = True

    def within_radius(self, fingerprint: int, among: set[int]) -> list[int]:
        """The items of ``among`` whose fingerprints differ in at most ``MAX_BITS`` bits."""
        found: set[int] = set()
        for block, buckets in enumerate(self.near):
            value = fingerprint >> block * BLOCK_BITS & 2**BLOCK_BITS - 1
            for mask in _PROBES:
                found |= among & buckets.get(value ^ mask, _NONE)
                if len(found) == len(among):
                    break
        return [number for number in found if (self.prints[number] ^ fingerprint).bit_count() <= MAX_BITS]

    def leaks(self, text: bytes, hits: list[tuple[int, int, int]]) -> Iterator[tuple[int, float, int, int]]:
        """(item_id, similarity, first word, words) of the best window for each item that ``text`` contains.

        ``hits`` are the shared shingles: their size, hash and place."""
        words = text.split()
        windows = defaultdict(list)
        for size, value, place in hits:
            for (before, length), numbers in self.windows[size][value].items():
                for start in {place - before, place}:
                    windows[min(max(start, 0), max(len(words) - length, 0)), length, size].append(numbers)
        places = defaultdict(list)
        for size, _, place in sorted(hits, key=lambda hit: hit[2]):
            places[size].append(place)
        best: dict[int, tuple[float, int, int]] = {}
        for (start, length, size), laid_by in sorted(windows.items(), key=lambda window: window[0]):
            window = words[start : start + length]
            shared = bisect_right(places[size], start + len(window) - size) - bisect_left(places[size], start)
            if shared < LEAST_SHARED * (len(window) + length - 2 * size + 2):
                continue
            own = shingles_of(window)
            hashes = shingle_hashes(word_hashes([b" ".join(window)])[0], min(SHINGLE_WORDS, len(window)))
            for number in self.within_radius(simhash(hashes), set().union(*laid_by)):
                alike = similarity(own, self.shingles[number])
                if alike >= MIN_SIMILARITY and alike > best.get(number, (0.0,))[0]:
                    best[number] = (alike, start, len(window))
        for number, (alike, start, length) in sorted(best.items()):
            yield self.items[number][0], alike, start, length

    def search(self, doc_ids: list, texts: list[str | None]) -> pd.DataFrame:
        """The leaks of a batch of documents."""
        rows = []
        lowered = [(text or "").encode().translate(_LOWER) for text in texts]
        start = 0
        while start < len(lowered):
            stop, size = start, 0
            while stop < len(lowered) and (stop == start or size + len(lowered[stop]) <= BATCH_BYTES):
                size += len(lowered[stop])
                stop += 1
            hashes, counts = word_hashes(lowered[start:stop])
            ends = np.cumsum(counts)
            shared = defaultdict(list)
            for length in self.sizes:
                values = shingle_hashes(hashes, length)
                maybe = np.flatnonzero(self.maybe[length][values >> np.uint64(44)])
                maybe = maybe[np.isin(values[maybe], self.known[length])]
                owner = np.searchsorted(ends, maybe, "right")
                whole = maybe + length <= ends[owner]  # a shingle ends in the text in which it starts
                for place, text, value in zip(maybe[whole], owner[whole], values[maybe[whole]].tolist(), strict=True):
                    shared[int(text)].append((length, value, int(place - ends[text] + counts[text])))
            for text, hits in shared.items():
                rows += [(doc_ids[start + text], *leak) for leak in self.leaks(lowered[start + text], hits)]
            start = stop
        return pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])


def _parts(items: Iterator[tuple[int, str | None]], size: int) -> Iterator[list[tuple[int, str | None]]]:
    """``items`` in lists of at most ``size`` bytes of text; a longer item stands alone."""
    part, held = [], 0
    for item in items:
        own = len((item[1] or "").encode())
        if part and held + own > size:
            yield part
            part, held = [], 0
        part.append(item)
        held += own
    if part:
        yield part


def find_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item that a document contains; clean documents have none.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Words are compared without
    regard to the case of A-Z, in shingles of five words. An item counts as contained if a window of
    its length is at least 0.8 similar; one with fewer than five words must occur whole. Texts without
    words, null ones too, contain nothing and are contained nowhere. Repeated rows are reported each;
    other columns are ignored.

    Returns doc_id, item_id, similarity, first_word and n_words (the place of the best window)."""
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    items = map(tuple, benchmark.select("item_id", "text").toLocalIterator())
    found = spark.createDataFrame([], schema)
    for part in _parts(items, BYTES_PER_PASS):
        shared = spark.sparkContext.broadcast(BenchmarkIndex(part))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            forget_kept()
            for batch in batches:
                yield shared.value.search(batch["doc_id"].tolist(), batch["text"].tolist())

        found = found.union(documents.select("doc_id", "text").mapInPandas(search, schema))
    return found


def drop_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item, all columns unchanged. Rows without a doc_id stay."""
    return documents.join(find_leaks(spark, documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
