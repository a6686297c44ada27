"""Allow and block rules for page URLs, looked up in a sorted digest array.

A rule is a host and a path prefix, written together (``example.org/es/``). It
fits its host and every subdomain, for URLs whose path starts with the rule's.

The rules are compiled into one file: the sorted 64-bit xxHash keys of the rule
texts, and the texts themselves. Spark ships the file to each executor once;
tasks memory-map it, so all workers of a machine share one copy and only the
pages that a search touches are in memory. A URL is turned into the few rule
texts that could fit it, their keys are found by one vectorised binary search,
and every hit is confirmed against the stored text, so two texts with equal keys
are never confused.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _digest(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text)


def write_rule_index(rules: Iterable[UrlRule], path: str) -> None:
    """Compile ``rules`` into one index file at ``path``.

    Of rules with equal host and path the last one counts. The layout is a header of counts,
    the distinct path lengths, the sorted keys, the text offsets, the verdicts and the texts."""
    entries = {(r.host + r.path).encode(): (r.verdict == BLOCK, len(r.host.encode())) for r in rules}
    order = sorted(entries, key=lambda text: (_digest(text), text))
    lengths = sorted({len(text) - entries[text][1] for text in order})
    offsets = np.cumsum([0, *map(len, order)])
    with open(path, "wb") as out:
        out.write(np.array([len(order), len(lengths)], np.int64).tobytes())
        out.write(np.array(lengths, np.int64).tobytes())
        out.write(np.array([_digest(text) for text in order], np.uint64).tobytes())
        out.write(offsets.astype(np.int64).tobytes())
        out.write(np.array([entries[text][0] for text in order], np.uint8).tobytes())
        out.write(b"".join(order))


class RuleIndex:
    """A memory-mapped rule file."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n, n_lengths = (int(x) for x in data[:16].view(np.int64))
        at = 16 + 8 * n_lengths
        self.lengths = data[16:at].view(np.int64).tolist()
        self.keys = data[at : at + 8 * n].view(np.uint64)
        at += 8 * n
        self.offsets = data[at : at + 8 * (n + 1)].view(np.int64)
        at += 8 * (n + 1)
        self.blocked = data[at : at + n]
        self.texts = data[at + n :]

    def candidates(self, host: str, path: str) -> list[bytes]:
        """The rule texts that would fit a URL, the longest first."""
        domains, prefix = [host.encode()], path.encode()
        while b"." in domains[-1]:
            domains.append(domains[-1].split(b".", 1)[1])
        found = [domain + prefix[:n] for domain in domains for n in self.lengths if n <= len(prefix)]
        return sorted(found, key=len, reverse=True)

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The entry number of each text, or -1."""
        found = np.full(len(texts), -1, np.int64)
        if not len(self.keys) or not texts:
            return found
        wanted = np.fromiter(map(_digest, texts), np.uint64, len(texts))
        at = np.searchsorted(self.keys, wanted)
        hits = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
        for i in hits:
            entry = int(at[i])
            while entry < len(self.keys) and self.keys[entry] == wanted[i]:
                if self.texts[self.offsets[entry] : self.offsets[entry + 1]].tobytes() == texts[i]:
                    found[i] = entry
                    break
                entry += 1
        return found

    def judge(self, hosts: pd.Series, paths: pd.Series, default: str) -> pd.DataFrame:
        """The longest fitting rule of each URL and its verdict, or null and ``default``."""
        texts, owners = [], []
        for number, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            own = self.candidates(host, path)
            texts += own
            owners += [number] * len(own)
        found = self.find(texts)
        rules: list[str | None] = [None] * len(hosts)
        verdicts = [default] * len(rules)
        for i in np.flatnonzero(found >= 0)[::-1]:  # the first hit of a URL is its longest, so it is set last
            rules[owners[i]] = texts[i].decode()
            verdicts[owners[i]] = BLOCK if self.blocked[found[i]] else ALLOW
        return pd.DataFrame({"rule": pd.Series(rules, dtype=object), "verdict": pd.Series(verdicts, dtype=object)})


@lru_cache(maxsize=4)
def _open_index(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def filter_urls(
    spark: SparkSession, pages: DataFrame, rules: Iterable[UrlRule], id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Judge every row of ``pages`` by its ``url``: id, host, path, rule and verdict.

    A null URL, or one without ``://``, has an empty host and path. The host is lower-cased
    (A-Z), the path is taken as it is. Where no rule fits, the rule is null and the verdict is
    ``default``. Repeated rows are judged each; other columns are ignored. ``rules`` is
    configuration: the driver holds it once while it writes the index file."""
    name = f"url-rules-{uuid.uuid4().hex}"
    index_file = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    write_rule_index(rules, index_file)
    spark.sparkContext.addFile(index_file)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = _open_index(name)
        for host, path in batches:
            yield index.judge(host, path, default)

    url = F.coalesce(F.col("url"), F.lit(""))
    start = F.locate("://", url)
    rest = F.when(start > 0, F.expr("substring(coalesce(url, ''), locate('://', coalesce(url, '')) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    parts = pages.select(
        F.col(id_column),
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    judged = parts.withColumn("judged", judge("host", "path"))
    return judged.select(id_column, "host", "path", "judged.rule", "judged.verdict")
