"""Languages of whole texts, and of the spans of texts that mix several.

A word's score for a language adds up what its letter trigrams say, as learned from
labelled texts. The word's script narrows the candidates: a language is out if its
training texts hardly use that script. Over the words of a text, a Viterbi search finds
the best sequence of languages, where each switch costs a fixed penalty; runs of one
language are the spans. The language with the most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.workers import text_parts

UNDETERMINED = "und"

#: Size of the trigram table (a power of two), and the cost of changing the language between two words.
TRIGRAM_BITS = 17
SWITCH_PENALTY = 25.0

#: What a word loses for a language that does not use its script; a script counts from this share of letters.
FOREIGN_SCRIPT_PENALTY = 60.0
SCRIPT_SHARE = 0.01

#: Characters of texts judged together, and letters scored at a time, which bound a worker's memory.
PART_CHARACTERS = 2_000_000
BLOCK_LETTERS = 1_000_000

#: First code point of each script's blocks; letters below the first one, or of other scripts, are "other".
SCRIPT_RANGES = (
    (0x0041, "Latin"), (0x0250, "other"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "other"),
    (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"),
    (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
    (0x20000, "Han"), (0x30000, "other"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case letter (0 if it is no letter), and its script's number."""
    codes = range(0x110000)
    lower = np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in codes), np.uint32, 0x110000)
    script = np.full(0x110000, SCRIPTS.index("other"), np.uint8)
    for first, name in SCRIPT_RANGES:
        script[first:] = SCRIPTS.index(name)
    return lower, script


@dataclass
class Words:
    """The words of some texts: runs of letters, in order."""

    letters: np.ndarray  # lower-case letters of all texts, one after the other
    trigrams: np.ndarray  # for each letter, the table slot of the trigram around it
    first: np.ndarray  # for each word, its first letter
    length: np.ndarray
    start: np.ndarray  # where the word starts in its text
    script: np.ndarray
    text: np.ndarray  # the number of the word's text


def split_words(texts: list[str]) -> Words:
    """All words of ``texts``."""
    lower, scripts = _letter_tables()
    codes = np.frombuffer("".join(text + "\0" for text in texts).encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    padded = np.concatenate([[0], lower[codes], [0]]).astype(np.uint32)
    at = np.flatnonzero(padded[1:-1])
    trigrams = padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA6B) ^ padded[at + 2] * np.uint32(0xC2B2AE35)
    trigrams = (trigrams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TRIGRAM_BITS)
    first = np.flatnonzero(padded[at] == 0)
    start = at[first]
    text = np.searchsorted(offsets, start, "right") - 1
    length = np.diff(np.append(first, len(at)))
    return Words(padded[at + 1], trigrams, first, length, start - offsets[text], scripts[codes[start]], text)


@dataclass
class LanguageModel:
    """What trigrams and scripts say about each of ``languages``."""

    languages: list[str]
    trigram_scores: np.ndarray  # (slots, languages): log-probability, less the mean over the languages
    script_scores: np.ndarray  # (scripts, languages)

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.empty((len(words.first), len(self.languages)), np.float32)
        start = 0
        while start < len(words.first):
            stop = max(start + 1, int(np.searchsorted(words.first, words.first[start] + BLOCK_LETTERS)))
            begin = words.first[start]
            end = words.first[stop] if stop < len(words.first) else len(words.trigrams)
            each = self.trigram_scores[words.trigrams[begin:end]]
            scores[start:stop] = np.add.reduceat(each, words.first[start:stop] - begin, axis=0)
            start = stop
        return scores + self.script_scores[words.script]


def best_labels(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word: the labels' scores less ``penalty`` for each change within a text.

    All texts advance together, one word at a time; the longest come first, so those still going
    on are always the first ones."""
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    first = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(np.append(first, len(text)))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts with more than t words
    before = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = scores[first].astype(np.float32)
    for t in range(1, sizes[0]):
        n = active[t]
        value = value[:n]
        best = value.argmax(axis=1)
        value = value - value[np.arange(n), best][:, None]
        at = first[:n] + t
        before[at] = np.where(value >= -penalty, own, best[:, None])
        value = np.maximum(value, -penalty) + scores[at]
        ended = slice(active[t + 1] if t + 1 < sizes[0] else 0, n)
        labels[at[ended]] = value[ended].argmax(axis=1)
    labels[first[sizes == 1]] = scores[first[sizes == 1]].argmax(axis=1)
    for t in range(sizes[0] - 1, 0, -1):
        at = first[: active[t]] + t
        labels[at - 1] = before[at, labels[at]]
    return labels


def learn_languages(sample: DataFrame) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of a bounded sample.

    Executors count trigrams and scripts; the driver gets the counts, at most one for each
    table slot and language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.dropna().groupby("lang")["text"]:
                texts = list(group)
                for part in text_parts(texts, PART_CHARACTERS):
                    words = split_words(texts[part])
                    for kind, values in ((0, words.trigrams), (1, np.repeat(words.script, words.length))):
                        slots, counts = np.unique(values, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "kind": kind, "slot": slots.astype(np.int64), "n": counts})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, kind int, slot long, n long")
    total = counts.groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(total["lang"].unique())
    trigrams = np.zeros((2**TRIGRAM_BITS, len(languages)))
    scripts = np.zeros((len(SCRIPTS), len(languages)))
    for table, kind in ((trigrams, 0), (scripts, 1)):
        part = total[total["kind"] == kind]
        table[part["slot"], part["lang"].map(languages.index)] = part["n"]
    scores = np.log(trigrams + 0.5) - np.log(trigrams.sum(axis=0) + 0.5 * 2**TRIGRAM_BITS)
    known = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    foreign = np.where(known | ~known.any(axis=1, keepdims=True), 0.0, -FOREIGN_SCRIPT_PENALTY)
    centred = scores - scores.mean(axis=1, keepdims=True) if languages else scores
    return LanguageModel(languages, centred.astype(np.float32), foreign.astype(np.float32))


def identify(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """The language, its share of the letters, and the spans of each text."""
    words = split_words([text or "" for text in texts])
    labels = best_labels(model.word_scores(words), words.text, SWITCH_PENALTY)
    letters = np.bincount(words.text * len(model.languages) + labels, words.length, len(texts) * len(model.languages))
    letters = letters.reshape(len(texts), -1)
    total = letters.sum(axis=1)
    best = letters.argmax(axis=1)
    share = letters[np.arange(len(texts)), best] / np.maximum(total, 1)
    spans: list[list[dict]] = [[] for _ in texts]
    change = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(change[1:], len(labels))[: len(change)] - 1
    for a, b in zip(change, last, strict=True):
        end = int(words.start[b] + words.length[b])
        spans[words.text[a]].append({"start": int(words.start[a]), "end": end, "lang": model.languages[labels[a]]})
    names = [model.languages[i] if n else UNDETERMINED for i, n in zip(best, total, strict=True)]
    return pd.DataFrame({"lang_pred": names, "score": share, "spans": spans})


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and spans of each row of ``documents`` (``doc_id``, ``text``).

    ``score`` is the share of the text's letters that lie in spans of ``lang_pred``. A span has its
    start and end (code points) and its language. A text without letters, a null text, and any text
    under a model without languages is ``und`` with score 0. Repeated rows are judged each; other
    columns are ignored."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch]
            if not shared.value.languages:
                yield pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "spans": [[] for _ in texts]})
                continue
            for part in text_parts(texts, PART_CHARACTERS):
                yield identify(shared.value, texts[part])

    judged = documents.select("doc_id", judge("text").alias("judged"))
    return judged.select("doc_id", "judged.lang_pred", "judged.score", "judged.spans")
