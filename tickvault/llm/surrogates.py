"""Personal data in texts, replaced by surrogates that look and behave like the originals.

A surrogate is drawn from a keyed hash of the entity, so the same person, address or number
gets the same surrogate in every document, and nobody without the key can tell which. It keeps
the type and the format: digits stay digits, capitals stay capitals, separators stay in place,
a number that passes the Luhn check still does, a name keeps its script and gender.

Two entities must not end up as one. All different entities are therefore collected into a
table; a surrogate that two of them share, or that is itself an entity of the corpus, is drawn
again until none is left. The table then goes back to the texts that mention its entities.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.storage import materialise

#: Titles before a name, by gender.
TITLES = {
    "m": ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "Господин"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"),
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}

#: Syllables that new names are built from, and the endings that mark their gender, by script.
SYLLABLES = {"latin": "ba be do el fa go ka li mo na or pe ra si ta vi".split(), "cyrillic": "ба ве до ел га ко ли мо на ра си та".split()}
ENDINGS = {"latin": {"m": "n", "f": "na", "": "ser"}, "cyrillic": {"m": "н", "f": "на", "": "ров"}}

_NAME = r"[^\W\d_]\w*(?:-\w+|['’](?![sS]\b)\w+)*"  # without the ending of a genitive
_SECRET_WORD = r"(?i:token|secret|password|api[_-]?key)"
_PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w+])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<!\w)\d{4}(?:[ -]\d{4}){3}(?!\w)|(?<!\w)\d{13,19}(?!\w))"
    rf"|{_SECRET_WORD}[\"']?\s*[:=]\s*[\"']?(?P<secret>[\w+/-]{{12,}})"
    rf"|\b(?P<title>{'|'.join(_GENDER)})\.?[ ](?P<name>(?=[^\W\d_])(?!(?-i:[a-zà-ÿа-я])){_NAME}(?:[ ](?!(?-i:[a-zà-ÿа-я])){_NAME})?)"
)
_WORTH_A_LOOK = re.compile(rf"[@\d]|{'|'.join(_GENDER)}|{_SECRET_WORD}")
_IN_WORD = re.compile(r"\w")


def _lower(text: str) -> str:
    """``text`` in lower case, and as long as before."""
    return text.replace("İ", "i").lower()


def entities_of(text: str | None) -> Iterator[tuple[str, str, int, int]]:
    """(kind, entity, start, end) of each entity; ``entity`` is the same for all its spellings."""
    if not text or not _WORTH_A_LOOK.search(text):
        return
    for match in _PATTERN.finditer(text):
        kind = match.lastgroup
        if kind == "name":
            words = match["name"].split(" ")
            at = match.start("name")
            if len(words) == 2:
                yield f"given-{_GENDER[match['title']]}", _lower(words[0]), at, at + len(words[0])
            yield "surname", _lower(words[-1]), match.end("name") - len(words[-1]), match.end("name")
        else:
            found = match[kind]
            plain = re.sub(r"\D", "", found) if kind in ("phone", "ssn", "card") else found if kind == "secret" else found.lower()
            yield kind, plain, match.start(kind), match.end(kind)


def mentions_of(text: str | None) -> list[tuple[str, str, int, int]]:
    """The entities of ``text`` in order, and each other place where it has one of their names.

    Such a place is a whole word with a capital, in front of the title or behind it. A name that is
    both a given name and a surname counts as what it is first."""
    found = list(entities_of(text))
    names: dict[str, str] = {}
    for kind, entity, _, _ in found:
        if kind == "surname" or kind.startswith("given"):
            names.setdefault(entity, kind)
    if not names:
        return found
    lowered = _lower(text)
    taken = bytearray(len(text))
    for _, _, start, end in found:
        taken[start:end] = b"\1" * (end - start)
    for name in sorted(names, key=len, reverse=True):  # a double name goes before its parts
        end = 0
        while (start := lowered.find(name, end)) >= 0:
            end = start + len(name)
            inside = _IN_WORD.match(text[max(start - 1, 0) : start]) or _IN_WORD.match(text[end : end + 1])
            if not inside and not text[start].islower() and not any(taken[start:end]):
                found.append((names[name], name, start, end))
                taken[start:end] = b"\1" * len(name)
    return sorted(found, key=lambda mention: mention[2])


def luhn_digit(digits: str) -> str:
    """The last digit that makes ``digits`` and itself pass the Luhn check."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate_of(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate that ``key`` gives an entity at its ``attempt``-th draw."""
    rng = random.Random(hashlib.blake2b(f"{kind}\0{entity}\0{attempt}".encode(), key=key).digest())
    if kind == "surname" or kind.startswith("given"):
        script = "cyrillic" if "Ѐ" <= entity[0] <= "ӿ" else "latin"
        length = 2 + attempt // 4 + rng.randrange(2)
        return "".join(rng.choices(SYLLABLES[script], k=length)) + ENDINGS[script][kind[6:] if kind != "surname" else ""]
    if kind == "ip":
        return ".".join(str(rng.randint(1, 254)) for _ in range(4))
    letters = "abcdef" if kind == "secret" and re.fullmatch("[0-9a-fA-F]+", entity) else "abcdefghijklmnopqrstuvwxyz"
    kept = entity.rfind(".") if kind == "email" else len(entity)  # the top-level domain stays
    new = "".join(
        rng.choice("0123456789") if c.isdigit() else (rng.choice(letters).upper() if c.isupper() else rng.choice(letters)) if c.isalpha() else c
        for c in entity[:kept]
    )
    if kind == "card" and luhn_digit(entity[:-1]) == entity[-1]:
        new = new[:-1] + luhn_digit(new[:-1])
    if kind == "phone" and len(entity) > 10:
        new = entity[:-10] + new[-10:]  # the country stays
    return new + entity[kept:]


def in_format(original: str, surrogate: str) -> str:
    """``surrogate`` with the separators and capitals of ``original``."""
    if len(surrogate) < len(original) and surrogate.isdigit():
        digits = iter(surrogate)
        return "".join(next(digits) if c.isdigit() else c for c in original)
    if original.isupper() and len(original) > 1:
        return surrogate.upper()
    if len(surrogate) == len(original):
        return "".join(new.upper() if old.isupper() else new for old, new in zip(original, surrogate, strict=True))
    return surrogate[0].upper() + surrogate[1:] if original[:1].isupper() else surrogate


def assign_surrogates(spark: SparkSession, entities: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each different ``kind`` and ``entity``, none given twice and none an entity itself."""

    @F.pandas_udf("string")
    def draw(kinds: pd.Series, names: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate_of(k, e, key, a) for k, e, a in zip(kinds, names, attempts, strict=True)], dtype=object)

    known = materialise(spark, entities.select("kind", "entity").distinct(), "entities")
    settled, attempt = None, 0
    waiting = known
    while True:
        drawn = waiting.withColumn("surrogate", draw("kind", "entity", F.lit(attempt)))
        drawn = materialise(spark, drawn.withColumn("fresh", F.lit(attempt)), "surrogates")
        every = drawn if settled is None else settled.union(drawn)
        # Of entities that share a surrogate, the one settled first keeps it.
        owner = every.groupBy("kind", "surrogate").agg(F.min(F.struct("fresh", "entity")).alias("owner"))
        owned = drawn.join(owner.select("kind", "surrogate", F.col("owner.entity").alias("owner")), ["kind", "surrogate"])
        free = owned.where("owner = entity").join(known.withColumnRenamed("entity", "surrogate"), ["kind", "surrogate"], "left_anti")
        free = materialise(spark, free.select("kind", "entity", "surrogate", "fresh"), "surrogates")
        settled = free if settled is None else settled.union(free)
        waiting = materialise(spark, waiting.join(free, ["kind", "entity"], "left_anti"), "entities")
        if waiting.isEmpty():
            return settled.select("kind", "entity", "surrogate")
        attempt += 1


def replace_entities(text: str, surrogates: dict[str, str]) -> tuple[str, int]:
    """``text`` with its entities replaced, and how many were; keys of ``surrogates`` are kind and entity."""
    parts, at, count = [], 0, 0
    for kind, entity, start, end in mentions_of(text):
        parts += [text[at:start], in_format(text[start:end], surrogates[f"{kind} {entity}"])]
        at, count = end, count + 1
    return "".join([*parts, text[at:]]), count


def replace_personal_data(spark: SparkSession, documents: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text and n_replaced of each row of ``documents`` (``doc_id``, ``text``).

    Replaced are e-mail and IP addresses, phone, social-security and card numbers, secrets after a
    word such as ``token``, and names after a title, with all other mentions of them in the text.
    Texts without any stay as they are; null stays null. Repeated rows get the same surrogates; other columns are ignored. ``key`` (up to 64 bytes)
    decides the surrogates and has to be kept secret."""
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {
                (text_key, kind, entity)
                for text_key, text in zip(batch["text_key"], batch["text"], strict=True)
                for kind, entity, _, _ in entities_of(text)
            }
            yield pd.DataFrame(sorted(rows), columns=["text_key", "kind", "entity"])

    mentions = texts.select("text_key", "text").mapInPandas(detect, "text_key long, kind string, entity string")
    mentions = materialise(spark, mentions.distinct(), "mentions")
    surrogates = assign_surrogates(spark, mentions, key)
    pair = F.struct(F.concat_ws(" ", "kind", "entity").alias("name"), "surrogate")
    by_text = mentions.join(surrogates, ["kind", "entity"]).groupBy("text_key").agg(F.collect_list(pair).alias("surrogates"))

    @F.pandas_udf("text string, n_replaced int")
    def replace(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [
            (text, 0) if pairs is None else replace_entities(text, {p["name"]: p["surrogate"] for p in pairs})
            for text, pairs in zip(texts, found, strict=True)
        ]
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    done = texts.join(by_text, "text_key", "left").select("doc_id", replace("text", "surrogates").alias("done"))
    return done.select("doc_id", "done.text", "done.n_replaced")
