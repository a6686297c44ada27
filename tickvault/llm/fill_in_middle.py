"""Fill-in-the-middle texts: a part is moved behind the rest, so that a model learns to fill gaps.

A text is cut at two random places. One match of a regular expression made for the row does
it: counted possessive groups take the prefix and the middle, what remains is the suffix, and
the replacement puts them in their new order. Possessive groups never give anything back, so
a match takes time in proportion to the text, however long.

Everything here is column expressions: no Python runs on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

#: Characters counted as one block, so that counting never holds one value for each character of a long text.
BLOCK = 1_000


def count_characters(text: Column) -> Column:
    """The number of code points of ``text``, null for null."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{BLOCK}}}+"))
    rest = F.regexp_replace(text, rf"(?s)\A(?:.{{{BLOCK}}}+)*+", "")
    return blocks.cast("long") * BLOCK + F.regexp_count(rest, F.lit("(?s)."))


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _literal(text: str) -> str:
    """``text`` as the replacement of a regular expression writes it."""
    return re.sub(r"([\\$])", r"\\\1", text)


def rearrange_texts(
    documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of each row of ``documents`` (``doc_id``, ``text``).

    ``n`` counts the text's code points. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) for ``spm_percent`` of the others, or ``plain`` for ``plain_percent`` of all texts, for
    empty ones and for those that contain one of the ``marks`` themselves; these stay as they are, and their
    two lengths are null. A null text is an empty one. Rows with one doc_id and text get the same output, as
    do all rows without a doc_id; other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    first, second, share, order = _draws(F.col("doc_id"), seed)
    drawn = documents.select("doc_id", text.alias("text"), count_characters(text).alias("n"), *[
        draw.alias(name) for draw, name in ((first, "first"), (second, "second"), (share, "share"), (order, "order"))
    ])
    cuts = [F.col(name) % (F.col("n") + 1) for name in ("first", "second")]
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("n") == 0) | marked | (F.col("share") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("order") % 100 < spm_percent, "spm").otherwise("psm")
    formed = drawn.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("start"), F.greatest(*cuts).alias("end"))
    moved = F.col("form") != "plain"
    sized = formed.select(
        "doc_id", "text", "n", "form", F.when(moved, F.col("start")).alias("prefix_chars"),
        F.when(moved, F.col("end") - F.col("start")).alias("middle_chars"),
    )
    pattern = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)", "prefix_chars", "middle_chars")
    before, behind, middle = map(_literal, marks)
    psm, spm = F.lit(f"{before}$1{behind}$3{middle}$2"), F.lit(f"{behind}$3{before}$1{middle}$2")
    output = F.when(moved, F.regexp_replace("text", pattern, F.when(F.col("form") == "psm", psm).otherwise(spm)))
    return sized.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.coalesce(output, "text").alias("output"))


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an output of :func:`rearrange_texts`."""
    before, behind, middle = (rf"\Q{mark}\E" for mark in marks)
    psm = F.regexp_replace(output, rf"(?s)\A{before}(.*?){behind}(.*?){middle}(.*+)", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{behind}(.*?){before}(.*?){middle}(.*+)", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
