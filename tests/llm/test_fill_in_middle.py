"""Rearranged texts against plain slicing, and exact restoration."""

import hashlib
import random

from pyspark.sql import functions as F

from tickvault.llm.fill_in_middle import BLOCK, rearrange_texts, restore_text


def expected(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_slicing_and_restores(spark):
    rng = random.Random(12)
    parts = ["a", "\n", "\r", "$1", "\\", "é", "🙂", "\u0000", "日本", " ", "<", "P>", "<S", "é", " ", "{3}"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500)]
    texts += ["🙂" * size for size in (BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK)]
    texts += [None, "", "x<P>y", "<M>", "long 🙂\n" * 300_000]
    rows = [(i * 7 - 300, text, "x") for i, text in enumerate(texts)] + [(None, "no id", "x"), (5, "same", "x"), (5, "same", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, output string")
    done = rearrange_texts(table)
    got = done.withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    want = {(doc_id, text or ""): expected(doc_id, text) for doc_id, text, _ in rows}
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row)[:6] == want[row.doc_id, row.restored]
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    assert rearrange_texts(table.limit(0)).collect() == []


def test_other_marks_and_shares(spark):
    marks = ("<|fim$prefix|>", "<|fim\\suffix|>", "<|fim_middle|>")
    table = spark.createDataFrame([(i, f"<P> text {i}") for i in range(50)], "doc_id long, text string")
    done = rearrange_texts(table, plain_percent=0, spm_percent=100, marks=marks)
    rows = done.withColumn("restored", restore_text(F.col("output"), F.col("form"), marks)).collect()
    assert {row.restored for row in rows} == {f"<P> text {i}" for i in range(50)}
    assert all(row.form == "spm" and row.output.startswith(marks[1]) for row in rows)
