"""Equal-text groups against a plain dictionary, on odd rows and colliding keys."""

import hashlib
import re
from collections import defaultdict

import pytest

from tickvault.llm.exact_dedup import build_directory, drop_equal_texts, group_equal_texts

ROWS = [
    (1, "a b\tc"), (2, "abc"), (3, "a\n b c "), (4, None), (5, ""), (6, " \r"), (7, "abd"), (8, "ab\u00a0c"),
    (9, "é" * 5), (-3, "é é é é é"), (10, "é é é é é"), (2**62, "x" * 300_000), (-(2**62), "x" * 300_000 + " "),
    (11, "same"), (11, "same"), (12, "same"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    keep = {plain: min(members)[1] for plain, members in groups.items()}
    out = []
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        sha = hashlib.sha256(plain.encode()).hexdigest()
        out.append((doc_id, keep[plain], len(groups[plain]), doc_id == keep[plain], sha))
    return sorted(out)


@pytest.mark.parametrize(("key_bits", "capacity"), [(64, 100), (64, 1), (1, 1)])
def test_matches_a_dictionary(spark, key_bits, capacity):
    table = spark.createDataFrame([(*row, "x", 2) for row in ROWS], "doc_id long, text string, key string, kept int")
    got = group_equal_texts(spark, table.repartition(5), capacity, key_bits).collect()
    assert sorted(map(tuple, got)) == expected(ROWS)


def test_rows_without_an_id_and_an_empty_table(spark):
    table = spark.createDataFrame([(None, "longer  text"), (5, "longer text"), (None, "z")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in group_equal_texts(spark, table).collect()}
    assert got == {(None, 5, 2, False), (5, 5, 2, True), (None, None, 1, True)}
    assert group_equal_texts(spark, table.limit(0)).collect() == []


def test_overfull_buckets_split_and_others_are_shared(spark):
    top = [(1 << 58) * i for i in range(8)]  # all in the first slots of the directory
    keys = spark.createDataFrame([(k + n,) for k in top for n in range(10)] + [(-1,)], "key long")
    depth, buckets = build_directory(keys, capacity=10)
    assert depth == 6 and len(buckets) == 64
    assert len(set(buckets[:8])) == 8 and buckets[62] == buckets[63] == 62
    assert build_directory(spark.createDataFrame([(7,)] * 50, "key long"), capacity=10)[0] == 6  # one key: no use in doubling


def test_copies_are_dropped_and_columns_stay(spark):
    table = spark.createDataFrame([(1, "a", "u"), (2, "a ", "v"), (3, None, None)], "doc_id long, text string, kept string")
    assert sorted(map(tuple, drop_equal_texts(spark, table).collect())) == [(2, "a ", "v"), (3, None, None)]
