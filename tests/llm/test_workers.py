"""What Python workers keep between tasks."""

from types import SimpleNamespace

from tickvault.llm.quality import quality_score
from tickvault.llm.workers import once_per_worker


def test_an_operator_starts_without_what_earlier_work_has_left_in_the_workers(spark):
    def keep(batches):
        once_per_worker("lattices", lambda: "kept")
        yield from batches

    rows = spark.range(0, 8, 1, 8)
    assert rows.mapInPandas(keep, "id long").count() == 8
    # In place of texts and a network: expressions that the worker evaluates, and Python itself.
    kept = "float(len(__import__('tickvault.llm.workers', fromlist=['_kept'])._kept))"
    looks = rows.selectExpr(f'"{kept}" AS text')
    found = looks.select(quality_score(spark, SimpleNamespace(score=eval), looks["text"]).alias("kept")).collect()
    assert [row["kept"] for row in found] == [0.0] * 8
