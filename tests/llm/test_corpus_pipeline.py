"""The pipeline over the smallest tables and over odd rows."""

import pandas as pd

import corpus_pipeline
from tickvault.llm.storage import BATCH_BYTES_KEY, read_corpus


def test_stages_only_drop_rows_and_the_end_is_lossless(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_corpus(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0.5 * before < len(rows) < before and all(r.lossless for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
    odd = docs.sparkSession.createDataFrame([(None, None, None, None, None), (1, "", "", "", 0), (1, "", "", "", 0)], docs.schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for table in (odd, odd.limit(0)):
            assert sorted(stage(spark, table, folder).columns) == sorted(columns)
            assert stage(spark, table, folder).count() <= table.count()


def test_long_texts_reach_python_in_small_batches(spark, workdir, monkeypatch):
    """Texts made up for the test: 1,500 of 20,000 characters."""
    made_up = spark.range(1_500).coalesce(1).selectExpr("id AS doc_id", "repeat('x', 20000) AS text")
    made_up.write.parquet(f"{workdir}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, folder: docs.mapInPandas(sizes, "size long"))])
    found = [row["size"] for row in corpus_pipeline.run(spark, workdir).collect()]
    assert sum(found) == 30_000_000 and max(found) < 8_000_000
    assert spark.conf.get(BATCH_BYTES_KEY, None) is None
