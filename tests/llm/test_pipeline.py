import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scanvox.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, odd, tmp_path_factory):
    """Result of every stage over the stored documents, the documents first."""
    folder = tmp_path_factory.mktemp("stages")
    results = [read_table(spark, odd, "documents")]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, results[-1], odd).write.parquet(f"{folder}/{k}")
        results.append(spark.read.parquet(f"{folder}/{k}"))
    return results


def test_stages_keep_the_columns(stages):
    for result in stages[1:-1]:
        assert result.dtypes == stages[0].dtypes
    assert stages[-1].count() == stages[-2].count()


def test_each_stage_drops_only_what_it_is_for(stages):
    texts = [{r.doc_id: r.text for r in s.select("doc_id", "text").collect()} for s in stages[:5]]
    gone = [{i: t for i, t in a.items() if i not in b} for a, b in zip(texts[:-1], texts[1:], strict=True)]
    assert all(not any(map(str.isalpha, t or "")) for t in gone[0].values())
    assert gone[1] and gone[2] and not gone[3]
    assert len(set(texts[2].values())) == len(texts[2])
    assert any("@" in t for t in texts[3].values()) and not any("@mail" in t for t in texts[4].values())


def test_empty_documents(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_columns_named_like_a_result_stay(spark, odd):
    own = {"score": 7, "lang_pred": "x", "n_links": 1, "spans": 2, "n_words": 3}
    docs = read_table(spark, odd, "documents").limit(40).withColumns({k: F.lit(v) for k, v in own.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.dtypes == docs.dtypes
        assert {tuple(r) for r in kept.select(*own).distinct().collect()} == {tuple(own.values())}
