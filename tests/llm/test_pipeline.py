from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from instep.llm import pipeline
from instep.llm.frames import stored
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

CLEAN, TOXIC = range(100, 220), range(300, 340)
MANY_COPIES = range(400, 410)
NEAR_COPIES = range(500, 502)


def land(spark, output_dir, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, "en", [None, "a", "b"][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id, _ in texts]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return each stage's output rows for a synthetic corpus that uses a made-up toxic word."""
    texts = [
        *EDGE_CASE_ROWS,
        *[(n, f"{random_text(n, 400)}\nPage {n} of the archive") for n in CLEAN],
        *[(n, f"{random_text(n, n % 40)} grumpz {random_text(-n, 20)}") for n in TOXIC],
        *[(n, random_text("copied", 80)) for n in MANY_COPIES],
        *[(n, f"{random_text('edited', 3000)} {n}") for n in NEAR_COPIES],
    ]
    input_dir = land(spark, tmp_path_factory.mktemp("corpus"), texts)
    stage_columns = ["toxicity", "dropped_lines", "size", "copies"]
    docs = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    docs = docs.withColumns(dict.fromkeys(stage_columns, lit("own")))
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, input_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_and_check_passthrough(docs))
    return [*stage_outputs, pipeline.pack(spark, docs, input_dir).collect()]


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_toxicity_filter_drops_only_toxic_documents(results):
    expected_ids = [
        *[doc_id for doc_id, _ in EDGE_CASE_ROWS],
        *CLEAN,
        *MANY_COPIES,
        *NEAR_COPIES,
    ]
    assert ids(results[0]) == Counter(expected_ids)


def test_line_dedup_keeps_repeated_lines_only_in_first_document(results):
    assert ids(results[0]) - ids(results[1]) == Counter(MANY_COPIES[1:])
    assert [row.doc_id for row in results[1] if "archive" in (row.text or "")] == [
        CLEAN[0]
    ]
    assert all(row.n_chars == len(row.text or "") for row in results[1])


def test_keeps_one_document_per_near_duplicate_group(results):
    assert ids(results[1]) - ids(results[2]) == Counter([2, 3, 7, None, NEAR_COPIES[1]])


def test_mixing_downsamples_and_upsamples_documents(results):
    assert set(results[3]) < set(results[2])
    assert 1 < max(Counter(results[3]).values()) <= 3


def test_every_mixed_row_is_packed(results):
    assert ids([piece for piece in results[4] if piece.start == 0]) == ids(results[3])


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, land(spark, tmp_path, [])).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    def make_filter(name: str, condition: str) -> tuple:
        return name, lambda _, docs, __: started_stages.append(name) or docs.where(
            condition
        )

    input_dir = land(spark, tmp_path / "corpus", [(n, "text") for n in range(10)])
    work_dir = str(tmp_path / "work")
    started_stages = []
    even = make_filter("even", "doc_id % 2 = 0")
    high = make_filter("high", "doc_id > 4")
    with pytest.raises(Exception, match="made-up stop"):
        failing_stage = make_filter(
            "high", "isnull(assert_true(doc_id < 8, 'made-up stop'))"
        )
        pipeline.run_stages(spark, input_dir, [even, failing_stage], work_dir)
    for _ in range(2):
        assert ids(
            pipeline.run_stages(spark, input_dir, [even, high], work_dir).collect()
        ) == {6: 1, 8: 1}
    assert started_stages == ["even", "high", "high"]
    assert pipeline.run_stages(spark, input_dir, [high], work_dir).count() == 5
    with pytest.raises(ValueError, match="another corpus"):
        pipeline.run_stages(spark, str(tmp_path), [even], work_dir)
