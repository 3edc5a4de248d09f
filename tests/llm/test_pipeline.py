"""End-to-end tests for the five-stage pipeline. The injected documents and credential are fake."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import create_documents_df, edge_case_rows, load_sample_texts
from wardlens.llm.queries import read_corpus_table
from wardlens.runtime.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    items = load_sample_texts(sample_dir, "benchmark").values()
    labels = dict(
        read_corpus_table(spark, sample_dir, "labels")["doc_id", "quality"].collect()
    )
    docs = create_documents_df(spark, [*texts.items(), *edge_case_rows()]).withColumn(
        "score", lit("mine")
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, sample_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(
            [tuple(row) for row in docs.select("doc_id", "text").collect()]
        )
    high_quality, deduplicated, decontaminated, redacted = stage_outputs

    label_matches = [
        ((doc_id, texts[doc_id]) in high_quality) == bool(label)
        for doc_id, label in labels.items()
    ]
    assert sum(label_matches) >= 0.98 * len(labels)
    assert set(deduplicated) < set(high_quality) and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated)
    contaminated = {
        row for row in deduplicated if any(item in (row[1] or "") for item in items)
    }
    assert contaminated and set(decontaminated) == set(deduplicated) - contaminated
    rows_with_secrets = {row for row in decontaminated if 'token = "' in (row[1] or "")}
    assert (
        rows_with_secrets and set(decontaminated) - set(redacted) == rows_with_secrets
    )
    assert all(
        'token = "[SECRET]"' in text for _, text in set(redacted) - set(decontaminated)
    )

    first_pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir).where(
        "piece = 0"
    )
    assert first_pieces.count() == len(redacted) == len(decontaminated)


@pytest.mark.parametrize("rows", [[], [(None, None)] * 2], ids=["empty", "only nulls"])
def test_pipeline_handles_empty_or_all_null_corpus(spark, small_dir, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{small_dir}/{name}")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows[:1])
