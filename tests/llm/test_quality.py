"""Tests for the quality classifier and its held-out accuracy. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    to_binary_array,
    collect_and_check_extra_columns,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from wardlens.llm import quality, queries

LABELS = "doc_id long, quality int"


def generate_repetitive_text(seed):
    return " ".join(word for word in generate_text(seed, 3).split() for _ in range(30))


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same same", "same, Same!", "", "漢字 x", generate_text(1, 300)]
    row_indices, features, values = quality.FeatureHasher().of(to_binary_array(texts))
    for i, text in enumerate(texts):
        _, expected_features, expected_values = quality.FeatureHasher().of(
            to_binary_array([text])
        )
        assert np.array_equal(features[row_indices == i], expected_features)
        assert np.array_equal(values[row_indices == i], expected_values)


def test_sharded_training_generalizes_and_scores_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 70)
    examples = [
        (n, generate_text(n, 90) if n % 4 else generate_repetitive_text(n))
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 4 > 0)) for n, _ in examples]
    labels += [(101, 1), (102, None), (None, 0), (1, 0), (1, 1), (4, 1), (9_999, 0)]
    docs = create_documents_df(spark, examples + edge_case_rows())
    model = quality.train_quality_model(docs, spark.createDataFrame(labels, LABELS))

    scored = collect_and_check_extra_columns(
        quality.score_quality(create_documents_df(spark, edge_case_rows()), model)
    )
    assert len(scored) == len(edge_case_rows())
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in scored
    )
    assert len({row["score"] for row in scored if not row["text"]}) == 1

    unseen = [
        (n, generate_text(n, 10 * n) if n % 2 else "unheard " * n)
        for n in range(20, 60)
    ]
    high_quality = collect_and_check_extra_columns(
        quality.drop_low_quality(create_documents_df(spark, unseen), model)
    )
    assert sorted(row["doc_id"] for row in high_quality) == list(range(21, 60, 2))


def test_scores_default_to_one_half_without_labels(spark):
    docs = create_documents_df(spark, edge_case_rows())
    model = quality.train_quality_model(docs, spark.createDataFrame([], LABELS))
    assert {
        row["score"]
        for row in collect_and_check_extra_columns(quality.score_quality(docs, model))
    } == {0.5}
    assert quality.score_quality(create_documents_df(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    docs = queries.read_corpus_table(spark, sample_dir)
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scores = queries.quality_scores(spark, sample_dir).toPandas().sort_values("doc_id")
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores["doc_id"]
    ]
    labelled = scores.merge(labels.toPandas())
    held_out = labelled[labelled["held_out"]]
    assert (held_out["predicted"] == held_out["quality"]).mean() >= 0.97

    labelled["quality"] ^= labelled["held_out"]
    labelled[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    rescored = quality.score_quality(
        docs, queries.fit_quality_model(docs, str(tmp_path))
    )
    flipped_label_scores = rescored.toPandas().sort_values("doc_id")
    assert list(flipped_label_scores["score"]) == pytest.approx(list(scores["score"]))
