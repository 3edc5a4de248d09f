"""Tests for paragraph sketches, using exact multisets as the reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from wardlens.llm import fingerprints


def split_line_into_chunks(line):
    def hash_boundary(end):
        return (
            int.from_bytes(line[end - 8 : end], "little")
            * fingerprints.CHUNK_HASH_MULTIPLIER
            % 2**64
        )

    while len(line) > 256:
        end = min(range(64, 257), key=hash_boundary)
        yield line[:end]
        line = line[end:]
    yield line


def count_paragraphs(text):
    lines = filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
    return Counter(
        chunk for line in lines for chunk in split_line_into_chunks(line.encode())
    )


@pytest.fixture(scope="module")
def compared(spark):
    texts = [text for _, text in edge_case_rows()]
    long_text = generate_text(9, 20_000)
    pairs = [
        *zip(texts, texts[1:]),
        (long_text, long_text + "\nOne more."),
        ("a\na\nb", " b \r\n\na"),
    ]
    pairs += [
        (
            generate_text(n, 10 * n),
            generate_text(n, 7 * n) + "\n" + generate_text(n + 1, 40),
        )
        for n in range(150)
    ]
    versions = spark.createDataFrame(pairs, "old string, new string").coalesce(2)
    sketches = [fingerprints.fingerprint(name) for name in ("old", "new")]
    return versions.select(
        "*",
        *(
            sketch.alias(name)
            for sketch, name in zip(sketches, ("old_sketch", "new_sketch"))
        ),
        *(
            fingerprints.paragraph_digests(n).alias(f"{n}_digests")
            for n in ("old", "new")
        ),
        fingerprints.compare_versions("old", "new").alias("from_texts"),
        fingerprints.compare_fingerprints(*sketches).alias("from_sketches"),
    ).collect()


def test_sketch_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = count_paragraphs(row.old)
        new = count_paragraphs(row.new)
        assert row.from_texts.removed == sorted(
            set(row.old_digests) - set(row.new_digests)
        )
        assert row.from_texts.added == sorted(
            set(row.new_digests) - set(row.old_digests)
        )
        assert len(row.from_texts.removed) == (old - new).total()
        jaccard_similarity = (
            (old & new).total() / (old | new).total() if old or new else 1
        )
        assert row.from_texts.likeness == pytest.approx(jaccard_similarity)


def test_fingerprints_are_fixed_size_and_equal_iff_paragraphs_match(compared):
    assert len({len(row.old_sketch) for row in compared}) == 1
    for row in compared:
        assert (row.old_sketch == row.new_sketch) == (
            count_paragraphs(row.old) == count_paragraphs(row.new)
        )


def test_small_diffs_decode_from_fingerprints_and_large_diffs_are_retried(compared):
    for row in compared:
        decoded_without_retry = row.from_texts.cells == fingerprints.DEFAULT_NUM_CELLS
        assert row.from_sketches == (row.from_texts if decoded_without_retry else None)
    assert any(row.from_sketches and len(row.old_digests) > 1_000 for row in compared)
    assert max(row.from_texts.cells for row in compared) > 1_000


def test_small_edit_to_single_line_text_keeps_similarity_high(spark):
    lines = [generate_text(seed, 3_000).replace("\n", " ") for seed in range(20)] + [
        "again " * 3_000
    ]
    pairs = [(line, f"{line[:700]} a few more words {line[700:]}") for line in lines]
    versions = spark.createDataFrame([*pairs, lines[:2]], "old string, new string")
    result = versions.select(fingerprints.compare_versions("old", "new")["likeness"])
    *edited_scores, unrelated_score = (similarity for (similarity,) in result.collect())
    assert (
        all(0.8 < similarity < 1 for similarity in edited_scores)
        and unrelated_score == 0
    )


def test_mismatched_sizes_return_null_and_invalid_size_raises(spark):
    small, large = (
        fingerprints.fingerprint("text", num_cells) for num_cells in (24, 48)
    )
    mismatched = [
        fingerprints.compare_fingerprints(small, other) for other in (large, lit(None))
    ]
    assert create_documents_df(spark, [(1, "a")]).select(*mismatched).first() == (
        None,
        None,
    )
    assert create_documents_df(spark, []).select(small).isEmpty()
    with pytest.raises(ValueError, match="multiple"):
        fingerprints.fingerprint("text", 10)
