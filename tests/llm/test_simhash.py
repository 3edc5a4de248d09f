"""Tests for SimHash near-duplicate components against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    collect_and_check_extra_columns,
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    generate_text,
    load_sample_texts,
)
from wardlens.llm import queries, simhash
from wardlens.llm.components import connected_components
from wardlens.llm.golay import GolayKeys


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=2):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_rows(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_components(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        member_ids = (
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        )
        yield doc_id, value, min(member_ids, default=None)


def chained_near_duplicates():
    """Return a chain of one-word edits whose first and last texts are only linked transitively."""
    words = generate_text(7, 400).split(" ")
    return [(200 - n, " ".join(["new"] * n + words[n:])) for n in range(25)]


def test_fingerprints_within_hamming_distance_two_share_a_key():
    flip_masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    golay, rng = GolayKeys(), random.Random(1)
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        fingerprints = np.array(
            [value, *(value ^ mask for mask in flip_masks)], np.uint64
        )
        row_indices, keys = golay.of(fingerprints.view(np.int64))
        assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
            fingerprints
        )


def test_key_collisions_are_rare_for_unrelated_fingerprints():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    _, keys = GolayKeys().of(fingerprints)
    assert len(keys) - len(np.unique(keys)) < 10


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("members", [40, 600], ids=["small bucket", "crowded bucket"])
def test_spanning_edges_preserve_connectivity_within_bucket(
    monkeypatch, members, distance
):
    monkeypatch.setattr(simhash, "_MEMBERS_PER_PROBE", 100)
    fingerprints = np.unique(
        np.random.default_rng(2).integers(members**2 // 3, size=members)
    )
    nodes, parents = simhash.find_spanning_edges(
        np.zeros_like(fingerprints), fingerprints, distance
    )
    roots = {
        v: min(component)
        for v, component in reference_components(
            fingerprints.tolist(), distance
        ).items()
    }
    assert dict(zip(nodes, parents)) == {
        value: root for value, root in roots.items() if root != value
    }


def test_chain_and_star_graphs_each_have_one_root(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 300)]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    ).collect()
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 300), 999]
    ]
    assert sorted(roots) == expected


def test_components_match_brute_force_and_dedup_keeps_one_row_each(spark):
    rows = (
        edge_case_rows()
        + chained_near_duplicates()
        + [(6, "Two\x0bWORDS"), (7, "two words"), (8, "É é")]
    )
    docs = create_documents_df(spark, rows)
    expected = list(expected_rows(rows))
    result = simhash.find_near_duplicate_components(docs).collect()
    assert sorted_rows(
        (doc_id, value % 2**64, canonical_id) for doc_id, value, canonical_id in result
    ) == sorted_rows(expected)

    deduplicated = collect_and_check_extra_columns(simhash.drop_near_duplicates(docs))
    components = reference_components(value for _, value, _ in expected)
    canonical_ids = {
        min(components[value]): canonical_id for _, value, canonical_id in expected
    }
    actual = [
        (min(components[reference_simhash(row["text"])]), row["doc_id"])
        for row in deduplicated
    ]
    assert sorted_rows(actual) == sorted_rows(canonical_ids.items())


def test_empty_input_returns_no_rows_and_distance_above_two_raises(spark):
    assert simhash.find_near_duplicate_components(
        create_documents_df(spark, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="up to 2"):
        simhash.find_near_duplicate_components(
            create_documents_df(spark, []), max_distance=3
        )


def test_sample_corpus_components_match_brute_force(spark, small_dir):
    expected = expected_rows(load_sample_texts(small_dir).items())
    result = queries.simhash_classes(spark, small_dir).collect()
    assert sorted_rows(result) == sorted_rows(
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    )
