"""Test SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallyboard.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_spanning_edges,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.support import collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_near_duplicate_groups(
    fingerprints, max_distance: int = 2
) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build chains of single-word edits whose first and last texts match only transitively."""
    rng, texts = Random(1), []
    for _ in range(6):
        words = prose(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "changed"
            texts += [" ".join(words), "\n".join(words).upper()]
    return [*enumerate(rng.sample(texts, len(texts))), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [(id, reference_simhash(text)) for id, text in rows]
    groups = find_near_duplicate_groups(
        [fingerprint for _, fingerprint in fingerprints]
    )
    rows_with_id = [(id, other) for id, other in fingerprints if id is not None]
    return [
        (
            id,
            fingerprint,
            min(
                (id for id, other in rows_with_id if other in groups[fingerprint]),
                default=None,
            ),
        )
        for id, fingerprint in fingerprints
    ]


def test_fingerprints_and_components_match_brute_force(spark, rows, expected):
    actual = collect_sorted_rows(near_duplicate_groups(make_documents_df(spark, rows)))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


def test_deduplication_keeps_one_unchanged_row_per_group(
    spark, rows, expected, no_broadcasts
):
    input_df = make_documents_df(spark, rows)
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(input_df))
    groups = find_near_duplicate_groups([fingerprint for _, fingerprint, _ in expected])
    canonical_ids = {
        groups[fingerprint]: canonical_id for _, fingerprint, canonical_id in expected
    }
    assert sorted((row[0] for row in deduplicated_rows), key=repr) == sorted(
        canonical_ids.values(), key=repr
    )
    assert set(deduplicated_rows) <= set(collect_sorted_rows(input_df))


@pytest.mark.parametrize("distance, max_list", [(2, 2048), (2, 3), (3, 40), (0, 2048)])
def test_splitting_candidate_lists_preserves_components(spark, distance, max_list):
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [
        rng.getrandbits(16) for _ in range(20)
    ]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
        for centre in centres * 8 + centres[:1] * 150
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_spanning_edges(
        fingerprints_df.coalesce(2), distance, max_list
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints, distance
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
