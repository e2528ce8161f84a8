"""Test SimHash clustering against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import forest, queries, simhash
from tests.building import frame
from tests.comparing import assert_rows, assert_same_rows, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    classes_of,
    documents,
    get_component_min_ids,
    generate_text,
)

NEAR_DUPLICATES = [
    (30 + n, f"{generate_text(900, seed=5)} {generate_text(3 * n, seed=n)}")
    for n in range(12)
]
ROWS = [
    *EDGE_CASE_DOCS,
    *NEAR_DUPLICATES,
    (50, f"A new start {LONG_TEXT}"),
    (51, "one"),
    (52, "a  B\nc"),
]


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return classes_of(len(fingerprints), edges)


def test_edge_case_fingerprints_and_clusters_match_reference(spark, tmp_path):
    ids = [row[0] for row in ROWS]
    fingerprints = [compute_reference_fingerprint(row[1]) for row in ROWS]
    components = get_component_min_ids(ids, compute_reference_clusters(fingerprints, 4))
    assert components.count(30) > 5
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    expected = zip(ids, (f"{fp:016x}" for fp in fingerprints), components)
    assert_rows(queries.near_duplicate_documents(spark, str(tmp_path)), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    clusters = compute_reference_clusters(
        [compute_reference_fingerprint(text) for _, text in ROWS], 4
    )
    sorted_by_id = sorted(
        zip(clusters, ROWS), key=lambda pair: (pair[1][0] is None, pair[1][0] or 0)
    )
    expected = list(dict(reversed(sorted_by_id)).values())
    result = simhash.drop_near_duplicates(documents(spark, ROWS))
    assert_same_rows(rows_of(result), rows_of(documents(spark, expected)))


@pytest.mark.parametrize(
    ("distance", "segment_bits", "is_crowded"), [(4, 2, True), (3, 8, False)]
)
def test_finds_all_pairs_at_hamming_threshold(
    spark, monkeypatch, distance, segment_bits, is_crowded
):
    rng, fingerprints = Random(1), [2**64 - 1]

    def generate_bitmask(num_bits: int, width: int = 64) -> int:
        return sum(1 << bit for bit in rng.sample(range(width), num_bits))

    for _ in range(600):
        fingerprints.append(
            fingerprints[-1] ^ generate_bitmask(rng.choice([distance, distance + 1]))
        )
    fingerprints += [generate_bitmask(7, width=24) for _ in range(150)] + [
        fingerprints[5]
    ] * 300
    if is_crowded:
        monkeypatch.setattr(simhash, "BLOCK_POINTS", 3)
        monkeypatch.setattr(forest, "LINKS_PER_TASK", 400)
    # Offsetting every fingerprint into the signed 64-bit range preserves Hamming distances.
    rows = [(doc_id, fp - 2**63) for doc_id, fp in enumerate(fingerprints)]
    fingerprints_df = frame(spark, "doc_id long, fingerprint long", rows)
    expected = {
        (fp, cluster_id)
        for (_, fp), cluster_id in zip(
            rows, compute_reference_clusters(fingerprints, distance)
        )
    }
    assert_rows(
        simhash.cluster_fingerprints(fingerprints_df, distance, segment_bits), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_by_simhash(documents(spark, [])).collect() == []
