import random

import pytest
from xxhash import xxh64_intdigest

from moodline.llm.pivot_search import find_spanning_edges
from moodline.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)
from tests.rows import create_df


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {bits for _, bits in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )

    def get_min_doc_id(bits):
        return min(
            (i for i, b in doc_fingerprints if b in components[bits] and i is not None),
            default=None,
        )

    return [(doc_id, bits, get_min_doc_id(bits)) for doc_id, bits in doc_fingerprints]


def generate_clustered_fingerprints(seed):
    """Generate fingerprint chains that flip one to five bits per step, plus one dense cluster."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(8):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(bits)
    fingerprints |= {
        bits ^ sum(1 << b for b in rng.sample(range(0, 64, 3), 4)) for _ in range(250)
    }
    return set(map(signed, fingerprints))


def test_edge_case_groups_match_brute_force(spark):
    assert_same_rows(
        group_near_duplicates(create_edge_case_documents(spark)),
        reference_duplicate_groups(EDGE_CASE_ROWS),
    )


def test_near_duplicate_groups_match_brute_force(spark_without_broadcasts):
    rows = [
        (n, f"{generate_text(n % 4, 400).upper()} {generate_text(n, n % 7)}")
        for n in range(60)
    ]
    expected = reference_duplicate_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        group_near_duplicates(documents(spark_without_broadcasts, rows)), expected
    )


@pytest.mark.parametrize(
    "distance, bands, slice_members",
    [(0, 1, 512), (3, 1, 512), (3, 1, 5), (3, 4, 20), (5, 2, 512)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, bands, slice_members
):
    fingerprints = generate_clustered_fingerprints(seed=bands)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(bits,) for bits in fingerprints]
    )

    edges = collect_tuples(
        find_spanning_edges(fingerprints_df, distance, bands, slice_members)
    )

    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert len(edges) <= 8 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = create_edge_case_documents(spark)

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        row for n, row in enumerate(EDGE_CASE_ROWS) if n not in (1, 2, 7, 8, 12)
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
