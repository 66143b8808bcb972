import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm.best_fit import BinTree, best_fit_decreasing, capacity_for
from moodline.llm.sharding import balance_shards, pack_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

SIZES = st.lists(st.integers(1, 40), max_size=120)


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def reference_best_fit(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [b for b in bins if sum(b) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def group_by_shard(manifest):
    """Return each shard's rows in slot order, asserting that shard and slot IDs are contiguous."""
    shards = defaultdict(list)
    for row in manifest.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard]) and row.shard == len(shards) - 1
        shards[row.shard].append(row)
    return list(shards.values())


@settings(max_examples=300)
@given(sizes=SIZES, capacity=st.integers(1, 100))
def test_histogram_packing_matches_per_item_best_fit(sizes, capacity):
    histogram = build_size_histogram(sizes)
    bins = defaultdict(list)
    for placement in best_fit_decreasing(histogram, capacity):
        bins[placement.bin] += [histogram[placement.entry][0]] * placement.count
    assert list(bins.values()) == reference_best_fit(sizes, capacity)


@settings(max_examples=200)
@given(sizes=SIZES, bins=st.integers(1, 9))
def test_capacity_is_tight_for_bin_count(sizes, bins):
    capacity = capacity_for(build_size_histogram(sizes), bins)
    assert len(reference_best_fit(sizes, capacity)) <= bins
    assert len(sizes) <= bins or len(reference_best_fit(sizes, capacity - 1)) > bins


def test_bin_tree_stays_balanced():
    tree = BinTree()
    for i in range(4_000):
        tree.add(i, i)
    assert [tree.pop_tightest(1_000)[0] for _ in range(3_000)] == list(
        range(1_000, 4_000)
    )
    assert tree.pop_tightest(1_000) is None and tree.height <= 14


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_pack_shards_matches_reference_best_fit(session, request):
    rng = random.Random(0)
    texts = rng.choices(["x" * 3, "x" * 40], [3, 1], k=2_000)
    rows = [(n, text, None, str(rng.randrange(3_000))) for n, text in enumerate(texts)]
    group_sizes = Counter()
    for _, text, _, source in rows:
        group_sizes[source] += len(text) + 1

    docs = documents(request.getfixturevalue(session), rows)
    shards = group_by_shard(pack_shards(docs, 1_001, "source"))

    expected = reference_best_fit(group_sizes.values(), 1_001)
    assert [sum(row.size for row in shard) for shard in shards] == list(
        map(sum, expected)
    )
    assert sum(len({rows[row.doc_id][3] for row in shard}) for shard in shards) == len(
        group_sizes
    )


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    rows = [
        (n, generate_text(n, 1 + n % 60) if n % 3 else generate_text(0, 30))
        for n in range(900)
    ]

    oversized_shard, *other_shards = group_by_shard(
        balance_shards(documents(spark, rows), 8)
    )

    assert [row.doc_id for row in oversized_shard] == list(range(0, 900, 3))
    shard_sizes = [sum(row.size for row in shard) for shard in other_shards]
    assert len(shard_sizes) == 7 and max(shard_sizes) < 1.01 * min(shard_sizes)


def test_edge_case_rows_are_sized_sharded_and_written(spark, tmp_path):
    docs = create_edge_case_documents(spark)

    manifest = balance_shards(docs, 4)
    write_shards(docs, manifest, f"{tmp_path}/shards")

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(manifest.select("doc_id", "size", "text_crc32"), expected)
    assert len(group_by_shard(manifest)) == 4
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_same_rows(
        written_df.select(assignment_cols), manifest.select(assignment_cols)
    )


def test_empty_input(spark):
    assert balance_shards(documents(spark, []), 8).collect() == []
