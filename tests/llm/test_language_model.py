import math
import random
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodline.llm.language_model import score_documents
from moodline.llm.packed_counts import pack_varints, unpack_varints
from moodline.llm.pitman_yor import Dishes, ParentRestaurant, PitmanYor, Seating
from moodline.llm.seating import MAX_EXACT_CUSTOMERS, draw_gamma, draw_tables
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    split_words,
)

KEYS = np.arange(40_000, dtype=np.uint64)
FAST_SAMPLER_SETTINGS = PitmanYor(burn_in=0, samples=2)


@cache
def log_stirling_row(customers, discount):
    row = np.array([-np.inf, 0.0])
    for n in range(1, customers):
        existing_table_term = row + np.log(n - discount * np.arange(n + 1))
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.insert(row, 0, -np.inf)
        )
    return row


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_varints_round_trip(values):
    packed = pack_varints(np.array(values, np.uint64))
    assert unpack_varints(pa.chunked_array([packed])).view(np.uint64).tolist() == values


@pytest.mark.parametrize("count", [2**14, 100_003])
def test_mixed_width_varint_runs_round_trip_together_and_individually(count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**64, count, np.uint64) >> rng.integers(
        0, 64, count, np.uint64
    )
    sizes = np.array([0, 5, count - 1_005, 0, 1_000, 0])

    runs = pa.chunked_array([pack_varints(values, sizes)])

    assert np.array_equal(unpack_varints(runs).view(np.uint64), values)
    for i, expected in enumerate(np.split(values, np.cumsum(sizes)[:-1])):
        assert np.array_equal(unpack_varints(runs[i : i + 1]).view(np.uint64), expected)


@pytest.mark.parametrize("shape", [0.2, 1.0, 37.5])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = draw_gamma(np.full(len(KEYS), shape), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


@pytest.mark.parametrize(
    "customers, odds", list(product([2, 9, 96, 97, 2_000], [0.05, 3.0, 60.0]))
)
def test_sampled_table_counts_follow_stirling_weights(customers, odds):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling_row(customers, 0.8) + table_counts * math.log(odds)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts

    samples = draw_tables(
        np.full(len(KEYS), customers), np.full(len(KEYS), odds), 0.8, KEYS
    )

    if customers <= MAX_EXACT_CUSTOMERS:
        frequencies = np.bincount(samples, minlength=customers + 1) / len(KEYS)
        assert np.all(
            abs(frequencies - probs) <= 5 * np.sqrt(probs / len(KEYS)) + 1 / len(KEYS)
        )
    else:
        assert samples.mean() == pytest.approx(mean, rel=0.04)
        assert samples.var() == pytest.approx(
            probs @ (table_counts - mean) ** 2, rel=0.1
        )


def test_parallel_sweeps_converge_to_table_count_posterior():
    """Sample many copies of a two-word context, with parent counts large enough to act as fixed."""
    model = PitmanYor()
    num_copies = 5_000
    customers = (5, 3)
    parent_probs = (0.6, 0.4)
    seatings = list(product(*(range(1, count + 1) for count in customers)))
    weights = [
        math.prod(model.strength + model.discount * i for i in range(sum(table_counts)))
        * math.prod(
            math.exp(log_stirling_row(c, model.discount)[t]) * prob**t
            for c, t, prob in zip(customers, table_counts, parent_probs)
        )
        for table_counts in seatings
    ]

    contexts = np.arange(num_copies).repeat(2)
    dishes = Dishes(
        contexts, np.tile([0, 1], num_copies), np.tile(customers, num_copies)
    )
    parent_counts = np.zeros(num_copies, np.int64)
    parent_counts[:2], table_counts = 10**9 * np.array(parent_probs), np.ones(
        2 * num_copies
    )
    for sweep in range(30):
        parent = ParentRestaurant(sweep, 10**9, 2, 3)
        tables_per_context = np.bincount(dishes.contexts, table_counts)
        previous_state = Seating(
            parent,
            KEYS[:num_copies],
            tables_per_context,
            parent_counts,
            parent_counts > 0,
        )
        table_counts = model.seat_contexts(dishes, previous_state)

    expected = np.average(seatings, axis=0, weights=weights)
    assert table_counts.reshape(-1, 2).mean(axis=0) == pytest.approx(expected, rel=0.02)


def test_edge_case_base_scores_are_exact_regardless_of_block_size(spark):
    docs = create_edge_case_documents(spark)
    is_training = F.col("doc_id") != 9
    tokenized_docs = [
        [*split_words(text, lower=True), ""] for _, text in EDGE_CASE_ROWS
    ]
    held_out = [doc_id in (9, None) for doc_id, _ in EDGE_CASE_ROWS]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()

    scored_rows = collect_tuples(
        score_documents(docs, is_training, FAST_SAMPLER_SETTINGS)
    )
    small_blocks_df = score_documents(
        docs.repartition(2), is_training, FAST_SAMPLER_SETTINGS, 500, 2_000
    )

    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens, is_held_out in zip(
            EDGE_CASE_ROWS, tokenized_docs, held_out
        )
    ]
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row[6] < 0 for row in scored_rows)
    assert_same_rows(small_blocks_df, scored_rows)


def test_text_probabilities_sum_to_one(spark):
    """Recover the Markov chain from texts of up to two words, then solve for its total mass."""
    rng = random.Random(0)
    words = ["a", "b", "c", "unknown"]
    training_rows = [
        (-1, " ".join(rng.choices("aaabbc", k=rng.randrange(9)))) for _ in range(150)
    ]
    probes = [(), *((word,) for word in words), *product(words, repeat=2)]
    docs = documents(spark, [*training_rows, *enumerate(map(" ".join, probes))])

    scored_df = score_documents(
        docs, F.col("doc_id") < 0, FAST_SAMPLER_SETTINGS, 400, 5
    ).filter("held_out")

    probs = 10 ** np.array([row.score for row in scored_df.orderBy("doc_id").collect()])
    one_word_probs = probs[1:5]
    two_word_probs = probs[5:].reshape(4, 4)
    transition_weights = two_word_probs / one_word_probs[:, None]
    mass_by_last_word = one_word_probs @ np.linalg.inv(np.eye(4) - transition_weights)
    assert probs[0] + mass_by_last_word.sum() == pytest.approx(1)


def test_learns_word_order_and_excludes_held_out_texts_from_training(spark):
    def generate_sequence(start, step):
        return " ".join(f"w{(start + step * i) % 50}" for i in range(30))

    rows = [(n, generate_sequence(n, 1)) for n in range(100)]
    rows += [(-1, generate_sequence(7, 1))] + [(-2, generate_sequence(7, -1))] * 99

    scored_df = score_documents(documents(spark, rows), F.col("doc_id") >= 0).filter(
        "held_out"
    )

    reversed_row, forward_row = scored_df.distinct().orderBy("doc_id").collect()
    assert forward_row.perplexity < 2 and forward_row.score > forward_row.base_score
    assert (
        reversed_row.perplexity > 100 and reversed_row.score < reversed_row.base_score
    )


def test_empty_training_set(spark):
    assert (
        score_documents(
            documents(spark, []), F.lit(True), FAST_SAMPLER_SETTINGS
        ).collect()
        == []
    )
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), F.lit(False), FAST_SAMPLER_SETTINGS
    )
    assert_same_rows(untrained_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
