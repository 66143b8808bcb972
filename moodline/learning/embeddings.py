"""Word embeddings for finding words missing from the word lists, such as slang and misspellings.

Each word is represented by its pointwise mutual information (PMI) with its context words (Levy and
Goldberg, 2014). Signed feature hashing maps these to a fixed-width vector, which is projected onto
the principal directions. Unlike MLlib's Word2Vec, this never holds the vocabulary on one machine
and is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from moodline.functions.text import words
from moodline.operators.joins import lookup
from moodline.operators.picking import top_per_group
from moodline.operators.results import get_latest_tweets
from moodline.operators.scoring import with_keywords
from moodline.sources.tables import Tables
from moodline.sources.word_lists import NEG, POS, WordLists
from moodline.workspace import materialize

PROFILE_WIDTH = 1_024
WINDOW = 5
MIN_COUNT = 5

# Pair count at which a context gets half weight. Rare contexts are down-weighted because they
# reflect individual texts more than word meaning.
HALF_WEIGHT_PAIRS = 300

# Approximate number of words per query or target block in the nearest-neighbour search.
BLOCK_WORDS = 20_000


def train_word_vectors(tweets: DataFrame, dimensions: int = 48) -> DataFrame:
    """Return a unit `vector` and the `occurrences` of each `word` that co-occurs with another.

    Texts are deduplicated first.
    """
    texts = materialize(
        tweets.select(words("tweet_keywords").alias("words")).distinct()
    )
    counts = texts.select(F.explode("words").alias("word")).groupBy("word").count()
    vocabulary = counts.toDF("word", "occurrences")
    profiles = materialize(_build_context_profiles(texts).join(vocabulary, "word"))
    to_matrix = _make_matrix_converter(PROFILE_WIDTH)
    directions = _principal_directions(profiles, to_matrix, dimensions)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = to_matrix(batch) @ directions
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            yield batch[["word", "occurrences"]].assign(vector=list(vectors))

    return profiles.mapInPandas(
        project, "word string, occurrences bigint, vector array<double>"
    )


def _build_context_profiles(texts: DataFrame) -> DataFrame:
    """Build a sparse vector per word: hashed `contexts` and weighted positive PMI `strengths`."""
    window_start = F.greatest(F.col("index") - WINDOW, F.lit(0))
    window_words = F.slice(
        "words", window_start + 1, F.col("index") + WINDOW + 1 - window_start
    )
    pairs = materialize(
        texts.select("words", F.posexplode("words").alias("index", "context"))
        .select(
            "context",
            F.explode(F.array_remove(window_words, F.col("context"))).alias("word"),
        )
        .groupBy("word", "context")
        .count()
    )
    # Co-occurrence is symmetric, so one table provides both word and context totals.
    totals = materialize(pairs.groupBy("word").agg(F.sum("count").alias("word_pairs")))
    with_totals = lookup(pairs, totals.toDF("context", "context_pairs"), "context")
    context_pairs = F.col("context_pairs")
    expected = F.col("word_pairs") * (
        context_pairs / totals.select(F.sum("word_pairs")).scalar()
    )
    # Add-one smoothing keeps a single co-occurrence from producing a high PMI.
    ppmi = F.greatest(F.log((F.col("count") + 1) / (expected + 1)), F.lit(0.0))
    weight = (
        F.signum(F.xxhash64("context"))
        * context_pairs
        / (context_pairs + HALF_WEIGHT_PAIRS)
    )
    return (
        lookup(with_totals, totals, "word")
        .select(
            "word",
            _hash_bucket("context", PROFILE_WIDTH).alias("context"),
            weight * ppmi,
        )
        .toDF("word", "context", "strength")
        .groupBy("word", "context")
        .agg(F.sum("strength").alias("strength"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("context", "strength")).alias("seen"))
        .select("word", "seen.context", "seen.strength")
        .toDF("word", "contexts", "strengths")
    )


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _make_matrix_converter(width: int) -> Callable[[pd.DataFrame], np.ndarray]:
    """Return a function that converts sparse profiles to a dense matrix.

    Closures are pickled by value, so executors do not need this package installed.
    """

    def to_matrix(profiles: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros((len(profiles), width))
        row_indices = np.repeat(np.arange(len(profiles)), profiles["contexts"].map(len))
        col_indices = np.concatenate(profiles["contexts"].values)
        matrix[row_indices, col_indices] = np.concatenate(profiles["strengths"].values)
        return matrix

    return to_matrix


def _principal_directions(
    profiles: DataFrame,
    to_matrix: Callable[[pd.DataFrame], np.ndarray],
    dimensions: int,
) -> np.ndarray:
    """Return the leading eigenvectors of the profiles' fixed-size Gram matrix."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((PROFILE_WIDTH, PROFILE_WIDTH))
        for matrix in map(to_matrix, batches):
            total += matrix.T @ matrix
        yield pd.DataFrame({"row_no": range(PROFILE_WIDTH), "row": list(total)})

    partials = profiles.mapInPandas(
        compute_partial_gram, "row_no int, row array<double>"
    )
    sums = partials.groupBy("row_no").agg(Summarizer.sum(array_to_vector(F.col("row"))))
    gram = np.zeros((PROFILE_WIDTH, PROFILE_WIDTH))
    for row_no, row in sums.collect():
        gram[row_no] = row.toArray()
    return np.linalg.eigh(gram).eigenvectors[:, -dimensions:]


def find_nearest_words(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return the exact `k` nearest targets of each query `word`, as `neighbour` and `similarity`.

    Both inputs are split into blocks that are compared pairwise on the executors. No vectors are
    collected or broadcast.
    """
    n_query_blocks, n_target_blocks = (
        1 + df.count() // BLOCK_WORDS for df in (queries, targets)
    )
    batch_size = 256

    def explode_block_ids(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def group_by_blocks(
        df: DataFrame, query_block: Column, target_block: Column
    ) -> GroupedData:
        with_blocks = df.select("word", "vector", query_block, target_block)
        return with_blocks.toDF("word", "vector", "across", "down").groupBy(
            "across", "down"
        )

    def search_block(query_pdf: pd.DataFrame, target_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or target_pdf.empty:
            return pd.DataFrame()
        target_pdf = target_pdf.sort_values("word")
        vectors = np.stack(target_pdf["vector"].values)
        top_k = min(k, len(target_pdf))
        matches = []
        for start in range(0, len(query_pdf), batch_size):
            batch = query_pdf.iloc[start : start + batch_size]
            similarities = np.stack(batch["vector"].values) @ vectors.T
            top_indices = np.argpartition(-similarities, top_k - 1, axis=1)[:, :top_k]
            columns = {
                "word": np.repeat(batch["word"].values, top_k),
                "neighbour": target_pdf["word"].to_numpy()[top_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
            matches.append(pd.DataFrame(columns))
        return pd.concat(matches)

    query_groups = group_by_blocks(
        queries,
        _hash_bucket("word", n_query_blocks),
        explode_block_ids(n_target_blocks),
    )
    block_pairs = query_groups.cogroup(
        group_by_blocks(
            targets,
            explode_block_ids(n_query_blocks),
            _hash_bucket("word", n_target_blocks),
        )
    )
    candidates = block_pairs.applyInPandas(
        search_block, "word string, neighbour string, similarity double"
    )
    return top_per_group(candidates, ["word"], [F.desc("similarity"), "neighbour"], k)


def suggest_lexicon_entries(
    vectors: DataFrame,
    word_lists: WordLists,
    n_neighbours: int = 6,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return unlisted words whose nearest listed neighbours all share a polarity, as `suggested`.

    Words with fewer than `min_count` occurrences are excluded as both candidates and neighbours.
    """
    frequent = vectors.where(F.col("occurrences") >= min_count)
    with_membership = materialize(
        frequent.join(word_lists.polar_words(), "word", "left")
    )
    unlisted = with_membership.where(F.col("in_pos").isNull())
    listed = with_membership.where(F.col("in_pos") != F.col("in_neg"))
    polarities = listed.select(
        F.col("word").alias("neighbour"),
        F.when(F.col("in_pos"), POS).otherwise(NEG).alias("polarity"),
    )
    ranked_neighbours = F.sort_array(F.collect_list(F.struct("place", "neighbour")))
    return (
        find_nearest_words(unlisted, listed, n_neighbours)
        .join(polarities, "neighbour")
        .groupBy("word")
        .agg(
            F.when(F.min("polarity") == F.max("polarity"), F.min("polarity")).alias(
                "suggested"
            ),
            F.avg("similarity").alias("similarity"),
            ranked_neighbours["neighbour"].alias("neighbours"),
        )
        .dropna(subset="suggested")
        .join(unlisted.select("word", "occurrences"), "word")
    )


def embedding_lexicon_neighbours(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Train word vectors on all keywords and suggest unlisted words similar to listed ones."""
    tables = Tables(spark, data_dir)
    word_lists = tables.word_lists
    tweets = with_keywords(get_latest_tweets(tables.read("tweets")), word_lists)
    return suggest_lexicon_entries(
        train_word_vectors(tweets), word_lists, min_count=min_count
    )
