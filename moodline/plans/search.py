"""An inverted index over the stored keywords for running a batch of queries in one pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.arrays import value_counts
from moodline.functions.text import words
from moodline.operators.joins import lookup
from moodline.operators.picking import top_per_group
from moodline.operators.pruning import in_list_predicate_if_small
from moodline.operators.scoring import with_keywords
from moodline.plans.archive import archive_results
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.workspace import materialize, new_output_path

POSTING_SCHEMA = "tweet_id bigint, sentiment string, word string, occurrences int"


@dataclass(frozen=True)
class KeywordIndex:
    """A Parquet-backed inverted index with one posting per word and tweet."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, results: DataFrame, path: str) -> KeywordIndex:
        """Write the index to `path`, sorting postings by word within each partition.

        This avoids a shuffle, distributes frequent words across all files, and lets Parquet's page
        statistics skip words that are not queried.
        """
        postings = F.inline(
            value_counts(words("tweet_keywords"), "word", "occurrences")
        )
        index = results.select("tweet_id", "sentiment", postings)
        index.sortWithinPartitions("word").write.parquet(path)
        return cls(results.sparkSession, path)

    def search(
        self, queries: DataFrame, word_lists: WordLists, top_n: int = 20
    ) -> DataFrame:
        """Return the top matching tweets per sentiment for each (term_no, term) query.

        A tweet must contain every query word. Queries are normalized like the indexed text, so
        stop words are ignored.
        """
        query_words = materialize(
            with_keywords(queries, word_lists, "term")
            .select("term_no", F.array_distinct(words("tweet_keywords")).alias("words"))
            .select(
                "term_no",
                F.size("words").alias("n_words"),
                F.explode("words").alias("word"),
            )
        )
        matches = materialize(
            lookup(self._postings(query_words), query_words, "word", "inner")
            .groupBy("term_no", "n_words", "tweet_id", "sentiment")
            .agg(
                F.count("*").alias("words_held"),
                F.sum("occurrences").alias("occurrences"),
            )
            .filter(F.col("words_held") == F.col("n_words"))
        )
        group_keys = ["term_no", "sentiment"]
        ranked = top_per_group(
            matches, group_keys, [F.desc("occurrences"), F.desc("tweet_id")], top_n
        )
        totals = matches.groupBy(*group_keys).agg(F.count("*").alias("total_found"))
        results = ranked.join(totals, group_keys)
        return results.select(
            *group_keys, "place", "tweet_id", "occurrences", "total_found"
        )

    def _postings(self, query_words: DataFrame) -> DataFrame:
        postings = self.spark.read.schema(POSTING_SCHEMA).parquet(self.path)
        return postings.filter(in_list_predicate_if_small(query_words, "word"))


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored keywords and return the top 20 tweets per tracked keyword and sentiment."""
    tables = Tables(spark, data_dir)
    index = KeywordIndex.build(
        archive_results(tables), new_output_path(spark, "keyword-index")
    )
    return index.search(tables.read("track_terms"), tables.word_lists)
