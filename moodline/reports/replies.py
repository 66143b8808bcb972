"""Sentiment reports for replies, threads and author communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.measures import (
    is_negative,
    is_positive,
    label,
    safe_divide,
    share_of_group,
)
from moodline.operators.graph import connected_components, find_roots
from moodline.operators.joins import lookup
from moodline.operators.scoring import label_if_english
from moodline.plans.archive import archive_scores
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.workspace import materialize


def count_sentiment_transitions(scores: DataFrame) -> DataFrame:
    """Count replies by parent and reply sentiment, reporting self-replies separately."""
    is_self_reply = (
        F.col("reply_to_user_id").eqNullSafe(F.col("user_id")).alias("self_reply")
    )
    tweets = materialize(
        scores.select("tweet_id", "reply_to_id", is_self_reply, "sentiment")
    )
    # Pre-aggregate to avoid join skew: at most four rows per parent, regardless of reply count.
    reply_counts = (
        tweets.dropna(subset="reply_to_id")
        .groupBy(
            "reply_to_id", "self_reply", F.col("sentiment").alias("reply_sentiment")
        )
        .count()
    )
    parents = tweets.select("tweet_id", "sentiment").toDF(
        "reply_to_id", "parent_sentiment"
    )
    return (
        reply_counts.join(parents, "reply_to_id", "left")
        .fillna("unknown", ["parent_sentiment"])
        .groupBy("parent_sentiment", "self_reply", "reply_sentiment")
        .agg(F.sum("count").alias("replies"))
        .withColumn(
            "share", share_of_group("replies", "parent_sentiment", "self_reply")
        )
    )


def summarize_threads(tweets: DataFrame, word_lists: WordLists) -> DataFrame:
    """Summarize the size, depth and sentiment of threads with at least two tweets, in any language.

    A thread's root is a tweet that is not a reply, or whose parent is missing from the archive.
    """
    scored_received_at = F.when(F.col("sentiment").isNotNull(), F.col("received_at"))
    nodes = materialize(
        label_if_english(tweets, word_lists)
        .groupBy(F.col("tweet_id").alias("node"))
        .agg(
            F.max_by("reply_to_id", "received_at").alias("parent"),
            F.max_by("user_id", "received_at").alias("user_id"),
            F.max_by(is_positive(), scored_received_at).alias("is_positive"),
        )
    )
    replies = nodes.select("node", "parent").dropna()
    edges = lookup(
        replies, nodes.select(F.col("node").alias("parent")), "parent", "left_semi"
    )
    descendants = find_roots(edges)
    roots = descendants.select("root").distinct().select("root", "root", F.lit(0))
    positive = F.col("is_positive")
    root_label = F.when((F.col("depth") == 0) & positive.isNotNull(), label(positive))
    return (
        descendants.union(roots)
        .join(nodes, "node")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.count("*").alias("tweets"),
            F.count_distinct("user_id").alias("authors"),
            F.max("depth").alias("depth"),
            F.count_if(positive).alias("positive"),
            F.count_if(~positive).alias("negative"),
            F.max(root_label).alias("root_sentiment"),
        )
    )


def find_reply_communities(tweets: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each author with mutual replies, along with their community's size and sentiment.

    A community (`circle_id`) is a connected component of the mutual-reply graph.
    """
    author = F.col("user_id")
    recipient = F.col("reply_to_user_id")
    mutual_edges = (
        tweets.filter(author != recipient)
        .groupBy(
            F.least(author, recipient).alias("a"),
            F.greatest(author, recipient).alias("b"),
        )
        .agg((F.min(author) != F.max(author)).alias("mutual"))
        .filter("mutual")
    )
    members = connected_components(mutual_edges).toDF("user_id", "circle_id")
    author_sentiment = scores.groupBy("user_id").agg(
        F.count("*").alias("tweets"), F.count_if(is_negative()).alias("negative")
    )
    community_stats = materialize(
        members.join(author_sentiment, "user_id", "left")
        .groupBy("circle_id")
        .agg(
            F.count("*").alias("circle_size"),
            F.coalesce(F.sum("tweets"), F.lit(0)).alias("circle_tweets"),
            safe_divide(F.sum("negative"), F.sum("tweets")).alias(
                "circle_negative_share"
            ),
        )
    )
    return lookup(members, community_stats, "circle_id").select(
        "user_id", *community_stats.columns
    )


def reply_sentiment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment transitions from parent tweets to their replies."""
    return count_sentiment_transitions(archive_scores(Tables(spark, data_dir)))


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct reply threads of any depth and summarize the sentiment of each."""
    tables = Tables(spark, data_dir)
    return summarize_threads(tables.read_spread("tweets"), tables.word_lists)


def reply_circle_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of authors who reply to each other and summarize their sentiment."""
    tables = Tables(spark, data_dir)
    return find_reply_communities(tables.read("tweets"), archive_scores(tables))
