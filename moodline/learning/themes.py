"""Topic clustering of negative tweets."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import utc_day
from moodline.functions.measures import is_negative, share_of_group
from moodline.functions.text import words
from moodline.operators.picking import top_per_group
from moodline.plans.archive import archive_results
from moodline.sources.tables import Tables
from moodline.workspace import materialize

# Feature hashing keeps the model size fixed without truncating the vocabulary.
HASH_BUCKETS = 2**14

# With random initialization, k-means tends to split large topics and merge small ones. To
# compensate, fit this many clusters per topic and then merge the most similar.
CLUSTERS_PER_TOPIC = 3


def assign_topics(tweets: DataFrame, topics: int, seed: int = 1) -> DataFrame:
    """Add a `topic` column by clustering `words`. Rows with no words get a null topic.

    Tweets are too short to mix topics, so their TF-IDF vectors are clustered by cosine k-means.
    Word sets are deduplicated for training, so that a widely copied text does not become a topic.
    """
    has_words = F.size("words") > 0
    without_topic = tweets.filter(~has_words).withColumn(
        "topic", F.lit(None).cast("int")
    )
    texts = materialize(tweets.filter(has_words).select("words").distinct())
    if texts.isEmpty():
        return without_topic

    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=HASH_BUCKETS
    )
    idf = IDF(inputCol="counts").fit(hashing_tf.transform(texts)).idf
    # Add one to the IDF so that texts with only very common words do not become zero vectors.
    idf_scaler = ElementwiseProduct(
        scalingVec=idf + 1, inputCol="counts", outputCol="features"
    )
    vectorizer = PipelineModel([hashing_tf, idf_scaler])
    n_clusters = CLUSTERS_PER_TOPIC * topics
    kmeans = KMeans(k=n_clusters, seed=seed, distanceMeasure="cosine", maxIter=10)
    model = kmeans.fit(vectorizer.transform(texts))
    topic_ids = F.lit(_merge_similar_clusters(np.array(model.clusterCenters()), topics))
    clustered = model.transform(vectorizer.transform(tweets.filter(has_words)))
    with_topic = clustered.select(
        *tweets.columns, topic_ids[F.col("prediction")].alias("topic")
    )
    return with_topic.union(without_topic)


def _merge_similar_clusters(centroids: np.ndarray, max_groups: int) -> list[int]:
    """Return each centroid's group ID after average-linkage clustering on cosine similarity.

    Centroids are mean-centred first; otherwise common words would make all broad clusters merge.
    """
    centred = centroids - centroids.mean(axis=0)
    centred /= np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-12)
    similarities = centred @ centred.T
    group_ids = np.arange(len(centroids))
    for n_groups in range(len(centroids), max_groups, -1):
        membership = group_ids == np.arange(n_groups)[:, None]
        weights = membership / membership.sum(axis=1, keepdims=True)
        linkage = weights @ similarities @ weights.T
        linkage[np.tril_indices(n_groups)] = -np.inf
        target, source = np.unravel_index(linkage.argmax(), linkage.shape)
        group_ids = np.where(
            group_ids == source, target, group_ids - (group_ids > source)
        )
    return group_ids.tolist()


def top_words_per_topic(assigned: DataFrame, top_n: int) -> DataFrame:
    """Return each topic's `top_words`, ranked by in-topic count times log lift."""
    counts = (
        assigned.withColumn("word", F.explode("words")).groupBy("topic", "word").count()
    )
    sizes = assigned.groupBy("topic").agg(F.sum(F.size("words")).alias("topic_words"))
    total_words = assigned.select(F.sum(F.size("words"))).scalar()
    lift = share_of_group("count", "word") / (F.col("topic_words") / total_words)
    scored = counts.join(sizes, "topic").withColumn(
        "relevance", F.col("count") * F.log(lift)
    )
    return (
        top_per_group(scored, ["topic"], [F.desc("relevance"), "word"], top_n)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "top_words"
            )
        )
    )


def complaint_themes(
    results: DataFrame, topics: int = 20, top_words: int = 10
) -> DataFrame:
    """Return the top words, negative tweet count and daily share per topic and UTC day.

    Sentiment words are excluded because they do not indicate the subject. Tweets with no other
    words get a null topic, so that each day's counts sum to its total of negative tweets.
    """
    terms = F.array_except(
        words("tweet_keywords"), F.concat("positive_words", "negative_words")
    )
    complaints = results.filter(is_negative()).select(
        utc_day("created_at").alias("tweet_day"), F.sort_array(terms).alias("words")
    )
    assigned = materialize(assign_topics(materialize(complaints), topics))
    return (
        assigned.groupBy("topic", "tweet_day")
        .agg(F.count("*").alias("tweets"))
        .withColumn("share", share_of_group("tweets", "tweet_day"))
        .join(top_words_per_topic(assigned, top_words), "topic", "left")
        .select("topic", "top_words", "tweet_day", "tweets", "share")
    )


def complaint_topics(spark: SparkSession, data_dir: str, topics: int = 20) -> DataFrame:
    """Cluster negative tweets into topics and report the top words and daily volume of each."""
    return complaint_themes(archive_results(Tables(spark, data_dir)), topics)
