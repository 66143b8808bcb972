"""Parse raw JSON into statuses and validate them for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.strict_json import (
    ANY,
    INTEGER,
    STRING,
    Shape,
    with_parsed_object,
)
from moodline.operators.scoring import LANGUAGE
from moodline.sources.topics import POSITION_COLUMNS

ACCEPTED = "accepted"
OTHER_LANGUAGE = "other_language"

# Optional JSON fields, parsed only when a job requests them through `members`.
CREATED_AT = {"timestamp_ms": ANY}
HASHTAGS = {"entities": {"hashtags": [{"text": STRING}]}}
SCREEN_NAME = {"user": {"screen_name": STRING}}
DELETION_NOTICE = {"delete": {"status": {"id": INTEGER}}}

_CORE_FIELDS = {"id": INTEGER, "lang": ANY, "text": STRING}
_DECODED_FIELDS = {
    "lang": STRING,
    "user": {"id": INTEGER, "screen_name": STRING},
    "in_reply_to_status_id": INTEGER,
    "retweeted_status": {"id": INTEGER},
    **CREATED_AT,
    **HASHTAGS,
}

Members = dict[str, Shape] | None


def parse_statuses(
    df: DataFrame, raw_column: str = "msg_value", members: Members = None
) -> DataFrame:
    """Add `tweet_id`, `tweet_text` and the `json` struct, null unless the JSON is a valid object."""
    parsed = with_parsed_object(df, raw_column, _CORE_FIELDS | (members or {}), "json")
    return parsed.withColumns(
        {"tweet_id": F.col("json.id"), "tweet_text": F.col("json.text")}
    )


def is_status() -> Column:
    """Check whether a parsed row has an integer id and a string text, in any language."""
    return F.col("tweet_id").isNotNull() & F.col("tweet_text").isNotNull()


def is_accepted() -> Column:
    """Check whether a parsed row is an English status."""
    return is_status() & F.col("json.lang").eqNullSafe(LANGUAGE)


def outcome() -> Column:
    """Classify a parsed row as `ACCEPTED`, `OTHER_LANGUAGE` or a quarantine reason."""
    return (
        F.when(F.col("json").isNull(), "malformed")
        .when(F.col("json.lang").isNull(), "no_lang")
        .when(F.col("json.lang") != LANGUAGE, OTHER_LANGUAGE)
        .when(F.col("tweet_id").isNull(), "bad_id")
        .when(F.col("tweet_text").isNull(), "bad_text")
        .otherwise(ACCEPTED)
    )


def is_quarantined() -> Column:
    """Check whether the `outcome` column holds a quarantine reason."""
    return ~F.col("outcome").isin(ACCEPTED, OTHER_LANGUAGE)


def statuses(
    df: DataFrame, raw_column: str = "msg_value", members: Members = None
) -> DataFrame:
    """Parse the rows and keep valid statuses in any language."""
    return parse_statuses(df, raw_column, members).filter(is_status())


def accepted(
    df: DataFrame, raw_column: str = "msg_value", members: Members = None
) -> DataFrame:
    """Parse the rows, keep valid English statuses, and drop the raw JSON column."""
    return (
        parse_statuses(df, raw_column, members).filter(is_accepted()).drop(raw_column)
    )


def classify_messages(df: DataFrame, raw_column: str = "msg_value") -> DataFrame:
    """Add `outcome`, keeping the text of accepted rows and the raw JSON of quarantined rows."""
    classified = parse_statuses(df, raw_column).withColumn("outcome", outcome())
    payload_columns = {
        "tweet_text": F.when(F.col("outcome") == ACCEPTED, F.col("tweet_text")),
        raw_column: F.when(is_quarantined(), F.col(raw_column)),
    }
    return classified.withColumns(payload_columns).drop("json")


def quarantined(classified: DataFrame) -> DataFrame:
    """Return the invalid rows from `classify_messages`, with `outcome` renamed to `reason`."""
    return classified.filter(is_quarantined()).withColumnRenamed("outcome", "reason")


def created_at() -> Column:
    """Return the creation time of a status parsed with `CREATED_AT`; null if missing or invalid."""
    millis = F.col("json.timestamp_ms")
    return F.timestamp_millis(
        F.when(millis.rlike(r"\A[0-9]{1,13}\z"), millis).try_cast("long")
    )


def hashtags() -> Column:
    """Return the raw hashtags of a status parsed with `HASHTAGS`; null if the array is missing."""
    return F.array_compact("json.entities.hashtags.text")


def decode(messages: DataFrame) -> DataFrame:
    """Decode valid statuses in any language into typed columns."""
    return statuses(messages, members=_DECODED_FIELDS).select(
        *POSITION_COLUMNS,
        "tweet_id",
        "tweet_text",
        "json.lang",
        F.col("json.user.id").alias("user_id"),
        "json.user.screen_name",
        F.col("json.in_reply_to_status_id").alias("reply_to_id"),
        F.col("json.retweeted_status.id").alias("retweet_of_id"),
        created_at().alias("created_at"),
        hashtags().alias("hashtags"),
    )
