"""Profile the fields and types in the raw JSON to detect schema drift.

Each message is first masked to its shape: the same text with string values emptied and numbers set
to 0. There are far fewer distinct shapes than messages, and only the shapes are flattened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.arrays import let, named_struct
from moodline.functions.clock import utc_day
from moodline.functions.measures import safe_divide
from moodline.functions.strict_json import (
    STRICT_JSON_OPTIONS,
    STRING_BODY,
    with_parsed_object,
)
from moodline.functions.text import digest
from moodline.sources.tables import Tables
from moodline.workspace import IterationMaterializer, materialize

# Statuses are nested three levels deep, so one pass is enough for typical messages.
LEVELS_PER_PASS = 6

_STRING = f'"{STRING_BODY}"'
# Anchor each match to the end of the previous one so that it cannot start inside a string.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'
_UP_TO_NUMBER = (
    rf'\G((?:[^"0123456789-]++|{_STRING})*+)[0123456789-][0123456789.eE+-]*+'
)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute the count and share of messages per UTC day, field path and JSON type.

    Objects are flattened to any depth; arrays are not traversed.
    """
    shapes = materialize(
        with_parsed_object(messages, "msg_value", {}, "json")
        .filter(F.col("json").isNotNull())
        .groupBy(
            utc_day("arrived_at").alias("arrival_day"),
            _mask_json_values("msg_value").alias("value"),
        )
        .agg(F.count("*").alias("messages"))
    )
    nodes = shapes.withColumns(
        {
            "shape_id": digest("value"),
            "path": F.lit(None).cast("string"),
            "json_type": F.lit("object"),
        }
    )
    materializer = IterationMaterializer()
    expanded = F.inline(_expand_node())
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes = nodes.select("arrival_day", "shape_id", "messages", expanded)
        nodes = materializer.materialize(nodes)
        if nodes.dropna(subset="value").isEmpty():
            break

    # A dotted key can collide with a nested field's path; deduplicate to count the message once.
    fields = nodes.dropna(subset="path").distinct()
    daily_totals = shapes.groupBy("arrival_day").agg(
        F.sum("messages").alias("day_messages")
    )
    return (
        fields.groupBy("arrival_day", "path", "json_type")
        .agg(F.sum("messages").alias("messages"))
        .join(daily_totals, "arrival_day")
        .withColumn("share", safe_divide("messages", "day_messages"))
        .drop("day_messages")
    )


def _mask_json_values(json_column: str) -> Column:
    masked_strings = F.regexp_replace(json_column, _UP_TO_STRING_VALUE, '$1""')
    return F.regexp_replace(masked_strings, _UP_TO_NUMBER, r"$1\0")


def _expand_node() -> Column:
    """Return (path, json_type, value) for a node and its children.

    Only objects that have not been expanded yet retain a value.
    """
    parent = F.struct("path", "json_type", F.lit(None).cast("string").alias("value"))
    children = F.transform(_deduplicate_members("value"), _member_to_node)
    return F.array_prepend(F.coalesce(children, F.array()), parent)


def _deduplicate_members(json_column: str) -> Column:
    entries = F.map_entries(
        F.from_json(json_column, "map<string, string>", STRICT_JSON_OPTIONS)
    )
    indexed = F.transform(
        entries, lambda e, i: named_struct(name=e["key"], index=i, json=e["value"])
    )

    def keep_last_per_key(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda e, i: ~e["name"].eqNullSafe(F.get(ordered, i + 1)["name"])
        )

    return let(F.sort_array(indexed), keep_last_per_key)


def _member_to_node(member: Column) -> Column:
    text = member["json"]
    json_type = (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text == "0", "number")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .otherwise("boolean")
    )
    path = F.concat_ws(".", "path", member["name"])
    return named_struct(
        path=path, json_type=json_type, value=F.when(text.startswith("{"), text)
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw JSON fields and their types by day to detect schema drift."""
    return profile_fields(Tables(spark, data_dir).read_spread("topic_messages"))
