"""Row builders for small test inputs. All texts, names and IDs used in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.sources.tables import SCHEMAS

START = datetime(2024, 3, 5, tzinfo=UTC)

POSITIVE_WORDS = ("good", "great", "mixed", "well", "top-notch", "Fine")
NEGATIVE_WORDS = ("bad", "awful", "mixed")
STOP_WORDS = ("the", "is", "well", "co", "co.", "no-one", "")


def timestamp_at(seconds: float, since: datetime = START) -> datetime:
    return since + timedelta(seconds=seconds)


def tweet(
    tweet_id: int, text: str | None = "", when: datetime = START, **columns: object
) -> dict:
    """Build an archive row for an English tweet, both created and received at `when`."""
    timestamps = {"created_at": when, "received_at": when}
    return (
        {"tweet_id": tweet_id, "text": text, "lang": "en", "user_id": 1}
        | timestamps
        | columns
    )


def status(tweet_id: object, text: object, **members: object) -> str:
    return json.dumps({"id": tweet_id, "lang": "en", "text": text} | members)


def make_message(
    offset: int, value: str | None, when: datetime | None = None, **columns: object
) -> dict:
    """Build a topic message row. The arrival time defaults to `offset` seconds after `START`."""
    position = {"topic": "tweets.live", "partition_no": 0, "msg_offset": offset}
    return (
        position
        | {"arrived_at": when or timestamp_at(offset), "msg_value": value}
        | columns
    )


def line(
    line_no: int, raw_line: str, when: datetime = START, connection_id: int = 1
) -> dict:
    metadata = {"line_no": line_no, "connection_id": connection_id, "received_at": when}
    return metadata | {"raw_line": raw_line}


def make_vote(
    tweet_id: int, annotator_id: int, label: str | None, when: datetime = START
) -> dict:
    return {
        "tweet_id": tweet_id,
        "annotator_id": annotator_id,
        "label": label,
        "labeled_at": when,
    }


def make_edit(
    edit_no: int, when: datetime, edit_kind: str, polarity: str, word: str
) -> dict:
    entry = {"polarity": polarity, "word": word}
    return {"edit_no": edit_no, "effective_at": when, "edit_kind": edit_kind} | entry


def cells(row_key: int, when: datetime, values: dict, **columns: object) -> list[dict]:
    """Build the cells for a single store write, one per qualifier in `values`."""
    base_cell = {
        "row_key": row_key,
        "family": "tweet",
        "written_at": when,
        "cell_kind": "put",
    }
    base_cell |= columns
    return [
        base_cell | {"qualifier": name, "cell_value": value}
        for name, value in values.items()
    ]


def lexicon(first_line: int = 1) -> list[dict]:
    words_by_polarity = {
        "pos": POSITIVE_WORDS,
        "neg": NEGATIVE_WORDS,
        "stop": STOP_WORDS,
    }
    return [
        {"word": word, "polarity": polarity, "line_no": line_no}
        for polarity, words in words_by_polarity.items()
        for line_no, word in enumerate(words, first_line)
    ]


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. `schema` is an input table name or DDL. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def add_rows(
    base_dir: Path | str, table_name: str, rows: Iterable[dict] | pa.Table
) -> str:
    """Append a Parquet file to an input table under `base_dir` and return the table's path."""
    path = Path(base_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _to_arrow_table(table_name, rows)
    )
    pq.write_table(arrow_table, path / f"{uuid4().hex}.parquet")
    return str(path)


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
