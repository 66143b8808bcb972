"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def content_hash(*cols: Column) -> Column:
    """Return a non-null SHA-256 hash of the columns that distinguishes nulls from empty strings.

    Operators use it as the join key for their results, so ids need not be non-null or unique.
    """
    strings = (col.cast("string") for col in cols)
    prefixed = (
        F.coalesce(F.concat(F.octet_length(s), F.lit(":"), s), F.lit("-"))
        for s in strings
    )
    return F.unhex(F.sha2(F.concat(*prefixed), 256))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row_struct` column, replacing `text` and recomputing `n_chars` if present."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return df.select("row", text.alias("text")).select(row.alias("row")).select("row.*")


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: Column
) -> Column:
    """Apply `func` to the columns as a scalar Arrow UDF, evaluating each row once.

    The UDF is marked nondeterministic only to stop Spark from inlining it into downstream filters.
    """

    def scalar_udf(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(scalar_udf, return_type).asNondeterministic()(*cols)
