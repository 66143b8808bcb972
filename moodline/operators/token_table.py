"""A lookup table that is queried once for each token of a text."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from moodline.functions.text import keep, sql_in_predicate
from moodline.operators.joins import lookup_by_key_array

# Tables with up to this many rows are inlined in the query plan; larger tables are joined.
INLINE_LIMIT = 2_000


@dataclass(frozen=True)
class TokenTable:
    """Lookup table keyed by token. `inline` maps keys to rows, or is None for a large table."""

    table: DataFrame
    key: str
    inline: dict[str, list[dict]] | None

    @classmethod
    def load(cls, table: DataFrame, key: str, inline_limit: int = INLINE_LIMIT) -> Self:
        head = table.take(inline_limit + 1)
        if len(head) > inline_limit:
            table = table.distinct()
            head = table.take(inline_limit + 1)
        if len(head) > inline_limit:
            return cls(table, key, None)
        rows_by_key = defaultdict(list)
        for row in head:
            rows_by_key[row[key]].append(row.asDict())
        return cls(table, key, dict(rows_by_key))

    def attach(self, df: DataFrame, tokens: Column, output_column: str) -> DataFrame:
        """Add `output_column`, an array of the lookup rows whose key is in the row's `tokens`."""
        if self.inline is None:
            return lookup_by_key_array(df, tokens, self.table, self.key, output_column)
        map_type = MapType(StringType(), ArrayType(self.table.schema))
        rows_by_key = F.from_json(F.lit(json.dumps(self.inline)), map_type)
        # Lookups in a map literal are linear scans, so pre-filter the tokens with a hash set.
        matched_tokens = F.array_distinct(keep(tokens, sql_in_predicate(self.inline)))
        return df.withColumn(
            output_column,
            F.flatten(F.transform(matched_tokens, lambda token: rows_by_key[token])),
        )
