"""Incremental secret scanning with a content-addressed ledger, using only SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.files import ScratchDirectory, SharedPath
from moodline.functions.arrays import let, named_struct
from moodline.llm.columns import text_or_empty, row_struct, unpack_row_with_text
from moodline.llm.secret_rules import RULES, Rule
from moodline.operators.joins import fits_broadcast, lookup
from moodline.operators.pruning import apply_bloom_filter
from moodline.workspace import materialize, shared_root

PLACEHOLDER = "[SECRET]"

_ENTRY_SCHEMA = """
    blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: bigint, end: bigint>>"""


class SecretLedger:
    """An append-only Parquet log of the rule versions applied to each blob and their findings.

    A blob is a text identified by its SHA-256; the ledger never stores texts or secrets. Each entry
    is a self-contained row and duplicates are ignored, so partial failures and reruns are safe.
    Without a `folder`, the ledger lasts only for the session.

    Existing entries are pruned with a Bloom filter of the run's blobs before the shuffle, so small
    runs stay cheap as the history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        if not rules:
            raise ValueError("a secret scan needs at least one rule")
        self._spark = spark
        self._folder = folder or str(ScratchDirectory(spark, shared_root(spark)))
        self._rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Read the ledger as (blob, rule_versions, findings), with one row per scan of a blob."""
        exists = SharedPath(self._spark, self._folder).exists()
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(
            *([self._folder] if exists else [])
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan the `text` column for secrets and add a `spans` array of (start, end, kind).

        Rows are file versions and may have any paths, revisions or ids. Only (blob, rule version)
        pairs missing from the ledger are scanned. Spans are end-exclusive code point offsets, may
        overlap, and are ordered by start and then by rule. Null text is treated as empty. Duplicate
        rows and other columns are preserved, but an existing `spans` column is replaced.
        """
        return self._with_spans(docs.drop("spans")).select("row.*", "spans")

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Replace secrets in `text` with `placeholder`, merging overlapping or adjacent spans.

        All rows and columns are preserved, and null text stays null.
        """
        text, spans = F.col("row.text"), F.col("spans")
        redacted = F.when(
            F.size(spans) > 0, _redact_spans(text, spans, placeholder)
        ).otherwise(text)
        return unpack_row_with_text(self._with_spans(docs), redacted)

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        blob_hash = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")
        distinct_hashes = docs.select(blob_hash).distinct()
        has_history = bool(self.entries().inputFiles())
        if has_history:
            distinct_hashes = materialize(distinct_hashes)

        def read_relevant_entries() -> DataFrame:
            entries = self.entries()
            return (
                apply_bloom_filter(entries, distinct_hashes, "blob")
                if has_history
                else entries
            )

        pending = materialize(self._unseen(distinct_hashes, read_relevant_entries()))
        self._record(docs.select(blob_hash, text_or_empty().alias("text")), pending)
        spans = materialize(self._spans(read_relevant_entries()))
        joined = lookup(docs.select(blob_hash, row_struct()), spans, "blob")
        return joined.select("row", F.coalesce("spans", F.array()).alias("spans"))

    def _unseen(self, distinct_hashes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return (blob, rule_versions) for the current rules not yet applied to each blob."""
        scanned = entries.groupBy("blob").agg(
            F.collect_set("rule_versions").alias("seen")
        )
        pending_versions = F.array_except(
            self._each("version"), F.coalesce(F.flatten("seen"), F.array())
        )
        return (
            distinct_hashes.join(scanned, "blob", "left")
            .select("blob", pending_versions.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )

    def _record(self, blobs: DataFrame, pending: DataFrame) -> None:
        if pending.isEmpty():
            return
        if fits_broadcast(pending):
            blobs = blobs.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
        blobs_to_scan = blobs.dropDuplicates(["blob"]).join(pending, "blob")
        _scan_blobs(blobs_to_scan, self._rules).write.mode("append").parquet(
            self._folder
        )

    def _spans(self, entries: DataFrame) -> DataFrame:
        """Return (blob, spans) for the blobs that have findings under the current rules."""
        rule_no = F.array_position(self._each("version"), F.col("rule_version")).cast(
            "int"
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule_no", "end")))

        def resolve_kind(span: Column) -> Column:
            kind = F.element_at(self._each("kind"), span.rule_no)
            return named_struct(start=span.start, end=span.end, kind=kind)

        return (
            entries.select("blob", F.inline("findings"))
            .withColumn("rule_no", rule_no)
            .filter(F.col("rule_no") > 0)
            .groupBy("blob")
            .agg(F.transform(sorted_spans, resolve_kind).alias("spans"))
        )

    def _each(self, field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in self._rules])


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan (blob, text, rule_versions) rows and return their ledger entries."""
    matches = F.concat(*map(_find_matches, rules))
    cumulative_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        blobs.select(
            "blob",
            "rule_versions",
            F.posexplode_outer(matches).alias("match_no", "match"),
        )
        .select("blob", "rule_versions", "match_no", "match.*")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("long_enough"), finding)).alias("findings"))
    )


def _find_matches(rule: Rule) -> Column:
    """Return the rule's matches in order, or an empty array if it was already applied to the blob.

    Spark SQL has no function that returns all match offsets. Each match therefore records how far
    it ends past the previous one, and a running sum recovers the offsets in linear time.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_match(part: Column) -> Column:
        return named_struct(
            rule_version=F.lit(rule.version),
            advance=F.length(part.gap) + F.length(part.whole),
            length=F.length(part.whole if rule.whole_match else part.secret),
            long_enough=F.length(part.secret) >= rule.min_length,
        )

    should_scan = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.when(should_scan, F.transform(parts, build_match)).otherwise(F.array())


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping or adjacent spans with `placeholder`.

    With starts and ends sorted independently, the text to keep is between an end and the next start.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long")),
        lambda prev_end, next_start: named_struct(
            first=prev_end + 1, length=next_start - prev_end
        ),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap.length > 0) | (i == 0) | (i == F.size(spans))
    )

    def join_gaps(characters: Column) -> Column:
        segments = F.transform(
            retained_gaps, lambda gap: F.slice(characters, gap.first, gap.length)
        )
        return F.array_join(
            F.transform(segments, lambda s: F.array_join(s, "")), placeholder
        )

    return let(F.split(text, ""), join_gaps)
