"""Quality filtering: remove per-host boilerplate lines and reject low-quality documents."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.arrays import let, named_struct
from moodline.llm.columns import (
    apply_arrow_udf,
    content_hash,
    text_or_empty,
    row_struct,
    unpack_row_with_text,
)
from moodline.operators.joins import lookup
from moodline.workspace import materialize

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes. Deleting them leaves one byte per word code point.
_NOT_WORD_CHARS = b" \t\n\x0b\f\r" + bytes(range(0x80, 0xC0))
# Length in words of the prefix and suffix used to match edited variants of a line.
_AFFIX_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and boilerplate detection.

    A line is boilerplate if it appears in more than `max_line_documents` documents of its host.
    Lines of up to `max_chance_words` words recur by chance on large hosts, so they must also appear
    in more than `max_line_share` of the host's documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.005
    min_words_left: int = 20
    min_share_left: float = 0.3
    max_chance_words: int = 2
    min_own_percent: int = 10


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return quality metrics and filter flags for each (doc_id, text, `host_col`) row.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by a repeated trigram. `base_failed` flags text that is too
    short or too repetitive before cleaning. `clean_text` is the text with boilerplate lines
    removed, `depleted` flags text with too little left after that removal, and `kept` is true when
    neither flag is set.

    Boilerplate matching ignores case, spacing and numeric values. A line counts once per document,
    and exact or near duplicates on a host count as one document, so their shared content is not
    removed as boilerplate. A document is a near duplicate if fewer than `min_words_left` words, and
    less than `min_own_percent` of its words, are in lines with no prefix or suffix that is frequent
    on the host.

    Null text is treated as empty, null hosts are grouped together, and ids pass through unchanged.
    Other columns are ignored, and empty input returns an empty result.
    """
    result_cols = (
        "base_failed",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
        "kept",
    )
    return _assess(docs, rules, host_col).select(
        "row.doc_id", *METRIC_NAMES, *result_cols, "clean_text"
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns and boilerplate removed."""
    return unpack_row_with_text(
        _assess(docs, rules, host_col).filter("kept"), F.col("clean_text")
    )


def _assess(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    key = content_hash(F.col(host_col), text_or_empty()).alias("key")
    lines = docs.select(
        key,
        content_hash(F.col(host_col)).alias("host"),
        _line_signatures().alias("lines"),
    )
    boilerplate = _find_boilerplate_lines(
        materialize(lines.dropDuplicates(["key"])), rules
    )

    schema = ", ".join(f"{name} bigint" for name in METRIC_NAMES)
    with_metrics = docs.select(
        row_struct(),
        key,
        apply_arrow_udf(_compute_batch_metrics, schema, text_or_empty()).alias(
            "measures"
        ),
    )
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_few_remaining = (n_remaining < rules.min_words_left) | (
        n_remaining < rules.min_share_left * n_words
    )
    return (
        lookup(with_metrics, boilerplate, "key")
        .select(
            "row",
            "measures.*",
            F.zeroifnull("n_removed_lines").alias("n_removed_lines"),
            F.zeroifnull("n_removed_words").alias("n_removed_words"),
            _remove_lines(text_or_empty("row.text"), F.col("removed")).alias(
                "clean_text"
            ),
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("depleted", (F.col("n_removed_lines") > 0) & too_few_remaining)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def _line_signatures() -> Column:
    """Return the word count and the full-line, prefix and suffix hashes of each normalised line."""
    single_spaced = F.regexp_replace(
        text_or_empty(), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " "
    )
    lines = F.split(F.lower(F.regexp_replace(single_spaced, "[0-9]+", "0")), "\n")

    def build_signature(line: Column) -> Column:
        n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        affixes = (
            F.substring_index(line, " ", count)
            for count in (_AFFIX_WORDS, -_AFFIX_WORDS)
        )
        hashes = (
            F.xxhash64(F.lit(part), text) for part, text in enumerate((line, *affixes))
        )
        return named_struct(
            hashes=F.array(*hashes),
            n_words=F.when(line == "", 0).otherwise(n_spaces + 1),
        )

    return F.transform(F.transform(lines, lambda line: F.trim(line)), build_signature)


def _find_boilerplate_lines(distinct_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return boilerplate line positions and counts for each document that has boilerplate."""
    repeated_parts = _find_repeated_line_parts(distinct_docs, rules)
    full_lines = repeated_parts.filter(F.col("part") == 0)
    near_duplicates = _find_near_duplicates(
        repeated_parts.filter(F.col("part") > 0), rules
    )
    dedup_key = F.coalesce(F.col("original").cast("string").cast("binary"), "key")
    frequent_lines = (
        full_lines.join(near_duplicates, "key", "left")
        .groupBy("host_line", "n_words", "documents")
        .agg(F.count_distinct(dedup_key).alias("originals"))
        .filter(F.col("originals") > rules.max_line_documents)
        .withColumn("host", F.col("host_line.host"))
    )
    host_counts = distinct_docs.groupBy("host").agg(
        F.count("*").alias("host_documents")
    )
    is_common = F.col("documents") > rules.max_line_share * F.col("host_documents")
    boilerplate = (
        lookup(materialize(frequent_lines), materialize(host_counts), "host", "inner")
        .filter((F.col("n_words") > rules.max_chance_words) | is_common)
        .select("host_line")
    )
    return materialize(
        lookup(full_lines, materialize(boilerplate), "host_line", "left_semi")
        .groupBy("key")
        .agg(
            F.collect_list("position").alias("removed"),
            F.count("*").alias("n_removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )


def _find_repeated_line_parts(
    distinct_docs: DataFrame, rules: QualityRules
) -> DataFrame:
    """Find each occurrence of a line (`part` 0), prefix (1) or suffix (2) frequent on its host."""
    non_blank_lines = F.filter("lines", lambda line: line.n_words > 0)
    hashes = F.array_distinct(F.flatten(non_blank_lines["hashes"]))
    host_line = F.struct("host", "hash").alias("host_line")
    frequent_hashes = (
        distinct_docs.select("host", F.explode(hashes).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > rules.max_line_documents)
        .select(host_line, "documents")
    )
    doc_words = F.aggregate("lines", F.lit(0), lambda total, line: total + line.n_words)
    line_parts = (
        distinct_docs.withColumn("doc_words", doc_words)
        .select(
            "key", "host", "doc_words", F.posexplode("lines").alias("position", "line")
        )
        .filter(F.col("line.n_words") > 0)
        .select("*", F.posexplode("line.hashes").alias("part", "hash"))
        .select("key", "doc_words", "position", "line.n_words", "part", host_line)
    )
    return materialize(
        lookup(line_parts, materialize(frequent_hashes), "host_line", "inner")
    )


def _find_near_duplicates(
    repeated_affixes: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return (key, original) for documents with almost no unique text.

    `original` identifies a duplicate group by the prefix or suffix hash of its longest repeated
    line, so edited variants of that line still match.
    """
    unshared_words = F.col("doc_words") - F.col("shared_words")
    longest_line_affix = F.max_by("end", F.struct("n_words", -F.col("position")))
    return (
        repeated_affixes.groupBy("key", "doc_words", "position", "n_words")
        .agg(F.min_by("host_line.hash", "part").alias("end"))
        .groupBy("key", "doc_words")
        .agg(
            F.sum("n_words").alias("shared_words"), longest_line_affix.alias("original")
        )
        .filter(unshared_words < rules.min_words_left)
        .filter(
            100 * unshared_words
            < rules.min_own_percent * F.col("doc_words").cast("long")
        )
        .select("key", "original")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    return F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    metrics = [
        _compute_text_metrics(text.as_py()) for text in texts.cast(pa.large_binary())
    ]
    return pa.array(metrics, pa.struct((name, pa.int64()) for name in METRIC_NAMES))


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})
