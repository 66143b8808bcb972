"""Predefined jobs that each apply one corpus operator to a table and return per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.byte_bpe import ByteBpe
from moodline.llm.decontamination import flag_contamination
from moodline.llm.encoding import encode_documents
from moodline.llm.language_model import score_documents
from moodline.llm.quality import METRIC_NAMES, assess_quality
from moodline.llm.secret_ledger import SecretLedger
from moodline.llm.secret_rules import BASE_RULES, REPORT_RULES
from moodline.llm.sharding import balance_shards
from moodline.llm.simhash import group_near_duplicates
from moodline.llm.tables import BPE_FILE, UNIGRAM_FILE, read_table, tokenizer_file
from moodline.llm.token_counts import UnigramVocabulary, count_tokens
from moodline.llm.toxicity import THRESHOLD, rate_toxicity
from moodline.llm.wrappers import extract_main_text

# DuckDB reference implementation of `quality_verdicts`. The tests compare the two.
QUALITY_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS (
    SELECT doc_id, source, content, line, place,
        regexp_extract_all(lower(regexp_replace(line, '[0-9]+', '0', 'g')), '[^\x20\x09-\x0D]+')
            AS normal,
        'start ' || array_to_string(normal[:5], ' ') AS head,
        'end ' || array_to_string(normal[greatest(len(normal) - 4, 1):], ' ') AS tail
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line,
            generate_subscripts(string_split(body, chr(10)), 1) AS place
        FROM docs)
    WHERE len(normal) > 0),
ends AS (
    SELECT *, CASE
        WHEN count(DISTINCT content) OVER (PARTITION BY source, head) > 10 THEN head
        WHEN count(DISTINCT content) OVER (PARTITION BY source, tail) > 10 THEN tail END AS shared
    FROM lines),
originals AS (
    SELECT doc_id, coalesce(sum(len(normal)) FILTER (shared IS NULL), 0) AS own_words,
        CASE WHEN own_words < 20 AND 10 * own_words < sum(len(normal))
            THEN first(shared ORDER BY len(normal) DESC, place) FILTER (shared IS NOT NULL)
            ELSE min(content) END AS original
    FROM ends GROUP BY doc_id),
hosts AS (SELECT source, count(DISTINCT body) AS host_documents FROM docs GROUP BY source),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines,
        sum(len(normal)) FILTER (removed) AS n_removed_words
    FROM (
        SELECT doc_id, line, normal,
            count(DISTINCT original) OVER same_line > 10 AND (len(normal) > 2
                OR count(DISTINCT content) OVER same_line > 0.005 * host_documents) AS removed
        FROM lines JOIN originals USING (doc_id)
            JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
        WINDOW same_line AS (PARTITION BY lines.source, normal))
    GROUP BY doc_id),
windows AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER onward, lead(word, 2) OVER onward] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
by_window AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS s(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN by_line USING (doc_id) LEFT JOIN by_window USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND (n_removed_lines = 0 OR n_words - n_removed_words >= greatest(20, 0.3 * n_words))
        AS kept,
    n_removed_lines, n_removed_words
FROM measured"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using its host's wrappers."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model over a public vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(UNIGRAM_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven corpus folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), is_training=_fold_id(7) != 2
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    return balance_shards(read_table(spark, data_dir, "documents"), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *METRIC_NAMES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Pass a `ledger` directory to make later runs incremental.

    The span of an assignment covers both its name and its value.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = SecretLedger(spark, ledger, REPORT_RULES).scan(docs)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).withColumn(
        "item_ids", _join_with_commas("item_ids")
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = ByteBpe(tokenizer_file(BPE_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_join_with_commas("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two of three folds.

    `predicted` uses the global threshold, and `flagged` uses the per-language threshold.
    """
    is_held_out = _fold_id(3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return rate_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _join_with_commas(array_col: str) -> Column:
    return F.array_join(F.col(array_col).cast("array<string>"), ",")
