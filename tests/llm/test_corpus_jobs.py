"""Tests for the predefined corpus jobs on the sample tables, and for the corpus pipeline."""

import html
import re
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from moodline.llm import queries
from moodline.llm.secret_ledger import SecretLedger
from moodline.llm.tables import BPE_FILE, SCHEMAS, tokenizer_file
from tests.compare import assert_matches_sql, assert_same_rows, physical_plan
from tests.llm.corpus import documents, create_edge_case_documents, generate_text
from tests.llm.test_secret_ledger import (
    FAKE_ACCESS_KEY,
    HEX_SECRET,
    reference_secret_spans,
)
from tests.llm.test_sharding import group_by_shard
from tests.llm.test_simhash import reference_duplicate_groups
from tests.rows import create_df

LEAKED_TEXT = generate_text(99, 20)


def read_column_by_key(directory, table_name, key_col, value_col):
    table = pq.read_table(f"{directory}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_key(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(BPE_FILE)))


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(spark, SCHEMAS["benchmark"], [(1, LEAKED_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_page_main_texts_extracts_article_text(spark, sample_dir):
    def extract_article(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return text, len(text)

    pages = read_column_by_key(sample_dir, "pages", "page_id", "html")
    expected = [(page_id, *extract_article(page)) for page_id, page in pages.items()]
    assert_same_rows(queries.page_main_texts(spark, sample_dir).drop("url"), expected)


def test_every_document_has_a_token_count(spark, sample_dir, texts):
    counts_df = queries.unigram_token_counts(spark, sample_dir).where(
        "n_tokens >= n_pre_tokens"
    )
    expected = [(doc_id, len(text.split())) for doc_id, text in texts.items()]
    assert_same_rows(counts_df.select("doc_id", "n_pre_tokens"), expected)


def test_language_model_outperforms_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    rows = queries.document_perplexities(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in rows} == {
        n for n in texts if zlib.crc32(b"%d" % n) % 7 == 2
    }
    assert sum(row.score > row.base_score for row in rows) > 0.9 * len(rows)


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, texts):
    groups = reference_duplicate_groups(texts.items())
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_doc_id) for doc_id, fp, min_doc_id in groups
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_shard_manifest_balances_eight_shards_and_colocates_duplicates(
    spark, sample_dir, texts
):
    shards = group_by_shard(queries.shard_manifest(spark, sample_dir))
    shard_sizes = [sum(row.size for row in shard) for shard in shards]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.001 * min(shard_sizes)
    assert sum(len({texts[row.doc_id] for row in s}) for s in shards) == len(
        set(texts.values())
    )


def test_quality_verdicts_match_reference_sql(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, queries.QUALITY_VERDICTS_SQL, sample_dir)


def test_secret_findings_match_reference(spark, sample_dir, texts):
    def reference_findings(text):
        spans = reference_secret_spans(text, whole_match=True)
        serialized = ",".join("{kind}:{start}:{end}".format(**span) for span in spans)
        return (
            *(serialized.count(kind) for kind in ("assign", "access", "hex")),
            sha256_hex(serialized),
            serialized,
        )

    expected = [(doc_id, *reference_findings(text)) for doc_id, text in texts.items()]
    assert_same_rows(queries.secret_findings(spark, sample_dir), expected)


def test_secret_findings_include_key_name_in_assignment_span(spark, data_dir):
    # The credentials are fake. Each case is (text, counts, base spans, extra spans).
    cases = [
        (None, (0, 0, 0), "", ""),
        ("password = 'abcde'", (0, 0, 0), "", ""),
        ("secret: token: abcdef", (0, 0, 0), "", ""),
        ("token=abcdef", (1, 0, 0), "assign:0:12", ""),
        ('😀 token=ab "API_Key" : "abcdef"', (1, 0, 0), "assign:12:30", ""),
        (f"passwd={FAKE_ACCESS_KEY}", (1, 1, 0), "assign:0:27,access:7:27", ""),
        (
            f"{HEX_SECRET}apikey={HEX_SECRET}",
            (1, 0, 2),
            "hex:0:33,assign:32:71,hex:39:71",
            "",
        ),
        (
            "token=abcdef db://me:madeup@h",
            (1, 0, 0),
            "assign:0:12",
            ",url_password:21:27",
        ),
    ]
    docs = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    docs.write.parquet(f"{data_dir}/documents.parquet")

    expected = [
        (n, *counts, sha256_hex(base_spans), base_spans + extra_spans)
        for n, (_, counts, base_spans, extra_spans) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_findings(spark, data_dir), expected)


def test_secret_findings_and_redaction_share_a_ledger(spark, data_dir):
    # The token is fake.
    docs = documents(spark, [(1, "token=abcdef")])
    ledger_dir = f"{data_dir}/ledger"
    docs.write.parquet(f"{data_dir}/documents.parquet")
    ledger = SecretLedger(spark, ledger_dir)
    ledger.scan(docs)

    findings_df = queries.secret_findings(spark, data_dir, ledger_dir)

    assert_same_rows(findings_df.select("spans"), [("assign:0:12",)])
    assert_same_rows(ledger.redact(docs).select("text"), [("token=[SECRET]",)])


def test_flags_documents_containing_a_benchmark_item(spark, sample_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item)
        for item in read_column_by_key(
            sample_dir, "benchmark", "item_id", "text"
        ).values()
    ]
    expected = [
        (n, any(map(normalize(text).count, items))) for n, text in texts.items()
    ]
    flags_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(flags_df, expected)


def test_bpe_round_trips_match_reference_tokenizer(spark, sample_dir, texts, library):
    encoded = {
        n: library.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }
    expected = [
        (n, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(texts[n]))
        for n, ids in encoded.items()
    ]
    assert_same_rows(queries.bpe_round_trips(spark, sample_dir), expected)


def test_toxicity_f1_meets_threshold_on_held_out_labels(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "toxic")
    rows = queries.toxicity_ratings(spark, sample_dir).where("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.85


@pytest.mark.parametrize(
    "job", [queries.secret_findings, queries.benchmark_contamination]
)
def test_scan_plans_have_no_python_udfs_or_cross_joins(
    job, spark, sample_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(physical_plan(job(spark, sample_dir)))

    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", str(plans)
    )


def test_pipeline_applies_every_stage(spark, data_dir, library):
    bodies = {n: generate_text(n, 400) for n in range(12)}
    rows = [(n, f"{text}\nAll rights reserved") for n, text in bodies.items()]
    rows += [
        (20, "too short"),
        (21, bodies[3].replace("b", "B")),
        (22, f"{generate_text(22, 60)} {LEAKED_TEXT}"),
    ]
    # The token is fake.
    rows += [(23, f"{generate_text(23, 60)} token = '{HEX_SECRET}'")]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")

    encoded = corpus_pipeline.run(spark, data_dir).collect()

    expected = bodies | {23: f"{generate_text(23, 60)} token = '[SECRET]'"}
    assert_same_rows(
        [(row.doc_id, library.decode(row.ids)) for row in encoded], expected.items()
    )
    assert all(row.text_sha256 == sha256_hex(expected[row.doc_id]) for row in encoded)


@pytest.mark.parametrize("number, rows_left", list(enumerate([7, 11, 16, 16, 16])))
def test_each_stage_handles_edge_cases_and_empty_input(
    number, rows_left, spark, data_dir
):
    (_, stage), docs = corpus_pipeline.STAGES[number], create_edge_case_documents(spark)

    result = stage(spark, docs, data_dir)

    assert len(result.collect()) == rows_left
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.encode_tokens
    assert stage(spark, documents(spark, []), data_dir).collect() == []
