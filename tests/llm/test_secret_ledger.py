"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re

import pytest

from moodline.llm import secret_ledger
from moodline.llm.secret_ledger import SecretLedger
from moodline.llm.secret_rules import BASE_RULES, Rule
from moodline.workspace import materialize
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.rows import create_df

HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def reference_secret_spans(text, whole_match=False):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        {
            "start": match.start(0 if whole_match else group),
            "end": match.end(group),
            "kind": kind,
        }
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def reference_redaction(text):
    secret_offsets = {
        i
        for span in reference_secret_spans(text)
        for i in range(span["start"], span["end"])
    }
    masked = "".join(
        "\ue000" if i in secret_offsets else char for i, char in enumerate(text or "")
    )
    return text and re.sub("\ue000+", "[SECRET]", masked)


@pytest.fixture(scope="module")
def tricky_rows():
    fragments = ["token", "API_KEY", "ſecret", "passwd", ": ", "abc", *'==" \n😀é']
    fragments += [
        HEX_SECRET,
        HEX_SECRET[:23],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        "secret: token: ",
        "password='",
    ]
    rng = random.Random(0)
    random_rows = [
        (100 + n, "".join(rng.choices(fragments, k=n % 25))) for n in range(400)
    ]
    return [
        *EDGE_CASE_ROWS,
        *random_rows,
        *random_rows[:30],
        (None, HEX_SECRET),
        (99, f"😀 token={HEX_SECRET} " * 20_000),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_spans_match_reference(session, request, tricky_rows):
    spark = request.getfixturevalue(session)
    scanned_df = SecretLedger(spark).scan(
        with_clashing_columns(documents(spark, tricky_rows))
    )
    expected = [(doc_id, reference_secret_spans(text)) for doc_id, text in tricky_rows]
    assert_same_rows(scanned_df.select("doc_id", "spans"), expected)


def test_redaction_merges_contiguous_spans_and_preserves_schema(spark, tricky_rows):
    docs = with_clashing_columns(documents(spark, tricky_rows))

    redacted_df = SecretLedger(spark).redact(docs)

    assert redacted_df.dtypes == docs.dtypes
    assert redacted_df.filter("NOT n_chars <=> length(text)").isEmpty()
    expected = [(doc_id, reference_redaction(text)) for doc_id, text in tricky_rows]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_detects_known_credential_formats(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADE\nUP==\n-----END RSA PRIVATE KEY-----",
        "web_token": "eyJmadeupXYZ.eyJmadeupXYZ.madeupXYZ",
        "service_token": "ghp_" + "madeUp" * 6,
        "bearer": "made.up" * 3,
        "url_password": "made:up",
    }
    text = "{private_key} {web_token} {service_token} Bearer {bearer} db://me:{url_password}@h:1/x"
    text = text.format(**secrets) + " https://example.org:443/a@b"

    (row,) = SecretLedger(spark).scan(documents(spark, [(1, text)])).collect()

    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == list(secrets.items())


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [
        ("a.env", 1, "pin 1234"),
        ("b.env", 1, "pin 1234"),
        ("a.env", 2, "clean"),
    ]
    pin_rule = Rule("pin", r"pin (\d+)", 1, 4)
    longer_pin_rule = Rule("pin", r"pin (\d+)", 1, 5)

    def scan(rows, *rules):
        ledger = SecretLedger(spark, f"{tmp_path}/ledger", rules)
        scanned_df = ledger.scan(
            create_df(spark, "path string, revision int, text string", rows)
        )
        num_scanned_pairs = sum(
            len(versions) for _, versions, _ in collect_tuples(ledger.entries())
        )
        leaks_df = scanned_df.filter("size(spans) > 0").select("path", "revision")
        return num_scanned_pairs, sorted(collect_tuples(leaks_df))

    leaks = [("a.env", 1), ("b.env", 1)]
    assert scan(history, pin_rule) == (2, leaks)
    assert scan(history, pin_rule) == (2, leaks)
    history += [("moved.env", 3, "pin 1234"), ("new.env", 3, "pin 56789")]
    assert scan(history, pin_rule) == (3, [*leaks, ("moved.env", 3), ("new.env", 3)])
    assert scan(history, pin_rule, BASE_RULES[2])[0] == 6
    assert scan(history, longer_pin_rule, BASE_RULES[2]) == (9, [("new.env", 3)])


def test_rule_version_stays_compatible_with_stored_ledgers():
    assert Rule("pin", r"pin (\d+)", 1, 4).version == "42309cfa48d5791a"


def test_scan_deduplicates_ledger_entries(spark, tmp_path):
    ledger = SecretLedger(spark, f"{tmp_path}/ledger")
    docs = documents(spark, [(1, HEX_SECRET)])
    ledger.scan(docs)
    ledger.entries().write.mode("append").parquet(f"{tmp_path}/ledger")
    assert_same_rows(
        ledger.scan(docs).select("spans"), [(reference_secret_spans(HEX_SECRET),)]
    )


def test_incremental_scan_does_not_materialize_full_ledger(
    spark, tmp_path, monkeypatch
):
    ledger = SecretLedger(spark, f"{tmp_path}/ledger")
    ledger.scan(documents(spark, [(n, f"{HEX_SECRET} {n}") for n in range(500)]))
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(secret_ledger, "materialize", materialize_and_count)
    batch = [(1, f"{HEX_SECRET} 7"), (2, f"new {FAKE_ACCESS_KEY}"), (3, None)]

    scanned_df = ledger.scan(documents(spark, batch)).select("doc_id", "spans")

    assert_same_rows(
        scanned_df, [(doc_id, reference_secret_spans(text)) for doc_id, text in batch]
    )
    assert max(row_counts) == len(batch)


def test_empty_input(spark, tmp_path):
    assert (
        SecretLedger(spark, f"{tmp_path}/ledger").scan(documents(spark, [])).collect()
        == []
    )
