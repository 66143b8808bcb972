import re
from collections import Counter

import pytest

from moodline.llm.quality import (
    METRIC_NAMES,
    QualityRules,
    assess_quality,
    keep_good_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)

RULES = QualityRules(max_line_documents=2)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    in_repeated_trigram = [
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(i - 2, 0), i + 1)
        )
        for i in range(len(words))
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines) if split_words(line)),
        sum(in_repeated_trigram),
        len(words) < 50 or 2 * sum(in_repeated_trigram) > len(words),
    )


def test_edge_case_metrics_match_reference(spark):
    result = assess_quality(create_edge_case_documents(spark)).select(
        "doc_id", *METRIC_NAMES, "base_failed"
    )
    assert_same_rows(
        result,
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_metrics_match_hand_computed_values(spark):
    text = "a b c #é\n \na b c #é\n \nA b c <>"
    metrics_df = assess_quality(documents(spark, [(1, text)])).select(*METRIC_NAMES)
    assert_same_rows(metrics_df, [(12, 15, 4, 1, 8)])


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_removes_boilerplate_per_host(session, request):
    variants = ["Page 1 of  20", " page 7\tof 3 ", "PAGE 12 OF 12"]
    rows = [
        (n, f"{s}\n{generate_text(n, 60)}\n\n{s}", "en", None)
        for n, s in enumerate(variants)
    ]
    other_host_rows = [
        (n, f"{variants[0]}\n{generate_text(n, 60)}", "en", "other") for n in (3, 4)
    ]

    filtered_df = keep_good_documents(
        documents(request.getfixturevalue(session), rows + other_host_rows), RULES
    )

    cleaned_rows = [(n, f"{generate_text(n, 60)}\n", "en", None) for n in range(3)]
    assert_same_rows(
        filtered_df, [(*row, len(row[1])) for row in cleaned_rows + other_host_rows]
    )


def test_rejects_documents_with_too_much_boilerplate(spark):
    notice = generate_text(0, 55, line_words=55)
    rows = [(n, f"{notice}\n{generate_text(n, n)}") for n in (19, 23, 24)]

    result = assess_quality(documents(spark, rows), RULES)

    verdicts_df = result.select("doc_id", "n_removed_words", "base_failed", "kept")
    assert_same_rows(verdicts_df, [(n, 55, False, n == 24) for n in (19, 23, 24)])


def test_duplicates_and_within_document_repeats_are_not_boilerplate(spark):
    rows = [(n, generate_text(0, 60)) for n in range(9)] + [
        (9, generate_text(1, 100).replace("\n", "\nchorus\n"))
    ]
    filtered_df = keep_good_documents(documents(spark, rows), RULES)
    assert_same_rows(filtered_df.select("doc_id", "text"), rows)


@pytest.mark.parametrize("share, removed", [(0.3, 0), (0.29, 3)])
def test_boilerplate_threshold_scales_with_host_size(spark, share, removed):
    rows = [(n, generate_text(n, 60) + "\nfooter" * (n < 3)) for n in range(10)]
    rules = QualityRules(max_line_documents=2, max_line_share=share)
    result = assess_quality(documents(spark, rows), rules)
    assert result.filter("n_removed_lines = 1").count() == removed


def test_removes_rare_boilerplate_on_large_host_but_keeps_coincidental_repeats(spark):
    notice = generate_text(-1, 55, line_words=55)
    texts = [f"{generate_text(n, 60)}\nYes.\nAll rights reserved." for n in range(11)]
    texts += [f"{notice}\n{generate_text(n, 10)}" for n in range(11, 22)]
    texts += [generate_text(n, 60) for n in range(22, 2_400)]

    result = assess_quality(documents(spark, enumerate(texts))).filter(
        "n_removed_lines > 0"
    )

    expected = [(n, 3, True) for n in range(11)] + [
        (n, 55, False) for n in range(11, 22)
    ]
    assert_same_rows(result.select("doc_id", "n_removed_words", "kept"), expected)


def test_removes_footer_but_preserves_content_shared_by_near_duplicates(spark):
    article = generate_text(0, 80)
    texts = [article.replace(word, "edited", 1) for word in article.split()]
    texts += [generate_text(n, 60) for n in range(1, 11)]
    rows = [(n, f"{text}\nAll rights reserved.") for n, text in enumerate(texts)]

    filtered_df = keep_good_documents(documents(spark, rows))

    assert_same_rows(filtered_df.select("doc_id", "text"), list(enumerate(texts)))


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
