import random
from itertools import combinations

import pytest
import regex

from moodline.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contamination,
)
from moodline.llm.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.rows import create_df


def benchmark(spark, *texts):
    return create_df(spark, SCHEMAS["benchmark"], enumerate(texts))


def overlaps(text, item):
    doc_words, item_words = (
        regex.findall(r"[\p{L}\p{M}\p{N}]+", s.lower()) for s in (text, item)
    )
    min_matches = {8: 7, 9: 7, 10: 8, 11: 9}.get(len(item_words), 10)
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == w
            for i, w in enumerate(item_words)
        ]
        if len(item_words) >= 8 and any(
            sum(matches[i : i + 13]) >= min_matches for i in range(len(matches))
        ):
            return True
    return False


def test_flags_passages_with_three_substitutions_but_not_four(spark):
    passage = generate_text(0, 13).split()
    edit_positions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    edited_texts = (
        " ".join("x" if i in c else word for i, word in enumerate(passage))
        for c in edit_positions
    )
    docs = documents(
        spark, [(n, f"before {text} after") for n, text in enumerate(edited_texts)]
    )

    flags_df = flag_contamination(docs, benchmark(spark, " ".join(passage)))

    expected = [
        (n, len(c) == 3, 10 * (len(c) == 3)) for n, c in enumerate(edit_positions)
    ]
    assert_same_rows(flags_df.select("doc_id", "contaminated", "best_match"), expected)


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_flags_match_brute_force_on_small_vocabulary(session, request):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    items = [
        " ".join(rng.choices("abc", k=length)) for length in (3, 7, 8, 12, 13, 20, 30)
    ]
    rows = [(n, " ".join(rng.choices("abc", k=n % 90))) for n in range(270)]

    flags_df = flag_contamination(documents(spark, rows), benchmark(spark, *items))

    expected = [
        (n, [i for i, item in enumerate(items) if overlaps(text, item)])
        for n, text in rows
    ]
    assert 20 < sum(bool(item_ids) for _, item_ids in expected) < 250
    assert_same_rows(flags_df.select("doc_id", "item_ids"), expected)


def test_ignores_case_and_punctuation_and_requires_near_exact_match_for_short_items(
    spark,
):
    benchmark_df = benchmark(
        spark, None, "", "too short", "à b c d e f g h", "一二三四五六七八九十"
    )
    texts = [
        "À, B;c\n(d) e-f g H!",
        "à b c d e f g x",
        "too short",
        "零一二三四五六七八九十百",
    ]
    texts.append("à b c d e f x x")

    flags_df = flag_contamination(documents(spark, enumerate(texts)), benchmark_df)

    expected = [(0, [3]), (1, [3]), (2, []), (3, [4]), (4, [])]
    assert_same_rows(flags_df.select("doc_id", "item_ids"), expected)


def test_short_items_match_only_within_substitution_limit(spark):
    # The benchmark items and their edited copies are synthetic.
    max_edits_by_length = {8: 1, 9: 2, 10: 2, 11: 2, 12: 2}
    items = [generate_text(length, length) for length in max_edits_by_length]
    cases = []
    for item_id, (length, max_edits) in enumerate(max_edits_by_length.items()):
        for c in (
            *combinations(range(length), max_edits),
            *combinations(range(length), max_edits + 1),
        ):
            words = (
                "x" if i in c else word for i, word in enumerate(items[item_id].split())
            )
            cases.append(
                (len(cases), " ".join(words), [item_id] * (len(c) == max_edits))
            )

    flags_df = flag_contamination(
        documents(spark, [case[:2] for case in cases]), benchmark(spark, *items)
    )

    assert_same_rows(
        flags_df.select("doc_id", "item_ids"),
        [(n, item_ids) for n, _, item_ids in cases],
    )


def test_reports_all_items_sharing_a_leaked_passage(spark):
    passage = generate_text(0, 60)
    benchmark_df = benchmark(
        spark,
        passage,
        passage,
        f"{generate_text(1, 9)} {passage}",
        generate_text(2, 60),
    )
    docs = documents(spark, [(1, " ".join(passage.split()[20:35]))])

    assert_same_rows(
        flag_contamination(docs, benchmark_df).select("item_ids"), [([0, 1, 2],)]
    )


def test_drop_contaminated_filters_edge_case_rows_by_text(spark):
    docs = create_edge_case_documents(spark)
    leaked_texts = (
        generate_text(1, 80),
        generate_text(2, 70),
        generate_text(5, 30_000),
        "again and " * 400,
    )
    benchmark_df = benchmark(spark, *(text[-200:] for text in leaked_texts * 2))

    clean_df = drop_contaminated(docs, benchmark_df)

    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [r for r in EDGE_CASE_ROWS if r[1] not in leaked_texts],
    )


def test_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, generate_text(0, 20))
        ).collect()
        == []
    )
    assert drop_contaminated(
        create_edge_case_documents(spark), benchmark(spark)
    ).count() == len(EDGE_CASE_ROWS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("11111",))
