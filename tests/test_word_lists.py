"""Tests for loading and validating the positive, negative and stop word lists."""

import pytest

from moodline.reports.vocabulary import get_distinct_entries
from moodline.sources.word_lists import WordListError, WordLists
from tests.compare import assert_same_rows
from tests.rows import add_rows, create_df, lexicon


def write_lists(folder, **contents):
    for polarity, content in contents.items():
        (folder / f"{polarity}.txt").write_bytes(content.encode())
    return str(folder)


def test_loads_file_lines_verbatim(spark, tmp_path):
    folder = write_lists(
        tmp_path, pos="good\r\n Fine \r\ngood\r\n", neg="naïve", stop="\nco.\n\n"
    )
    expected = [
        ("pos", "good", 1, 2),
        ("pos", " Fine ", 2, 1),
        ("neg", "naïve", 1, 1),
        ("stop", "", 1, 2),
        ("stop", "co.", 2, 1),
    ]
    assert_same_rows(get_distinct_entries(WordLists.load(spark, folder)), expected)


def test_loads_lists_from_table_and_ignores_unknown_polarity(spark, lists, tmp_path):
    invalid_row = {"word": "x", "polarity": "POS", "line_no": 1}
    path = add_rows(tmp_path, "lexicon", [*lexicon(), invalid_row])
    assert WordLists.load(spark, path).inline == lists.inline


def test_packaged_lists_do_not_overlap(spark):
    entries = WordLists.load(spark, None).inline.values()
    assert sum(map(len, entries)) == len(frozenset().union(*entries))


@pytest.mark.parametrize("negative", [{}, {"neg": ""}], ids=["missing", "empty"])
def test_missing_or_empty_file_raises_error_with_list_name(spark, tmp_path, negative):
    with pytest.raises(WordListError, match="list: neg$"):
        WordLists.load(spark, write_lists(tmp_path, pos="good", stop="the", **negative))


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_rejects_table_with_missing_list(spark, inline_limit):
    df = create_df(
        spark, "lexicon", [row for row in lexicon() if row["polarity"] != "stop"]
    )
    with pytest.raises(WordListError, match="list: stop$"):
        WordLists.from_table(df, inline_limit)
