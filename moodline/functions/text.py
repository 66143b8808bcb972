"""Normalization and tokenization of tweet text.

Regex character classes list every character explicitly. Java compiles such a class to one bit set,
whereas a union of ranges becomes a chain of predicates that is several times slower once many
tasks share a JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions import sql_text

CONTROL_WHITESPACE = "\t\n\v\f\r"
WHITESPACE = " " + CONTROL_WHITESPACE
WORD_CHARACTERS = ascii_letters + digits + "_"

# Sentinel for the document count in a word count table. Real words are never empty.
DOC_COUNT_TOKEN = ""

_QUOTABLE = re.compile(f"[{WORD_CHARACTERS}{CONTROL_WHITESPACE}]*")


def normalize(text: Column | str) -> Column:
    """Keep only ASCII letters and whitespace, trim and lowercase: 'Not-bad!' becomes 'notbad'."""
    letters = F.regexp_replace(text, f"[^{ascii_letters}{WHITESPACE}]+", "")
    return F.lower(F.btrim(letters, F.lit(WHITESPACE)))


def separate_words(text: Column | str) -> Column:
    """Replace tabs, line breaks and ASCII punctuation other than apostrophes with spaces."""
    separators = re.escape(punctuation.replace("'", ""))
    return F.regexp_replace(text, f"[{CONTROL_WHITESPACE}{separators}]", " ")


def delete_words(clean_text: str, condition: str) -> Column:
    """Remove each word `w` that matches the SQL `condition`, preserving all whitespace."""
    # Pad tabs and line breaks so that the split can use a literal space instead of a regex.
    padded = f"regexp_replace({clean_text}, '[{CONTROL_WHITESPACE}]', ' $0 ')"
    filtered = (
        f"array_join(transform(split(padded, ' '), w -> if({condition}, '', w)), ' ')"
    )
    has_breaks = f"octet_length(padded) > octet_length({clean_text})"
    unpadded = f"if({has_breaks}, regexp_replace(kept, ' ([{CONTROL_WHITESPACE}]) ', '$1'), kept)"
    return F.expr(
        sql_text.let("padded", padded, sql_text.let("kept", filtered, unpadded))
    )


def tokens(keywords: str) -> Column:
    """Split on spaces, keeping empty tokens except trailing ones.

    An empty string yields one token; a string of only spaces yields none.
    """
    only_spaces = f"rtrim({keywords}) = '' AND {keywords} <> ''"
    return F.expr(f"if({only_spaces}, array(), split(rtrim({keywords}), ' '))")


def words(keywords: Column | str) -> Column:
    """Extract the words (consecutive lowercase letters) from normalized text."""
    return F.regexp_extract_all(keywords, F.lit(f"[{ascii_lowercase}]+"), 0)


def words_with_doc_count_token(keywords: Column | str) -> Column:
    """Return `words` plus one `DOC_COUNT_TOKEN`, so that a word count also counts documents."""
    return F.array_append(words(keywords), DOC_COUNT_TOKEN)


def keep(strings: Column, condition: str) -> Column:
    """Filter an array to the elements `w` that match the SQL `condition`."""
    return F.call_function("filter", strings, F.expr(f"w -> {condition}"))


def sql_in_predicate(entries: Iterable[str]) -> str:
    """Build an IN predicate for `keep` and `delete_words` that Spark runs as one hash set lookup.

    Entries with characters that cannot occur in a token are skipped, so nothing needs escaping.
    """
    quoted = ", ".join(
        f"'{entry}'" for entry in sorted(entries) if _QUOTABLE.fullmatch(entry)
    )
    return f"w IN ({quoted})" if quoted else "false"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def lines(content: Column) -> Column:
    """Split file content into lines. A trailing line break does not add an empty line."""
    body = F.regexp_replace(content, r"(\r\n|\r|\n)\z", "")
    return F.when(content == "", F.array()).otherwise(F.split(body, r"\r\n|\r|\n"))


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, a fixed-size key for comparing texts of any length."""
    return F.unhex(F.sha2(text, 256))
