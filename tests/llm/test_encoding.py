import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodline.llm.byte_bpe import ByteBpe
from moodline.llm.encoding import decode_ids, encode_documents
from moodline.llm.tables import BPE_FILE, tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents

_TEXT_FRAGMENTS = [
    *"'s 'll ' s a é 7 ! 😀 中 the <|endoftext|> <|endo".split(),
    "  ",
    *" \n\xa0\x85",
]
_REPEATED_FRAGMENTS = st.builds(
    lambda fragment, count: fragment * count,
    st.sampled_from(_TEXT_FRAGMENTS),
    st.integers(1, 150),
)
TEXTS = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | _REPEATED_FRAGMENTS | st.text(max_size=3),
    max_size=60,
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(tokenizer_file(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(BPE_FILE)))


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400)
@given(text=TEXTS, piece_chars=st.integers(3, 400))
def test_chunked_encoding_matches_full_text_encoding(
    tokenizer, library, text, piece_chars
):
    chunks = [text[i : i + piece_chars] for i in range(0, len(text) or 1, piece_chars)]
    encoded = list(map(tokenizer.encode, chunks))
    assert tokenizer.concatenate(encoded).tolist() == reference_token_ids(library, text)


def test_concatenate_expands_window_to_retokenize_misaligned_run(tokenizer, library):
    left = "x " * 99 + "a" * 1_001
    right = "a" * 5_000 + " y" * 99
    halves = [
        np.array(reference_token_ids(library, half), np.int32) for half in (left, right)
    ]
    assert tokenizer.concatenate(halves).tolist() == reference_token_ids(
        library, left + right
    )


@settings(max_examples=100)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_256)))
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, library, ids):
    assert tokenizer.decode(np.array(ids, np.int32)) == library.decode(ids, False)


def test_encode_matches_reference_across_unicode_characters(tokenizer, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x33500)])
    text = "".join(f"{character}'s\n\n{character} " for character in characters)
    assert tokenizer.encode(text).tolist() == reference_token_ids(library, text)


def test_encode_handles_a_million_newlines(tokenizer, library):
    text = "\n" * 1_100_032 + "x"
    assert tokenizer.encode(text).tolist() == reference_token_ids(library, text)


@pytest.mark.parametrize(
    "session, leaf_chars", [("spark", 2**15), ("spark_without_broadcasts", 300)]
)
def test_edge_case_rows_match_reference_and_round_trip(
    session, leaf_chars, request, tokenizer, library
):
    docs = create_edge_case_documents(request.getfixturevalue(session))

    encoded_df = encode_documents(docs, tokenizer, leaf_chars)

    expected = [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        encoded_df.withColumn("text", decode_ids(encoded_df.ids, tokenizer)), expected
    )


def test_empty_input(spark, tokenizer):
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        ByteBpe(tokenizer_file("word_bpe_49k.json"))


def test_round_trip_preserves_short_and_chunked_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "naïve 🙂"),
        (3, "naïve 🙂"),
        (None, "día  tras día " * 50),
    ]
    bpe = ByteBpe(tokenizer_file(BPE_FILE))

    result = encode_documents(
        documents(spark, rows), bpe, leaf_chars=64, round_trip=True
    )

    assert_same_rows(
        result.select("doc_id", "decoded"), [(n, text or "") for n, text in rows]
    )
    assert encode_documents(documents(spark, []), bpe, round_trip=True).collect() == []
