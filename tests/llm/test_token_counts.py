import math
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from moodline.llm.tables import UNIGRAM_FILE, tokenizer_file
from moodline.llm.token_counts import WORD_START, Trie, UnigramVocabulary, count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    split_words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_file(UNIGRAM_FILE))


def enumerate_segmentations(word, scores):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            yield from (
                [word[:end], *rest]
                for rest in enumerate_segmentations(word[end:], scores)
            )


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie.of(pa.array(["tea", "é", "te", "to", "team"]))
    assert (trie.symbols, trie.depths) == ("teamoé", [1, 2, 3, 4, 2, 1])
    assert trie.terminals.tolist() == [2, 5, 1, 4, 3]


def test_viterbi_scores_and_log_marginals_match_brute_force():
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(600)}
    )
    scores = {
        piece: -rng.uniform(1, 9) for piece in ["a", "b", "é", *rng.sample(words, 150)]
    }
    rng.shuffle(words)

    counts, best_scores, log_marginals = Trie.of(pa.array(words)).segment(
        UnigramVocabulary(scores)
    )

    segmentations = [list(enumerate_segmentations(word, scores)) for word in words]
    expected = [
        max((sum(map(scores.get, seg)), len(seg)) for seg in candidates)
        for candidates in segmentations
    ]
    assert counts.tolist() == [count for _, count in expected]
    assert best_scores.tolist() == pytest.approx([score for score, _ in expected])
    probs = (
        sum(math.exp(sum(map(scores.get, seg))) for seg in candidates)
        for candidates in segmentations
    )
    assert log_marginals.tolist() == pytest.approx(list(map(math.log, probs)))


def test_log_marginal_is_finite_for_very_long_word():
    # With pieces of length 1 and 2, n characters have Fibonacci(n + 1) equally likely segmentations.
    length = 20_000
    golden_ratio = (1 + math.sqrt(5)) / 2
    trie = Trie.of(pa.array(["a" * length]))
    _, (best_score,), (log_marginal,) = trie.segment(
        UnigramVocabulary({"a": -1.0, "aa": -2.0})
    )
    assert best_score == -length
    assert log_marginal == pytest.approx(
        best_score + (length + 1) * math.log(golden_ratio) - math.log(5) / 2
    )


def test_ties_prefer_longer_piece_and_unknown_characters_use_byte_fallback():
    counts = Trie.of(pa.array(["aa", "a€"])).segment(
        UnigramVocabulary({"a": -1.0, "aa": -2.0})
    )[0]
    assert counts.tolist() == [1, 4]


def test_vocabulary_probabilities_sum_to_one(vocabulary):
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)


@pytest.mark.parametrize("block_bytes", [2**23, 100])
def test_edge_case_token_counts_match_reference_tokenizer(
    spark, vocabulary, block_bytes
):
    min_score = min(vocabulary.scores.values())
    special_tokens = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    reference_tokenizer = Tokenizer(
        Unigram([*special_tokens, *vocabulary.scores.items()], 0, byte_fallback=True)
    )

    counts_df = count_tokens(create_edge_case_documents(spark), vocabulary, block_bytes)

    expected = [
        (
            doc_id,
            len(words),
            sum(len(reference_tokenizer.encode(WORD_START + word)) for word in words),
        )
        for doc_id, words in (
            (doc_id, split_words(text)) for doc_id, text in EDGE_CASE_ROWS
        )
    ]
    assert_same_rows(counts_df.drop("log_probability", "log_marginal"), expected)
    assert counts_df.filter("NOT log_marginal BETWEEN log_probability AND 0").isEmpty()


def test_empty_input(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
