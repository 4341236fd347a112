"""Tests comparing token counts with brute-force segmentation and public tokenizers."""

import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers.models import Unigram

from tallyhouse.llm.queries import TOKENIZER_FILE, document_token_counts
from tallyhouse.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    load_sentencepiece_scores,
)
from tests.helpers import assert_rows_equal, get_data_dir, read_dataset_rows, values
from tests.llm import plain
from tests.llm.texts import create_documents_df, make_rows_with_edge_cases


def pretokenize(text):
    return re.findall(r"\n| *[^ \n]+| +", f" {text}") if text else []


def test_token_counts_match_optimal_segmentation(spark):
    rng = random.Random(1)
    scores = {
        "".join(rng.choices("abé ", k=rng.randint(1, 4))): -rng.uniform(1, 9)
        for _ in range(60)
    }
    rows = make_rows_with_edge_cases(
        "".join(rng.choices("aaabbbé😀  \n", k=40)) for _ in range(200)
    )
    rows = [row for row in rows if row[0] != 9004]
    expected = [
        (
            doc_id,
            len(pretokenize(text)),
            sum(plain.token_count(p, scores) for p in pretokenize(text)),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows), UnigramVocabulary(scores)),
        expected,
    )


def test_long_word_is_segmented_optimally_as_single_pretoken(spark):
    rng = random.Random(2)
    scores = {
        "".join(rng.choices("abé", k=rng.randint(1, 6))): -rng.uniform(1, 9)
        for _ in range(90)
    }
    long_words = [
        "".join(rng.choices("ab", k=length)) for length in (510, 511, 512, 513, 1100)
    ]
    rows = list(
        enumerate(
            [*long_words, "ab " + "".join(rng.choices("aaabbbéé😀", k=900)) + " ba"]
        )
    )
    expected = [
        (
            doc_id,
            len(pretokenize(text)),
            sum(plain.token_count(p, scores) for p in pretokenize(text)),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows), UnigramVocabulary(scores)),
        expected,
    )


def test_tie_break_prefers_longer_final_token():
    vocabulary = UnigramVocabulary({"a": -1.0, "b": -1.0, "ab": -2.0})
    assert vocabulary.count_tokens(pa.array(["ab", "a", "abab", "ba"])).tolist() == [
        1,
        1,
        2,
        2,
    ]
    assert vocabulary.count_tokens(pa.array(["ab" * 600])).tolist() == [600]


def test_very_long_word_is_not_truncated(spark):
    vocabulary = UnigramVocabulary({" ": -1.0, "€": -1.0})
    assert values(
        count_tokens(create_documents_df(spark, [(1, "€" * 300_000)]), vocabulary),
        "n_tokens",
    ) == [300_001]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, [(1, None)]), vocabulary), [(1, 0, 0)]
    )
    assert count_tokens(create_documents_df(spark, []), vocabulary).isEmpty()


def test_document_token_counts_match_unigram_and_approximate_sentencepiece(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        *load_sentencepiece_scores(model_file).items(),
    ]
    unigram = Unigram(pieces, 0, True)
    rows = read_dataset_rows(get_data_dir("sf0.001"), "documents", ["doc_id", "text"])
    expected = [
        (doc_id, sum(len(unigram.tokenize(pretoken)) for pretoken in pretokenize(text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        document_token_counts(spark, get_data_dir("sf0.001")).drop("n_pretokens"),
        expected,
    )
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_file=model_file
    ).encode([text for _, text in rows])
    assert sum(count for _, count in expected) == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.05
    )
