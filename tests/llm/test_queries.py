"""Check the built-in queries on full tables against Python references, and their physical plans for scalability."""

import re
import zlib

import pytest

from tallyhouse.llm import queries
from tests.helpers import (
    assert_rows_equal,
    get_data_dir,
    read_dataset_rows,
    collect_sorted_tuples,
    values,
)
from tests.llm import plain


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    return read_dataset_rows(folder, "documents", ["doc_id", "text"])


@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (queries.personal_data_report, plain.PII_RULES),
        (queries.secret_report, plain.SECRET_RULES),
    ],
)
def test_span_reports_match_reference(spark, query, rules):
    data_dir = get_data_dir("sf0.01")
    rows = read_dataset_rows(data_dir, "documents", ["doc_id", "text"])
    expected = [(doc_id, *plain.summarize_spans(text, rules)) for doc_id, text in rows]
    assert len({row[-1] for row in expected}) > 1
    assert_rows_equal(query(spark, data_dir).drop("spans"), expected)


def test_shard_manifest_describes_every_document(spark, folder, rows):
    manifest = queries.shard_manifest(spark, folder)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        manifest.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert values(manifest.filter("slot = 0"), "shard") == list(range(8))


def test_near_duplicate_clusters_match_brute_force(spark, folder, rows):
    assert_rows_equal(
        queries.near_duplicate_report(spark, folder),
        plain.find_near_duplicate_classes(rows),
    )


def test_quality_verdict_counts_match_reference(spark, folder, rows):
    verdicts = collect_sorted_tuples(queries.quality_verdicts(spark, folder))
    assert [row[:7] for row in verdicts] == [
        (doc_id, *plain.compute_base_counts(text)) for doc_id, text in rows
    ]
    assert {row[6:8] for row in verdicts} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_removes_lines_shared_by_at_least_five_distinct_texts(spark, folder, rows):
    lines = [
        line for text in {text for _, text in rows} for line in set(text.split("\n"))
    ]
    recurring = {line for line in lines if lines.count(line) >= 5}
    remaining = {
        line
        for text in values(queries.texts_without_boilerplate(spark, folder), "text")
        for line in text.split("\n")
    }
    assert recurring
    assert not recurring & remaining
    assert len(remaining) > 0.97 * len(set(lines) - recurring)


def test_removes_duplicate_50_grams_and_preserves_unrelated_documents(
    spark, folder, rows
):
    cleaned = dict(
        collect_sorted_tuples(
            queries.texts_without_repeats(spark, folder).select("doc_id", "text")
        )
    )
    seen_long_ngrams, seen_short_ngrams = set(), set()
    for doc_id, text in rows:
        words = plain.split(text.lower())
        long_ngrams, short_ngrams = (
            [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
            for width in (50, 8)
        )
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(long_ngrams)
            if ngram in seen_long_ngrams
            for offset in range(50)
        }
        assert len(plain.split(cleaned[doc_id])) <= len(words) - len(
            duplicate_positions
        )
        assert cleaned[doc_id] == text or seen_short_ngrams & set(short_ngrams)
        seen_long_ngrams.update(long_ngrams)
        seen_short_ngrams.update(short_ngrams)


@pytest.mark.parametrize(
    ("query", "forbidden"),
    [
        (queries.secret_report, "Exchange"),
        (queries.document_token_counts, "Exchange"),
        (queries.shard_manifest, "Exchange|Window"),
        (queries.quality_verdicts, "Exchange|Python|Arrow"),
        (queries.language_mix_rates, "Exchange|Python|Arrow"),
    ],
)
def test_final_plan_avoids_expensive_operators(spark, folder, capsys, query, forbidden):
    query(spark, folder).explain()
    assert not re.search(forbidden, capsys.readouterr().out)
