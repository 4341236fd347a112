"""Check winnowing-based decontamination against brute-force comparison of every window."""

import random
import string

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import CONTAMINATION_REPORT_SQL, contamination_report
from tallyhouse.session import session_settings
from tests.helpers import assert_matches_sql, assert_rows_equal, get_data_dir, create_df
from tests.llm.texts import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    make_rows_with_edge_cases,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_contamination_report_matches_sql(spark):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(
        contamination_report(spark, data_dir), CONTAMINATION_REPORT_SQL, data_dir
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_finds_items_of_any_length_despite_hash_ties(spark, tmp_path, settings):
    rng = random.Random(1)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice(" ,\n_") for _ in range(n_words)
        )

    items = [(length, make_random_text(length)) for length in range(3, 20)] + [
        (1, "É9"),
        (2, "é, é"),
        (100, generate_text(1, 30)),
    ]
    items += [
        items[-1],
        (20, generate_text(1, 14)),
        (None, generate_text(2, 13)),
        (21, None),
        (22, "?!"),
    ]
    texts = [
        generate_text(1, 13).upper(),
        generate_text(1, 12),
        generate_text(2, 13),
        "é9 É9",
        "É É é é",
    ]
    texts += [
        f"{make_random_text(n % 40)}{rng.choice(items)[1]} {make_random_text(n % 7)}"
        for n in range(200)
    ]
    create_documents_df(spark, make_rows_with_edge_cases(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, ITEMS_SCHEMA, items).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    with session_settings(spark, settings):
        assert_matches_sql(
            contamination_report(spark, str(tmp_path)),
            CONTAMINATION_REPORT_SQL,
            str(tmp_path),
        )


def test_drops_documents_at_five_percent_contamination(spark):
    rows = make_rows_with_edge_cases(
        [
            f"{generate_text(2, n_clean_words)} {generate_text(1, 13)}"
            for n_clean_words in (248, 247)
        ]
    )
    docs = create_documents_df(spark, rows)
    with session_settings(spark, NO_BROADCAST_CONF):
        decontaminated = drop_contaminated(
            docs, create_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 20))])
        )
    assert_rows_equal(decontaminated.select("doc_id", "text"), [rows[0], *rows[2:]])
    assert_extra_columns_preserved(decontaminated, docs)


def test_matching_is_case_insensitive_for_ascii_only(spark):
    items = create_df(spark, ITEMS_SCHEMA, [(1, f"{string.ascii_lowercase} é k")])
    suffixes = ["é K", "É K", "é \N{KELVIN SIGN}"]
    docs = create_documents_df(
        spark,
        enumerate(
            f"{string.ascii_uppercase}{string.punctuation}{suffix}"
            for suffix in suffixes
        ),
    )
    assert_rows_equal(
        find_contamination(docs, items).select("doc_id", "n_words", "n_hit"),
        [(0, 3, 3), (1, 3, 0), (2, 3, 0)],
    )


def test_handles_empty_benchmark_or_documents(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "two words")]),
        create_df(spark, ITEMS_SCHEMA, []),
    )
    assert_rows_equal(result, [(1, 2, 0, [], [], False)])
    assert find_contamination(
        create_documents_df(spark, []),
        create_df(spark, ITEMS_SCHEMA, [(1, "two words")]),
    ).isEmpty()
