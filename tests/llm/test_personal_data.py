"""Check PII seed matches against reference regexes, and test bootstrapping. All identifiers are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.identifiers import find_mentions
from tallyhouse.llm.personal_data import BootstrapConfig, find_personal_data
from tallyhouse.session import session_settings
from tests.helpers import assert_rows_equal
from tests.llm import plain
from tests.llm.texts import (
    NO_BROADCAST_CONF,
    create_documents_df,
    make_rows_with_edge_cases,
)

TEXT_FRAGMENTS = [
    *"@.-+ _()\n",
    "a",
    "b.c",
    "é",
    "😀",
    "٣",
    "1",
    "0",
    "255",
    "256",
    "4111111111111111",
    "+1 555",
    "1.2.3.4",
]


def find_confident_spans(text):
    return sorted(mention[:3] for mention in find_mentions(text) if mention.kind)


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_equal_leftmost_reference_regex_matches(text):
    assert find_confident_spans(text) == sorted(plain.spans(text, plain.PII_RULES))


@pytest.mark.parametrize("piece", ["a", "1", "1.", "@", "+1 ", "a@", "("])
def test_long_repetitive_input_avoids_quadratic_runtime(piece):
    text = piece * 200_000 + "\nann@example.com"
    assert find_confident_spans(text)[-1] == (len(text) - 15, len(text), "email")


PHONE_TEXTS = [
    *(f"Please call me on +44 20 7946 09{i:02d} today." for i in range(20)),
    *(
        f"Or call me on 020 7946 01{i:02d}.\nMy fax 020 7946 01{i:02d}"
        for i in range(8)
    ),
    "Her fax (555) 010-0199!",
    "You may call me on 2024-11-04 at noon.",
    "Invoice 020 7946 0100 is due.",
]


@pytest.mark.parametrize(
    ("iterations", "second_hand"), [(1, []), (3, ["(555) 010-0199"])]
)
def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, iterations, second_hand
):
    with session_settings(spark, NO_BROADCAST_CONF):
        spans_by_doc = dict(
            find_personal_data(
                create_documents_df(spark, enumerate(PHONE_TEXTS)),
                BootstrapConfig(iterations),
            ).collect()
        )
    discovered = {
        doc_id: [
            PHONE_TEXTS[doc_id][span.start : span.end]
            for span in spans
            if not span.seed
        ]
        for doc_id, spans in spans_by_doc.items()
    }
    assert discovered[20] == ["020 7946 0100"] * (1 + len(second_hand))
    assert [discovered[doc_id] for doc_id in (0, 28, 29, 30)] == [
        [],
        second_hand,
        [],
        [],
    ]
    assert {span.kind for spans in spans_by_doc.values() for span in spans} == {"phone"}


def test_learns_no_patterns_from_duplicate_mentions_or_mixed_pii_types(spark):
    texts = ["ring +44 20 7946 0900"] * 150 + [
        f"see u{n}@example.com\nsee 10.0.0.{n}" for n in range(20)
    ]
    result = find_personal_data(
        create_documents_df(
            spark, enumerate([*texts, "ring 020 7946 0100\nsee @someone"])
        )
    )
    assert result.filter("exists(spans, span -> NOT span.seed)").isEmpty()


def test_returns_spans_for_each_edge_case_row(spark):
    rows = make_rows_with_edge_cases(
        ["😀 ann@example.com", "4111 1111 1111 1111 or 4111 1111 1111 1112"]
    )
    result = find_personal_data(create_documents_df(spark, rows)).select(
        "doc_id", "spans.start"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, [span[0] for span in plain.spans(text, plain.PII_RULES)])
            for doc_id, text in rows
        ],
    )
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()
