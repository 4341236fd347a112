"""Test boilerplate line detection and removal on synthetic documents."""

import pytest

from tallyhouse.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from tallyhouse.session import session_settings
from tests.helpers import assert_rows_equal
from tests.llm.texts import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    make_rows_with_edge_cases,
)


def make_content_lines(number):
    """Return lines that must be kept: one with a boilerplate prefix, a blank, a numeric row and a rare duplicate."""
    return [
        f"Posted by {generate_text(number, 6)}",
        "",
        f" {number} {number + 1}\t3",
        f"Only four {generate_text(300 + number // 4, 2)}",
    ]


def page(number):
    name = generate_text(100 + number, 1)
    day = generate_text(200 + number % 3, 1)
    footer = [
        f"Page {number}  of 12, see https://example.com/{name}\r",
        "All rights reserved.",
    ]
    return "\n".join(
        [
            f"Posted by {name} in the forum on {day}",
            *make_content_lines(number),
            *footer,
        ]
    )


def test_variable_fields_become_wildcards(spark):
    expected = [
        "Posted by <*> in the forum on <*>",
        "Page <*> of <*> see <*>",
        "All rights reserved.",
    ]
    templates = find_recurring_templates(
        create_documents_df(spark, enumerate(map(page, range(12))))
    )
    assert_rows_equal(templates, [(template, 12) for template in expected])


@pytest.mark.parametrize(
    ("leaf_tokens", "settings"), [(100_000, {}), (250, NO_BROADCAST_CONF)]
)
def test_drops_only_recurring_templates_regardless_of_leaf_size(
    spark, leaf_tokens, settings
):
    expected_by_text = {
        page(i): ("\n".join(make_content_lines(i)), 3) for i in range(12)
    } | {"All rights reserved.": ("", 1)}
    rows = make_rows_with_edge_cases(
        [
            *expected_by_text,
            *["One text\nin many copies"] * 9,
            "A line in one text\n" * 9,
        ]
    )
    docs = create_documents_df(spark, rows)
    with session_settings(spark, settings):
        cleaned = drop_template_lines(docs, TemplateTree(leaf_tokens=leaf_tokens))
        expected = [
            (doc_id, *expected_by_text.get(text, (text, 0))) for doc_id, text in rows
        ]
        assert_rows_equal(cleaned.select("doc_id", "text", "n_dropped_lines"), expected)
    assert_extra_columns_preserved(cleaned, docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(create_documents_df(spark, [])).isEmpty()
