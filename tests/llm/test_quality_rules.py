"""Check text statistics against a reference implementation, and learned rules on held-out examples."""

import random

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.decision_lists import Condition, Rule, learn_rules
from tallyhouse.llm.quality_rules import (
    QualityModel,
    drop_low_quality,
    evaluate_quality,
    train_quality_model,
)
from tallyhouse.sources.parquet import read_dataset
from tests.helpers import assert_rows_equal, get_data_dir, create_df, values
from tests.llm import plain
from tests.llm.texts import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    make_rows_with_edge_cases,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_base_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "b\n", "\n", "\r\n", "\x0b", "#😀 ", " ", "  "]
    texts = ["".join(rng.choices(fragments[: 2 + n % 9], k=n)) for n in range(150)]
    at_threshold = [
        f"{generate_text(1, 15)} {generate_text(2, n_filler_words)} {generate_text(1, 15)}"
        for n_filler_words in (69, 70)
    ]
    rows = make_rows_with_edge_cases(
        [
            *at_threshold,
            *texts,
            generate_text(3, 19),
            generate_text(3, 20),
            "a " * 30_000,
        ]
    )
    evaluated = evaluate_quality(create_documents_df(spark, rows), QualityModel())
    assert_rows_equal(
        evaluated.select("doc_id", *BASE_COLUMNS),
        [(doc_id, *plain.compute_base_counts(text)) for doc_id, text in rows],
    )


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    def compute_true_labels(examples):
        return ((examples["a"] > 0.7) & (examples["b"] <= 0.4)) | (examples["c"] > 0.9)

    rng = np.random.default_rng(1)
    train, holdout = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    rules = learn_rules(
        train,
        {"bad": (compute_true_labels(train) ^ (rng.random(3000) < 0.02)).astype(float)},
    )
    assert (
        np.any([rule.covers(holdout) for rule in rules], axis=0)
        == compute_true_labels(holdout)
    ).mean() > 0.99
    assert len(rules) <= 4
    assert max(len(rule.conditions) for rule in rules) <= 4


def test_first_matching_rule_rejects_document_and_is_reported(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    too_long = Condition("n_words", True, 1000)
    model = QualityModel((Rule((mostly_uppercase,), "loud"), Rule((too_long,), "long")))
    rows = make_rows_with_edge_cases(
        [generate_text(1, 30), generate_text(2, 2000).upper()]
    )
    docs = create_documents_df(spark, rows)
    rejected = (
        evaluate_quality(docs, model)
        .filter("NOT kept AND NOT base_failed")
        .select("doc_id", "reason", "rule")
    )
    assert_rows_equal(
        rejected, [(1, "loud", "capital_share > 0.5"), (9003, "long", "n_words > 1000")]
    )
    assert_rows_equal(
        drop_low_quality(docs, model).select("doc_id", "text"), [rows[0], *rows[-3:]]
    )
    assert_extra_columns_preserved(drop_low_quality(docs, model), docs)


def test_learned_rules_separate_clean_from_junk_and_toxic_texts_on_holdout(spark):
    docs, labels = (
        read_dataset(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 4 <> 0"))
    holdout = labels.filter("doc_id % 4 = 0")
    evaluated = (
        evaluate_quality(docs.join(holdout, "doc_id"), model)
        .filter("NOT base_failed")
        .join(holdout, "doc_id")
    )
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    keep_rates = dict(
        evaluated.groupBy(category).agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates["clean"] > 0.99
    assert max(keep_rates["junk"], keep_rates["toxic"]) < 0.05


def test_rejects_texts_with_rare_toxic_terms_given_few_labels(spark):
    docs, labels = (
        read_dataset(spark, get_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    holdout_ids = [417, 441, 908]
    model = train_quality_model(docs, labels.filter(~F.col("doc_id").isin(holdout_ids)))
    evaluated = (
        evaluate_quality(docs, model)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in evaluated if row.toxic]) < 0.05
    assert (
        np.mean([row.kept for row in evaluated if row.quality and not row.toxic]) > 0.99
    )
    assert [row.reason for row in evaluated if row.doc_id in holdout_ids] == [
        "toxic"
    ] * 3


def test_learns_no_rules_from_null_conflicting_or_missing_labels(spark):
    docs = create_documents_df(
        spark, make_rows_with_edge_cases(generate_text(i, 30) for i in range(9))
    )
    labels = [
        (None, 0, 1),
        (0, None, None),
        *((doc_id, quality, 0) for doc_id in range(1, 9) for quality in (0, 1)),
    ]
    assert (
        train_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels))
        == QualityModel()
    )
    empty_docs = create_documents_df(spark, [])
    assert (
        values(
            evaluate_quality(
                empty_docs,
                train_quality_model(empty_docs, create_df(spark, LABELS_SCHEMA, [])),
            ),
            "kept",
        )
        == []
    )
