"""Check MinHash signatures against exact similarities, and clusters against all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm.bag_minhash import build_shingle_bags, compute_signatures
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.session import session_settings
from tests.helpers import assert_rows_equal
from tests.llm import plain
from tests.llm.texts import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    make_rows_with_edge_cases,
    words,
)


@pytest.mark.parametrize(
    "pair",
    [
        (generate_text(1, 300), generate_text(1, 200)),
        ("a b c d e " * 3, "a b c d e " * 11),
        ("a " * 1000 + generate_text(2, 90), "a " * 600 + generate_text(2, 400)),
        (generate_text(3, 50), generate_text(4, 50)),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard_similarity(pair):
    first, second = compute_signatures(build_shingle_bags(pa.array(pair), 5), 8192)
    assert (first == second).mean() == pytest.approx(
        plain.weighted_jaccard_similarity(*map(plain.shingle_bag, pair)), abs=0.02
    )


def test_signature_is_independent_of_batch_case_and_whitespace():
    single = compute_signatures(build_shingle_bags(pa.array(["one two"]), 5), 160)
    batched = compute_signatures(
        build_shingle_bags(
            pa.array([generate_text(1, 900), "", " ONE\ntwo ", "three"]), 5
        ),
        160,
    )
    assert (single[0] == batched[2]).all()


def make_text_variants():
    """Return copies above and below the threshold, a transitive chain, shared passages and varying repeat counts."""
    rng = random.Random(7)
    edited = [words(1, 130) for _ in range(70)]
    for i, copy in enumerate(edited):
        for position in rng.sample(range(130), i % 5):
            copy[position] = f"edit{i % 9}"
    chain = [words(2, 400)[start : start + 104] for start in range(0, 200, 10)]
    with_shared_passage = [words(3, 80) + words(100 + i, 16) for i in range(25)]
    at_threshold = [words(4, 104), words(4, 84), words(5, 104), words(5, 83)]
    repeats = [words(6, 10) * n_repeats for n_repeats in (10, 11, 30)]
    return [
        *map(" ".join, edited + chain + with_shared_passage + at_threshold + repeats),
        "Two words",
        "two  WORDS",
    ]


@pytest.mark.parametrize(
    ("block_nodes", "settings"), [(256, {}), (6, NO_BROADCAST_CONF)]
)
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, block_nodes, settings
):
    rows = make_rows_with_edge_cases(make_text_variants()) + [
        (2000 + i, generate_text(8, 40)) for i in range(150)
    ]
    with session_settings(spark, settings):
        clusters = cluster_near_duplicates(
            create_documents_df(spark, rows), SimilarityConfig(block_nodes=block_nodes)
        )
        assert_rows_equal(clusters, plain.find_near_duplicate_classes(rows))


def test_keeps_one_row_per_cluster(spark):
    rows = make_rows_with_edge_cases(
        [
            generate_text(1, 100),
            generate_text(1, 99),
            generate_text(2, 100),
            generate_text(1, 100),
        ]
    )
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        set(rows) - {rows[1], rows[3], (9001, "")},
    )
    assert_extra_columns_preserved(deduplicated, docs)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
