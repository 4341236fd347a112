"""Queries that run the corpus operators with production settings on a dataset directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Every query returns one row per document.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import identifiers
from tallyhouse.llm.corpus import doc_id, text_or_empty
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.domain_classifier import fit_domain_classifier
from tallyhouse.llm.line_templates import drop_template_lines
from tallyhouse.llm.mixing import Mixture, compute_mixing_rates
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.passages import remove_duplicate_passages
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.quality_rules import evaluate_quality, train_quality_model
from tallyhouse.llm.secret_scan import BASE_RULES, CHECKSUM_RULES, find_secrets
from tallyhouse.llm.sharding import assign_shards, text_size
from tallyhouse.llm.spans import build_span_report
from tallyhouse.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    load_sentencepiece_scores,
)
from tallyhouse.sources.parquet import read_dataset

SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Target proportion of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
TOKENIZER_FILE = "piece_bpe_32k.model"


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document. Counts and digest cover seed matches; ``spans`` adds the discovered ones."""
    spans_df = find_personal_data(read_dataset(spark, data_dir, "documents"))
    seed_spans = F.filter("spans", lambda span: span["seed"])
    return spans_df.select(
        "doc_id", *build_span_report(F.col("spans"), seed_spans, identifiers.KINDS)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document. The ``TOKENIZER_DIR`` environment variable sets the vocabulary directory."""
    scores = load_sentencepiece_scores(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(
        read_dataset(spark, data_dir, "documents"), UnigramVocabulary(scores)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verification. No text is shuffled.

    ``law`` is always ``bytes``: shards are balanced by size. ``grown_shard`` is null because adding a shard would
    move every boundary.
    """
    metadata_df = read_dataset(spark, data_dir, "documents").select(
        doc_id().alias("doc_id"),
        text_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return assign_shards(
        metadata_df, SHARD_DIMENSIONS, SHARDS, F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per document. Counts and digest cover the base rules; ``spans`` covers all rules."""
    spans_df = find_secrets(read_dataset(spark, data_dir, "documents"))
    base_kinds, other_kinds = (
        [rule.kind for rule in rules] for rules in (BASE_RULES, CHECKSUM_RULES)
    )
    base_spans = F.filter("spans", lambda span: span["kind"].isin(base_kinds))
    return spans_df.select(
        "doc_id",
        *build_span_report(F.col("spans"), base_spans, base_kinds, other_kinds),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the retained representative."""
    return cluster_near_duplicates(read_dataset(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and count the lines removed from each text."""
    return drop_template_lines(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from ``labels``."""
    docs = read_dataset(spark, data_dir, "documents")
    quality_df = evaluate_quality(
        docs, train_quality_model(docs, read_dataset(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "rule"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur in an earlier document, and report their sources."""
    deduped_df = remove_duplicate_passages(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        F.size("passages").cast("bigint").alias("n_passages"),
        "passages",
        "text",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item ids."""
    hits_df = find_contamination(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("bigint")
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_REPORT_SQL = r"""
    WITH worded AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, *, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text, true AS is_document FROM documents
              UNION ALL BY NAME SELECT item_id, text, false AS is_document FROM benchmark)
    ),
    windows AS (
        SELECT DISTINCT item_id, unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS part
        FROM worded WHERE NOT is_document AND len(words) > 0
    ),
    stretches AS (
        SELECT row_no, place, width, string_agg(word, ' ') OVER (
            PARTITION BY row_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS part
        FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM worded WHERE is_document),
             (SELECT DISTINCT len(part) AS width FROM windows)
    ),
    hits AS (
        SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
        FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no
              FROM stretches JOIN windows ON stretches.part = array_to_string(windows.part, ' ')
              WHERE width = len(windows.part))
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
    FROM worded LEFT JOIN hits USING (row_no) WHERE is_document
"""


def language_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give the target language mix while preserving corpus size."""
    docs = read_dataset(spark, data_dir, "documents")
    return compute_mixing_rates(
        docs,
        fit_domain_classifier(docs, "lang", LANGUAGE_WEIGHTS),
        Mixture(LANGUAGE_WEIGHTS),
    )
