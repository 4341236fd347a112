"""Synthetic text and edge-case rows that every operator must handle."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "packed_row",
    "text_key",
    "doc_key",
    "counts",
    "words",
    "rank",
    "weight",
    "draw",
    "_salt",
    "_piece",
    "a.b",
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def words(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 10))) for _ in range(num_words)
    ]


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Return the output of :func:`words` joined with spaces."""
    return " ".join(words(seed, num_words, alphabet))


def make_rows_with_edge_cases(texts: Iterable[str]) -> list[tuple]:
    """Assign IDs from 0, then append null, blank and very long texts, a null ID, and a duplicate row and ID."""
    rows = list(enumerate(texts))
    edge_cases = [
        (9000, None),
        (9001, ""),
        (9002, " \n\t"),
        (9003, generate_text(9003, 30_000)),
        (9004, "x" * 100_000),
    ]
    return [
        *rows,
        *edge_cases,
        (None, generate_text(9005, 60)),
        rows[0],
        (1, generate_text(9006, 60)),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding ``CONFLICTING_COLUMNS`` and a non-comparable map column."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "tags": F.create_map(F.lit("key"), F.col("doc_id"))
    }
    return create_df(spark, schema, rows).withColumns(extra_columns)


def assert_extra_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the input columns come first and the values in ``CONFLICTING_COLUMNS`` are unchanged."""
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert result_df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [CONFLICTING_COLUMNS]
