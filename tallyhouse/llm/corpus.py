"""Shared column conventions for document DataFrames.

Null text is treated as empty. Ids may be null or duplicated, so the id alone is never used as a join key. The
caller's other columns are packed into one struct to avoid name collisions with an operator's intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import named

PACKED_ROW_COLUMN = "packed_row"

# 128 bits: the collision probability is negligible even for a trillion texts.
_KEY_DIGITS = 32


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint")


def id_rank() -> Column:
    """Return a sort key that orders by id with nulls last."""
    return F.coalesce(doc_id(), F.lit(2**63 - 1))


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Return a hash key of the text."""
    return _hash_key(text_or_empty())


def document_key() -> Column:
    """Return a composite hash key of the id and text."""
    return _hash_key(
        F.concat(
            F.coalesce(doc_id().cast("string"), F.lit("")), F.lit(":"), text_or_empty()
        )
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))


def pack_rows(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into the ``PACKED_ROW_COLUMN`` struct and add ``extra_columns`` alongside it."""
    row_struct = F.struct(*map(named, docs.columns)).alias(PACKED_ROW_COLUMN)
    return docs.select(
        row_struct, *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_rows(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Reverse :func:`pack_rows`. Each result column replaces the original of the same name or is appended."""
    # Compute the results before unpacking so their column references can't resolve to the caller's columns.
    computed_df = packed_df.select(
        PACKED_ROW_COLUMN,
        *(column.alias(name) for name, column in result_columns.items())
    )
    new_columns = {name: F.col(name) for name in result_columns}
    original_columns = [
        new_columns.pop(name.lower(), F.col(PACKED_ROW_COLUMN)[name]).alias(name)
        for name in packed_df.schema[PACKED_ROW_COLUMN].dataType.names
    ]
    return computed_df.select(*original_columns, *new_columns.values())


def _hash_key(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, _KEY_DIGITS)
