"""Parse whole CSV files by column position, tracking each record's number and failure reason.

Spark's CSV reader exposes neither the record number nor the field count, and a load report needs both. Files are
therefore passed in as rows with a ``csv_text`` column and split with regular expressions in the JVM.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import Columns, named, with_columns_evaluated_once
from tallyhouse.functions.text import read_as
from tallyhouse.sources.csv_files import TEXT_CSV, CsvFormat


def parse_csv_records(
    files_df: DataFrame, columns: Columns, csv_format: CsvFormat = TEXT_CSV
) -> DataFrame:
    """Return one row per record with the file's other columns, ``record_no``, ``field_count``, values and ``reason``.

    The first line of each file is always skipped as a header. Blank lines are skipped and empty fields become null.
    ``reason`` is null for a valid record, otherwise ``encoding``, ``field_count`` or the first unparseable column.
    """
    delimiter = re.escape(csv_format.delimiter)
    # Possessive quantifiers never backtrack, so matching takes linear time and a long field can't overflow the stack.
    field_re = rf'(?:"(?:[^"]++|"")*+")?+(?:[^{delimiter}\r\n]++|\r(?!\n))*+'
    record_re = rf"(?!\r?\n|\z){field_re}(?:{delimiter}{field_re})*+"

    body = F.regexp_replace("csv_text", r"\A[^\n]*+\n?", "")
    passthrough = [name for name in files_df.columns if name != "csv_text"]
    is_utf8 = F.is_valid_utf8("csv_text").alias("_is_text")
    records_df = files_df.select(
        *passthrough,
        is_utf8,
        F.posexplode(F.regexp_extract_all(body, F.lit(record_re), 0)),
    )
    terminated = F.concat("col", F.lit(csv_format.delimiter))
    split_df = with_columns_evaluated_once(
        records_df,
        {"fields": F.regexp_extract_all(terminated, F.lit(f"({field_re}){delimiter}"))},
    )
    raw_values_df = split_df.select(
        *passthrough,
        "_is_text",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        F.size("fields").alias("field_count"),
        *(
            _unquote(F.get("fields", position)).alias(name)
            for position, name in enumerate(columns)
        ),
    )

    parsed_values = {
        name: read_as(named(name), dtype)
        for name, dtype in columns.items()
        if dtype != "string"
    }
    reason = F.when(~F.col("_is_text"), "encoding").when(
        F.col("field_count") != len(columns), "field_count"
    )
    for name, value in parsed_values.items():
        reason = reason.when(named(name).isNotNull() & value.isNull(), name)
    return raw_values_df.withColumns(parsed_values | {"reason": reason}).drop(
        "_is_text"
    )


def find_bad_records(
    files_df: DataFrame, columns: Columns, csv_format: CsvFormat = TEXT_CSV
) -> DataFrame:
    """Dry-run a load and return every record that would fail it, with its record number and failure reason."""
    return (
        parse_csv_records(files_df, columns, csv_format)
        .filter("reason IS NOT NULL")
        .drop(*columns)
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
