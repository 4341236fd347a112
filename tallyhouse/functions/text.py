"""String helpers for raw file and API data: missing-value markers, numeric parsing and list formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame libraries write to CSV for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept surrounding whitespace, exponents and suffixes such as "1f", so validate the format first.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def null_if_marker(text: Column) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def read_int(text: Column) -> Column:
    """Parse a 32-bit integer, returning null if it is malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def read_bigint(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if it is malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def read_float(text: Column) -> Column:
    """Parse a decimal string to the nearest float, returning null if it is malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def read_double(text: Column) -> Column:
    """Parse a decimal string to the nearest double, returning null if it is malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


_NUMBER_READERS = {
    "int": read_int,
    "bigint": read_bigint,
    "float": read_float,
    "double": read_double,
}


def read_as(text: Column, data_type: str) -> Column:
    """Parse a string as the SQL type ``data_type``, returning null if it is invalid."""
    reader = _NUMBER_READERS.get(data_type)
    return reader(text) if reader else text.try_cast(data_type)


def join_list(items: Column) -> Column:
    """Join array elements with a comma and a space, rendering nulls as ``None``."""
    return F.array_join(items, ", ", "None")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order and comma-separated, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
