"""Column expressions over the words of a single text. They run in the JVM and require no shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` into downstream filters. Use at most once per ``select``."""
    return F.explode(F.array(value))


def array_literal(values: list, data_type: str) -> Column:
    """Build a single literal from a long or nested list, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def split_words(text: Column, separator_pattern: str = r"\s+") -> Column:
    """Split ``text`` on ``separator_pattern`` (ASCII whitespace by default) and drop empty tokens."""
    return F.array_remove(F.split(text, separator_pattern), "")


def map_sliding_windows(
    items: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each window of ``width`` consecutive items. Bind ``items`` with :func:`let`."""
    heads = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        heads,
        lambda head, start: func(
            [head, *(items[start + offset] for offset in range(1, width))], start
        ),
    )


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``. Each is a struct with ``start`` as its first field and an ``end``."""

    def make_state(length: Column, max_end: Column) -> Column:
        return F.struct(
            length.cast("bigint").alias("length"), max_end.cast("bigint").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["length"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "length"
    ]
