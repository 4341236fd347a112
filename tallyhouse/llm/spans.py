"""Helpers for text spans: structs of ``start``, ``end`` (exclusive) and ``kind``, with offsets in code points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by start and then by order in ``kinds``."""

    def to_sortable_struct(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        entry = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(span["start"], kind_rank, span["end"], entry.alias("entry"))

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["entry"], ","
    )


def build_span_report(
    spans: Column,
    base_spans: Column,
    base_kinds: Sequence[str],
    other_kinds: Sequence[str] = (),
) -> list[Column]:
    """Return columns with per-kind counts and a digest of ``base_spans``, and a formatted list of all ``spans``.

    The report contains no matched text, so it can be shared where the documents can't.
    """

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, base_kinds),
        F.sha2(format_spans(base_spans, base_kinds), 256).alias("base_sha256"),
        format_spans(spans, [*base_kinds, *other_kinds]).alias("spans"),
    ]
