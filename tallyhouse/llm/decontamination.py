"""Find benchmark text in training documents by winnowing, with built-in expressions only.

Of every few consecutive k-gram hashes, the lowest is kept as a fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). A benchmark window is just long enough to hold one such choice, so every occurrence of it in a
document makes the same choice and none is missed. Fingerprints are joined, and each hit is extended to the whole
window and compared word by word, so none is invented either.

Texts are never shuffled: only fingerprints that pass a Bloom filter of the benchmark leave their task.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    doc_id,
    pack_rows,
    text_key,
    unpack_rows,
    text_or_empty,
)
from tallyhouse.llm.expressions import (
    evaluate_once,
    covered_length,
    let,
    map_sliding_windows,
    split_words,
)
from tallyhouse.llm.joins import sparse_left_join, prefilter_by_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import Scratch

WINDOW_WORDS = 13
# A document is contaminated once this many of a hundred words are hit.
CONTAMINATED_PERCENT = 5

# Words consist of ASCII letters and digits, and of all characters beyond ASCII.
_SEPARATOR = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# A mark is a bigint with a k-gram's hash in its upper half and the k-gram's place in the lower.
_POSITION_BITS = 32


class _WinnowingScheme(NamedTuple):
    """Winnowing that finds every shared stretch of ``span`` words."""

    span: int

    def marks(self, words: Column) -> Column:
        gram = self.span // 2 + 1

        def mark(members: list[Column], place: Column) -> Column:
            return F.shiftleft(F.xxhash64(*members), _POSITION_BITS).bitwiseOR(place)

        def lowest(marks: Column) -> Column:
            return map_sliding_windows(
                marks,
                self.span - gram + 1,
                lambda run, _: F.least(*run) if run[1:] else run[0],
            )

        return F.array_distinct(let(map_sliding_windows(words, gram, mark), lowest))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Its windows are any ``window`` consecutive words of an item, or all
    words of a shorter one; the case of A to Z is ignored. ``spans`` holds the ``start`` and ``end`` of every
    occurrence in words, ``n_hit`` counts the words in them, and ``item_ids`` lists their items once each.

    Texts of any length are searched whole, and null or empty ones have no words. An item without an id hits words
    but is not listed. Null ids and repeated rows are passed on, and other columns are ignored. No documents give
    no rows, and an empty benchmark hits nothing.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(f"[^{_SEPARATOR}]+")).cast("bigint")
    sized = docs.select(
        doc_id().alias("doc_id"), text_key().alias("text_key"), n_words.alias("n_words")
    )
    return lookup_join(
        sized, _hits(docs, benchmark, window), "text_key", "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The rows that :func:`find_contamination` does not call contaminated, with all their columns unchanged."""
    contaminated = (
        _hits(docs, benchmark, window)
        .filter("contaminated")
        .select("text_key", "contaminated")
    )
    rows = pack_rows(docs, doc_id=doc_id(), text_key=text_key())
    return unpack_rows(
        sparse_left_join(rows, contaminated, "text_key").filter("contaminated IS NULL")
    )


def _hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """One saved row per distinct text in which a window occurs."""
    with Scratch(docs.sparkSession) as scratch:
        windows, measured = scratch.save_measured(
            _build_benchmark_windows(benchmark, window), spans=F.collect_set("span")
        )
        schemes = [
            _WinnowingScheme(span) for span in sorted(measured["spans"]) or [window]
        ]
        candidates = scratch.save(_candidates(docs, windows, schemes, window))
        start = F.col("place") - F.col("offset")
        stretch = F.slice(
            "context", start - F.col("context_start") + 1, F.size("window")
        )
        span = F.struct(start.alias("start"), (start + F.size("window")).alias("end"))
        hits = (
            lookup_join(candidates, windows, "fingerprint")
            .filter(F.when(start >= 0, stretch == F.col("window")))
            .groupBy("text_key", "n_words")
            .agg(
                F.sort_array(F.collect_set(span)).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
            .withColumn("n_hit", covered_length(F.col("spans")))
            .withColumn(
                "contaminated",
                100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words"),
            )
        )
        return Scratch(docs.sparkSession).save(hits.drop("n_words"))


def _words() -> Column:
    folded = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return evaluate_once(split_words(folded, f"[{_SEPARATOR}]+")).alias("words")


def _unpack_fingerprint(mark: Column, place_name: str) -> list[Column]:
    place = mark.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    return [
        F.shiftright(mark, _POSITION_BITS).alias("fingerprint"),
        place.alias(place_name),
    ]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each item's distinct windows, with their one ``fingerprint`` and its ``offset``.

    A short item is winnowed over its first 1, 2, 4 or more words, so documents need only a few schemes.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    windows = (
        benchmark.select("item_id", _words())
        .filter("size(words) > 0")
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), window).alias("window"))
        .distinct()
    )
    spans = [
        window,
        *(2**power for power in reversed(range((window - 1).bit_length()))),
    ]
    options = [
        F.struct(
            F.lit(span).alias("span"),
            _WinnowingScheme(span).marks(F.col("window")).alias("marks"),
        )
        for span in spans
    ]
    chosen = F.coalesce(
        *(
            F.when(F.size("window") >= span, option)
            for span, option in zip(spans, options, strict=True)
        )
    )
    return windows.withColumn("chosen", evaluate_once(chosen)).select(
        "item_id",
        "window",
        "chosen.span",
        *_unpack_fingerprint(F.col("chosen.marks")[0], "offset"),
    )


def _candidates(
    docs: DataFrame, windows: DataFrame, schemes: list[_WinnowingScheme], window: int
) -> DataFrame:
    """The documents' fingerprints that may be the benchmark's, each with the words that a hit can extend to."""
    marks = F.concat(*(scheme.marks(F.col("words")) for scheme in schemes))
    fingerprints = (
        docs.select(text_key().alias("text_key"), "text")
        .select("text_key", _words())
        .select("text_key", "words", evaluate_once(marks).alias("marks"))
        .select("text_key", "words", F.explode("marks").alias("mark"))
        .select("text_key", "words", *_unpack_fingerprint(F.col("mark"), "place"))
    )
    first = F.greatest(F.col("place") - window // 2, F.lit(0))
    return prefilter_by_key(fingerprints, windows, "fingerprint").select(
        "text_key",
        F.size("words").cast("bigint").alias("n_words"),
        "fingerprint",
        "place",
        first.alias("context_start"),
        F.slice("words", first + 1, window + window // 2).alias("context"),
    )
