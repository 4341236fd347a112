"""Text quality counts and ratios, computed per row with built-in expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import (
    array_literal,
    covered_length,
    let,
    map_sliding_windows,
    split_words,
    total,
)

REPEAT_WINDOW = 8
STEM_LETTERS = 5


def extract_terms(text: Column) -> Column:
    """Split the text into lowercase runs of letters."""
    return split_words(F.lower(text), r"\P{L}+")


def extract_stems(terms: Column) -> Column:
    """Truncate each distinct term to a prefix, so that inflections and compounds of a word share a stem."""
    return F.transform(
        F.array_distinct(terms), lambda term: F.substring(term, 1, STEM_LETTERS)
    )


def text_counts(
    text: Column,
    flagged_terms: Sequence[str] = (),
    stem_weights: Sequence[tuple[str, float]] = (),
) -> Column:
    """Return a struct of bigint counts and one score for a non-null text. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    - ``n_letters``, ``n_capitals`` and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``: words in an eight-word window that occurs more than once;
    - ``n_flagged_terms``: terms from :func:`extract_terms` that are in ``flagged_terms``, including duplicates;
    - ``stem_score``: the sum of ``stem_weights`` over the stems from :func:`extract_stems`.
    """

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        named_counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_letters": F.length(F.concat_ws("", parts["terms"])),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_flagged_terms": _count_matches(
                parts["terms"], array_literal(list(flagged_terms), "array<string>")
            ),
        }
        score = let(
            extract_stems(parts["terms"]),
            lambda stems: _sum_weights(stems, dict(stem_weights)),
        ).alias("stem_score")
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in named_counts.items()),
            score
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized = F.struct(
        split_words(text).alias("words"),
        non_blank_lines.alias("lines"),
        extract_terms(text).alias("terms"),
    )
    return let(tokenized, build_counts)


def text_statistics(counts: Column) -> dict[str, Column]:
    """Derive the features for quality rules from :func:`text_counts`. Ratios of 0/0 evaluate to zero."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        # Rule learning breaks ties by feature order. Stems precede flagged terms as they generalize to unseen terms.
        "stem_score": counts["stem_score"],
        "flagged_terms_per_word": ratio("n_flagged_terms", "n_words"),
        "n_words": counts["n_words"],
        "n_flagged_terms": counts["n_flagged_terms"],
    }


def _count_matches(items: Column, targets: Column) -> Column:
    """Count the items that are in ``targets``. Most texts have no matches and need only one intersection."""

    def add_occurrences(acc: Column, item: Column) -> Column:
        return acc + F.size(items) - F.size(F.array_remove(items, item))

    return F.aggregate(F.array_intersect(items, targets), F.lit(0), add_occurrences)


def _sum_weights(items: Column, weights: Mapping[str, float]) -> Column:
    """Sum the items' weights, looking up only the few items that have one."""
    keys = array_literal(list(weights), "array<string>")
    values = array_literal(list(weights.values()), "array<double>")

    def weighted_count(item: Column) -> Column:
        occurrences = F.size(items) - F.size(F.array_remove(items, item))
        return occurrences * F.element_at(
            values, F.array_position(keys, item).cast("int")
        )

    return total(F.transform(F.array_intersect(items, keys), weighted_count))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have none, so windows are sorted only if a hash repeats."""

    def build_window(window_words: list[Column], start: Column) -> Column:
        span = F.struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end"))
        return F.struct(
            F.concat_ws(" ", *window_words).alias("words"), span.alias("span")
        )

    def find_duplicate_spans(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return item["words"].isin(
                F.get(sorted_windows, idx - 1)["words"],
                F.get(sorted_windows, idx + 1)["words"],
            )

        return F.filter(sorted_windows, is_duplicate)["span"]

    hashes = map_sliding_windows(
        words, REPEAT_WINDOW, lambda window_words, _: F.xxhash64(*window_words)
    )
    duplicate_spans = let(
        F.sort_array(map_sliding_windows(words, REPEAT_WINDOW, build_window)),
        find_duplicate_spans,
    )
    return F.when(
        let(hashes, _count_duplicates) > 0, covered_length(duplicate_spans)
    ).otherwise(0)
