"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

from tests.brute_force import find_connected_components


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match[0])[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def spans(text: str | None, rules: Mapping[str, tuple[str, Callable]]) -> list[tuple]:
    """Return (start, end, kind) for each valid match, sorted by start offset and then rule order."""
    matched_spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[0])


def summarize_spans(
    text: str | None, rules: Mapping[str, tuple[str, Callable]]
) -> tuple:
    """Return the match count for each kind, followed by the SHA-256 digest of all spans."""
    matched_spans = spans(text, rules)
    serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in matched_spans)
    return (
        *(sum(span[2] == kind for span in matched_spans) for kind in rules),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag fixed-rule failures."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def token_count(pretoken: str, scores: Mapping[str, float]) -> int:
    """Count the tokens in the highest-scoring segmentation, with byte fallback for out-of-vocabulary characters."""
    best = [(0.0, 0)]
    for end in range(1, len(pretoken) + 1):
        num_bytes = len(pretoken[end - 1].encode())
        candidates = [
            (score + scores.get(pretoken[start:end], -math.inf), n + 1)
            for start, (score, n) in enumerate(best)
        ]
        candidates.append(
            (
                best[-1][0] + num_bytes * (min(scores.values()) - 10),
                best[-1][1] + num_bytes,
            )
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


def shingle_bag(text: str | None) -> Counter:
    """Count the occurrences of each five-word shingle in the text."""
    words = [word.encode().lower() for word in split(text)]
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def weighted_jaccard_similarity(a: Counter, b: Counter) -> float:
    """Return the weighted Jaccard similarity of two shingle multisets."""
    intersection_size = sum(
        min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
    )
    return intersection_size / max(a.total() + b.total() - intersection_size, 1)


def find_near_duplicate_classes(rows: Iterable[tuple]) -> list[tuple]:
    """Compare all pairs of texts and return each row's id, class id, class size and whether it is retained."""
    rows = [(doc_id, text or "") for doc_id, text in rows]
    bags = {text: shingle_bag(text) for _, text in rows}
    candidate_pairs = (
        pair
        for pair in combinations(bags, 2)
        if not bags[pair[0]].keys().isdisjoint(bags[pair[1]].keys())
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if weighted_jaccard_similarity(bags[a], bags[b]) >= 0.8
    ]
    result = []
    for component in find_connected_components([*([text] for text in bags), *edges]):
        ids = sorted(
            (doc_id for doc_id, text in rows if text in component),
            key=lambda n: math.inf if n is None else n,
        )
        result += [
            (doc_id, ids[0], len(ids), index == 0) for index, doc_id in enumerate(ids)
        ]
    return result


def edit_distance(a: list, b: list) -> int:
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
