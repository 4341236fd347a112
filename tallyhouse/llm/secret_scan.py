"""Find credentials in texts.

A single Aho-Corasick automaton matches the keywords of all rules, so adding rules adds no passes. A rule's regular
expression runs only at a keyword hit, anchored at that offset. Formats that embed a checksum must also pass it.
The scan is one pass over the corpus without a shuffle.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import checksums
from tallyhouse.llm.batches import slice_batches
from tallyhouse.llm.corpus import select_id_and_text

# Hex keys have no keyword, so this sentinel represents any 32 consecutive lowercase hex digits.
HEX_RUN = "0" * 32

_HEX_TO_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)
_SPANS = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one credential format.

    ``pattern`` must begin with one of the lowercase ``keywords``. ``is_valid`` receives the last capture group, or
    the whole match if the pattern has no groups.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool]


# Formats distinguished from ordinary text only by their length.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 8,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda key: len(key) >= 16),
    SecretRule("hex", (HEX_RUN,), r"[0-9a-f]+", lambda key: len(key) >= 32),
)

# Published formats with a checksum: GitHub and npm access tokens, age identities and BIP 32 wallet keys.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_([A-Za-z0-9]{36})",
        checksums.ends_in_crc32,
    ),
    SecretRule("npm", ("npm_",), r"npm_([A-Za-z0-9]{36})", checksums.ends_in_crc32),
    SecretRule(
        "age",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[A-Z0-9]{58}",
        checksums.passes_bech32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksums.passes_base58check,
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + CHECKSUM_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``start``, ``end``, ``kind``) for each input row. Offsets are in code points.

    Each rule finds its leftmost non-overlapping matches. Invalid matches are dropped and scanning resumes after
    them. Matches of different rules may overlap. Texts are never truncated, and null or empty texts have no spans.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _SecretScanner(rules)
        for batch in slice_batches(batches):
            spans = pa.array(
                [scanner.spans(text) for text in batch["text"].to_pylist()], _SPANS
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return select_id_and_text(docs).mapInArrow(
        scan_partition,
        "doc_id bigint, spans array<struct<start:int,end:int,kind:string>>",
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules: dict[str, list[tuple[SecretRule, re.Pattern]]] = {HEX_RUN: []}
        for rule in rules:
            for keyword in rule.keywords:
                self._rules.setdefault(keyword, []).append(
                    (rule, re.compile(rule.pattern))
                )
        self._automaton = ahocorasick.Automaton()
        for keyword in self._rules:
            self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        findings = []
        resume_offsets: dict[str, int] = {}
        for start, keyword in sorted(self._hits(text)):
            for rule, pattern in self._rules[keyword]:
                if start >= resume_offsets.get(rule.kind, 0) and (
                    match := pattern.match(text, start)
                ):
                    resume_offsets[rule.kind] = match.end()
                    if rule.is_valid(match[pattern.groups]):
                        findings.append((start, match.end(), rule.kind))
        return findings

    def _hits(self, text: str) -> Iterator[tuple[int, str]]:
        # Encode one byte per code point so that lowercasing preserves offsets.
        ascii_bytes = text.encode("ascii", "replace")
        for last_index, keyword in self._automaton.iter(ascii_bytes.lower().decode()):
            yield last_index + 1 - len(keyword), keyword
        normalized = ascii_bytes.translate(_HEX_TO_ZERO)
        hex_run = HEX_RUN.encode()
        start = normalized.find(hex_run)
        while start >= 0:
            yield start, HEX_RUN
            start = normalized.find(hex_run, start + len(hex_run))
