"""Check the secret scanner against reference regexes. All credentials are synthetic."""

import hashlib
import random
import string
import zlib

from tallyhouse.llm import checksums
from tallyhouse.llm.secret_scan import find_secrets
from tests.helpers import assert_rows_equal
from tests.llm import plain
from tests.llm.texts import create_documents_df, make_rows_with_edge_cases

TEXT_FRAGMENTS = [
    *"=: '\"\n",
    "token",
    "PassWord",
    "passwd",
    "api_key",
    "APIKEY",
    "ſecret",
    "İ",
    "AKIA",
    "AB12CD",
    "0f" * 8,
    "x",
]


def encode_number(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(width))
    )


def test_secret_spans_equal_leftmost_reference_regex_matches(spark):
    rng = random.Random(1)
    rows = make_rows_with_edge_cases(
        "".join(rng.choices(TEXT_FRAGMENTS, [1] * 15 + [5, 1], k=25))
        for _ in range(3000)
    )
    expected = [
        (doc_id, sorted(plain.spans(text, plain.SECRET_RULES))) for doc_id, text in rows
    ]
    assert {span[2] for _, spans in expected for span in spans} == set(
        plain.SECRET_RULES
    )
    result = find_secrets(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "sort_array(spans)"
    )
    assert_rows_equal(
        result,
        [
            (
                doc_id,
                [dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans],
            )
            for doc_id, spans in expected
        ],
    )


def test_detects_only_keys_with_valid_checksums(spark):
    body = "MadeUp" * 5
    body += encode_number(
        zlib.crc32(body.encode()),
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        6,
    )
    wallet = bytes.fromhex("0488ade4") + bytes(74)
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    base58 = [
        digit
        for digit in sorted(string.digits + string.ascii_letters)
        if digit not in "0OIl"
    ]
    keys = {
        "github": f"ghp_{body}",
        "npm": f"npm_{body}",
        "wallet": encode_number(int.from_bytes(wallet), base58, 111),
    }
    texts = [f"é {key} and {key[:10]}z{key[11:]}" for key in keys.values()]
    result = find_secrets(create_documents_df(spark, enumerate(texts))).selectExpr(
        "inline(spans)"
    )
    assert_rows_equal(result, [(2, 2 + len(key), kind) for kind, key in keys.items()])


def test_bech32_validates_spec_test_vectors():
    examples = [
        "A12UEL5L",
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw",
        "A12UEL5M",
        "A12UEB5L",
    ]
    assert [checksums.passes_bech32(example) for example in examples] == [
        True,
        True,
        False,
        False,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, [])).isEmpty()
