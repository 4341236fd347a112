"""Checksum validators that distinguish issued numbers and keys from false positives with the same format."""

import hashlib
import string
import zlib

# The alphabet of each encoding, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator constants for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit, as used on payment cards."""
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def ends_in_crc32(token: str) -> bool:
    """Return whether the last six characters are the Base62-encoded CRC-32 of the rest of the token."""
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[:-6].encode())


def passes_base58check(key: str) -> bool:
    """Return whether the last four bytes are a prefix of the payload's double SHA-256. The first byte must be nonzero."""
    number = _decode_base_n(key, _BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def passes_bech32(key: str) -> bool:
    """Return whether ``key`` (human-readable prefix, ``1`` separator and data) has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    if not set(data) <= set(_BECH32):
        return False
    prefix_bytes = prefix.encode()
    remainder = 1
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(_BECH32.index, data),
    ]:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1


def _decode_base_n(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** position
        for position, digit in enumerate(reversed(text))
    )
