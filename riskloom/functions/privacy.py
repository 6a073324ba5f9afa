"""PII tokenization and masking to keep customer IDs and card numbers out of long-term storage."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match 13 to 19 digits, optionally separated by single spaces or hyphens, but not in a longer run.
_CARD_NUMBER_PATTERN = (
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
)

# SHA-256 block size and HMAC inner and outer pads (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_token(value: Column, salt: str) -> Column:
    """Return an ID's HMAC-SHA256 hex digest, keyed by a secret salt; null for null or empty IDs."""
    if not salt:
        raise ValueError(
            "A salt is needed: without one, tokens can be reversed by trying ids."
        )
    key = salt.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def compute_keyed_hash(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    inner_hash = compute_keyed_hash(_INNER_PAD, value.cast("binary"))
    return F.when(value != "", compute_keyed_hash(_OUTER_PAD, F.unhex(inner_hash)))


def mask_card_numbers(texts: Column, mask: str = "[card]") -> Column:
    """Replace every card number in an array of strings with ``mask``."""
    escaped_mask = mask.replace("\\", r"\\").replace("$", r"\$")
    return F.transform(
        texts, lambda text: F.regexp_replace(text, _CARD_NUMBER_PATTERN, escaped_mask)
    )


def count_card_numbers(texts: Column) -> Column:
    """Count the card numbers in an array of strings."""
    return F.regexp_count(F.array_join(texts, "\n"), F.lit(_CARD_NUMBER_PATTERN))
