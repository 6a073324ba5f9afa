"""Deterministic IDs derived from the data, stable across task retries and reruns."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import shortest_text
from riskloom.functions.reuse import built_once

NAMESPACE = uuid.uuid5(uuid.NAMESPACE_OID, "riskloom")


@built_once
def surrogate_key(*numbers: str) -> Column:
    """Return the SHA-256 hex digest of the named double columns, concatenated with ``|``."""
    return F.sha2(
        F.concat_ws("|", *(shortest_text(F.col(name)) for name in numbers)), 256
    )


def deterministic_uuid(prefix: str, *parts: Column) -> Column:
    """Return the name-based (version 5) UUID of ``prefix/part/part...`` in ``NAMESPACE``."""
    name = F.concat_ws("/", F.lit(prefix), *(part.cast("string") for part in parts))
    digest = F.sha1(F.concat(F.lit(NAMESPACE.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("5"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
