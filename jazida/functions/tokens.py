"""HMAC-SHA256 (RFC 2104) tokenization using Spark's built-in ``sha2``."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

_BLOCK_BYTES = 64
_PADS = {"inner": 0x36, "outer": 0x5C}


def build_hmac_key(spark: SparkSession, secret: str) -> Column:
    """Derive the inner and outer padded keys for :func:`hmac_token` from a secret.

    They are passed as a data row rather than a literal to keep them out of query plans and event logs.
    """
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    padded_keys = {
        name: bytes(byte ^ pad for byte in key) for name, pad in _PADS.items()
    }
    return spark.createDataFrame(pa.table({"key": [padded_keys]})).scalar()


def hmac_token(text: Column, key: Column) -> Column:
    """Return the HMAC of a string as 64 hex digits, preserving nulls."""
    inner_digest = unhex(sha2(concat(key["inner"], text.cast("binary")), 256))
    return sha2(concat(key["outer"], inner_digest), 256)
