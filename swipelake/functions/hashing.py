"""Deterministic pseudo-random values, row fingerprints and keyed hashes."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    sha2,
    shiftrightunsigned,
    unhex,
    when,
    xxhash64,
)

from swipelake.schema import quote_identifier

# Block size and padding bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def uniform_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the column values and seed to a uniformly distributed number in [0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def row_fingerprint(df: DataFrame, id_col: str = "trans_id") -> Column:
    """Return a 64-bit row fingerprint from ``id_col``, or from all columns if the id is missing."""
    content_hash = xxhash64(*map(quote_identifier, df.columns))
    id_type = dict(df.dtypes).get(id_col)
    if id_type is None:
        return content_hash
    id_fingerprint = col(id_col) if id_type == "bigint" else xxhash64(id_col)
    return when(col(id_col).isNull(), content_hash).otherwise(id_fingerprint)


def hmac_sha256(message: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column.

    Keys are passed via a scalar subquery because literals would leak into query plans and
    event logs.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_keys = {
        name: bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        for name, pad in (("inner", _INNER_PAD), ("outer", _OUTER_PAD))
    }
    keys = (
        SparkSession.active()
        .createDataFrame(pa.table({"keys": [padded_keys]}))
        .scalar()
    )
    inner_digest = unhex(sha2(concat(keys["inner"], message.cast("binary")), 256))
    return sha2(concat(keys["outer"], inner_digest), 256)
