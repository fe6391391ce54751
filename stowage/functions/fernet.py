"""Fernet encryption and decryption using Spark's built-in AES and SHA-256 functions.

A token is the URL-safe base64 encoding of: version (1 byte), timestamp (8), initialization vector
(16), AES-128-CBC ciphertext, and an HMAC-SHA256 of the preceding fields (32).
"""

from __future__ import annotations

import base64
import time

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    concat,
    length,
    lit,
    sha2,
    substr,
    substring,
    translate,
    try_aes_decrypt,
    try_validate_utf8,
    unbase64,
    unhex,
    when,
)

_VERSION = b"\x80"
_HEADER_BYTES = 9
_BLOCK_BYTES = 16
_SIGNATURE_BYTES = 32
_KEY_BYTES = 32


def key_column(spark: SparkSession, key: bytes | str) -> Column:
    """Convert a key (32 bytes, raw or URL-safe base64) to a column for `seal` and `decrypt_token`.

    The column is a scalar subquery over a one-row table. A literal would be exposed in query plans
    and event logs, whereas table data is not.
    """
    key_bytes = base64.urlsafe_b64decode(key) if isinstance(key, str) else key
    if len(key_bytes) != _KEY_BYTES:
        raise ValueError(f"A secret key must hold {_KEY_BYTES} bytes.")
    signing_key = key_bytes[:_BLOCK_BYTES].ljust(64, b"\0")
    key_parts = {
        "inner_pad": bytes(byte ^ 0x36 for byte in signing_key),
        "outer_pad": bytes(byte ^ 0x5C for byte in signing_key),
        "cipher_key": key_bytes[_BLOCK_BYTES:],
    }
    return spark.createDataFrame(pa.table({"key": [key_parts]})).scalar()


def decode_token(token: Column) -> Column:
    """Decode a token to bytes, or return null if it is not padded URL-safe base64."""
    is_well_formed = token.rlike(r"\A[\w-]+={0,2}\z") & (length(token) % 4 == 0)
    return unbase64(when(is_well_formed, translate(token, "-_", "+/")))


def decrypt_token(token_bytes: Column, key: Column) -> Column:
    """Decrypt a decoded token; return null if its version, signature, padding or UTF-8 is invalid."""
    signed_data = substring(token_bytes, 1, length(token_bytes) - _SIGNATURE_BYTES)
    is_authentic = (
        (length(signed_data) >= _HEADER_BYTES + 2 * _BLOCK_BYTES)
        & (substring(token_bytes, 1, 1) == lit(_VERSION))
        & (
            substring(token_bytes, -_SIGNATURE_BYTES, _SIGNATURE_BYTES)
            == _hmac(signed_data, key)
        )
    )
    payload = when(is_authentic, substr(signed_data, lit(_HEADER_BYTES + 1)))
    plaintext = try_aes_decrypt(payload, key["cipher_key"], lit("CBC"), lit("PKCS"))
    return try_validate_utf8(plaintext.cast("string"))


def seal(plaintext: Column, key: Column, nonce: Column) -> Column:
    """Encrypt `plaintext` as a Fernet token. `nonce` is a string never reused with the same key.

    The initialization vector is an HMAC of the nonce. It is unpredictable without the key but
    deterministic if Spark re-evaluates the expression, so the signature always matches the ciphertext.
    """
    iv = substring(_hmac(nonce.cast("binary"), key), 1, _BLOCK_BYTES)
    signed_data = concat(
        lit(_VERSION + int(time.time()).to_bytes(8, "big")),
        aes_encrypt(plaintext, key["cipher_key"], lit("CBC"), lit("PKCS"), iv),
    )
    return translate(
        F.base64(concat(signed_data, _hmac(signed_data, key))), "+/\r\n", "-_"
    )


def _hmac(message: Column, key: Column) -> Column:
    inner_hash = unhex(sha2(concat(key["inner_pad"], message), 256))
    return unhex(sha2(concat(key["outer_pad"], inner_hash), 256))
