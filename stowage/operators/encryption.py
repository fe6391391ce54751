"""Column-level encryption. An encrypted value is 'ENC:' followed by a Fernet token."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    raise_error,
    substr,
    transform,
    when,
)

from stowage.functions import fernet
from stowage.functions.text import is_non_empty, null_to_empty, strip
from stowage.operators.columns import quote

SecretKey = bytes | str | None
"""A 32-byte key, its URL-safe base64 encoding, or None if no key is configured."""

ENCRYPTED_PREFIX = "ENC:"


def is_encrypted(value: Column) -> Column:
    """Check whether a value starts with `ENCRYPTED_PREFIX`, without verifying the token."""
    return value.startswith(ENCRYPTED_PREFIX)


def decrypt_columns(
    df: DataFrame, columns: Sequence[str], key: SecretKey, strict: bool = False
) -> DataFrame:
    """Replace each value in `columns` with its plaintext.

    Unencrypted values pass through and nulls become ''. A token that fails verification becomes
    null, or fails the job if `strict`. Without a key, the first encrypted value fails the job.
    """
    decrypted = {}
    for index, name in enumerate(columns):
        decrypted[name] = expr(f"_plain[{index}]")
        if strict:
            decrypted[name] = coalesce(
                decrypted[name], raise_error(f"{name} can't be decrypted.")
            )
    return _with_plaintext(df, columns, key).withColumns(decrypted).drop("_plain")


def reencrypt_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    old_key: SecretKey,
    new_key: bytes | str,
) -> DataFrame:
    """Encrypt each value in `columns` with `new_key`, whether plaintext or encrypted with `old_key`.

    Empty values are left unchanged, as are tokens that fail verification, since their key may still
    be recovered. `id_column` must be unique, so that identical secrets get different tokens.
    """
    run_id = secrets.token_hex(16)

    def reencrypt(value: Column, index: Column) -> Column:
        plaintext = col("_plain")[index]
        nonce = concat_ws("/", lit(run_id), col(quote(id_column)), index)
        token = concat(
            lit(ENCRYPTED_PREFIX), fernet.seal(plaintext, col("_new_key"), nonce)
        )
        return when(is_non_empty(value) & plaintext.isNotNull(), token).otherwise(value)

    return (
        _with_plaintext(df, columns, old_key)
        .withColumn("_new_key", fernet.key_column(df.sparkSession, new_key))
        .withColumn("_sealed", transform(array(*map(quote, columns)), reencrypt))
        .withColumns(
            {name: expr(f"_sealed[{index}]") for index, name in enumerate(columns)}
        )
        .drop("_plain", "_new_key", "_sealed")
    )


def _with_plaintext(df: DataFrame, columns: Sequence[str], key: SecretKey) -> DataFrame:
    """Add `_plain`, an array with the plaintext of each of `columns`."""

    def decrypt(value: Column) -> Column:
        if key:
            token = fernet.decode_token(
                strip(substr(value, lit(len(ENCRYPTED_PREFIX) + 1)))
            )
            # Wrap the token in a single-element array so it is decoded once, not once per token field.
            plaintext = transform(
                array(token), lambda raw: fernet.decrypt_token(raw, col("_key"))
            )[0]
        else:
            plaintext = raise_error(
                "A credential is encrypted, but no secret key is set."
            )
        return when(is_encrypted(value), plaintext).otherwise(null_to_empty(value))

    if key:
        df = df.withColumn("_key", fernet.key_column(df.sparkSession, key))
    values = array(*map(quote, columns))
    return df.withColumn("_plain", transform(values, decrypt)).drop("_key")
