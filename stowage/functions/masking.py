"""Masking and redaction of secrets in tokens and log messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, repeat, replace, substring, when

from stowage.functions.text import null_to_empty

REDACTED = "***REDACTED***"


def mask_token(token: Column) -> Column:
    """Mask a token: only its ends if long, one '*' per character if short, otherwise '(empty)'."""
    length = F.length(token)
    return (
        when(length > 6, concat(token.substr(1, 3), lit("..."), token.substr(-2, 2)))
        .when(length > 0, repeat(lit("*"), length))
        .otherwise("(empty)")
    )


def token_preview(token: Column | str) -> Column:
    """Return a token's first eight characters plus '...', enough for an operator to identify it."""
    return concat(substring(null_to_empty(token), 1, 8), lit("..."))


def redact(text: Column | str, secrets: Iterable[Column | str]) -> Column:
    """Redact the value of each secret column from the text, in order. Null text is treated as ''.

    Secrets are columns because literals would appear in query plans. Null and empty ones are skipped.
    """
    redacted = null_to_empty(text)
    for secret in secrets:
        redacted = replace(redacted, null_to_empty(secret), lit(REDACTED))
    return redacted


def format_redacted_error(
    error: BaseException, secrets: Iterable[str | None] = ()
) -> str:
    """Format an exception for logging. Longer secrets are redacted first, as they may contain others."""
    message = f"{type(error).__name__}: {error}"
    for secret in sorted(filter(None, secrets), key=len, reverse=True):
        message = message.replace(secret, REDACTED)
    return message
