"""Reference Fernet implementation (Python HMAC, Java AES) to verify the library's SQL version."""

from __future__ import annotations

import base64
import hmac
import re
from functools import cache

from pyspark.sql import SparkSession

from stowage import sample


def encrypt(
    plaintext: bytes, key: bytes = sample.SECRET_KEY, padded: bool = True
) -> str:
    """Encrypt `plaintext` and return the Fernet token with an 'ENC:' prefix."""
    pad_length = 16 - len(plaintext) % 16
    iv = hmac.digest(key, plaintext, "md5")
    ciphertext = _run_aes_cipher(
        1, key, iv, plaintext + bytes([pad_length if padded else 0]) * pad_length
    )
    payload = b"\x80" + bytes(8) + iv + ciphertext
    token = payload + hmac.digest(key[:16], payload, "sha256")
    return "ENC:" + base64.urlsafe_b64encode(token).decode()


@cache
def decrypt(cell: str | None, key: bytes = sample.SECRET_KEY) -> str | None:
    """Return the plaintext of `cell`, or None if it has an 'ENC:' prefix but an invalid token."""
    if not (cell or "").startswith("ENC:"):
        return cell or ""
    encoded_token = cell[4:].strip()
    if len(encoded_token) % 4 or not re.fullmatch(
        r"[A-Za-z0-9_-]+={0,2}", encoded_token
    ):
        return None
    token = base64.urlsafe_b64decode(encoded_token)
    if token[0] != 0x80 or token[-32:] != hmac.digest(key[:16], token[:-32], "sha256"):
        return None
    decrypted = _run_aes_cipher(2, key, token[9:25], token[25:-32])
    pad_length = decrypted[-1]
    if not 1 <= pad_length <= 16 or not decrypted.endswith(
        bytes([pad_length]) * pad_length
    ):
        return None
    plaintext = decrypted[:-pad_length].decode(errors="replace")
    return plaintext if plaintext.encode() == decrypted[:-pad_length] else None


def _run_aes_cipher(mode: int, key: bytes, iv: bytes, data: bytes) -> bytes:
    crypto = SparkSession.active()._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/CBC/NoPadding")
    spec = crypto.spec
    cipher.init(mode, spec.SecretKeySpec(key[16:], "AES"), spec.IvParameterSpec(iv))
    return bytes(cipher.doFinal(data))
