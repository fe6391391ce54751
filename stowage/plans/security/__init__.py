"""Credential and token management: decryption, key rotation and log redaction."""
