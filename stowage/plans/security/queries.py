"""Predefined security jobs that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage import sample
from stowage.operators.encryption import SecretKey
from stowage.plans.catalog.model import Catalog
from stowage.plans.security import credentials, redaction
from stowage.sources.dataset import read_table
from stowage.sources.scratch import scratch_folder


def decrypt_credentials(
    spark: SparkSession, data_dir: str, key: SecretKey = sample.SECRET_KEY
) -> DataFrame:
    """Decrypt every stored connection credential and flag those that fail to decrypt."""
    return credentials.decrypt_credentials(Catalog.read(spark, data_dir), key)


def rotate_credentials(
    spark: SparkSession,
    data_dir: str,
    key: SecretKey = sample.SECRET_KEY,
    new_key: SecretKey = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the catalog with credentials re-encrypted under a new key and return a rotation report.

    `new_key` has a default only when `key` is the sample key, so real credentials are never
    encrypted with a publicly known key.
    """
    if not new_key and key == sample.SECRET_KEY:
        new_key = sample.NEXT_SECRET_KEY
    if not new_key:
        raise ValueError("Rotating credentials needs a new secret key.")
    original_catalog = Catalog.read(spark, data_dir)
    rotated_catalog = credentials.rotate_credentials(
        original_catalog, key, new_key, output_dir or scratch_folder(spark, "catalog")
    )
    return credentials.build_rotation_report(original_catalog, rotated_catalog, key)


def credential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every tenant for unencrypted credentials and short, shared or leaked tokens."""
    events_df = read_table(spark, data_dir, "client_events")
    return credentials.audit_credentials(Catalog.read(spark, data_dir), events_df)


def redact_secrets(
    spark: SparkSession, data_dir: str, key: SecretKey = sample.SECRET_KEY
) -> DataFrame:
    """Redact tokens, passwords and usernames from the run log's `detail` column."""
    events_df = read_table(spark, data_dir, "client_events")
    redacted_df = redaction.redact_secrets(
        events_df, Catalog.read(spark, data_dir), key
    )
    return redacted_df.select("id", "detail", "was_redacted")


def mask_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request log with its tokens masked."""
    requests_df = read_table(spark, data_dir, "activity_log")
    return redaction.mask_tokens(
        requests_df.select("id", "created_at", "endpoint", "status_code", "token")
    )
