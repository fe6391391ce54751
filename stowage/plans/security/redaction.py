"""Logs made safe to share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, contains, explode, expr

from stowage.functions.masking import (
    format_redacted_error,
    mask_token,
    redact,
    token_preview,
)
from stowage.operators.encryption import SecretKey
from stowage.operators.joins import lookup_join
from stowage.plans.catalog.model import Catalog

# The secrets that a task's run can leak, in the order in which they are blanked out.
TASK_SECRET_COLUMNS = (
    "company_token",
    "group_token",
    "agency_token",
    "warehouse_password",
    "source_password",
    "source_username",
)


def redact_secrets(events: DataFrame, catalog: Catalog, key: SecretKey) -> DataFrame:
    """The run log with its `detail` scrubbed, and `was_redacted` telling where that mattered.

    An event is searched for its own token and its own task's secrets only. That is all it can have
    leaked, and it keeps the work per event the same however many tenants there are.
    """
    opened = catalog.decrypted(key, only=TASK_SECRET_COLUMNS)
    secrets = opened.task_lineage.select("config_id", *TASK_SECRET_COLUMNS)
    return (
        lookup_join(events, secrets, ["config_id"], "left")
        .withColumn("scrubbed", redact("detail", ["token", *TASK_SECRET_COLUMNS]))
        .withColumns(
            {
                "was_redacted": expr("scrubbed != nvl(detail, '')"),
                "detail": col("scrubbed"),
            }
        )
        .select(*events.columns, "was_redacted")
    )


def describe_shared_failure(error: BaseException, tasks: DataFrame) -> str:
    """The failure of a job that ran many tenants' tasks at once, without any of their secrets.

    The message goes to the secrets as table data, and only those that it contains come back.
    """
    message = tasks.sparkSession.createDataFrame(
        pa.table({"message": [str(error)]})
    ).scalar()
    secrets = tasks.select(explode(array(*TASK_SECRET_COLUMNS)).alias("secret"))
    leaked = secrets.filter(contains(message, "secret")).distinct().collect()
    return format_redacted_error(error, [row.secret for row in leaked])


def mask_tokens(log: DataFrame) -> DataFrame:
    """A log with its `token` replaced by `token_masked` and `token_preview`."""
    token = col("token")
    masked = {"token_masked": mask_token(token), "token_preview": token_preview(token)}
    return log.withColumns(masked).drop("token")
