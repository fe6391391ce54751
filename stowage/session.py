"""Build a SparkSession with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) sizes shuffles, re-evaluates broadcasts and handles join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads run the same plans for every batch, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the plan description after every stage; simple mode keeps that cheap.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "stowage", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `conf` overriding `DEFAULT_SPARK_CONF`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SPARK_CONF | dict(conf or {})
    )
    return builder.getOrCreate()
