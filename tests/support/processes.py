"""Query a job's database as an executor would: from a separate process, via shared storage."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

from pyspark.sql import SparkSession

_QUERY_SCRIPT = """
import json, sqlite3, sys
print(json.dumps(sqlite3.connect(sys.argv[1]).execute(sys.argv[2]).fetchall()))"""


def list_scratch_databases(spark: SparkSession) -> set[Path]:
    """Return the paths of the scratch databases in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("database-*/*.db"))


def query_in_subprocess(db_path: Path, sql: str) -> list[list]:
    """Run a SQLite query in a subprocess and return its rows."""
    command = [sys.executable, "-c", _QUERY_SCRIPT, str(db_path), sql]
    return json.loads(subprocess.check_output(command, timeout=60))
