"""Per-tenant SQLite databases for testing loads without a database server."""

from __future__ import annotations

import sqlite3
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote, urlparse

from stowage.sources.dbapi import Login

# SQLite lacks these types, so values are parsed from text based on the declared column type.
_CONVERTERS = {
    "BOOLEAN": lambda text: text != "0",
    "DATE": date.fromisoformat,
    "TIMESTAMP": datetime.fromisoformat,
    "DECIMAL_TEXT": Decimal,
}
_LOCK_TIMEOUT_SECONDS = 600
# With the default 2 MB cache, a large load reads and writes an index page for nearly every row.
_WRITER_CACHE_KIB = 64 * 1024


@dataclass(frozen=True)
class EmbeddedDatabases:
    """SQLite databases in a directory that is mounted on every executor."""

    folder: Path

    @classmethod
    def at(cls, location: str) -> EmbeddedDatabases:
        """Use the directory at `location`, creating it if needed. Raises `ValueError` if remote."""
        parsed_url = urlparse(location)
        if parsed_url.scheme not in ("", "file"):
            raise ValueError(
                f"Embedded databases need a mounted folder, not {location}."
            )
        folder = Path(parsed_url.path).absolute()
        folder.mkdir(parents=True, exist_ok=True)
        return cls(folder)

    def file(self, login: Login) -> str:
        """Return the path of the tenant's database file."""
        return f"{self.folder}/{login['tenant_id']}.db"

    def connect(self, login: Login) -> sqlite3.Connection:
        """Open the tenant's database for writing, creating it if it does not exist."""
        return self._open(login, "rwc")

    def connect_to_read(self, login: Login) -> sqlite3.Connection:
        """Open the tenant's database read-only. Fails if it does not exist."""
        return self._open(login, "ro")

    def connect_to_frozen(self, login: Login) -> sqlite3.Connection:
        """Open the tenant's database read-only without locking. It must no longer be written to."""
        return self._open(login, "ro", is_frozen=True)

    def _open(
        self, login: Login, mode: str, is_frozen: bool = False
    ) -> sqlite3.Connection:
        _register_converters()
        connection = sqlite3.connect(
            f"file://{quote(self.file(login))}?mode={mode}&immutable={is_frozen:d}",
            timeout=_LOCK_TIMEOUT_SECONDS,
            detect_types=sqlite3.PARSE_DECLTYPES,
            isolation_level="IMMEDIATE",
            uri=True,
        )
        if mode != "ro":
            connection.execute("PRAGMA synchronous = OFF")
            connection.execute(f"PRAGMA cache_size = -{_WRITER_CACHE_KIB}")
        return connection


def _register_converters() -> None:
    # Not cached: a cached function can't be unpickled on executors that lack this package.
    for type_name, parse in _CONVERTERS.items():
        sqlite3.register_converter(
            type_name, lambda data, parse=parse: parse(data.decode())
        )
