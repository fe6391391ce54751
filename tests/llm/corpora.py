"""Small test corpora. All texts, addresses and secrets in them are synthetic."""

import random
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import get_sql_path

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 + 34",
    "a\0b",
    "ñandú 東京 \U0001f699",
    "a\u2028b\xa0c",
]

# Input columns whose names collide with those the operators use internally.
_COLLIDING_COLUMNS = dict.fromkeys(
    "text_hash score kept row size group label digest spans host shape payload _word".split(),
    pa.string(),
)
_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    | _COLLIDING_COLUMNS,
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "text": pa.string()}
    | _COLLIDING_COLUMNS,
    "benchmark": {"item_id": pa.int64(), "text": pa.string(), "doc_id": pa.int64()}
    | _COLLIDING_COLUMNS,
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    | _COLLIDING_COLUMNS,
}
_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "re", "na", "so", "vi", "pe", "da"],
    "bb": ["sch", "ung", "ei", "ber", "öt", "zig", "auf", "keit", "ich", "wer"],
    "cc": ["ро", "ма", "ни", "ку", "ле", "ст", "ва", "до", "ши", "пы"],
}
_WORDS = {
    lang: list(map("".join, product(syllables, repeat=3)))
    for lang, syllables in _SYLLABLES.items()
}


def generate_text(seed, num_words=80, lang="aa"):
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS[lang], k=num_words)
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def write_corpus(data_dir, **tables):
    """Write a Parquet dataset from tuples of each table's leading columns; the rest are null."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a table from a dataset directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(job, data_dir):
    """Run a job's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table_name in _SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.execute(
            get_sql_path(job).read_text(encoding="utf-8")
        ).fetchall()
