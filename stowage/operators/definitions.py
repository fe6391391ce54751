"""Parse the columns of a CREATE TABLE statement into a Spark schema."""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

from stowage.operators.columns import quote

# Spark types and their equivalent SQL type names. Unlisted SQL types map to string.
_TYPE_NAMES = {
    "boolean": ("boolean", "bool", "bit", "tinyint(1)"),
    "smallint": ("smallint", "tinyint", "smallserial"),
    "int": ("int", "integer", "mediumint", "serial"),
    "bigint": ("bigint", "bigserial"),
    "double": ("double", "float", "real"),
    "decimal": ("decimal", "numeric"),
    "varchar": ("varchar", "nvarchar", "char", "nchar", "character"),
    "date": ("date",),
    "timestamp_ntz": ("timestamp", "datetime", "datetime2"),
    "timestamp_ltz": ("timestamptz", "datetimeoffset"),
    "binary": ("bytea", "blob", "varbinary"),
}
# Defaults for parameterized types declared without a length or precision.
_UNSIZED_TYPE_DEFAULTS = {"decimal": "decimal(38,18)", "varchar": "string"}
# Wider types that cover the full range of each unsigned integer type.
_UNSIGNED_TYPE_WIDENING = {
    "smallint": "int",
    "int": "bigint",
    "bigint": "decimal(20,0)",
}

_IDENTIFIER = r"""(?:"(?:[^"]|"")+"|`(?:[^`]|``)+`|\[[^\]]+\]|[\w$]+)"""
_LITERAL_OR_COMMENT = re.compile(
    rf"({_IDENTIFIER})|'[^']*'|--[^\n]*|/\*.*?\*/", re.DOTALL
)
_CREATE_TABLE = re.compile(
    rf"CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?(?:{_IDENTIFIER}\.)*({_IDENTIFIER})\s*\(",
    re.IGNORECASE,
)
_CONSTRAINT = re.compile(
    r"\s*(?:PRIMARY|UNIQUE|CONSTRAINT|CHECK|FOREIGN|KEY|INDEX|FULLTEXT|EXCLUDE)\b",
    re.IGNORECASE,
)
_COLUMN = re.compile(
    rf"\s*(?!LIKE\b)(?P<name>{_IDENTIFIER})\s+(?P<kind>{_IDENTIFIER})(?:\s+VARYING)?\s*(?P<size>\([\d\s,]+\))?"
    r"\s*(?:(?P<zoned>WITH\s+TIME\s+ZONE)|(?P<unsigned>UNSIGNED))?",
    re.IGNORECASE,
)


def parse_table_schema(ddl: str | None, table_name: str) -> StructType | None:
    """Return the schema of `table_name`, or None if `ddl` doesn't create that table.

    Only column names and types are parsed. Defaults, constraints and other statements are ignored.
    Raises `ValueError` for a table element that is neither a column nor a constraint.
    """
    sql = _LITERAL_OR_COMMENT.sub(lambda match: match[1] or " ", ddl or "")
    for statement in _CREATE_TABLE.finditer(sql):
        if _unquote_identifier(statement[1]).lower() == table_name.strip().lower():
            items = _split_list_items(sql[statement.end() :])
            columns = (
                _parse_column_definition(item)
                for item in items
                if not _CONSTRAINT.match(item)
            )
            return StructType.fromDDL(", ".join(columns))
    return None


def _parse_column_definition(definition: str) -> str:
    if not (match := _COLUMN.match(definition)):
        raise ValueError(f"{definition.strip()!r} is no definition of a column.")
    sql_type = _unquote_identifier(match["kind"]).lower()
    size = match["size"] or ""
    candidates = {sql_type + "tz"} if match["zoned"] else {sql_type, sql_type + size}
    spark_type = next(
        (target for target, names in _TYPE_NAMES.items() if candidates & set(names)),
        "string",
    )
    if spark_type in _UNSIZED_TYPE_DEFAULTS:
        spark_type = spark_type + size if size else _UNSIZED_TYPE_DEFAULTS[spark_type]
    elif match["unsigned"]:
        spark_type = _UNSIGNED_TYPE_WIDENING.get(spark_type, spark_type)
    return f"{quote(_unquote_identifier(match['name']))} {spark_type}"


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace(2 * name[-1], name[-1]) if name[0] in '"`[' else name


def _split_list_items(sql: str) -> list[str]:
    """Split on top-level commas, stopping at the list's closing parenthesis."""
    items, depth = [""], 0
    for token in re.split(rf"([(),]|{_IDENTIFIER})", sql):
        depth += (token == "(") - (token == ")")
        if depth < 0:
            break
        if token == "," and depth == 0:
            items.append("")
        else:
            items[-1] += token
    return items
