"""Tests for the schema-agnostic operators. All credentials and corrupted strings are synthetic."""

import base64
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stowage import sample
from stowage.operators import cleaning, columns, diff, encryption, merge, schema
from stowage.operators.components import connected_components
from stowage.operators.constraints import find_violations
from stowage.operators.definitions import parse_table_schema
from stowage.operators.keys import ResolvedKey, resolve_key
from stowage.operators.ordered import OrderedGroups, compute_lower_medians
from stowage.operators.pages import get_latest_page
from tests.support.brute_force import group_by
from tests.support.compare import assert_rows_equal, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# "hello" encrypted with the sample key, generated with OpenSSL.
ENCRYPTED_HELLO = (
    "ENC:gAAAAAAAAAAAEBESExQVFhcYGRobHB0eH7MVoJwBJDmy4UbB"
    "1AeW3lcuCfdpbXeGxwEqX5YudiNbBNMKyvJyRv0gzcVxljIBUg=="
)


def test_column_aliases_coalesce_to_leftmost_position_with_rightmost_value(frame):
    df = frame(
        "KM int, `a.b` string, kms int", (1, "x", 0), (1, "y", None), (None, "z", None)
    )
    merged_df = columns.canonicalize_columns(
        df, " Services ", {"SERVICES": {"Km": "kms"}}
    )
    assert merged_df.columns == ["kms", "a.b"]
    assert_rows_equal(merged_df, [(0, "x"), (1, "y"), (None, "z")])
    unmapped_df = columns.canonicalize_columns(df, "other", {"services": {"km": "kms"}})
    assert unmapped_df.columns == df.columns


def test_detects_date_like_column_names():
    assert all(
        map(cleaning.is_date_like, ["Birth_DATE", "updated_by", "timestamp", "seen_at"])
    )
    assert not any(
        map(cleaning.is_date_like, ["date_timestamp_hex", "seen_at_desk", "format"])
    )


def test_cleaning_validates_dates_then_decodes_then_truncates_then_strips_nul(frame):
    values = b"0000-00-00\xff", "\0", "a\0bc"
    df = frame("raw_date binary, due_date string, Name string", values)
    rules = cleaning.CleaningRules(True, True, {"name": 3}, True)
    assert_rows_equal(cleaning.clean_cells(df, rules), [("0000-00-00\ufffd", "", "ab")])
    assert_rows_equal(cleaning.clean_cells(df, cleaning.NO_CLEANING), df)


@pytest.mark.parametrize(
    "profile, types",
    [
        ("native", "bigint float decimal(20,6) array<int>"),
        ("money", "bigint float decimal(18,4) array<int>"),
        ("postgresql", "string string decimal(18,4) string"),
        ("mysql", "int double decimal(18,4) string"),
    ],
)
def test_type_profiles_depend_only_on_schema(frame, profile, types):
    unchanged_ddl = "e boolean, f date, g timestamp_ntz"
    df = frame(f"a long, b float, c decimal(20,6), d array<int>, {unchanged_ddl}")
    conformed_types = [dtype for _, dtype in schema.conform_types(df, profile).dtypes]
    assert conformed_types == [*types.split(), "boolean", "date", "timestamp_ntz"]


def test_money_rounds_away_from_zero_and_overflows_to_null(frame):
    df = frame(
        "a decimal(20,6)", (Decimal("-1.00005"),), (Decimal("99999999999999.99995"),)
    )
    assert_rows_equal(
        schema.conform_types(df, "money"), [(Decimal("-1.0001"),), (None,)]
    )


def test_ddl_parser_extracts_columns_and_skips_constraints(spark):
    ddl = """create table if not exists public."Cars" (
        id BIGSERIAL PRIMARY KEY, "Vin" VARCHAR(17) NOT NULL, note TEXT DEFAULT 'a, b c',
        price NUMERIC(10, 2) CHECK (price IN (1, 2)), sold TIMESTAMP, UNIQUE (id, price DESC))"""
    assert parse_table_schema(ddl, " cars").simpleString() == (
        "struct<id:bigint,Vin:varchar(17),note:string,price:decimal(10,2),sold:timestamp_ntz>"
    )
    assert parse_table_schema(ddl, "vans") is None
    assert parse_table_schema(None, "cars") is None


def test_ddl_parser_handles_multiple_statements_and_dialects(spark):
    script = """CREATE TABLE vans (a INT); CREATE TABLE `cars` (
        a INT(11), b TINYINT(1), c CHARACTER VARYING(3), d DOUBLE PRECISION, e DATETIME(6), f UUID
        ) ENGINE=InnoDB; CREATE INDEX newest ON cars (a, e DESC)"""
    assert parse_table_schema(script, "cars").simpleString() == (
        "struct<a:int,b:boolean,c:varchar(3),d:double,e:timestamp_ntz,f:string>"
    )


def test_ddl_parser_preserves_quoted_names_time_zones_and_unsigned_ranges_or_raises(
    spark,
):
    ddl = """CREATE TABLE [dbo].[cars] ("order no, (old)" INT, /* a, b */ [key] INT UNSIGNED,
        seen TIMESTAMP(3) WITH TIME ZONE, sold TIMESTAMP WITHOUT TIME ZONE)"""
    assert parse_table_schema(ddl, "cars").simpleString() == (
        "struct<order no, (old):int,key:bigint,seen:timestamp,sold:timestamp_ntz>"
    )
    with pytest.raises(ValueError, match="LIKE vans"):
        parse_table_schema("CREATE TABLE cars (LIKE vans)", "cars")


def test_null_type_column_is_cast_to_string(spark):
    assert schema.conform_types(spark.sql("SELECT NULL AS a"), "native").dtypes == [
        ("a", "string")
    ]


def test_resolve_key_ignores_case_whitespace_blanks_and_duplicates():
    assert resolve_key(["idagency", "x"], [" idAgency ", "IDAGENCY", ""]).columns == [
        "idagency"
    ]


def test_unmatched_key_column_raises_only_in_strict_mode():
    with pytest.raises(ValueError, match="nope"):
        resolve_key(["a"], ["a", "nope"])
    assert resolve_key(["a"], ["a", "nope"], strict=False) == ResolvedKey(
        ["a"], ["nope"], False
    )


def test_natural_key_is_fallback_and_replaces_source_id():
    column_names = ["ID", "a", "b"]
    natural_key = ["A", "B"]
    assert resolve_key(column_names, [], natural_key) == ResolvedKey(
        ["a", "b"], [], True
    )
    assert resolve_key(column_names, ["id", "b", "a"], natural_key) == ResolvedKey(
        ["b", "a"], [], True
    )
    assert resolve_key(column_names, ["id", "a"], natural_key) == ResolvedKey(
        ["ID", "a"], [], False
    )


def test_deduplication_keeps_entire_latest_row_and_groups_null_keys(frame):
    df = frame(
        "k int, n int, `v.x` string, m map<int,int>",
        *[
            (1, 1, "a", None),
            (None, 2, "b", None),
            (1, 3, None, None),
            (None, None, "c", {1: 2}),
        ],
    )
    expected = [(1, 3, None, None), (None, 2, "b", None)]
    assert_rows_equal(merge.last_per_key(df, ["k"], ["n"]), expected)
    counts_df = merge.aggregate_per_key(df, ["k"], ["n"], {"copies": count("*")})
    assert_rows_equal(counts_df, [(*row, 2) for row in expected])
    assert merge.last_per_key(df, [], ["n"]).count() == 4


def test_tie_breaking_is_deterministic_across_partition_counts(frame):
    df = frame("k int, n int, v int", *((1, 1, value) for value in range(20)))
    for num_partitions in (1, 7):
        assert_rows_equal(
            merge.last_per_key(df.repartition(num_partitions), ["k"], ["n"]),
            [(1, 1, 19)],
        )


def test_upsert_overwrites_with_nulls_keeps_missing_columns_and_adds_new_columns(frame):
    target_df = frame(
        "k int, a string, b string", (1, "x", "y"), (None, "n", "m"), (3, "p", "q")
    )
    batch_df = frame(
        "K string, A string, c int", ("1", None, 7), ("2", "z", 8), (None, "o", None)
    )
    merged_df = merge.upsert(target_df, batch_df, ["k"])
    expected = [
        (1, None, "y", 7),
        (2, "z", None, 8),
        (None, "o", "m", None),
        (3, "p", "q", None),
    ]
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(merge.upsert(merged_df, batch_df, ["k"]), expected)


def test_find_new_rows_excludes_existing_keys_and_deduplicates(frame):
    target_df = frame("k int", (1,), (None,))
    batch_df = frame("k int", (None,), (3,), (3,))
    assert_rows_equal(merge.find_new_rows(target_df, batch_df, ["k"]), [(3,)])


def test_nulls_do_not_violate_check_or_unique_constraints(frame):
    df = frame("k int, v int", (1, -1), (1, None), (None, 1), (None, 2), (2, 2))
    assert_rows_equal(
        find_violations(df, ["k"], {"positive": "v > 0"}),
        [(1, -1, "positive"), (1, -1, "key_unique"), (1, None, "key_unique")]
        + [(None, 1, "key_not_null"), (None, 2, "key_not_null")],
    )


def test_table_diff_compares_typed_values(frame):
    schema_ddl = "k int, day date, tags array<string>"
    old_df = frame(
        schema_ddl, (None, None, ["a", None]), (1, None, None), (2, None, None)
    )
    new_df = frame(
        schema_ddl, (None, date(2025, 1, 2), ["a"]), (1, None, None), (3, None, None)
    )
    assert_rows_equal(
        diff.diff_tables(old_df, new_df, ["k"], ["day", "tags"]),
        [
            (None, "day", "changed", None, "2025-01-02"),
            (None, "tags", "changed", "a", "a"),
        ]
        + [(2, "", "removed", None, None), (3, "", "added", None, None)],
    )
    assert_rows_equal(
        diff.diff_keys(old_df.limit(0), new_df.filter("k = 3"), ["k"]), [(3, "added")]
    )


@pytest.mark.parametrize("stretch_rows", [1, 7, 10_000])
def test_running_totals_carry_across_chunks_and_partitions(spark, frame, stretch_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), position, rng.randrange(9))
        for position in range(300)
    ]
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        prefix_sums = [None, *accumulate(value for _, _, value in group)]
        for index, row in enumerate(group):
            next_zero = next(
                (n for _, n, value in group[index + 1 :] if value == 0), None
            )
            expected.append((*row, prefix_sums[index], next_zero))

    with settings(spark, NO_COALESCE_CONF):
        shuffled_df = frame("k int, n int, v int", *rng.sample(rows, len(rows)))
        groups = OrderedGroups.of(shuffled_df, ["k"], ["n"], stretch_rows)
    groups = groups.preceding(total=(F.sum, col("v")))
    assert_rows_equal(
        groups.following(next_zero=(F.min, expr("if(v = 0, n, NULL)"))).rows, expected
    )


def test_median_of_even_sized_group_is_lower_middle_value(frame):
    histogram_df = frame(
        "k int, v int, n int", (1, 10, 2), (1, 20, 2), (2, 10, 2), (2, 20, 3)
    )
    assert_rows_equal(
        compute_lower_medians(histogram_df, ["k"], "v", "n"), [(1, 4, 10), (2, 5, 20)]
    )


def test_connected_components_handles_long_chains_and_star_graph_across_partitions(
    spark, frame
):
    nodes = random.Random(2).sample(range(-(2**61), 2**61), 3000)
    chains = [nodes[:2000], nodes[2000:2490], nodes[2490:2492]]
    star = nodes[2500:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(node, star[0]) for node in star]
    with settings(spark, NO_COALESCE_CONF):
        assignments = connected_components(
            frame("a long, b long", *edges), edges_per_task=400
        ).collect()
    components = group_by(assignments, lambda row: row.component).values()
    assert sorted(sorted(row.node for row in rows) for rows in components) == sorted(
        map(sorted, [*chains, star])
    )


def test_page_is_ordered_by_timestamp_when_ids_are_out_of_order(frame):
    rows = [
        (1, datetime(2025, 1, 9)),
        (2, datetime(2025, 1, 1)),
        (3, datetime(2025, 1, 9)),
    ]
    page_df = get_latest_page(
        frame("id long, created_at timestamp_ntz", *rows), 2
    ).drop("created_at")
    assert_rows_equal(page_df, [(1, 2, 3), (2, 2, 1)])


@pytest.mark.parametrize("limit", [0, 2001])
def test_out_of_range_page_size_is_rejected(frame, limit):
    with pytest.raises(ValueError, match="1 to 2000"):
        get_latest_page(frame("id long, created_at timestamp_ntz"), limit)


def test_decryption_accepts_base64_key_and_hides_it_from_query_plans(frame):
    key = base64.urlsafe_b64encode(sample.SECRET_KEY).decode()
    df = frame(
        "a string, b string",
        (ENCRYPTED_HELLO, None),
        (ENCRYPTED_HELLO[:-6] + "AAAA==", "plain"),
    )
    decrypted_df = encryption.decrypt_columns(df, ["a", "b"], key)
    assert_rows_equal(decrypted_df, [("hello", ""), (None, "plain")])
    with pytest.raises(SparkRuntimeException, match="a can't be decrypted"):
        encryption.decrypt_columns(df, ["a", "b"], key, strict=True).collect()
    plans = decrypted_df._jdf.queryExecution().toString().lower()
    assert sample.SECRET_KEY[16:].hex() not in plans and "36373435" not in plans


def test_decryption_without_key_fails_only_on_encrypted_values(frame):
    assert_rows_equal(
        encryption.decrypt_columns(frame("a string", ("x",)), ["a"], None), [("x",)]
    )
    with pytest.raises(SparkRuntimeException, match="no secret key is set"):
        encryption.decrypt_columns(
            frame("a string", (ENCRYPTED_HELLO,)), ["a"], None
        ).collect()
    with pytest.raises(ValueError, match="32 bytes"):
        encryption.decrypt_columns(frame("a string"), ["a"], b"short")
