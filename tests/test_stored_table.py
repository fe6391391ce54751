"""Tests for read consistency and commit visibility in Parquet tables and journals."""

import random
from pathlib import Path

import pytest

from stowage.sources.journal import Journal
from stowage.sources.scratch import materialize
from stowage.sources.stored_table import StoredTable
from stowage.sources.table import TableLayout
from tests.support.compare import assert_rows_equal, get_executed_plan


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def keyed(spark, frame, path):
    return StoredTable(spark, path).create(
        frame("k int, v string").schema, TableLayout(["k"])
    )


def test_random_partial_upserts_match_dict_reference_across_compactions(
    spark, frame, path
):
    table = StoredTable(spark, path, compact_after=3)
    table.create(
        frame("k int, a int, b int, born int").schema,
        TableLayout(["k"], fixed=["born"]),
    )
    rng, expected = random.Random(3), {}
    for batch_no in range(10):
        update_columns = rng.choice([["a"], ["b"], ["b", "a"]])
        keys = rng.sample([None, *range(9)], rng.randrange(6))
        rows = [
            (key, batch_no, *(rng.choice([None, batch_no]) for _ in update_columns))
            for key in keys
        ]
        table.upsert(
            frame(
                ", ".join(f"{name} int" for name in ["k", "born", *update_columns]),
                *rows,
            )
        )
        for key, _, *values in rows:
            expected_row = expected.setdefault(
                key, {"k": key, "a": None, "b": None, "born": batch_no}
            )
            expected_row.update(zip(update_columns, values))
        assert_rows_equal(
            StoredTable(spark, path).read(),
            [tuple(r.values()) for r in expected.values()],
        )
    assert len(table.live_folders()) <= 4 < len(table.loads())


def test_read_after_small_upsert_does_not_shuffle_unchanged_rows(spark, frame, keyed):
    keyed.upsert(spark.range(1000).selectExpr("id AS k", "'old' AS v"))
    keyed.upsert(frame("k int, v string", (5, None), (None, "new")))
    expected = [(key, None if key == 5 else "old") for key in range(1000)] + [
        (None, "new")
    ]
    assert_rows_equal(keyed.read(), expected)
    assert "LeftAnti, BuildRight" in get_executed_plan(keyed.read())


def test_compaction_runs_only_after_enough_rows_change(spark, frame, keyed):
    keyed.compact_after = 2
    keyed.upsert(spark.range(1000).selectExpr("id AS k"))
    for key in range(3):
        keyed.upsert(frame("k int", (key,)))
    assert len(keyed.live_folders()) == 4
    keyed.upsert(spark.range(100).selectExpr("id AS k"))
    assert len(keyed.live_folders()) == 1 and keyed.read().count() == 1000


def test_keyed_table_rejects_duplicate_keys(frame, keyed):
    keyed.append(frame("k int", (1,)))
    for write, keys in [
        (keyed.append, [2, 2]),
        (keyed.append, [1]),
        (keyed.replace, [None, None]),
    ]:
        with pytest.raises(ValueError, match="twice"):
            write(frame("k int", *zip(keys)))
    assert_rows_equal(keyed.read(), [(1, None)])


@pytest.mark.parametrize("new_keys", [1, 50])
def test_read_result_is_independent_of_upsert_size(spark, keyed, new_keys):
    duplicate_keys_df = spark.range(200).selectExpr("id % 100 AS k", "string(id) AS v")
    keyed.upsert(duplicate_keys_df)
    keyed.upsert(spark.range(1000, 1000 + new_keys).toDF("k"))
    assert_rows_equal(keyed.read().filter("k < 1000"), duplicate_keys_df)


def test_opening_table_does_not_read_full_journal_history(
    spark, frame, keyed, monkeypatch
):
    keyed.compact_after = 3
    for key in range(19):
        keyed.insert_missing(frame("k int", (key,)), f"batch-{key}", (key, key))

    journal_reads, original_get = [], Journal.get
    monkeypatch.setattr(
        Journal, "get", lambda *args: journal_reads.append(args) or original_get(*args)
    )
    reopened = StoredTable(spark, keyed.path, compact_after=3)
    assert len(reopened.live_folders()) == 3 and len(journal_reads) == 3
    assert reopened.receipt("batch-0").number == 1 and reopened.receipt("other") is None
    assert len(journal_reads) < 14 < len(keyed.loads())
    assert [load.span for load in keyed.loads() if load.level == 2] == [(0, 8), (9, 17)]
    assert_rows_equal(reopened.read().select("k"), zip(range(19)))


def test_labeled_writes_are_idempotent_and_support_time_travel(frame, keyed):
    keyed.upsert(frame("k int, v string", (1, "first")), "one")
    keyed.upsert(frame("k int, v string", (1, "second")), "two")
    keyed.upsert(frame("k int, v string", (1, "first")), "one")
    assert_rows_equal(keyed.read(), [(1, "second")])
    assert_rows_equal(keyed.read(through="one"), [(1, "first")])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, frame, keyed):
    keyed.upsert(frame("k int, v string", (1, "kept")))
    failing_df = spark.range(0, 40, 1, 4).selectExpr(
        "id k", "if(id = 39, raise_error('lost'), 'x') v"
    )
    with pytest.raises(Exception, match="lost"):
        keyed.upsert(failing_df, "batch")
    assert_rows_equal(keyed.read(), [(1, "kept")])
    keyed.upsert(frame("k int, v string", (2, "new")), "batch")
    assert_rows_equal(keyed.read(), [(1, "kept"), (2, "new")])


def test_uncommitted_files_are_not_visible(frame, keyed, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "record", raise_interrupted)
        keyed.upsert(frame("k int, v string", (1, "abandoned")), "batch")
    keyed.upsert(frame("k int, v string", (2, "published")), "batch")
    assert len(list(Path(keyed.path).glob("data/*/*/_SUCCESS"))) == 2
    assert_rows_equal(keyed.read(), [(2, "published")])


def test_schema_evolution_adds_columns_but_never_drops_or_retypes_them(
    spark, frame, path
):
    table = StoredTable(spark, path)
    table.append(frame("k long, Name string", (1, "a")))
    assert table.append(frame("extra double, K string", (0.5, "2"))).added_columns == [
        "extra"
    ]
    table.create(frame("k string").schema)
    assert table.read().dtypes == [
        ("k", "bigint"),
        ("Name", "string"),
        ("extra", "double"),
    ]
    assert_rows_equal(table.read(), [(1, "a", None), (2, None, 0.5)])


def test_generated_ids_are_stable_across_updates_and_compaction(spark, frame, path):
    table = StoredTable(spark, path).create(
        frame("k int").schema, TableLayout(["k"], generated_id=True)
    )
    table.upsert(frame("k int", (1,), (2,)))
    ids_before = {row.k: row.id for row in table.read().collect()}
    table.upsert(frame("k int", (2,)))
    table.compact()
    table.upsert(frame("k int", (1,), (3,)))
    ids_after = {row.k: row.id for row in table.read().collect()}
    assert ids_after.pop(3) > max(ids_before.values()) and ids_after == ids_before
    with pytest.raises(ValueError, match="generates its ids"):
        table.upsert(frame("id long, k int", (1, 4)))


def test_table_rejects_key_change_and_batch_without_key_columns(frame, keyed):
    with pytest.raises(ValueError, match="is keyed on"):
        keyed.create(keyed.schema, TableLayout(["v"]))
    with pytest.raises(ValueError, match="can't be matched"):
        keyed.upsert(frame("v string", ("x",)))


def test_insert_missing_is_idempotent(frame, keyed):
    df = frame("k int, v string", (1, "a"), (1, "a"), (None, "b"))
    assert [keyed.insert_missing(df).rows for _ in range(2)] == [2, 0]


def test_insert_missing_skips_files_outside_batch_key_range(frame, keyed):
    keyed.insert_missing(frame("k int", (1,), (5,)), span=(1, 5))
    keyed.insert_missing(frame("k int", (6,), (9,)), span=(6, 9))
    for file in Path(keyed.live_folders()[0]).glob("*.parquet"):
        file.write_text("made unreadable for this test")
    assert keyed.insert_missing(frame("k int", (6,), (7,), (9,)), span=(6, 9)).rows == 1


def test_read_tenant_prunes_other_shards(spark, path):
    df = spark.range(100).selectExpr("id % 10 AS tenant", "id AS k")
    table = StoredTable(spark, path).create(
        df.schema, TableLayout(tenant="tenant", shards=4)
    )
    table.append(df)
    assert_rows_equal(table.read_tenant(3), [(3, key) for key in range(3, 100, 10)])
    plan = get_executed_plan(table.read_tenant(3))
    assert (
        "PartitionFilters: [isnotnull(_shard" in plan
        and "EqualNullSafe(tenant,3)" in plan
    )


def test_journal_entries_are_write_once_and_allow_special_characters_in_names(
    spark, path
):
    journal = Journal(spark, path)
    assert journal.get("a/b: c") is None and journal.read("n int").isEmpty()
    journal.record("a/b: c", {"n": 1})
    with pytest.raises(FileExistsError):
        journal.record("a/b: c", {"n": 2})
    assert journal.get("a/b: c") == {"n": 1}
    assert_rows_equal(journal.read("n int"), [(1,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
