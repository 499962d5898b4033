"""Tests for table storage, scratch storage and the staging steps built on them."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType
from scrubwell.plans import staging
from scrubwell.sources import scratch
from scrubwell.sources.database import BUCKET_COLUMN, Database, TableError, scan_table
from tests.support import (
    Stop,
    to_multiset,
    collect_column,
    reopen_database,
    stopping,
    make_text_df,
)

VALUES = [None, "", " ", "a", "a"]


def local_path(uri):
    return Path(urlparse(uri).path)


def fail_on_a(rows):
    return rows.withColumn(
        "value", when(rows.value == "a", raise_error("stop")).otherwise("b")
    )


@pytest.fixture
def raw(spark, database):
    database.replace("raw", make_text_df(spark, VALUES))
    return f"{database.name}.raw"


def test_staging_copy_resolves_by_qualified_name_or_current_database(
    spark, database, raw
):
    staging.copy_to_staging(database, raw, "copy")
    other_session = spark.newSession()
    other_session.catalog.setCurrentDatabase(database.name)
    assert to_multiset(scan_table(other_session, "copy")) == to_multiset(
        spark.table(raw)
    )
    assert to_multiset(scan_table(spark, "copy", database.name)) == to_multiset(
        (value,) for value in VALUES
    )


def test_create_like_copies_schema_only_and_rejects_existing_table(
    spark, database, raw
):
    database.create_like("copy", raw)
    assert database.read("copy").schema == spark.table(raw).schema
    assert database.read("copy").isEmpty()
    with pytest.raises(TableError, match="exists already"):
        database.create_like("COPY", raw)


def test_failed_rewrite_leaves_table_unchanged(spark, database, raw):
    original_rows = to_multiset(spark.table(raw))
    with pytest.raises(Exception, match="stop"):
        database.rewrite("raw", fail_on_a)
    assert (
        to_multiset(spark.table(raw))
        == original_rows
        == to_multiset(reopen_database(database).read("raw"))
    )


def test_recovers_from_crash_before_catalog_update(spark, database, raw, monkeypatch):
    draft = database.draft("raw", make_text_df(spark, ["new"]))
    assert spark.table(raw).count() == len(VALUES)
    monkeypatch.setattr(database, "_register", lambda *args: None)
    database.publish(draft)
    reopened = Database(spark, database.name, database.location.uri)
    assert collect_column(reopened.read("raw"), "value") == ["new"]
    assert collect_column(spark.table(raw), "value") == ["new"]


def test_publish_rejects_stale_draft_after_concurrent_write(spark, database, raw):
    stale_draft = database.draft("raw", make_text_df(spark, ["slow"]))
    database.replace("raw", make_text_df(spark, ["fast"]))
    with pytest.raises(TableError, match="another writer"):
        database.publish(stale_draft)
    assert collect_column(database.read("raw"), "value") == ["fast"]


def test_added_columns_default_to_null(spark, database, raw):
    database.add_columns("raw", StructType.fromDDL("a INT, b BIGINT"))
    database.insert("raw", spark.sql("SELECT 7L, 'new'"), columns=["b", "value"])
    expected = [(value, None, None) for value in VALUES] + [("new", None, 7)]
    assert to_multiset(spark.table(raw)) == to_multiset(expected)
    with pytest.raises(TableError, match="has a column 'value' already"):
        database.add_columns("raw", StructType.fromDDL("c INT, VALUE INT"))
    assert to_multiset(reopen_database(database).read("raw")) == to_multiset(expected)


def test_named_batch_append_is_atomic_and_idempotent(spark, database, raw):
    with pytest.raises(Exception, match="stop"):
        database.append("raw", fail_on_a(make_text_df(spark, VALUES)), "first")
    assert database.append("raw", make_text_df(spark, ["x"]), "first")
    assert not database.append("raw", make_text_df(spark, ["x"]), "first")
    assert to_multiset(spark.table(raw)) == to_multiset(
        (value,) for value in [*VALUES, "x"]
    )


@pytest.mark.parametrize("statements", range(3))
def test_table_stays_readable_after_crash_at_any_catalog_statement(
    spark, database, raw, statements
):
    draft = database.draft("raw", spark.sql("SELECT 1 AS value, 'new' AS change_kind"))
    with stopping(spark, "sql", statements, finish_call=True), pytest.raises(Stop):
        database.publish(draft)
    assert to_multiset(spark.table(raw)) in (
        to_multiset(zip(VALUES)),
        to_multiset([(1, "new")]),
    )


def test_new_version_reuses_unchanged_buckets(spark, database, monkeypatch):
    def publish_range(start, end, stale_buckets):
        rows = spark.range(start, end).withColumn(
            BUCKET_COLUMN, (col("id") % 3).cast("int")
        )
        database.publish(database.draft("numbers", rows, stale_buckets))

    monkeypatch.setattr("scrubwell.sources.database._MOST_FOLDERS", 3)
    publish_range(0, 6, None)
    unchanged_files = set(database.read_buckets("numbers", [0, 2]).inputFiles())
    publish_range(6, 8, [1])
    for number in range(8, 12):
        publish_range(number, number + 1, [])
    stored_df = reopen_database(database).read("numbers")
    assert to_multiset(stored_df) == to_multiset(zip({*range(12)} - {1, 4}))
    assert unchanged_files < set(stored_df.inputFiles())
    assert len({path.partition("/_bucket")[0] for path in stored_df.inputFiles()}) <= 3
    assert sorted(collect_column(database.read_buckets("numbers", [1]), "id")) == [
        7,
        10,
    ]


def test_rejects_local_warehouse_on_cluster():
    session = mock.Mock(**{"conf.get.return_value": "file:/home/me/spark-warehouse"})
    session.sparkContext.master = "yarn"
    with pytest.raises(TableError, match="shared folder"):
        Database(session, "reports")


def test_retention_only_removes_excess_versions_from_same_run(spark, database, raw):
    later_run_db = Database(
        spark, database.name, database.location.uri, keep_versions=2
    )
    earlier_versions = set(local_path(database.location.uri).glob("raw/data-*"))
    for _ in range(4):
        later_run_db.rewrite("raw", lambda rows: rows)
    remaining_versions = set(local_path(database.location.uri).glob("raw/data-*"))
    assert earlier_versions < remaining_versions and len(remaining_versions) == 3


def test_rejects_changes_to_tables_it_does_not_own(spark, database, tmp_path):
    make_text_df(spark, VALUES).write.saveAsTable(f"{database.name}.managed")
    make_text_df(spark, VALUES).write.parquet(str(tmp_path / "files"))
    database.link("linked", str(tmp_path / "files"))
    for table in ("managed", "linked"):
        for write_method in (database.replace, database.append, database.insert):
            with pytest.raises(TableError):
                write_method(table, make_text_df(spark, ["x"]))
        with pytest.raises(TableError, match="someone else"):
            database.drop(table)
        assert spark.table(database.qualified(table)).count() == len(VALUES)


@pytest.mark.parametrize("name", ["../up", "a.b", "a`b", "", "_checkpoints"])
def test_rejects_invalid_table_names(database, name):
    with pytest.raises(TableError, match="names start with a letter"):
        database.drop(name)


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    database = Database(spark, "odd_place", str(tmp_path / "it's 100% here"))
    for values in (["a"], ["b"]):
        database.replace("rows", make_text_df(spark, values))
        assert collect_column(database.read("rows"), "value") == values


def test_reset_staging_recovers_from_any_state(spark, database, raw):
    def reset_and_verify():
        staging.reset_staging(database, raw, "work")
        assert (
            to_multiset(database.read("work"))
            == to_multiset(spark.table(raw))
            == to_multiset(zip(VALUES))
        )

    database.draft("work", make_text_df(spark, ["never published"]))
    reset_and_verify()
    database.rewrite("work", lambda rows: rows.limit(1).withColumn("row_num", lit(1)))
    reset_and_verify()
    # Simulate a corrupt file left behind by a crashed writer.
    local_path(database.read("work").inputFiles()[0]).write_text("half a file")
    reset_and_verify()


def test_reset_staging_rejects_any_alias_of_raw_table(spark, database, raw):
    spark.sql(f"CREATE VIEW {database.name}.same_rows AS SELECT * FROM {raw}")
    for name in (raw.upper(), f"spark_catalog.{raw}", f"{database.name}.same_rows"):
        with pytest.raises(TableError, match="is the raw table"):
            staging.reset_staging(database, name, "Raw")
    assert spark.table(raw).count() == len(VALUES)


def test_scratch_results_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scoped = scratch.store(spark.range(3), total=F.sum("id"))
        assert scoped.figures == {"total": 3} and scoped.rows.count() == 3
    unscoped = scratch.store(spark.range(3))
    assert unscoped.folder.exists() and not scoped.folder.exists()
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert local_path(unscoped.folder.uri).is_relative_to(
            local_path(checkpoint_dir)
        )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_rejects_local_scratch_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._get_local_scratch_root(master)
