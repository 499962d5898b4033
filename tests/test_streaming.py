"""Tests for streaming queries, including recovery from a failure during a micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException
from scrubwell.plans.loading import LoadTables
from scrubwell.schema import DELIVERY_SCHEMA, REPORT_COLUMNS
from scrubwell.sources.csv_files import read_lines
from scrubwell.sources.datasets import read_dataset
from scrubwell.streaming import ingest
from scrubwell.streaming.batches import run_available_now, read_parquet_stream
from scrubwell.streaming.replay import replay_table
from tests.odd_tables import csv_line
from tests.support import Report, to_multiset, collect_column, reopen_database, stopping

LAST_WRITE_BY_QUERY = dict.fromkeys(
    ["publish", "corrections", "quality", "new_labels"], "publish"
)


def crash_before_checkpoint_commit(database, build_writer, last_write):
    """Simulate a crash after a micro-batch writes its output but before it is committed."""
    with stopping(database, last_write, finish_call=True):
        with pytest.raises(StreamingQueryException, match="Stop"):
            run_available_now(build_writer(database))


def test_deduplication_state_uses_rocksdb_regardless_of_session_config(
    spark, database, tmp_path
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    spark.createDataFrame([(1, None, *Report())], DELIVERY_SCHEMA).write.parquet(
        str(tmp_path / "new")
    )
    stream_df = read_parquet_stream(spark, str(tmp_path), DELIVERY_SCHEMA)
    query = (
        ingest.pass_first_arrivals(stream_df, database, "out")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(config_key)


def test_files_are_loaded_exactly_once_after_crash(spark, database, tmp_path):
    def write_csv(filename, *lines):
        (tmp_path / filename).write_text("\n".join([",".join(REPORT_COLUMNS), *lines]))

    def build_writer(target_database):
        return ingest.load_files(
            read_lines(spark, str(tmp_path), stream=True), target_database
        )

    write_csv("a.csv", csv_line(Report()), "a made-up broken line")
    crash_before_checkpoint_commit(database, build_writer, "append")
    write_csv("b.csv", csv_line(Report()))
    for _ in range(2):
        database = reopen_database(database)
        run_available_now(build_writer(database))
    assert to_multiset(database.read(LoadTables.raw)) == to_multiset([Report()] * 2)
    assert collect_column(database.read(LoadTables.rejected), "line") == [
        "a made-up broken line"
    ]
    assert sorted(collect_column(database.read(LoadTables.report), "line_count")) == [
        2,
        3,
    ]


def test_two_streams_can_share_a_quarantine_table(spark, database, tmp_path):
    deliveries_df = spark.createDataFrame(
        [(1, None, *Report(date="soon"))], DELIVERY_SCHEMA
    )
    deliveries_df.write.parquet(str(tmp_path / "delivery"))
    stream_df = read_parquet_stream(spark, str(tmp_path), DELIVERY_SCHEMA)
    for table in ("first", "second"):
        run_available_now(
            ingest.standardize_arrivals(
                stream_df, deliveries_df, database, table, "shared"
            )
        )
    assert collect_column(database.read("shared"), "date") == ["soon", "soon"]


def test_replay_emits_complete_deliveries_in_ascending_batches(
    spark, odd_dir, tmp_path
):
    batches = []

    def build_writer(stream_df):
        writer = stream_df.writeStream.option("checkpointLocation", str(tmp_path))
        return writer.foreachBatch(
            lambda batch_df, _: batches.append(collect_column(batch_df, "delivery_id"))
        )

    deliveries_df = read_dataset(spark, odd_dir, "layoff_deliveries")
    replay_table(deliveries_df, DELIVERY_SCHEMA, "delivery_id", build_writer, waves=4)
    assert len(batches) == 4 and sum(map(len, batches)) == deliveries_df.count()
    assert all(
        max(earlier) < min(later) for earlier, later in zip(batches, batches[1:])
    )
