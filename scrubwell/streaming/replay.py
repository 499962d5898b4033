"""Backfill of streaming jobs from historical data.

The history is split into replay batches (``waves``), which are moved into the input directory one
at a time. The job is started and stopped for each batch, so every batch after the first resumes
from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scrubwell.sources.csv_files import read_lines, restore_files
from scrubwell.sources.folders import Location
from scrubwell.sources.scratch import get_scratch_folder
from scrubwell.streaming.batches import run_available_now, read_parquet_stream

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def replay_table(
    history: DataFrame,
    schema: StructType,
    order_col: str,
    job: StreamingJob,
    waves: int = 3,
) -> None:
    """Replay ``history`` through ``job`` by ascending ``order_col``, keeping ties in one batch."""
    spark = history.sparkSession
    replay_dir = get_scratch_folder(spark).fresh_child("replay")
    # Sort explicitly: Spark's implicit sort depends on a session config that a job in another
    # thread may be changing.
    sorted_df = _assign_replay_batch(history, order_col, waves).sortWithinPartitions(
        "wave"
    )
    sorted_df.write.partitionBy("wave").parquet((replay_dir / "waiting").uri)
    _replay_batches(
        replay_dir,
        waves,
        lambda input_dir: job(read_parquet_stream(spark, input_dir, schema)),
    )
    replay_dir.remove()


def replay_files(
    archive_df: DataFrame, schema: StructType, job: StreamingJob, waves: int = 3
) -> None:
    """Replay archived CSV lines (see ``restore_files``) through ``job`` as incoming files."""
    spark = archive_df.sparkSession
    replay_dir = get_scratch_folder(spark).fresh_child("replay")
    restore_files(
        _assign_replay_batch(archive_df, "file_id", waves),
        (replay_dir / "waiting").uri,
        schema,
        "wave",
    )
    _replay_batches(
        replay_dir,
        waves,
        lambda input_dir: job(read_lines(spark, input_dir, "\n", stream=True)),
    )
    replay_dir.remove()


def _assign_replay_batch(history: DataFrame, order_col: str, waves: int) -> DataFrame:
    probabilities = [batch_index / waves for batch_index in range(waves)]
    boundaries = (
        history.select(order_col)
        .distinct()
        .approxQuantile(order_col, probabilities, 0.01)[1:]
    )
    exceeds_boundary = [
        (col(order_col) > boundary).cast("int") for boundary in boundaries
    ]
    return history.withColumn("wave", coalesce(sum(exceeds_boundary, lit(0)), lit(0)))


def _replay_batches(
    replay_dir: Location, waves: int, build_writer: Callable[[str], DataStreamWriter]
) -> None:
    input_dir = replay_dir / "inbox"
    input_dir.make_folder()
    writer = build_writer(input_dir.uri)
    for batch_index in range(waves):
        batch_dir = replay_dir / f"waiting/wave={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(input_dir / f"wave-{batch_index}")
            run_available_now(writer)
