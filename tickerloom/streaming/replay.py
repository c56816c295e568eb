"""Replay archived feeds through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from tickerloom.session import run_concurrently
from tickerloom.sources import Feeds
from tickerloom.sources.feed_files import stream_feed
from tickerloom.sources.files import Files
from tickerloom.sources.table import new_batch_name
from tickerloom.streaming.job import StreamJob


def _replay_batch_index(df: DataFrame, num_batches: int) -> Column:
    """Range-partition responses by arrival order. Bars have no arrival order, so hash-partition them by fetch."""
    if "response_id" not in df.columns:
        return pmod(xxhash64("symbol", "fetched_at"), lit(num_batches))
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx("response_id", quantiles, 100)).first()[0] or []
    )
    return sum(
        ((col("response_id") > bound).cast("int") for bound in upper_bounds[:-1]),
        lit(0),
    )


def replay(
    job: StreamJob, archive: Feeds, input_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay all archived rows of the job's feeds into `<input_dir>/<feed>` in batches, and return the job's result.

    The job resumes for each batch and stops after it. It can then continue with live files in the same directory.
    """
    spark = job.spark
    files = Files(job.spark, input_dir)
    run_id = new_batch_name("replay")

    def stage_feed(feed: str) -> None:
        df = archive.read(feed)
        writer = df.withColumn(
            "instalment", _replay_batch_index(df, num_batches)
        ).write.partitionBy("instalment")
        writer.parquet(f"{input_dir}/_{run_id}/{feed}")
        files.make_folder(f"{input_dir}/{feed}")

    run_concurrently(spark, *(partial(stage_feed, feed) for feed in job.feeds))
    streams = [stream_feed(spark, feed, f"{input_dir}/{feed}") for feed in job.feeds]
    for index in range(num_batches):
        for feed in job.feeds:
            staged_path = f"{input_dir}/_{run_id}/{feed}/instalment={index}"
            if files.exists(staged_path):
                files.move(staged_path, f"{input_dir}/{feed}/{run_id}-{index}")
        job.start(*streams).wait()
    return job.read()
