"""Replay an archived table through a streaming job, for backfills or tests on historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.scratch import scratch_path
from footfall.streaming.job import StreamJob


def replay(job: StreamJob, df: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Stream ``df`` through ``job``, unmodified and in arbitrary order; return the final result.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_path = scratch_path(spark, "inbox")
    chunk_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))
    for i in range(num_chunks):
        df.filter(chunk_id == i).write.mode("append").parquet(staging_path)
        job.catch_up(spark.readStream.schema(df.schema).parquet(staging_path))
    return job.read()
