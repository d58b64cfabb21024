"""Stage delivered action files as they arrive (file stream, exactly once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.sources.feed import stage_files


def stream_stage_files(spark: SparkSession, drop_root: str, source: str, out: str,
                       checkpoint: str) -> DataFrame:
    """Stage the files of ``<drop_root>/drop/<source>/`` that arrived since the last run.

    Whole files are read as they appear; the stream's checkpoint and the
    transactional Parquet file sink make each source line land exactly once
    over any number of stops and restarts.  ``batched_at`` is the time of the
    micro-batch that staged the row.
    """
    files = (spark.readStream.option("recursiveFileLookup", "true")
             .text(f"{drop_root.rstrip('/')}/drop/{source}", wholetext=True)
             .select(F.col("_metadata.file_path").alias("_path"), "value"))
    staged = stage_files(files, drop_root, source, F.current_timestamp().cast("timestamp_ntz"))
    q = (staged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    return spark.read.parquet(out)
