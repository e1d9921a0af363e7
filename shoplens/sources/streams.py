"""Stream readers.

The ad-click topic is read from Kafka in production
(``readStream.format("kafka")``, values cast to text, positions kept), or from
Parquet files with the same columns, which is how the jobs are exercised
without a broker. The text stream is read from text or Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens import schemas


def ad_log_stream(spark: SparkSession, location: str, fmt: str = "parquet", glob: str = "ads_log*.parquet",
                  max_files_per_trigger: int | None = None, kafka_options: dict | None = None,
                  schema: StructType = schemas.ADS_LOG) -> DataFrame:
    """Records of the ad topic as ``topic, kafka_partition, kafka_offset,
    arrival_ts, value``.

    ``fmt="kafka"``: ``location`` is the topic; ``kafka_options`` must name the
    brokers (``kafka.bootstrap.servers``); a new query starts at the latest
    offsets. ``fmt="parquet"``: ``location`` is a
    folder; ``glob`` picks the files, and ``schema`` may name further columns.
    """
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", location)
            .option("startingOffsets", "latest")
            .options(**(kafka_options or {}))
            .load()
        )
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def text_line_stream(spark: SparkSession, location: str, fmt: str = "parquet", glob: str = "text_lines*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text stream as ``arrival_ts, line``.

    ``fmt="text"`` reads plain text files and stamps each line with the
    processing time, as a socket source would.
    """
    if fmt == "text":
        lines = spark.readStream.text(location)
        return lines.select(F.current_timestamp().alias("arrival_ts"), F.col("value").alias("line"))
    reader = spark.readStream.schema(schemas.TEXT_LINES).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def preview(stream: DataFrame, rows: int = 20):
    """Print the first rows of each micro-batch to the console (a demo sink)."""
    return stream.writeStream.format("console").option("numRows", rows).option("truncate", False).start()


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) from which a file stream reads table ``name``.

    A table stored as one ``<name>.parquet`` file is streamed from its folder
    with a glob naming the file; a table stored as a ``<name>.parquet`` folder
    is streamed from that folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schemas.RAW[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return data_dir.rstrip("/"), f"{name}.parquet"
    return path, "*.parquet"
