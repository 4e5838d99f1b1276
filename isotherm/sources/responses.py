"""Read and archive poll response files, with one row or JSON line per poll."""

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.functions import clock
from isotherm.sources.parts import stream_files


def read_responses(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all responses under `folder`. A malformed JSON line yields a poll with a null status."""
    reader = spark.read.schema(schemas.RESPONSE_SCHEMA).format(file_format)
    return reader.option("recursiveFileLookup", True).load(folder)


def stream_responses(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the responses under `folder`, picking up new files as they arrive."""
    return stream_files(spark, folder, schemas.RESPONSE_SCHEMA, file_format=file_format)


def archive_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a JSON Lines archive partitioned by UTC poll date."""
    dated_df = responses.withColumn("polled_day", clock.utc_day("polled_at"))
    dated_df.write.partitionBy("polled_day").json(
        folder, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
