"""Reader for a dataset folder containing one Parquet export (file or folder) per ingest stage."""

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.sources.files import FileSystem
from isotherm.sources.parts import stream_files

TABLE_SCHEMAS = {
    "api_responses": schemas.RESPONSE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "stored_readings": schemas.STORED_SCHEMA,
    "fault_labels": schemas.FAULT_LABEL_SCHEMA,
}

# Spark's minimum split size for a file scan task.
_MIN_SPLIT_BYTES = 4 * 2**20


class Dataset:
    """Reads the tables in `TABLE_SCHEMAS` in place. Streaming reads start from the beginning."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def responses(self, streaming: bool = False) -> DataFrame:
        return self._for_parsing("api_responses", streaming, "poll_id")

    def messages(self, streaming: bool = False) -> DataFrame:
        return self._for_parsing("topic_messages", streaming, *schemas.POSITION_FIELDS)

    def stored(self) -> DataFrame:
        return self._read("stored_readings")

    def fault_labels(self) -> DataFrame:
        return self._read("fault_labels")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, streaming: bool = False) -> DataFrame:
        if streaming:
            return stream_files(self.spark, self._path(table), TABLE_SCHEMAS[table])
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def _for_parsing(
        self, table: str, streaming: bool, *partition_cols: str
    ) -> DataFrame:
        """Read a table of JSON payloads, repartitioning it if it is too small to use all cores.

        JSON compresses so well that a file smaller than one split can take minutes to parse.
        Tables with at least one split per core are not shuffled.
        """
        df = self._read(table, streaming)
        path = self._path(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        if FileSystem(self.spark, path).size(path) < num_cores * _MIN_SPLIT_BYTES:
            return df.repartition(num_cores, *partition_cols)
        return df
