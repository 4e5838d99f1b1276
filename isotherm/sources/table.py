"""The readings table, accessed by name through a Spark catalog."""

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.sources.files import FileSystem

NAMESPACE = "weather_data"
TABLE_NAME = "temperature_data"

_TRIAL_PROPERTY = "isotherm.trial"

# DESCRIBE TABLE entries that indicate a partitioned or bucketed table.
_LAYOUT_MARKERS = {"# Partition Information", "Num Buckets"}


def with_random_ids(df: DataFrame) -> DataFrame:
    """Set `id` to a random version 4 UUID.

    Spark seeds `uuid()` per expression, so call this again for every write.
    """
    return df.withColumn("id", F.expr("uuid()"))


@dataclass(frozen=True)
class ReadingsTable:
    """An append-only table with `schemas.STORED_SCHEMA`, created as Parquet."""

    spark: SparkSession
    name: str = f"{NAMESPACE}.{TABLE_NAME}"
    location: str | None = None
    schema: str = schemas.STORED_SCHEMA
    properties: Mapping[str, str] = field(default_factory=dict)

    def provision(self) -> None:
        """Create the namespace and table if they do not exist, leaving existing ones unchanged.

        The exception is a previous `trial_table` of the same name: it is dropped, but its files
        are retained.
        """
        if _get_trial_id(self.spark, self.name) not in (
            None,
            self.properties.get(_TRIAL_PROPERTY),
        ):
            self.spark.sql(f"DROP TABLE {self.name}")
        if self.location:
            FileSystem(self.spark, self.location).make_folder(self.location)
        for statement in self.statements():
            self.spark.sql(statement)

    def exists(self) -> bool:
        """Return whether the table has been provisioned in this or a previous session."""
        if self.location:
            return FileSystem(self.spark, self.location).exists(self.location)
        return self.spark.catalog.tableExists(self.name)

    def statements(self) -> list[str]:
        """Return the DDL statements that `provision` executes."""
        parts = [_quote_identifier(part) for part in self.name.split(".")]
        if len(parts) < 2:
            raise ValueError(f"table name {self.name!r} lacks a namespace")
        namespace_ddl = f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}"
        table_ddl = f"CREATE TABLE IF NOT EXISTS {'.'.join(parts)} ({self.schema}) USING parquet"
        if self.location:
            qualified_path = FileSystem(self.spark, self.location).qualified(
                self.location
            )
            table_ddl += f" LOCATION {_quote_literal(qualified_path)}"
        if self.properties:
            table_ddl += f" TBLPROPERTIES ({_format_assignments(self.properties)})"
        return [namespace_ddl, table_ddl]

    def load(self, df: DataFrame) -> None:
        """Append rows with their existing IDs. Columns are resolved by name."""
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        columns = takewhile(lambda row: row.col_name[:1] not in ("", "#"), description)
        writer = df.select(
            *(F.col(name).cast(data_type) for name, data_type, _ in columns)
        ).write
        metadata = {row.col_name: row.data_type for row in description}
        if (
            metadata.get("Provider") == "parquet"
            and not metadata.keys() & _LAYOUT_MARKERS
        ):
            # Inserting by table name would re-list all of the table's files on every batch.
            writer.parquet(metadata["Location"], mode="append")
        else:
            writer.insertInto(self.name)

    def append(self, readings: DataFrame) -> None:
        """Append readings with newly generated IDs, without deduplicating or upserting."""
        self.load(with_random_ids(readings))

    def read(self) -> DataFrame:
        """Refresh and read the full table, including appends from other sessions and streams."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def describe(self) -> DataFrame:
        """Return each column's ordinal position, type and non-null count, using a single scan."""
        df = self.read()
        column_stats = [
            F.struct(
                F.lit(ordinal).alias("ordinal"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("table_rows"),
                F.count(name).alias("filled_rows"),
            )
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )


@dataclass(frozen=True, kw_only=True)
class CassandraTable(ReadingsTable):
    """A Cassandra readings table, created with CQL because Spark DDL has no `uuid` type."""

    host: str
    replicas: int

    def statements(self) -> list[str]:
        return cql_statements(self.name.partition(".")[2], self.replicas)

    def provision(self) -> None:
        conf = (
            self.spark._jsc.sc()
            .getConf()
            .set("spark.cassandra.connection.host", self.host)
        )
        connector = self.spark._jvm.com.datastax.spark.connector.cql.CassandraConnector
        with closing(connector.apply(conf).openSession()) as session:
            for statement in self.statements():
                session.execute(statement)


def cql_statements(
    name: str = f"{NAMESPACE}.{TABLE_NAME}", replicas: int = 1
) -> list[str]:
    """Return CQL that creates the keyspace and table if missing, with a UUID primary key."""
    if not re.fullmatch(r"[a-z]\w*\.[a-z]\w*", name, re.ASCII) or name != name.lower():
        raise ValueError(f"{name!r} is not a plain keyspace.table in lower case")
    return [
        f"CREATE KEYSPACE IF NOT EXISTS {name.partition('.')[0]} "
        f"WITH replication = {{'class': 'SimpleStrategy', 'replication_factor': {replicas}}}",
        f"CREATE TABLE IF NOT EXISTS {name} (id uuid PRIMARY KEY, station_id text, name text, "
        "latitude double, longitude double, temperature double, timestamp timestamp)",
    ]


def cassandra_table(
    spark: SparkSession,
    host: str,
    name: str = f"{NAMESPACE}.{TABLE_NAME}",
    replicas: int = 1,
    catalog: str = "cassandra",
) -> ReadingsTable:
    """Return the Cassandra table, keyed by `id`. Requires the Spark Cassandra connector."""
    conf_key = f"spark.sql.catalog.{catalog}"
    spark.conf.set(conf_key, "com.datastax.spark.connector.datasource.CassandraCatalog")
    spark.conf.set(f"{conf_key}.spark.cassandra.connection.host", host)
    return CassandraTable(spark, f"{catalog}.{name}", host=host, replicas=replicas)


def trial_table(
    spark: SparkSession, location: str, schema: str = schemas.STORED_SCHEMA
) -> ReadingsTable:
    """Return an unprovisioned table at `location` for a single isolated run.

    It uses the default table name, with a suffix if a non-trial table already has that name. A
    catalog therefore supports only one trial at a time.
    """
    name = f"{NAMESPACE}.{TABLE_NAME}"
    trial_id = uuid.uuid4().hex
    if spark.catalog.tableExists(name) and not _get_trial_id(spark, name):
        name = f"{name}_{trial_id}"
    return ReadingsTable(
        spark, name, location, schema, properties={_TRIAL_PROPERTY: trial_id}
    )


def _get_trial_id(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_TRIAL_PROPERTY)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_assignments(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in values.items()
    )
