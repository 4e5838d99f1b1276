"""Export the table as a schema script and CSV files to load the serving database without a connector.

The files follow RFC 4180 and have no header. Strings are always quoted, so an empty string is `""`
and null is an empty field. Timestamps are in UTC with millisecond precision, like the database's.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from isotherm import schemas
from isotherm.sources.files import FileSystem
from isotherm.sources.table import cql_statements

_UUID_PATTERN = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def export(stored: DataFrame, export_dir: str) -> None:
    """Write `rows`, `set_aside` (non-UUID ids, as Parquet) and `schema.cql` to a new directory.

    The script is written last, so it doubles as a success marker. No shuffle is needed.
    """
    has_valid_id = F.col("id").rlike(_UUID_PATTERN).eqNullSafe(True)
    csv_line = F.concat_ws(
        ",", *map(_format_csv_field, StructType.fromDDL(schemas.STORED_SCHEMA))
    )
    stored.filter(has_valid_id).select(csv_line).write.text(
        f"{export_dir}/rows", lineSep="\n"
    )
    stored.filter(~has_valid_id).write.parquet(f"{export_dir}/set_aside")
    script = "".join(f"{statement};\n" for statement in cql_statements())
    FileSystem(stored.sparkSession, export_dir).create_text(
        export_dir, "schema.cql", script
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported CSV files back into a DataFrame."""
    return spark.read.options(**_TIMESTAMP_OPTIONS).csv(
        f"{export_dir}/rows",
        schemas.STORED_SCHEMA,
        multiLine=True,
        lineSep="\n",
        escape='"',
        positiveInf="Infinity",
        negativeInf="-Infinity",
        # With the default nullValue, quoted empty strings would also be read as null.
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )


def _format_csv_field(field: StructField) -> Column:
    value, quote = F.col(field.name), F.lit('"')
    if isinstance(field.dataType, StringType):
        value = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    elif isinstance(field.dataType, TimestampType):
        value = F.when(value.isNotNull(), F.to_csv(F.struct(value), _TIMESTAMP_OPTIONS))
    return F.coalesce(value.cast("string"), F.lit(""))
