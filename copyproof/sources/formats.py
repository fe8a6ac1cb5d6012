"""File readers and writers configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_unreadable_record"

_TIME_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_TEXT_OPTIONS = {
    "csv": {
        **_TIME_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIME_OPTIONS,
}


def write_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write a new directory of ``csv``, ``json``, ``orc`` or ``parquet`` files."""
    df.write.format(file_format).options(**_TEXT_OPTIONS.get(file_format, {})).save(
        path
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    strict: bool = True,
) -> DataFrame:
    """Read a directory of files with an explicit schema, without dropping any records.

    In strict mode, a record that doesn't match the schema fails the read. Otherwise its raw text
    is returned in the extra column ``CORRUPT_RECORD_COLUMN``, which is null for valid records.
    """
    reader = spark.read.format(file_format).options(
        **_TEXT_OPTIONS.get(file_format, {})
    )
    if file_format == "csv":
        # Preserve quoted empty strings, which default to null. Unquoted empty fields stay null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    if strict:
        return reader.load(path, schema=schema, mode="FAILFAST")
    if file_format not in _TEXT_OPTIONS:
        return reader.load(path, schema=schema).withColumn(
            CORRUPT_RECORD_COLUMN, F.lit(None).cast("string")
        )
    extended_schema = StructType(
        [*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return reader.load(
        path,
        schema=extended_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
