"""The shared CSV dialect for all files that poolflow reads and writes.

Nulls are written as empty fields and empty strings as `""`. Commas, quotes, and leading and
trailing whitespace round-trip unchanged. Each output is a directory of part files, each with a
header; readers also accept a single file.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from poolflow.sources.storage import Storage
from poolflow.sources.tables import create_empty_df

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
MAX_HEADER_BYTES = 1024


class Field(NamedTuple):
    """A column's name and type, plus its CSV header name if that differs from the column name."""

    column: str
    type: str = "string"
    heading: str | None = None


class CsvLayout:
    """The ordered schema of one type of CSV file."""

    def __init__(self, *fields: Field):
        self.fields = fields
        self.columns = [field.column for field in fields]
        self.headings = [field.heading or field.column for field in fields]
        self.header = ",".join(self.headings)
        self.schema = ", ".join(f"{field.column} {field.type}" for field in fields)

    def read(
        self, spark: SparkSession, paths: Sequence[str], **options: str
    ) -> DataFrame:
        """Read the given CSV files, or return an empty DataFrame if `paths` is empty."""
        if not paths:
            return create_empty_df(spark, self.schema)
        file_schema = ", ".join(
            f"`{f.heading or f.column}` {f.type}" for f in self.fields
        )
        reader = spark.read.schema(file_schema).options(**CSV_OPTIONS, **options)
        return reader.csv(list(paths)).toDF(*self.columns)

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return an overwrite-mode writer using the header names, partitioned by `partition_by`."""
        aliased_columns = [
            col(c).alias(h) for c, h in zip(self.columns, self.headings, strict=True)
        ]
        writer = (
            df.select(*aliased_columns, *partition_by)
            .write.format("csv")
            .options(**CSV_OPTIONS)
        )
        return writer.partitionBy(*partition_by).mode("overwrite")

    def write(
        self,
        df: DataFrame,
        output_dir: str,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write `df` to `output_dir/name`, overwriting any existing output, and return the path."""
        path = f"{output_dir}/{name}"
        self.writer(df, partition_by).save(path)
        return path

    def write_without_rows(
        self, spark: SparkSession, output_dir: str, name: str
    ) -> str:
        """Write a header-only output, clearing any stale rows from a previous write."""
        return self.write(create_empty_df(spark, self.schema), output_dir, name)


def read_header(storage: Storage, path: str) -> str | None:
    """Return the first line of a file or completed output directory, or None if neither exists."""
    if not storage.is_complete(path) or not (file := storage.any_file(path)):
        return None
    first_bytes = storage.read_start(file, MAX_HEADER_BYTES)
    return (
        first_bytes.decode("utf-8-sig", errors="replace")
        .partition("\n")[0]
        .rstrip("\r")
    )
