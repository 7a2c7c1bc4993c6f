"""Sinks: CSV export of show tables and the folders jobs write into.

CSV export renders lists as JSON arrays, keeps values' white space, doubles
embedded quotes, writes NULL as an empty field and the empty string as a
quoted ``""`` so the two read back apart.  The export is a normal distributed
write (one part file per task, each with a header); nothing is funnelled
through one task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showbill.session import shared_folder

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Reading back: an unquoted empty field is NULL, a quoted "" is the empty
# string (the null marker is a character that never occurs in the data).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
}

SHOW_EXPORT_COLUMNS = [
    "row_index",
    "name",
    "openers",
    "date",
    "doors",
    "cost",
    "venue",
    "genres",
    "rel_artists",
    "clean_cost",
    "clean_date",
    "weekday",
    "indie",
    "alt",
    "alternative",
]


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one run."""
    return os.path.join(shared_folder(spark), "showbill-runs", f"{name}-{uuid.uuid4().hex}")


def as_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Render columns as CSV text: arrays as JSON, dates as yyyy-MM-dd."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        col = F.col(name)
        if isinstance(dtype, T.ArrayType):
            col = F.to_json(col)
        elif isinstance(dtype, T.DateType):
            col = F.date_format(col, "yyyy-MM-dd")
        elif not isinstance(dtype, T.StringType):
            col = col.cast("string")
        out.append(col.alias(name))
    return df.select(*out)


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``df`` as a CSV folder with a header row per part file."""
    text = as_text_columns(df, columns or df.columns)
    writer = text.write.mode("overwrite")
    for key, value in CSV_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV folder back, every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, or any that a glob pattern names; file system errors come through."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return found is not None and len(found) > 0


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a glob pattern and were written to the end, the newest last."""
    # Spark writes a table's _SUCCESS file last.
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return [f.getPath().getParent().toString() for f in sorted(found or [], key=lambda f: f.getModificationTime())]


def latest_run(spark: SparkSession, table_dir: str) -> str | None:
    """The complete version run=N of a table with the greatest N."""
    return max(complete_tables(spark, os.path.join(table_dir, "run=*")), key=lambda path: int(path.rpartition("=")[2]), default=None)


def replace_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` by ``columns``, replacing exactly the partitions it has rows for.

    Rows are gathered by partition first, in pieces of the advisory size, so
    tasks do not write a small file for every partition each.
    """
    gathered = df.hint("rebalance", *columns)
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table folder (optionally partitioned)."""
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
