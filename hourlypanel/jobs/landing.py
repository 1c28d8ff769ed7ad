"""Files landed in a folder, added to the tables that all jobs read.

Calendar files and live-feed snapshots arrive as many small files. Each job adds the content of new ones to its
table in the folder of landed tables. A stream's log beside the table remembers which files were read, so a second
run reads only what arrived since, and a stopped one goes on where it was. A file is read once under its name and
never again, even if it is replaced; a new delivery needs a new name. Spark's scans skip empty files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlypanel.session import table_path, use_utc
from hourlypanel.sources.calendar import decode_text

#: What a binary scan gives for each file.
FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                      T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
#: Files that one step reads at most; a first run over a large folder takes several steps.
FILES_A_STEP = 100_000


def _add_new_files(spark: SparkSession, folder: str, pattern: str, data_dir: str, name: str, columns: dict[str, Column]) -> DataFrame:
    use_utc(spark)
    files = (spark.readStream.format("binaryFile").schema(FILES).option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", FILES_A_STEP).load(folder))
    table = table_path(data_dir, name)
    (files.select(*[c.alias(n) for n, c in columns.items()]).writeStream.format("parquet").trigger(availableNow=True)
          .option("checkpointLocation", f"{data_dir.rstrip('/')}/_landing/{name}").start(table).awaitTermination())
    return spark.read.parquet(table)


def land_calendar_files(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Add new iCalendar files to the table ``calendar_files``, bytes unparsed; return the table."""
    return _add_new_files(spark, folder, "*.ics", data_dir, "calendar_files", {
        "path": F.col("path"), "modification_time": F.col("modificationTime"), "length": F.col("length"), "content": F.col("content")})


def land_feed_snapshots(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Add new snapshots of the live feed to the table ``feed_snapshots``; return the table."""
    return _add_new_files(spark, folder, "*.json", data_dir, "feed_snapshots", {
        "file_name": F.col("path"), "payload": decode_text(F.col("content"))})
