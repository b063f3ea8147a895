"""The raw landing zone: one JSON payload per line, in files below
``<root>/year=YYYY/month=MM/chunk=timeframe_<start>_to_<end>/``.

Landing uses Spark's dynamic partition overwrite, so landing a chunk again
replaces that chunk's folder only and every other chunk stays.  Reading lists
every file below the root whatever the nesting, one row per non-empty line,
and takes year, month and chunk from the folder names on the path.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.session import work_path

PARTITIONS = ["year", "month", "chunk"]


def compact_json(text_col: str = "body"):
    """One-line JSON text of a payload; non-ASCII text stays unescaped."""
    return F.to_json(F.try_parse_json(F.col(text_col)))


def land_payloads(payloads: DataFrame, root: str, line_col: str = "raw_data") -> None:
    """Write (year, month, chunk, line) rows as text files under partition
    folders, replacing only the chunk folders present in ``payloads``.

    Each chunk folder gets one file.  The rows are spread over one task per
    core with an explicit count, which adaptive execution keeps: many small
    chunk files are then written in parallel instead of by one coalesced task.
    """
    tasks = payloads.sparkSession.sparkContext.defaultParallelism
    (payloads.select(*PARTITIONS, F.col(line_col).alias("value"))
     .repartition(tasks, *PARTITIONS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS)
     .text(root))


def _root_path(root: str) -> str:
    """The path part of a root URI, without scheme, authority or trailing slash."""
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root)
    return path.rstrip("/") or "/"


# Files and folders that writers leave for themselves; they hold no payloads.
OWN_FILES = r"_SUCCESS|_(?:started|committed)_.*|.*\._COPYING_|\..*\.crc"
OWN_FOLDERS = r"_temporary|_spark_metadata"


def hidden_files(spark: SparkSession, root: str) -> list[str]:
    """Files below the root that Spark's readers leave out, because their name or a
    folder's begins with an underscore or a dot."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, level = [], root.rstrip("/")
    while files.globStatus(hadoop.Path(f"{level}/*")):
        for entry in files.globStatus(hadoop.Path(f"{level}/[_.]*")):
            name = entry.getPath().getName()
            if entry.isFile() and not re.fullmatch(OWN_FILES, name):
                found.append(entry.getPath().toString())
            elif entry.isDirectory() and not re.fullmatch(OWN_FOLDERS, name):
                inside = files.listFiles(entry.getPath(), True)
                while inside.hasNext():
                    path = inside.next().getPath()
                    if not re.fullmatch(OWN_FILES, path.getName()):
                        found.append(path.toString())
        level += "/[^_.]*"
    return found


def _shown(spark: SparkSession, root: str, paths: list[str]) -> str:
    """Copy hidden files to a work folder under names that readers accept: an
    equals sign goes before each underscore or dot that begins a name."""
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    folder = work_path(spark, "hidden-files")
    for path in paths:
        source = hadoop.Path(path)
        below = source.toUri().getPath()[len(_root_path(root)):]
        target = hadoop.Path(folder + re.sub(r"/(?=[_.])", "/=", below))
        hadoop.FileUtil.copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, conf)
    return folder


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files below a folder with the files' paths relative to it."""
    # The path is given as a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    marker = _root_path(root) + "/"
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
            .select(F.col("value").alias("raw_data"), path.alias("path"))
            .select("raw_data", F.substr("path", F.instr("path", marker) + len(marker)).alias("payload_id")))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty line of every file below ``root`` as a row:
    payload_id (the file path relative to the root), year, month, chunk and
    raw_data (the line exactly).  Unparsable lines are kept.

    Files that Spark hides are read too, from copies; only marks and unfinished
    files of writers are not.
    """
    lines, hidden = _lines(spark, root), hidden_files(spark, root)
    if hidden:
        shown = _lines(spark, _shown(spark, root, hidden))
        lines = lines.unionByName(shown.withColumn("payload_id", F.regexp_replace("payload_id", "(^|/)=(?=[_.])", "$1")))

    def folder(name: str):
        pattern = rf"(?:^|/){name}=([^/]*)/"
        return F.when(F.col("payload_id").rlike(pattern), F.regexp_extract("payload_id", pattern, 1))

    return lines.where(F.length("raw_data") > 0).select(
        "payload_id", folder("year").alias("year"), folder("month").alias("month"), folder("chunk").alias("chunk"),
        "raw_data")


def refresh_raw(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Make files landed since the last listing visible and return a fresh read.

    A catalog table over the folder has its partitions recovered and its
    cached listing refreshed; a path has its cached data and listing dropped.
    """
    if table:
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    spark.catalog.refreshByPath(root)
    return read_raw(spark, root)
