"""Loading stored response files into the payloads table, and exporting tables as CSV.

Response files are laid out as `<resource>/league_key=<key>/week=<n>/<payload_id>.xml`, with the
`league_key=` or `week=` level left out when the request had none. Each folder also holds a side
file `meta.jsonl` with one line per response: payload_id, team_key, chunk, fetched_at_us and
http_status.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.streaming.payload_stream import PAYLOAD_SCHEMA, append_available

META_FILE = "meta.jsonl"
# fetched_at travels as microseconds since the epoch (UTC), so no text format is involved.
META_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("team_key", T.StringType()),
    T.StructField("chunk", T.IntegerType()), T.StructField("fetched_at_us", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
])

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def folder_values(path) -> F.Column:
    """`key=value` folder levels of a file path as a map (Hive-style partition discovery)."""
    folders = F.regexp_replace(path, r"/[^/]*$", "")
    levels = F.filter(F.split(folders, "/"), lambda seg: seg.contains("="))
    return F.map_from_entries(F.transform(levels, lambda seg: F.struct(
        F.substring_index(seg, "=", 1).alias("k"), F.regexp_extract(seg, r"^[^=]*=(.*)$", 1).alias("v"))))


def response_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every response file under `landing` as one stream with a declared schema.

    League and week are discovered from the `league_key=` and `week=` folder levels of each
    file's path and the resource from the folder below the landing root. One recursive file
    source covers every resource and every layout (levels are left out when a request had none),
    so the landing tree is listed once per trigger; Spark's own partition inference needs a
    single layout per source.
    """
    landing = landing.rstrip("/")
    reader = (spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.xml").schema("payload string"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(landing)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    values = folder_values(path)
    below = F.regexp_replace(path, r"^.*?" + landing_pattern(landing) + "/", "")
    return df.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(-?\d+)\.xml$", 1).cast("long").alias("payload_id"),
        F.try_element_at(values, F.lit("league_key")).alias("league_key"),
        F.substring_index(below, "/", 1).alias("resource"),
        F.try_element_at(values, F.lit("week")).try_cast("int").alias("week"),
        "payload")


def landing_pattern(landing: str) -> str:
    """A regex matching the landing folder inside a file URI (scheme and slashes vary)."""
    return re.escape(landing.split(":", 1)[-1].lstrip("/"))


def side_lines(spark: SparkSession, landing: str) -> DataFrame:
    """The side files below `landing`: one row per response, the latest of repeated lines."""
    lines = (spark.read.schema(META_SCHEMA).option("recursiveFileLookup", True)
             .option("pathGlobFilter", META_FILE).json(landing))
    latest = F.max(F.struct("fetched_at_us", "http_status", "team_key", "chunk")).alias("v")
    return lines.groupBy("payload_id").agg(latest).select(
        "payload_id", "v.team_key", "v.chunk", F.timestamp_micros("v.fetched_at_us").alias("fetched_at"), "v.http_status")


def ingest_response_files(spark: SparkSession, landing: str, state_dir: str,
                          max_files_per_trigger: int | None = 20000) -> DataFrame:
    """Stores new response files under `landing` and returns the payloads table of all files so far.

    Bodies are appended below `state_dir`; the stream's checkpoint there remembers which files were
    read, so a rerun, or a restart after a stop, adds no file twice. The side files are joined when
    the table is read, so a line that lands after its response still fills its row.
    """
    # Spark would look up each file of a batch in a task of its own, which takes longer than reading it.
    tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        bodies = append_available(response_file_stream(spark, landing, max_files_per_trigger), state_dir)
    finally:
        spark.conf.set(LISTING_TASKS, tasks)
    return bodies.join(side_lines(spark, landing), "payload_id", "left").select(*PAYLOAD_SCHEMA.names)


def csv_ready(df: DataFrame, separator: str = "|") -> DataFrame:
    """Arrays joined to text and structs to JSON, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, separator)
        elif isinstance(f.dataType, (T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, separator: str = "|") -> None:
    """Writes a table as CSV files with a header, for spreadsheets and BI tools."""
    csv_ready(df, separator).write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
