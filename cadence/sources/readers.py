"""Readers for the service's raw files: song JSON, event JSON lines, event CSV, Parquet.

All readers take a root folder or URI (any Hadoop file system) and discover
files recursively with Spark's own file listing, so a folder tree of any size
is listed in parallel and read by many tasks.  ``source_file`` is recovered
from the file metadata as the path relative to the root.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyarrow.fs import FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from cadence import schemas
from cadence.functions import blank_to_null, epoch_ms_to_timestamp, text_to
from cadence.sources.folders import list_tree, locate, read_folders, read_lines


def _path_part(root: str) -> str:
    """The path component of a root folder or URI, without a trailing slash."""
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "", root)
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path)
    return "/" + path.strip("/")


def relative_source(root: str) -> Column:
    """``_metadata.file_path`` relative to ``root`` (scheme and authority ignored).

    The metadata path is a URI, so escapes such as ``%20`` are decoded first; a
    literal ``+`` (left as is in the URI) is protected from being read as a space.
    """
    decoded = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    pattern = "^.*?" + re.escape(_path_part(root)) + "/(.*)$"
    return F.regexp_extract(decoded, pattern, 1)


def _below(root: str) -> Column:
    """Column ``path``, a path in a file system, relative to the folder ``root``."""
    return F.substring("path", len(root.rstrip("/")) + 2, 2 ** 31 - 1)


def _small_files(spark: SparkSession, root: str, glob: str | None):
    """Arrow's file system, the root's path in it and the files below that aren't empty; None where only Spark can list them."""
    place = None if re.search(r"[*?\[{]", root) else locate(spark, root)
    if place is None or not place[0].get_file_info(place[1]).type == FileType.Directory:
        return None
    return *place, list_tree(spark, *place, glob).where("length > 0")


def _reader(spark: SparkSession, recursive: bool, glob: str | None):
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def scan_recursive(spark: SparkSession, root: str, fmt: str = "json",
                   glob: str | None = "*.json", schema: StructType | None = None,
                   **options: str) -> DataFrame:
    """Every file matching ``glob`` at any depth under ``root`` (any Hadoop file system).

    Listing is done by Spark (in parallel for large trees); other files are
    ignored.  ``options`` go to the reader unchanged.
    """
    reader = _reader(spark, True, glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).format(fmt).load(root)


def scan_json_schema(spark: SparkSession, root: str, schema: StructType = schemas.SONG_JSON,
                     glob: str | None = "*.json", recursive: bool = True,
                     with_source: bool = True, fail_fast: bool = True,
                     multi_line: bool = False, small_files: bool = False) -> DataFrame:
    """Read JSON files under ``root`` with a declared schema (no inference pass).

    Only files matching ``glob`` at any depth are read.  Keys are matched to
    fields by exact name; a missing key gives null and unknown keys are
    ignored.  A malformed record fails the read when ``fail_fast``.
    ``multi_line`` accepts objects spread over several lines, at the price of
    reading each file as one split.  ``small_files`` is for trees of any number of
    small files: tasks list and open them, and each file is read as one split.
    """
    found = _small_files(spark, root, glob) if small_files and recursive and not multi_line else None
    if found:
        system, base, files = found
        # an array type takes a line with one record as well as one with an array of them
        records = F.from_json("value", ArrayType(schema), {"mode": "FAILFAST" if fail_fast else "PERMISSIVE"})
        source = [_below(base).alias("source_file")] if with_source else []
        df = read_lines(files, system).select(*source, F.inline(records))
        return df.select(*schema.names, *["source_file"] * with_source)
    reader = _reader(spark, recursive, glob).schema(schema)
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    if multi_line:
        reader = reader.option("multiLine", "true")
    df = reader.json(root)
    cols = [F.col(f.name) for f in schema.fields]
    if with_source:
        cols.append(relative_source(root).alias("source_file"))
    return df.select(*cols)


def scan_json_infer(spark: SparkSession, root: str, glob: str | None = "*.json",
                    recursive: bool = True, order: Sequence[str] | None = None,
                    with_source: bool = True) -> DataFrame:
    """Read JSON-lines files under ``root`` with types inferred from the data.

    Inference costs an extra pass over the files; malformed lines fail the
    read instead of becoming empty rows.  ``order`` fixes the output column
    order when given.
    """
    df = _reader(spark, recursive, glob).option("mode", "FAILFAST").json(root)
    names = list(order) if order else df.columns
    cols = [F.col(c) for c in names]
    if with_source:
        cols.append(relative_source(root).alias("source_file"))
    return df.select(*cols)


def scan_csv_text(spark: SparkSession, root: str,
                  columns: Sequence[str] = tuple(schemas.EVENT_CSV_COLUMNS),
                  glob: str | None = "*.csv", recursive: bool = True,
                  with_source: bool = True, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header into text columns, exactly as printed.

    Quoted fields may hold commas and doubled quotes.  Empty fields are read as
    empty text (the same as the exports write them), never trimmed.
    ``multi_line`` accepts line breaks inside quoted fields, at the price of
    reading each file as one split.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = (_reader(spark, recursive, glob).schema(schema)
              .option("header", "true").option("quote", '"').option("escape", '"')
              .option("mode", "FAILFAST")
              .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("multiLine", "true" if multi_line else "false"))
    df = reader.csv(root)
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]
    if with_source:
        cols.append(relative_source(root).alias("source_file"))
    return df.select(*cols)


def conform(df: DataFrame, schema: StructType, lenient: bool = True) -> DataFrame:
    """Select ``schema``'s columns by name and convert text to their types.

    Empty text becomes null for every column (string columns included);
    numbers printed in scientific notation are accepted for whole-number
    columns.  With ``lenient`` unparsable values become null.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        cols.append(_convert(c, df.schema[field.name].dataType, field.dataType, lenient)
                    .alias(field.name))
    return df.select(*cols)


def _convert(c: Column, source: DataType, target: DataType, lenient: bool) -> Column:
    if source == target and not isinstance(target, StringType):
        return c
    if isinstance(source, StringType):
        if isinstance(target, StringType):
            return blank_to_null(c)
        if isinstance(target, (LongType, IntegerType)):
            whole = text_to(c, "long") if lenient else blank_to_null(c).cast("long")
            via_double = text_to(c, "double").cast("long")
            return F.coalesce(whole, via_double).cast(target)
        if lenient:
            return text_to(c, target.simpleString())
        return blank_to_null(c).cast(target)
    return c.cast(target)


def read_event_csv_typed(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """The daily CSV exports as typed columns; empty fields become null in every column."""
    text = scan_csv_text(spark, root, **kwargs)
    fields = list(schemas.EVENT_CSV_TYPED.fields)
    if "source_file" in text.columns:
        fields.append(StructField("source_file", StringType(), True))
    return conform(text, StructType(fields))


def stage_json_auto(spark: SparkSession, root: str, schema: StructType = schemas.STAGING_SONGS,
                    glob: str | None = "*.json") -> DataFrame:
    """Stage JSON records, one or a few per file, by matching keys to staging column names (missing key: null)."""
    return scan_json_schema(spark, root, schema, glob=glob, with_source=False, small_files=True)


# Ordered JSON paths that fill the event staging columns, one per column.
EVENT_JSON_PATHS = [
    "$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession", "$.lastName",
    "$.length", "$.level", "$.location", "$.method", "$.page", "$.registration",
    "$.sessionId", "$.song", "$.status", "$.ts", "$.userAgent", "$.userId",
]

_SIMPLE_PATH = re.compile(r"^\$\.([A-Za-z_][A-Za-z0-9_]*)$")


def stage_json_paths(spark: SparkSession, root: str, json_paths: Sequence[str] = EVENT_JSON_PATHS,
                     schema: StructType = schemas.STAGING_EVENTS,
                     epoch_ms_columns: Sequence[str] = ("ts",), glob: str | None = "*.json",
                     recursive: bool = True) -> DataFrame:
    """Stage JSON lines through an ordered list of JSON paths: the n-th path fills column n.

    Values are extracted as text and converted to the staging types; columns
    named in ``epoch_ms_columns`` are read as epoch milliseconds into
    timestamps.  When every path is a top-level key the line is parsed once
    (``json_tuple``); otherwise each path is evaluated with ``get_json_object``.
    A line that is no JSON is an error.
    """
    if len(json_paths) != len(schema.fields):
        raise ValueError(f"{len(json_paths)} JSON paths for {len(schema.fields)} staging columns")
    lines = _reader(spark, recursive, glob).text(root).where(F.length("value") > 0)
    malformed = F.raise_error(F.concat(F.lit("malformed JSON line: "), F.substring("value", 1, 200)))
    lines = lines.select(F.when(F.try_parse_json("value").isNotNull(), F.col("value"))
                         .otherwise(malformed.cast("string")).alias("value"))
    names = [f.name for f in schema.fields]
    simple = [_SIMPLE_PATH.match(p) for p in json_paths]
    raw_names = [f"_c{i}" for i in range(len(names))]
    if all(simple):
        raw = lines.select(F.json_tuple("value", *[m.group(1) for m in simple]).alias(*raw_names))
    else:
        raw = lines.select(*[F.get_json_object("value", p).alias(n)
                             for p, n in zip(json_paths, raw_names)])
    cols = []
    for field, raw_name in zip(schema.fields, raw_names):
        c = F.col(raw_name)
        if field.name in epoch_ms_columns and isinstance(field.dataType, TimestampType):
            cols.append(epoch_ms_to_timestamp(text_to(c, "long")).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(c.alias(field.name))
        else:
            cols.append(text_to(c, field.dataType.simpleString()).alias(field.name))
    return raw.select(*cols)


def stage_dated(spark: SparkSession, root: str, load_date: dt.date,
                pattern: str = "log_data/{Y}/{m}/{Y}-{m}-{d}-events.json",
                schema: StructType = schemas.EVENT_JSON) -> DataFrame:
    """Stage only the file whose templated name matches ``load_date``, tagged with that date.

    Rows are read with the declared event schema; late rows held in that file
    are kept, and a date without a file gives no rows.
    """
    from cadence.functions import dated_log_key
    path = f"{root.rstrip('/')}/{dated_log_key(load_date, pattern)}"
    try:
        df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name) for f in schema.fields],
                     F.lit(load_date).cast(DateType()).alias("load_date"))


def list_files(spark: SparkSession, path: str, root: str | None = None, glob: str | None = None) -> DataFrame:
    """Files at ``path`` (a pattern, or a folder with all below it): ``file`` relative to ``root``, ``length``, ``modified``.

    Only the listing is read, not the files.  A path that doesn't exist has no files.
    """
    found = _small_files(spark, path, glob) if root is None else None
    if found:
        return found[2].select(_below(found[1]).alias("file"), "length", "modified")
    reader = _reader(spark, root is None, glob)
    try:
        found = reader.format("binaryFile").load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "file string, length long, modified timestamp")
    return found.select(relative_source(root or path).alias("file"), "length", F.col("modificationTime").alias("modified"))


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 many_folders: Sequence[str] = ()) -> DataFrame:
    """Read Parquet (partition columns recovered from folder names) with an optional schema.

    A declared schema keeps partition values such as ``'01'`` or ids as text.  For a table with very
    many small folders, name its partition columns in ``many_folders`` and declare the schema:
    tasks then list and open the files.  Filters don't prune folders in that case.
    """
    place = locate(spark, path) if many_folders and schema is not None else None
    if place:
        return read_folders(spark, *place, schema, many_folders)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


__all__ = [
    "relative_source", "scan_recursive", "scan_json_schema", "scan_json_infer", "scan_csv_text", "conform",
    "read_event_csv_typed", "stage_json_auto", "EVENT_JSON_PATHS", "stage_json_paths",
    "stage_dated", "list_files", "scan_parquet",
]
