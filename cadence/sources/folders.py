"""Folders with very many small files, listed, read and written by tasks.

Spark's own file source lists every file on the driver and deals a few dozen small files to a
task, and its writers set up a new output for each folder, which costs more than the rows of a
small one.  Here tasks list the folders, and open files through Arrow's file systems.  The driver
only ever sees the root, so its memory doesn't grow with the number of files.
"""

from __future__ import annotations

import fnmatch
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_ROWS = 5_000
BATCH_CHARACTERS = 4_000_000
# Folder levels whose folders are dealt out again; a task lists all that lies below them.
DEALT_LEVELS = 3

_ENTRY = pa.schema([("path", pa.string()), ("folder", pa.bool_()), ("length", pa.int64()), ("modified", pa.timestamp("us", "UTC"))])
_LINE = pa.schema([("path", pa.string()), ("value", pa.string())])


def locate(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str] | None:
    """Arrow's file system for a path or URI and the path in it; None if Arrow doesn't know the file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    if uri.getScheme() == "file":
        return fs.LocalFileSystem(), uri.getPath()
    try:
        return fs.FileSystem.from_uri(uri.toString())
    except (pa.ArrowException, OSError):
        return None


def _tasks(spark: SparkSession) -> int:
    return 4 * spark.sparkContext.defaultParallelism


def _hidden(name: str) -> bool:
    """Names that Spark's readers leave out as well."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def list_tree(spark: SparkSession, system: fs.FileSystem, root: str, glob: str | None = None) -> DataFrame:
    """Files at any depth under ``root``: ``path``, ``length`` and ``modified``."""
    def below(folder: str, deep: bool) -> Iterator[fs.FileInfo]:
        for info in system.get_file_info(fs.FileSelector(folder)):
            if _hidden(info.base_name):
                continue
            if info.type != fs.FileType.Directory:
                if glob is None or fnmatch.fnmatchcase(info.base_name, glob):
                    yield info
            elif deep:
                yield from below(info.path, deep)
            else:
                yield info

    def lister(deep: bool):
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_folder = batch.column("folder")
                yield batch.filter(pc.invert(is_folder))
                for folder in batch.filter(is_folder).column("path").to_pylist():
                    found = [(i.path, i.type == fs.FileType.Directory, i.size, i.mtime_ns // 1_000_000 * 1000) for i in below(folder, deep)]
                    for at in range(0, len(found), BATCH_ROWS):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found[at:at + BATCH_ROWS]), _ENTRY.types)], schema=_ENTRY)
        return step

    entries = spark.createDataFrame([(root, True, None, None)], "path string, folder boolean, length long, modified timestamp")
    for level in range(DEALT_LEVELS + 1):
        entries = entries.mapInArrow(lister(level == DEALT_LEVELS), entries.schema).repartition(_tasks(spark), "path")
    return entries.drop("folder")


def read_lines(files: DataFrame, system: fs.FileSystem) -> DataFrame:
    """The lines of text files given by ``path``: ``path`` and ``value``; blank lines are left out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, lines, size = [], [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with system.open_input_stream(path) as raw, io.TextIOWrapper(raw, "utf-8-sig", "replace") as text:
                for line in text:
                    if not line.strip():
                        continue
                    paths.append(path)
                    lines.append(line)
                    size += len(line)
                    if len(lines) == BATCH_ROWS or size > BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(lines)], schema=_LINE)
                        paths, lines, size = [], [], 0
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(lines)], schema=_LINE)

    return files.select("path").mapInArrow(read, "path string, value string")


NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _folder_name(column: str, value: str | None) -> str:
    """``column=value``, escaped as Spark's readers expect it."""
    escaped = re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", value or NO_VALUE)
    return f"{column}={escaped}"


def write_folders(df: DataFrame, system: fs.FileSystem, root: str, by: Sequence[str]) -> None:
    """Add ``df`` to ``root`` as Parquet with a folder level per column of ``by`` and one new file per folder.

    The success marker is set at the end.
    """
    run = uuid.uuid4().hex[:12]
    keys = [f"_key_{i}" for i in range(len(by))]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a task that is tried again has the same folders, and so writes the same files again
        name = f"part-{TaskContext.get().partitionId():05d}-{run}.parquet"
        current, out = None, None
        for batch in batches:
            rows, at = batch.select([c for c in batch.schema.names if c not in keys]), 0
            for key, run_of_key in groupby(zip(*(batch.column(k).to_pylist() for k in keys))):
                n = sum(1 for _ in run_of_key)
                if out is None or key != current:
                    if out:
                        out.close()
                    folder = "/".join([root.rstrip("/"), *map(_folder_name, by, key)])
                    system.create_dir(folder)
                    current, out = key, pq.ParquetWriter(f"{folder}/{name}", rows.schema, filesystem=system, store_schema=False)
                out.write_batch(rows.slice(at, n))
                at += n
        if out:
            out.close()
        yield from ()

    dealt = df.select(*[F.col(c).cast("string").alias(k) for c, k in zip(by, keys)], *[c for c in df.columns if c not in by])
    dealt.repartition(_tasks(df.sparkSession), *keys).sortWithinPartitions(*keys).mapInArrow(write, "done boolean").count()
    system.create_dir(root)
    system.open_output_stream(f"{root.rstrip('/')}/_SUCCESS").close()


def read_folders(spark: SparkSession, system: fs.FileSystem, root: str, schema: StructType, by: Sequence[str]) -> DataFrame:
    """Parquet files in a folder level per column of ``by`` under ``root``, as :func:`write_folders` lays them out.

    Every file must hold the columns of ``schema`` that aren't in ``by``.
    """
    stored = [f for f in schema.fields if f.name not in by]
    names = [f.name for f in stored]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            levels = [unquote(level.partition("=")[2]) for level in path.split("/")[-1 - len(by):-1]]
            values = [pa.scalar(None if v == NO_VALUE else v, pa.string()) for v in levels]
            with system.open_input_file(path) as file:
                for rows in pq.ParquetFile(file).iter_batches(BATCH_ROWS, columns=names):
                    columns = [*(rows.column(n) for n in names), *(pa.repeat(v, len(rows)) for v in values)]
                    held.append(pa.RecordBatch.from_arrays(columns, [*names, *by]))
                    size += len(rows)
                    if size >= BATCH_ROWS:
                        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                        held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    found = list_tree(spark, system, root, "*.parquet").select("path")
    rows = found.mapInArrow(read, StructType([*stored, *[StructField(c, StringType()) for c in by]]))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
