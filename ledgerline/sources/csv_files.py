"""CSV exports as files: landing their bytes, listing a folder, reading rows.

Every export names its columns in a header of its own, in any order and with
extra ones, so fields are bound by name per file, never by position. Work on
whole files (writing, listing, reading the first line) runs in Spark tasks, one
row per file; lines are read by Spark's own sources, which split large files.

Files are rows with these columns: ``rel`` (path below the landing folder),
``object_id``, ``object_key``, ``size_bytes``, ``uploaded_at`` and, once read,
``header`` (bytes of the first line) and ``unreadable`` (not valid UTF-8).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import csv_fields, csv_values, strip_bom_and_cr
from ledgerline.plans.workspace import materialize
from ledgerline.schema import LANDING_PREFIX, ORDER_FIELDS

c = F.col

# Separates fields for the line reader; Unicode keeps this code point unused, so
# a line always comes as one field.
_NO_SEPARATOR = "￿"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path there."""
    if "://" not in folder:
        return fs.LocalFileSystem(), re.sub("^file:", "", folder).rstrip("/")
    files, path = fs.FileSystem.from_uri(re.sub("^s3a?n?:", "s3:", folder))
    return files, path.rstrip("/")


def _rel(folder: str) -> F.Column:
    """The path below ``folder`` of the file that a row was read from."""
    path = F.url_decode(F.replace(c("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    bare = re.sub("^file:", "", folder).split("://", 1)[-1].strip("/")
    return F.regexp_replace(path, "^.*?" + re.escape(bare) + "/", "")


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` unchanged as a file of its own in ``folder``.

    Takes object_id, object_key and content; returns the files. They are named by
    object_id, since uploads can share a key. A repeated task writes the same
    bytes to the same place.
    """
    schema = "object_id bigint, object_key string, rel string, size_bytes bigint"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _file_system(folder)
        target.create_dir(root, recursive=True)
        for batch in batches:
            names, sizes = [f"{i}.csv" for i in batch.column(0).to_pylist()], []
            for name, content in zip(names, batch.column(2)):
                data = content.as_buffer()
                with target.open_output_stream(f"{root}/{name}", compression=None) as out:
                    out.write(data)
                sizes.append(data.size)
            columns = [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["object_id", "object_key", "rel", "size_bytes"])

    landed = files.select("object_id", "object_key", "content").mapInArrow(written, schema)
    return materialize(landed.withColumn("uploaded_at", F.lit(None).cast("timestamp")), "landed-files")


def list_files(spark: SparkSession, folder: str, key_prefix: str = LANDING_PREFIX) -> DataFrame:
    """All files below ``folder``, empty ones included, as a job per level of
    subfolders. Keys are ``key_prefix`` plus the path below the folder, and the
    object id is a hash of that path."""
    schema = "rel string, is_folder boolean, size_bytes bigint, uploaded_at timestamp"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = _file_system(folder)
        for batch in batches:
            for below in batch.column(0).to_pylist():
                found = source.get_file_info(fs.FileSelector(f"{root}/{below}".rstrip("/")))
                columns = [
                    pa.array([f"{below}/{f.base_name}".lstrip("/") for f in found], pa.string()),
                    pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                    pa.array([f.size for f in found], pa.int64()),
                    pa.array([f.mtime for f in found], pa.timestamp("us", "UTC")),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["rel", "is_folder", "size_bytes", "uploaded_at"])

    levels, folders = [], spark.createDataFrame([("",)], "rel string")
    while not folders.isEmpty():
        level = materialize(folders.mapInArrow(listed, schema), "listing")
        levels.append(level.where(~c("is_folder")))
        folders = level.where("is_folder").select("rel").repartition("rel")
    files = reduce(DataFrame.unionByName, levels)
    key = F.concat(F.lit(key_prefix), "rel").alias("object_key")
    return files.select("rel", F.abs(F.xxhash64("rel")).alias("object_id"), key, "size_bytes", "uploaded_at")


def read_heads(files: DataFrame, folder: str) -> DataFrame:
    """``files`` with ``header``, the bytes before the first line feed (NULL for
    an empty file), and ``unreadable``, whether any line is invalid UTF-8."""
    schema = T.StructType([*files.schema.fields, T.StructField("header", T.BinaryType())])
    at = files.columns.index("rel")

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = _file_system(folder)
        for batch in batches:
            heads = [first_line(source, f"{root}/{rel}") for rel in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, pa.binary())], schema.names)

    def first_line(source: fs.FileSystem, path: str) -> bytes | None:
        head = b""
        with source.open_input_stream(path, compression=None) as stream:
            while b"\n" not in head and (more := stream.read(1 << 16)):
                head += more
        return head.split(b"\n", 1)[0] if head else None

    lines = files.sparkSession.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    bad = lines.select(_rel(folder).alias("rel"), F.is_valid_utf8("value").alias("valid")).where("not valid")
    bad = bad.groupBy("rel").agg(F.lit(True).alias("unreadable"))
    return files.mapInArrow(with_header, schema).join(bad, "rel", "left").fillna({"unreadable": False})


def read_rows(files: DataFrame, folder: str) -> DataFrame:
    """The data lines of ``files`` (rel, object_id, header), bound by name.

    Commas separate fields; a field may be quoted, with inner quotes doubled. An
    empty field is NULL, a quoted empty one empty text, and spaces stay. Fields
    that a line lacks and text that is no number of the field's type are NULL,
    surplus fields are dropped, and a quote left open reaches to the line's end.
    A record never spans lines; lines end in LF or CRLF and blank ones are
    skipped. Where a header repeats a name, its first column counts.

    Returns the twelve order fields, object_id, ``line`` (orders the lines of a
    file) and ``extra``: name and value of every other column that has a value.
    """
    order = F.array(*[F.lit(f) for f in ORDER_FIELDS.fieldNames()])
    names = csv_fields(strip_bom_and_cr(c("header").cast("string")))
    known = files.select("rel", "object_id", names.alias("names"))
    column = lambda name: F.array_position("names", name).cast("int")
    first = F.transform("names", lambda name, i: F.struct(name.alias("name"), (i + 1).alias("at")))
    others = F.filter(first, lambda f: (column(f["name"]) == f["at"]) & ~F.array_contains(order, f["name"]))
    known = known.select("rel", "object_id", F.transform(order, column).alias("at"), others.alias("others"))

    reader = files.sparkSession.read.schema("line string").option("header", True).option("recursiveFileLookup", True)
    lines = reader.csv(folder, sep=_NO_SEPARATOR, quote="", lineSep="\n", nullValue=_NO_SEPARATOR, enforceSchema=True)
    place = F.struct(c("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    fields = csv_values(F.regexp_replace("line", r"\r\z", ""))
    rows = lines.select(_rel(folder).alias("rel"), place.alias("line"), fields.alias("fields")).join(known, "rel")

    field = lambda at: F.get("fields", at - 1)
    typed = [field(c("at")[i]).try_cast(f.dataType).alias(f.name) for i, f in enumerate(ORDER_FIELDS.fields)]
    values = F.transform("others", lambda o: F.struct(o["name"].alias("name"), field(o["at"]).alias("value")))
    extra = F.filter(values, lambda v: v["value"].isNotNull())
    return rows.select(*typed, "object_id", "line", extra.alias("extra"))
