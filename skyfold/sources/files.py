"""Folders of files: write rows as files, take an inventory, and keep a store in step with a folder.

Tasks write and copy files themselves, straight to the store, through any file system that Arrow reaches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.sources.tables import stored_once

# Content types by file extension, for file inventories.
CONTENT_TYPES = {
    "txt": "text/plain", "csv": "text/csv", "json": "application/json", "html": "text/html",
    "png": "image/png", "jpg": "image/jpeg", "jpeg": "image/jpeg", "gif": "image/gif",
    "pdf": "application/pdf", "zip": "application/zip", "parquet": "application/octet-stream",
}

_CHUNK = 1 << 22


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _to_files(rows: DataFrame, folder: str, chunks: Callable[[object], Iterator[bytes]]) -> DataFrame:
    """(name, size) of the files written: one for each row (name, what its chunks come from).

    A file gets its name once it is complete, so a reader never sees half of one and a repeated task does no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        for batch in batches:
            names, sizes = batch.column(0).to_pylist(), []
            for name, source in zip(names, batch.column(1)):
                target = f"{root}/{name}"
                parent, _, base = target.rpartition("/")
                store.create_dir(parent, recursive=True)
                part = f"{parent}/.{base}.{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    sizes.append(sum(out.write(chunk) for chunk in chunks(source.as_py())))
                store.move(part, target)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["name", "size"])

    return stored_once(rows.mapInArrow(write, "name string, size long"), "files")


def write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write each row (name, content) as a file of the folder; return names and sizes."""
    return _to_files(rows.select("name", F.col("content").cast("binary")), folder, lambda content: iter([content]))


def copy_files(rows: DataFrame, folder: str) -> DataFrame:
    """Copy each row's file (name, path) into the folder under its name, in pieces; return names and sizes."""
    def read(path: str) -> Iterator[bytes]:
        source, at = _opened(path)
        with source.open_input_stream(at) as stream:
            while chunk := stream.read(_CHUNK):
                yield chunk

    return _to_files(rows.select("name", "path"), folder, read)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file below a folder: name within it, path, size in bytes, time of change, MD5 and content type."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    inside = re.sub("^[a-z0-9]+:/+", "/", root.rstrip("/")) + "/"
    # Spark's reader passes over empty files, so these come from the listing alone.
    store, at = _opened(root)
    listed = store.get_file_info(fs.FileSelector(at, recursive=True))
    empty = [(f.path, f.mtime) for f in listed if f.is_file and not f.size and not f.base_name.startswith((".", "_"))]
    files = files.select("path", "modificationTime", "length", F.md5("content").alias("md5")).union(
        spark.createDataFrame(empty, "path string, modified timestamp").select("path", "modified", F.lit(0).cast("long"), F.md5(F.lit(b""))))
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    types = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    return files.select(
        F.col("path").substr(F.instr("path", inside) + len(inside), F.length("path")).alias("name"),
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"), "md5",
        F.coalesce(F.try_element_at(types, ext), F.lit("application/octet-stream")).alias("content_type"))


def diff_files(source: DataFrame, store: DataFrame) -> DataFrame:
    """The source inventory with an action: new if the store lacks the name, changed if sizes differ, else unchanged."""
    there = store.select(F.col("name").alias("_name"), F.col("size").alias("_size"))
    action = F.when(F.col("_name").isNull(), "new").when(F.col("size") != F.col("_size"), "changed").otherwise("unchanged")
    return source.join(there, F.col("name") == F.col("_name"), "left").withColumn("action", action).drop("_name", "_size")


def sync_files(spark: SparkSession, source: str, store: str, report: str | None = None) -> DataFrame:
    """Copy new and changed files of a folder to a store; return the inventory with each file's action.

    ``report`` names a folder for the number of files by action. Files that only the store has stay there.
    """
    target, root = _opened(store)
    target.create_dir(root, recursive=True)
    plan = stored_once(diff_files(file_inventory(spark, source), file_inventory(spark, store)), "file-sync")
    copy_files(plan.filter("action <> 'unchanged'"), store)
    if report:
        plan.groupBy("action").count().write.mode("overwrite").json(report)
    return plan
