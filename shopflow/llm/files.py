"""Files that tasks write themselves, in formats for which Spark has no writer.

Each attempt of a task writes under a name of its own, and the names come back
in the task's result. That list is stored as a table in the shared folder, so
readers see each partition's file exactly once, whatever was tried again.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI, made if missing."""
    system, path = fs.FileSystem.from_uri(folder) if ":" in folder \
        else (fs.LocalFileSystem(), folder)
    system.create_dir(path, recursive=True)
    return system, path


def new_name(folder: str, suffix: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_file(path: str) -> pa.NativeFile:
    """Random access to a file; local files are mapped, not copied."""
    system, path = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) \
        else system.open_input_file(path)


def stored_list(files: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks once and keep what they report."""
    files.write.parquet(f"{folder}/list")
    return files.sparkSession.read.parquet(f"{folder}/list")


def one_per_task(files: DataFrame) -> DataFrame:
    """Deal listed files to as many tasks. A fixed number keeps adaptive execution from
    putting the few bytes of their names, and so all reading, into one task."""
    return files.repartition(max(1, files.count()))
