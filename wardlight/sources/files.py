"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrameWriter, SparkSession

from wardlight.session import resolve_hadoop_path, unique_name


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small new file and return its fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_folder_atomically(
    spark: SparkSession, writer: DataFrameWriter, folder: str, name: str
) -> None:
    """Atomically write the new subfolder ``name``, so readers of ``folder`` never see partial output.

    Files are written to a hidden staging folder that Spark's readers ignore, which is then renamed.
    """
    fs, staging_path = resolve_hadoop_path(
        spark, f"{folder}/.{unique_name('incoming')}"
    )
    _, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target_path):
        raise FileExistsError(f"{folder}/{name} has already been delivered")
    writer.save(staging_path.toString())
    if not fs.rename(staging_path, target_path):
        raise OSError(f"Could not move a delivery into {folder}/{name}")


def overwrite_files(
    spark: SparkSession, writer: DataFrameWriter, folder: str, file_names: Sequence[str]
) -> None:
    """Overwrite ``file_names`` in ``folder`` using a writer that produces one file per ``piece=<index>`` partition.

    Each file is replaced atomically, and all get the same modification time. Other files are left unchanged.
    """
    fs, staging_path = resolve_hadoop_path(
        spark, f"{folder}/.{unique_name('incoming')}"
    )
    writer.save(staging_path.toString())

    hadoop = spark._jvm.org.apache.hadoop.fs
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    now_ms = int(1000 * time.time())
    for index, name in enumerate(file_names):
        (part_file,) = glob_paths(
            spark, staging_path.toString(), f"piece={index}/part-*"
        )
        file_context.rename(
            hadoop.Path(part_file), hadoop.Path(folder, name), rename_options
        )
        fs.setTimes(hadoop.Path(folder, name), now_ms, -1)
    fs.delete(staging_path, True)
