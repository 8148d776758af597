"""File utilities for operations that Spark does not provide, on any Hadoop file system."""

from __future__ import annotations

from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = _get_fs_and_path(spark, path)
    return file_system.exists(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, location = _get_fs_and_path(spark, path)
    return file_system.makeQualified(location).toString()


def version(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of all files at or under ``paths``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def create_file(spark: SparkSession, path: str, contents: str | bytes = "") -> None:
    """Write a small file, encoding text as UTF-8. Fails if the file already exists."""
    file_system, location = _get_fs_and_path(spark, path)
    stream = file_system.create(location, False)
    try:
        stream.write(contents.encode() if isinstance(contents, str) else contents)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, location = _get_fs_and_path(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Fails if ``new_path`` already exists."""
    (file_system, location), (_, target) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(location, target):
        raise FileExistsError(
            f"Cannot create {new_path}; another run may be writing there."
        )


def delete_scratch_dir(spark: SparkSession, scratch_path: str) -> None:
    """Recursively delete a scratch directory that the caller created during this run."""
    file_system, location = _get_fs_and_path(spark, scratch_path)
    file_system.delete(location, True)


def first_line(spark: SparkSession, uri: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or None for an empty file."""
    java = spark._jvm.java
    hadoop_conf = spark._jsc.hadoopConfiguration()
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java.net.URI(uri))
    stream = location.getFileSystem(hadoop_conf).open(location)
    if (codec := _get_codec(spark, location)) is not None:
        stream = codec.createInputStream(stream)
    with closing(
        java.io.BufferedReader(java.io.InputStreamReader(stream, "UTF-8"))
    ) as reader:
        line = reader.readLine()
    return line and line.removeprefix("\N{BYTE ORDER MARK}")


def is_splittable(spark: SparkSession, suffix: str) -> bool:
    """Return whether a text file with this suffix can be split across tasks (``.gz`` cannot)."""
    codec = _get_codec(
        spark, getattr(spark._jvm, "org.apache.hadoop.fs.Path")(f"/text{suffix}")
    )
    interface_name = "org.apache.hadoop.io.compress.SplittableCompressionCodec"
    return codec is None or spark._jvm.java.lang.Class.forName(
        interface_name
    ).isInstance(codec)


def _get_codec(spark: SparkSession, location: Any) -> Any:
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    return codec_factory(spark._jsc.hadoopConfiguration()).getCodec(location)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location
