"""File operations on whatever storage the session's paths are on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its form."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    system, place = _at(spark, path)
    system.delete(place, True)


def children(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if there is no such folder."""
    system, place = _at(spark, path)
    return [f.getPath().getName() for f in system.listStatus(place)] if system.exists(place) else []


def stamp(spark: SparkSession, path: str) -> tuple:
    """The names, sizes and times of what lies in a folder, to notice changes."""
    system, place = _at(spark, path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in system.listStatus(place)))


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small UTF-8 file."""
    system, place = _at(spark, path)
    stream = system.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that doesn't exist yet."""
    system, place = _at(spark, path)
    stream = system.create(place, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file in one step; ``to`` must not exist."""
    system, place = _at(spark, path)
    target = _at(spark, to)[1]
    if system.exists(target) or not system.rename(place, target):
        raise FileExistsError(f"{to} can't be made; does another job write there?")
