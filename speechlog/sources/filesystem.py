"""File and folder utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_draft-.*|_keys-\w[\w-]*|\..*\.crc"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_partition_numbers(
    spark: SparkSession, folder: str, partition_col: str
) -> Iterator[int]:
    """Return the values of a folder's ``<partition_col>=<number>`` partitions.

    The result is unordered, and empty if the folder does not exist.
    """
    names = _list_child_names(spark, folder, f"{partition_col}=*")
    return (int(name.removeprefix(f"{partition_col}=")) for name in names)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file Spark listed for ``df``, including empty files."""
    spark = df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    dataset = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, df._jdf.inputFiles()), encoder
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def list_hidden_names(spark: SparkSession, folder: str) -> list[str]:
    """List the folder entries that Spark ignores because they start with ``_`` or ``.``.

    Markers, checksums, staging paths and indexes written by Spark or this library are excluded.
    """
    names = _list_child_names(spark, folder, "[._]*")
    return [name for name in names if not _METADATA_FILE_PATTERN.fullmatch(name)]


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that PyArrow can resolve from any node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().replace("s3a:", "s3:", 1)
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising ``FileExistsError`` if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolder:
    """A folder created by the current run. A run may delete only the folders it owns.

    Construct with `created` or `published`. Both raise ``FileExistsError`` if the path exists.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._filesystem, self._location = _resolve_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)

    @classmethod
    def created(cls, spark: SparkSession, path: str) -> Self:
        """Create a new, empty folder."""
        folder = cls(spark, path)
        create_folder(spark, path)
        return folder

    @classmethod
    def published(cls, spark: SparkSession, staging_path: str, path: str) -> Self:
        """Publish a completed staging folder by moving it to its final path."""
        folder = cls(spark, path)
        move(spark, staging_path, path)
        return folder

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._location, True)


def _list_child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List folder entries matching a glob. They are filtered in the JVM and fetched in one call."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_fs_class(spark, "GlobFilter")(pattern)
    )
    paths = _to_scala_seq(
        spark, _get_hadoop_fs_class(spark, "FileUtil").stat2Paths(statuses)
    ).mkString("\0")
    return [path.rpartition("/")[2] for path in paths.split("\0") if path]


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
