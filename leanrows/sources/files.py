"""File utilities for any Hadoop-compatible file system available to Spark."""

import json
import re
from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SCHEMA_FILE = "_schema.json"
REPORT_FILE = "_report.json"

_SUCCESS_MARKER = "_SUCCESS"
_SIDECAR_FILES = (_SUCCESS_MARKER, "_temporary", SCHEMA_FILE, REPORT_FILE)
# Spark data file names contain the task number and the UUID of the write job.
_DATA_FILE_PATTERN = re.compile(r"part-[0-9]+-[0-9a-f-]{36}.*")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _fetch_texts(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array as strings in one call, avoiding a Py4J round trip per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0")
    return joined.split("\0") if joined else []


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def sibling_path(path: str, tag: str, suffix: str = "") -> str:
    """Convert ``dir/name.ext`` to ``dir/name_<tag><suffix>``."""
    path = path.rstrip("/")
    return f"{path.removesuffix(PurePosixPath(path).suffix)}_{tag}{suffix}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path``, which may be a glob, matches no file or directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"input not found: {path}")


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether Spark finished writing ``directory``, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the direct children of ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.rpartition("/")[2] for path in _fetch_texts(spark, paths))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, creating the target's parent directories."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, ``length`` and ``modificationTime`` of the data files under ``path`` without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "length", "modificationTime")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a small document, such as a schema or a run's stage timings, as a single JSON file."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> object:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def remove_temp_folder(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete ``temp_dir``. Only pass a directory that the caller named and created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.delete(hadoop_path, True)


def require_inputs_outside_output(
    spark: SparkSession, input_paths: Iterable[str], output_dir: str
) -> None:
    """Raise ``ValueError`` if ``output_dir`` equals or contains any input path."""
    output_prefix = _qualify_path(spark, output_dir).rstrip("/") + "/"
    for path in input_paths:
        if (_qualify_path(spark, path) + "/").startswith(output_prefix):
            raise ValueError(f"writing to {output_dir} would replace the input {path}")


def require_replaceable(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if ``output_dir`` contains anything other than previous Spark output, or if ``df`` reads from it."""
    spark = df.sparkSession
    names = list_child_names(spark, output_dir)
    partition_prefixes = tuple(f"{column}=" for column in partition_by)
    unexpected_names = [
        name
        for name in names
        if not (
            _DATA_FILE_PATTERN.fullmatch(name)
            or name in _SIDECAR_FILES
            or name.startswith(partition_prefixes)
        )
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{output_dir} holds {unexpected_names[0]}, which is not part of an earlier output"
        )
    if names:
        input_files = _fetch_texts(spark, df._jdf.inputFiles())
        require_inputs_outside_output(
            spark, {unquote(uri).rpartition("/")[0] for uri in input_files}, output_dir
        )
