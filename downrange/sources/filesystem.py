"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any location that Spark can read.
"""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to `folder`."""
    filesystem, glob_path = _locate(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or ()
    )
    return ["/".join(match.split("/")[-depth:]) for match in matches]


def count_input_files(files: DataFrame) -> int:
    """Count a scan's input files without transferring their names out of the JVM."""
    return len(files._jdf.inputFiles())


def find_first_empty_file(files: DataFrame) -> str | None:
    """Return the path of a scan's first zero-byte input file, if any."""
    for path in map(unquote, files._jdf.inputFiles()):
        filesystem, hadoop_path = _locate(files.sparkSession, path)
        if filesystem.getFileStatus(hadoop_path).getLen() == 0:
            return path
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = _locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so that readers never see partial content."""
    filesystem, hadoop_path = _locate(spark, path)
    is_local = filesystem.getUri().getScheme() == "file"
    if is_local:
        # Hadoop keeps local checksums in a sidecar file that cannot be replaced atomically with the data.
        filesystem = filesystem.getRaw()
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not is_local:
        _rename_with_overwrite(spark, filesystem, temp_path, hadoop_path)
    elif not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"cannot write {path}")


def rename(spark: SparkSession, path: str, unused_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (filesystem, source), (_, target) = _locate(spark, path), _locate(
        spark, unused_path
    )
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise FileExistsError(unused_path)


def _rename_with_overwrite(spark: SparkSession, filesystem, source, target) -> None:
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_cls.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(source, target, options)
