"""Readers and writers for raw JSON files, one per page, as produced by a downloader."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    replace,
    substr,
    try_url_decode,
    url_decode,
    when,
)

from downrange.functions.page_names import extract_ingest_date
from downrange.layers.pages import parse_sound_pages
from downrange.operators.metrics import observe_metrics
from downrange.sources import filesystem

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# By default Spark assigns about 30 small files per task, which would produce many tiny output files.
_PAGES_PER_TASK = 1000
_MAX_CONCURRENT_WRITES = 8

# File names that are unsafe, or that Spark would treat as hidden, are percent-encoded and stored
# with this prefix.
_ENCODED_PREFIX = "%%"
_UNSAFE_NAME = re.compile(rf"^([._]|{_ENCODED_PREFIX})|[/:\\]")


def file_name() -> Column:
    """Return the decoded base name of each row's source file."""
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    decoded = try_url_decode(substr(name, lit(len(_ENCODED_PREFIX) + 1)))
    return coalesce(when(name.startswith(_ENCODED_PREFIX), decoded), name)


def read_binary_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    *,
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Recursively read matching files into a batch or streaming DataFrame, one row per file."""
    reader = (spark.readStream if streaming else spark.read).format("binaryFile")
    return reader.schema(_BINARY_FILE).load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True, **options
    )


def read_text_files(
    spark: SparkSession, folder: str, pattern: str, **options
) -> DataFrame:
    """Return the name, modification time and text of each file from `read_binary_files`."""
    return _as_text(read_binary_files(spark, folder, pattern, **options))


def read_landings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Read each `*.json` file under `folder` as a landing, without validation."""
    return _as_landings(read_binary_files(spark, folder, "*.json", **options))


def scan_pages(spark: SparkSession, folder: str) -> tuple[DataFrame, Callable[[], int]]:
    """Parse `*.json` files with the page schema and return the pages and a file count function.

    A malformed file fails the job with an error that names it. Spark's JSON source is not strict
    enough: even in FAILFAST mode, a blank file just yields no rows. Call the count function after
    the first action on the pages. It raises on zero-byte files, which Spark lists but never scans.
    """
    files = read_binary_files(spark, folder, "*.json")
    num_files = filesystem.count_input_files(files)
    num_tasks = max(num_files // _PAGES_PER_TASK, spark.sparkContext.defaultParallelism)
    landings, get_metrics = observe_metrics(
        _as_landings(files).coalesce(num_tasks), files=count("*")
    )

    def count_files() -> int:
        if num_files and get_metrics()["files"] < num_files:
            raise ValueError(
                f"broken page {filesystem.find_first_empty_file(files)}: empty file"
            )
        return num_files

    return parse_sound_pages(landings), count_files


def write_page_files(pages: DataFrame, folder: str) -> int:
    """Write each `body` byte for byte to `<folder>/<ingest date>/<source_file>`.

    Existing files are skipped, so task retries and reruns are idempotent. Returns the number of
    pages. Tasks write through Arrow because Spark's writers cannot set output file names.
    """
    filesystem.make_folder(pages.sparkSession, folder)
    uri = filesystem.qualify_path(pages.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)

        @cache
        def ensure_date_dir(ingest_date: str) -> str:
            arrow_fs.create_dir(date_dir := f"{root}/{int(ingest_date):08d}")
            return date_dir

        def write_file(date_dir: str, name: str, body: pa.BinaryScalar) -> None:
            if _UNSAFE_NAME.search(name):
                name = _ENCODED_PREFIX + quote(name, safe="")
            if arrow_fs.get_file_info(f"{date_dir}/{name}").type == FileType.NotFound:
                with arrow_fs.open_output_stream(
                    temp_path := f"{date_dir}/.{uuid4().hex}"
                ) as stream:
                    stream.write(body.as_buffer())
                arrow_fs.move(temp_path, f"{date_dir}/{name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            for batch in batches:
                dirs = map(ensure_date_dir, batch["ingest_date"].to_pylist())
                results = pool.map(
                    write_file, dirs, batch["source_file"].to_pylist(), batch["body"]
                )
                yield pa.record_batch({"pages": [len(list(results))]})

    files = pages.select(
        "source_file",
        extract_ingest_date("source_file").alias("ingest_date"),
        col("body").cast("binary"),
    )
    return (
        files.mapInArrow(write_batches, "pages bigint").agg(F.sum("pages")).first()[0]
        or 0
    )


def _as_text(files: DataFrame) -> DataFrame:
    return files.select(file_name(), "modificationTime", col("content").cast("string"))


def _as_landings(files: DataFrame) -> DataFrame:
    return _as_text(files).toDF("source_file", "landed_at", "body")
