"""Job input readers: `*.parquet` paths are read as Parquet, other paths as raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from downrange.functions.page_names import extract_page_no
from downrange.layers.catalog import project_configs
from downrange.schemas import INPUT_TABLES, LANDINGS_SCHEMA
from downrange.sources.archive import Archive
from downrange.sources.page_files import read_landings
from downrange.sources.sheets import read_sheets
from downrange.sources.tables import read_wide_rows


def open_landings(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages from Parquet, an archive or a directory of JSON files."""
    if _is_parquet(path):
        return read_wide_rows(spark, path, LANDINGS_SCHEMA)
    archive = Archive(spark, path)
    return archive.landings() if archive.exists() else read_landings(spark, path)


def open_configs(spark: SparkSession, path: str) -> DataFrame:
    """Read vehicle records from Parquet or downloaded catalog pages."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    return project_configs(open_landings(spark, path))


def open_lookup_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read lookup pages from Parquet or files named `<lookup>_page<N>.json`."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    return read_landings(spark, path).select(
        "source_file",
        substring_index("source_file", "_page", 1).alias("lookup_name"),
        extract_page_no("source_file").alias("page_no"),
        "body",
    )


def open_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read review sheets from Parquet or a directory of CSV files."""
    return spark.read.parquet(path) if _is_parquet(path) else read_sheets(spark, path)


def open_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table from Parquet files. Launch pages may also be JSON files."""
    options = {"maxFilesPerTrigger": files_per_batch}
    if table == "launch_pages" and not _is_parquet(input_dir):
        return read_landings(spark, input_dir, streaming=True, **options)
    return (
        spark.readStream.schema(INPUT_TABLES[table])
        .options(**options)
        .parquet(input_dir)
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
