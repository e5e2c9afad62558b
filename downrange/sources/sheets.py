"""CSV readers and writers for classification worksheets, review sheets and the curated seed."""

from pyspark.sql import DataFrame, SparkSession

from downrange import schemas
from downrange.operators.ranking import sort_by_count
from downrange.sources.page_files import read_text_files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_worksheet(worksheet: DataFrame, folder: str) -> None:
    """Write CSV files sorted by descending launch count, with nulls and blanks as empty fields.

    `folder` must not exist, because an earlier worksheet may contain manual edits.
    """
    sorted_df = sort_by_count(worksheet, "launch_count", "config_id", "config_name")
    sorted_df.write.csv(folder, emptyValue="", **_CSV_OPTIONS)


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated classification CSV with an explicit schema, failing on malformed records."""
    reader = spark.read.schema(schemas.CLASSIFICATION_SCHEMA)
    return reader.csv(
        path, multiLine=True, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `*.csv` file under `folder` as a raw review sheet for per-record validation."""
    return read_text_files(spark, folder, "*.csv").toDF(
        "sheet_file", "returned_at", "csv_text"
    )
