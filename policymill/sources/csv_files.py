"""Export a DataFrame as a folder of CSV files that round-trip safely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, backslashes and whitespace are literal, and LF is the only record delimiter.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so cap their size.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with CSV files, each with a header. Nulls and empty strings both become empty fields."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_MAX_RECORDS_PER_FILE
    ).csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, preserving quotes, line breaks and whitespace. Fails on malformed records."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder, schema, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
