"""CSV exports for dashboards, globally sorted when the files are read in file name order."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from motorledger.operators.ordering import number_slices, report_order

ROWS_PER_FILE = 1_000_000

# Nulls are written as empty fields and empty strings as "". Quotes are escaped by doubling, and
# whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Dashboards load the whole directory, so suppress the _SUCCESS marker and local checksum files.
_NO_SIDECAR_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def write_ordered_csv(
    df: DataFrame, path: str, order: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write rows in report order to an empty directory. Each task sorts and writes a key range."""
    sorted_df = df.orderBy(*report_order(*order))
    writer = sorted_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file
    )
    writer.options(**_NO_SIDECAR_OPTIONS).csv(path, mode="append")


def read_ordered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_ordered_csv``, adding a global row number as ``line_no``."""
    # The reader converts any value equal to nullValue to null, so nullValue must not be "".
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    df = reader.csv(path, schema, mode="FAILFAST")
    df = df.withColumn("_file", col("_metadata.file_name"))
    return number_slices(df, "_file", "line_no").select("line_no", *schema.names)
