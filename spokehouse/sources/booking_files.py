"""Read and write hotel bookings as CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor
from pyspark.sql.types import StructField, StructType

from spokehouse.schemas import BOOKINGS, TEXT

LINES_PER_PART = 250_000


def read_booking_files(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read all files under ``folder``, mapping fields by position and ignoring header names.

    Blank lines are skipped. Missing fields are null and extra fields are dropped. Values that
    cannot be cast to the column's numeric type become null, and the row is retained.
    """
    # Read as strings and cast afterwards, because the CSV reader parses the price '89,50' as 8950.
    raw_df = read_booking_fields(spark, folder, sep)
    return raw_df.select(
        [col(f.name).try_cast(f.type).alias(f.name) for f in BOOKINGS.fields]
    )


def read_booking_fields(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Read the same rows as :func:`read_booking_files`, with every column as a string."""
    string_schema = StructType([StructField(name, TEXT) for name in BOOKINGS.columns])
    reader = spark.read.options(
        sep=sep, header=True, escape='"', recursiveFileLookup=True
    )
    return reader.csv(folder, string_schema)


def write_booking_files(
    csv_lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived lines (``file_name``, ``line_no``, ``raw_line``) as CSV files.

    Large files are split into parts to spread the write across tasks. Each part starts with the
    source file's header, falling back to the schema's column names if the file has none.
    """
    is_header = col("line_no") == 1
    data_lines = csv_lines.filter(~is_header).select(
        "file_name",
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "raw_line",
    )
    source_headers = (
        csv_lines.filter(is_header & col("raw_line").rlike(r"\w"))
        .groupBy("file_name")
        .agg(F.min("raw_line").alias("raw_line"))
    )
    part_headers = (
        data_lines.select("file_name", "part")
        .distinct()
        .join(source_headers, "file_name", "left")
        .fillna({"raw_line": ",".join(BOOKINGS.columns)})
    )
    (
        data_lines.unionByName(part_headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )
