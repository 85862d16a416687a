"""Read a folder of exported CSV files into the sheet_uploads schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, make_valid_utf8, split

from polltide.core.numbering import number_rows


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<sheet>/<name>.csv`` files as uploads, assigning IDs in order of modification time."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    # Assigning IDs only needs file metadata, so the contents are read just once.
    upload_ids = number_rows(
        files.select("path", "modificationTime"),
        [],
        ["modificationTime", "path"],
        "upload_id",
    )
    path_parts = split("path", "/")
    return files.join(upload_ids.select("path", "upload_id"), "path").select(
        "upload_id",
        element_at(path_parts, -2).alias("sheet"),
        element_at(path_parts, -1).alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
