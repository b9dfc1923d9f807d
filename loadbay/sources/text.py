"""Read text exports with Spark's built-in text source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import decode_utf8
from loadbay.operators.frames import compute_dataframe_digest

# By default a file stream skips files a week older than the newest one, and copied files often keep their mtime.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def _decode_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        decode_utf8(F.col("value")).alias("line_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path`` and ``line_text`` for each line of a file, folder or glob. Raises if no files match.

    Lines end at LF, CRLF or CR, compressed files are decompressed, and there is no header handling.
    """
    text_df = spark.read.text(path)
    if not len(text_df._jdf.inputFiles()):
        raise FileNotFoundError(f"there is no file in {path}")
    return _decode_lines(text_df)


def fingerprint_export(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the paths, sizes and modification times of the files that ``read_lines`` reads."""
    files = spark.read.load(path, "binaryFile").select(
        "path", "length", "modificationTime"
    )
    return f"export-{compute_dataframe_digest(files)}"


def read_line_stream(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> DataFrame:
    """Stream lines from matching files as they arrive in a folder. Each path is read once and left in place."""
    return _decode_lines(
        spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS).text(
            folder, pathGlobFilter=name_pattern
        )
    )
