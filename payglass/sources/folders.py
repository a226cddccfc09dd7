"""Read downloaded release files and invites from folders into the landed table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Deterministic id: stable across reads, but changes when the file is rewritten.
_FILE_ID_EXPR = "xxhash64(path, modificationTime)"


def read_release_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at ``<folder>/<portal>/<release id>/<name>`` as ``release_files`` rows.

    Release ids are percent-encoded in folder names, so ``01/2024`` is ``01%2F2024``. Text that is not valid
    UTF-8 is assumed to be ISO-8859-1.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/*/*/*")
    with_path_parts = files.selectExpr(
        "*",
        "split(path, '/') AS levels",
        "lower(substring_index(path, '.', -1)) AS file_type",
    )
    charset_expr = "if(is_valid_utf8(string(content)), 'UTF-8', 'ISO-8859-1')"
    return with_path_parts.selectExpr(
        f"{_FILE_ID_EXPR} AS file_id",
        "element_at(levels, -3) AS portal",
        "url_decode(replace(element_at(levels, -2), '+', '%2B')) AS release_id",
        "element_at(levels, -1) AS file_name",
        "file_type",
        f"if(file_type IN ('csv', 'json'), {charset_expr}, NULL) AS text_charset",
        "modificationTime AS landed_at",
        "content AS file_bytes",
    )


def read_invites(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all ``.ics`` files in a folder as ``invites`` rows."""
    files = spark.read.format("binaryFile").load(
        str(folder), pathGlobFilter="*.ics", recursiveFileLookup=True
    )
    return files.selectExpr(
        f"{_FILE_ID_EXPR} AS invite_id",
        "modificationTime AS received_at",
        "'plain' AS transfer_encoding",
        "try_validate_utf8(string(content)) AS payload",
    )
