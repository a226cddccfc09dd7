"""Jobs that scan, validate and profile the landed release files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from payglass.analytics.columns import profile_columns
from payglass.cluster import materialize, stage
from payglass.functions.json import extract_json_fields
from payglass.sources import files
from payglass.sources.catalog import LAYOUTS
from payglass.sources.tables import Tables
from payglass.storage.table import OutputFolder

_ROW_KEY_COLUMNS = ["file_id", "row_no", "portal", "release_id"]

# The JSON fields that the two APIs use for staff number, name, agency and gross pay.
_API_RECORD_SCHEMA = "id_funcionario string, matricula string, nome string, orgao string, salario_bruto double, remuneracaoFixa double"


def scan_csv_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all CSV releases as rows of string cells, regardless of delimiter, encoding or quoting."""
    return _scan_files(spark, input_dir, output_dir, "csv").select(
        *_ROW_KEY_COLUMNS, "cells"
    )


def scan_zipped_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the pay and register files in all ZIP archives as rows of string cells."""
    rows = _scan_files(spark, input_dir, output_dir, "zip")
    return rows.select(
        "file_id", "member_name", "row_no", "portal", "release_id", "cells"
    )


def scan_xlsx_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of each Excel workbook as rows of string cells."""
    return _scan_files(spark, input_dir, output_dir, "xlsx").select(
        *_ROW_KEY_COLUMNS, "cells"
    )


def scan_ods_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the third sheet of each ODS spreadsheet as rows of string cells, with repeats expanded."""
    return _scan_files(spark, input_dir, output_dir, "ods").select(
        *_ROW_KEY_COLUMNS, "cells"
    )


def scan_json_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the staff records from all API pages, mapping both APIs' fields to a common schema."""
    records = _scan_files(spark, input_dir, output_dir, "json").withColumn(
        "staff", extract_json_fields(get("cells", 0), _API_RECORD_SCHEMA)
    )
    return records.selectExpr(
        *_ROW_KEY_COLUMNS,
        "nvl(staff.id_funcionario, staff.matricula) AS staff_id",
        "staff.nome AS staff_name",
        "staff.orgao AS agency",
        "nvl(staff.salario_bruto, staff.remuneracaoFixa) AS gross_pay",
    )


def validate_landed_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each file's row count and whether it is current, readable or a duplicate of another file.

    Unreadable files are listed in the ``quarantine`` table with the failure reason.
    """
    landed_files = Tables(spark, input_dir)["release_files"]
    records = files.read_records(landed_files, LAYOUTS, other_portals=True)
    read_stats = records.groupBy("file_id").agg(
        expr("count_if(row_no > 0) AS n_rows"), expr("max(problem) AS problem")
    )
    file_metadata = files.with_is_current(landed_files).selectExpr(
        "file_id",
        "portal",
        "release_id",
        "bigint(length(file_bytes)) AS n_bytes",
        "sha2(file_bytes, 256) AS sha256",
        "is_current",
    )
    audit = materialize(file_metadata.join(read_stats, "file_id"))
    OutputFolder(spark, output_dir).table("quarantine").overwrite(
        files.find_unreadable_files(audit)
    )

    dedup_key = ["portal", "release_id", "sha256"]
    originals = audit.groupBy(*dedup_key).agg(
        expr("min(file_id) AS original_id"), expr("count(*) AS n_copies")
    )
    return audit.join(originals.filter("n_copies > 1"), dedup_key, "left").selectExpr(
        *file_metadata.columns,
        "nullif(original_id, file_id) AS copy_of",
        "problem IS NULL AS is_readable",
        "n_rows",
    )


def profile_release_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each column of the current CSV releases to detect schema drift, such as reordered columns."""
    landed_files = Tables(spark, input_dir)["release_files"]
    current_csv_files = files.filter_current_files(landed_files).filter(
        "file_type = 'csv'"
    )
    return profile_columns(
        files.read_tabular_records(current_csv_files, LAYOUTS, all_cells=True), LAYOUTS
    )


def _scan_files(
    spark: SparkSession, input_dir: str, output_dir: str | None, file_type: str
) -> DataFrame:
    """Read the records of all files of ``file_type``, listing unreadable files in the ``quarantine`` table."""
    landed_files = Tables(spark, input_dir)["release_files"].filter(
        col("file_type") == file_type
    )
    if file_type == "json":
        records = stage(
            files.read_json_records(landed_files, LAYOUTS).drop("is_number")
        )
    else:
        records = files.read_tabular_records(landed_files, LAYOUTS, all_cells=True)
    unreadable_files = files.find_unreadable_files(records).withColumn(
        "file_type", lit(file_type)
    )
    OutputFolder(spark, output_dir).table("quarantine", "file_type").replace(
        unreadable_files, [(file_type,)]
    )
    return records.filter("row_no > 0")
