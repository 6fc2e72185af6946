"""Entry points for running individual checks on the carrier exports in a directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.exports import checks
from fleetmart.exports.lines import summarize_files, split_lines
from fleetmart.sources.parquet import read_table


def _read_exports_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    exports = read_table(spark, data_dir, "exports")
    return exports, split_lines(exports, read_table(spark, data_dir, "export_lines"))


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or empty files, schema drift and ragged records in incoming CSV exports."""
    exports, parsed_lines = _read_exports_and_lines(spark, data_dir)
    return checks.check_structure(exports, summarize_files(parsed_lines))


def export_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV cells that cannot be parsed as their column's type, with sample values."""
    _, parsed_lines = _read_exports_and_lines(spark, data_dir)
    return checks.parse_findings(parsed_lines)


def export_metadata_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's JSON manifest against its files and the single allowed currency."""
    exports, parsed_lines = _read_exports_and_lines(spark, data_dir)
    return checks.check_manifests(exports, summarize_files(parsed_lines))
