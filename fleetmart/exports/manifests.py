"""Parse and validate the JSON manifest that accompanies an export's CSV files."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.session import session_settings
from fleetmart.sources.schema import CURRENCY_CODE
from fleetmart.sources.scratch import materialize

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_END_SENTINEL = "sha2(metadata_json, 256)"


def _parse_metadata_json(exports: DataFrame) -> DataFrame:
    """Parse `metadata_json`, rejecting trailing content. Spark's JSON parser stops after the first value, so the
    text is wrapped in an array where a sentinel must follow it. The sentinel is its hash, which it cannot contain.
    """
    parse_expr = (
        f"""try_parse_json('[' || metadata_json || ', "' || {_END_SENTINEL} || '"]')"""
    )
    return project(
        exports,
        "export_id",
        is_present="metadata_json IS NOT NULL",
        document=parse_expr,
        is_readable=(
            f"try_variant_get(document, '$[1]', 'string') <=> {_END_SENTINEL} "
            "AND try_variant_get(document, '$[0]', 'map<string,variant>') IS NOT NULL"
        ),
        # to_json keeps the quotes around strings, so only JSON numbers cast successfully.
        claimed=(
            "transform_values(try_variant_get(document, '$[0].row_counts', 'map<string,variant>'), "
            "(name, claim) -> try_cast(to_json(claim) AS DOUBLE))"
        ),
        currency="to_json(try_variant_get(document, '$[0].parameters.currency_code'))",
    ).drop("document")


def read_manifests(exports: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each export's `metadata_json` and reconcile it with the actual record counts of its files.

    For duplicate JSON keys, the last value is used.
    """
    with session_settings(exports.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        manifests = materialize(_parse_metadata_json(exports))
    actual_counts = aggregate(
        files,
        ["export_id"],
        found="sort_array(collect_list(struct(table_name, records)))",
    )
    mismatched_files = "filter(found, file -> NOT try_element_at(claimed, file.table_name) <=> file.records)"
    return add_columns(
        manifests.join(actual_counts, "export_id", "left"),
        has_row_counts="is_readable AND claimed IS NOT NULL",
        has_currency=f"currency <=> '\"{CURRENCY_CODE}\"'",
        mismatched_tables=f"coalesce({mismatched_files}.table_name, array())",
    ).drop("claimed", "currency", "found")
