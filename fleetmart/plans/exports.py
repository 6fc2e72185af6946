"""Jobs that validate carrier exports and load each export atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.exports import admission, checks
from fleetmart.exports.lines import summarize_files, split_lines
from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    project,
    create_small_df,
    union_all,
)
from fleetmart.functions.numbers import total
from fleetmart.functions.text import quote
from fleetmart.session import run_concurrently
from fleetmart.sources.parquet import read_table
from fleetmart.sources.reports import write_json_lines
from fleetmart.sources.schema import SOURCES
from fleetmart.sources.scratch import materialize, create_scratch_folder, store
from fleetmart.sources.versions import VersionedFolder

_IS_LOADED = f"outcome = {quote(admission.LOADED)}"


def export_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each export's files, field values and manifest to determine whether it can be loaded.

    Writes `findings.parquet` for all exports and `summaries.json` with one JSON object per export.
    """
    exports = read_table(spark, data_dir, "exports")
    tokenized_lines = split_lines(exports, read_table(spark, data_dir, "export_lines"))
    file_stats = materialize(summarize_files(tokenized_lines))
    with VersionedFolder(
        spark, output_dir or create_scratch_folder(spark, "export-gate")
    ).new_version() as version:
        findings = store(
            checks.run_export_checks(exports, tokenized_lines, file_stats),
            f"{version.path}/findings.parquet",
        )
        gate_results = checks.evaluate_quality_gate(exports, file_stats, findings)
        write_json_lines(gate_results, f"{version.path}/summaries.json")
    return spark.read.schema(gate_results.schema).json(f"{version.path}/summaries.json")


class ExportStore:
    """Versioned storage for eight typed tables and a load outcome log. Each load appends to all nine in one version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def _read(self, name: str, ddl: str) -> DataFrame:
        paths = [f"{version.path}/{name}.parquet" for version in self.folder.versions()]
        return (
            self.spark.read.schema(ddl).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], ddl)
        )

    def table(self, name: str) -> DataFrame:
        """Read the loaded rows of a source table, each tagged with its `export_id`."""
        return self._read(name, f"export_id bigint, {SOURCES[name].ddl}")

    def outcomes(self) -> DataFrame:
        """Return the latest load outcome for every export submitted so far."""
        outcome_log = self._read(
            "outcomes", "export_id bigint, outcome string, load_no int"
        )
        return aggregate(outcome_log, ["export_id"], outcome="max_by(outcome, load_no)")

    def load(self, exports: DataFrame, lines: DataFrame) -> None:
        """Load valid exports that have not been loaded yet, and record the rejection reason for invalid ones.

        Previously rejected exports are revalidated, since they may have been fixed. If no outcome is new or changed,
        nothing is written.
        """
        previous_outcomes = self.outcomes()
        pending = exports.join(
            previous_outcomes.filter(_IS_LOADED), "export_id", "left_anti"
        )
        tokenized_lines = materialize(
            split_lines(pending, lines).drop("line_text"), "table_name"
        )
        new_outcomes = materialize(
            admission.outcomes(pending, tokenized_lines).join(
                previous_outcomes, ["export_id", "outcome"], "left_anti"
            )
        )
        if new_outcomes.isEmpty():
            return
        accepted = new_outcomes.filter(_IS_LOADED)
        with self.folder.new_version("load") as version:
            tables = {
                name: admission.parse_records(tokenized_lines, table)
                .drop("is_bad")
                .join(accepted, "export_id", "left_semi")
                for name, table in SOURCES.items()
            }
            tables["outcomes"] = add_columns(new_outcomes, load_no=str(version.number))
            write_tasks = {
                name: partial(store, df, f"{version.path}/{name}.parquet")
                for name, df in tables.items()
            }
            run_concurrently(self.spark, write_tasks)

    def summary(self) -> DataFrame:
        """Return each export's outcome with control totals computed from the stored tables."""
        control_cols = {
            "freight_orders": ["quoted_revenue"],
            "route_events": ["event_at"],
        }
        control_totals = aggregate(
            union_all(
                project(self.table(name), "export_id", *control_cols.get(name, []))
                for name in SOURCES
            ),
            ["export_id"],
            rows_loaded="count(*)",
            quoted_revenue=total("quoted_revenue"),
            last_event_at="max(event_at)",
        )
        return (
            self.outcomes()
            .join(control_totals, "export_id", "left")
            .fillna(0, ["rows_loaded"])
        )


def export_strict_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exports into typed tables. The load is atomic per export and idempotent."""
    target = ExportStore(
        spark, output_dir or create_scratch_folder(spark, "export-store")
    )
    target.load(
        read_table(spark, data_dir, "exports"),
        read_table(spark, data_dir, "export_lines"),
    )
    return target.summary()
