"""Command-line interface. Exits with 0 on success, 1 if the data fails a check, and 2 if the job cannot run."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analysis import rankings, summaries
from fleetmart.catalog import REPORTS
from fleetmart.errors import FleetmartError, ValidationError
from fleetmart.hypotheses import protocol
from fleetmart.marts.tables import build_baseline_kpis
from fleetmart.plans import (
    decisions,
    exploration,
    exports,
    hypotheses,
    publishing,
    quality,
    warehouse,
)
from fleetmart.quality.findings import ERROR, MAX_SAMPLES, SEVERITIES
from fleetmart.quality.row_rules import AS_OF_YEAR
from fleetmart.session import build_session
from fleetmart.sources.csv_folder import load_csv_folder
from fleetmart.sources.period import Period
from fleetmart.sources.versions import VersionedFolder
from fleetmart.warehouse.audit import audit
from fleetmart.warehouse.stored import Warehouse

SUCCESS, CHECK_FAILED, CANNOT_RUN = 0, 1, 2
_MAX_DISPLAY_ROWS = 50
_FLAG_HELP = {
    "--force": "write a new version although the output already has one",
    "--skip-quality": "load what is usable without asking for a clean quality status",
    "--json-profiles": "write the column profiles as JSON too",
    "--single-line": "no value holds a line break, which saves one pass over the files",
    "--validate-only": "only compare the existing publication with the warehouse",
}

Command = Callable[[SparkSession, Namespace], int]


def _show_result(result: DataFrame) -> int:
    """Show the first rows. Return CHECK_FAILED if a `passed` column has any false value, otherwise SUCCESS."""
    result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return (
        CHECK_FAILED
        if "passed" in result.columns and not result.filter("NOT passed").isEmpty()
        else SUCCESS
    )


def _quality(spark: SparkSession, args: Namespace) -> int:
    """Run every quality check on a Parquet or CSV folder and write the reports."""
    report = quality.run_quality_checks(
        spark,
        args.input,
        args.output,
        args.json_profiles,
        args.as_of_year,
        args.max_samples,
    )
    _show_result(
        quality.count_violations_by_check(report).orderBy("severity", "check_name")
    )
    return CHECK_FAILED if report.reaches(args.fail_on) else SUCCESS


def _quarantine(spark: SparkSession, args: Namespace) -> int:
    """Split the source tables into valid, invalid and orphaned rows."""
    return _show_result(
        quality.quarantine_split(spark, args.input, args.output, args.as_of_year)
    )


def _load_csv(spark: SparkSession, args: Namespace) -> int:
    """Cast the eight CSV tables in a folder to their schemas and write them as Parquet."""
    print(
        load_csv_folder(
            spark,
            args.input,
            args.output,
            multiline=not args.single_line,
            force=args.force,
        )
    )
    return SUCCESS


def _check_exports(spark: SparkSession, args: Namespace) -> int:
    """Validate every carrier export and write the findings."""
    return _show_result(
        exports.export_quality_gate(spark, args.input, args.output)
        .groupBy("status")
        .count()
    )


def _load_exports(spark: SparkSession, args: Namespace) -> int:
    """Load valid carrier exports that have not been loaded yet."""
    return _show_result(
        exports.export_strict_load(spark, args.input, args.output)
        .groupBy("outcome")
        .count()
    )


def _build(spark: SparkSession, args: Namespace) -> int:
    """Build the warehouse from a Parquet or CSV folder."""
    period = Period(args.start_date, args.months) if args.start_date else None
    return _show_result(
        warehouse.build(
            spark, args.input, args.target, args.force, args.skip_quality, period
        )
    )


def _info(spark: SparkSession, args: Namespace) -> int:
    """Show a warehouse's metadata and row counts."""
    print(json.dumps(warehouse.describe(spark, args.warehouse), indent=2, default=str))
    return SUCCESS


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Audit a warehouse."""
    return _show_result(audit(Warehouse.open(spark, args.warehouse)))


def _baseline(spark: SparkSession, args: Namespace) -> int:
    """Show a warehouse's baseline KPIs."""
    stored_warehouse = Warehouse.open(spark, args.warehouse)
    build_baseline_kpis(
        stored_warehouse.table("freight_orders"), stored_warehouse.mart_trips
    ).show(vertical=True)
    return SUCCESS


def _explore(spark: SparkSession, args: Namespace) -> int:
    """Write the twelve summary tables and twelve rankings."""
    parameters = (args.top_n, args.min_group_size, args.observation_year)
    return _show_result(
        exploration.eda_run(spark, args.warehouse, args.output, *parameters)
    )


def _hypotheses(spark: SparkSession, args: Namespace) -> int:
    """Run the pre-registered hypothesis tests."""
    parameters = (args.alpha, args.min_group_size, args.hypotheses, args.force)
    return _show_result(
        hypotheses.hypothesis_run(spark, args.warehouse, args.output, *parameters)
    )


def _secondary(spark: SparkSession, args: Namespace) -> int:
    """Estimate the associations that are documented but not pre-registered."""
    return _show_result(
        hypotheses.secondary_hypotheses_run(
            spark, args.warehouse, args.output, args.force
        )
    )


def _evidence(spark: SparkSession, args: Namespace) -> int:
    """Check that stored test results still match the frozen evidence."""
    return _show_result(
        decisions.check_stored_evidence(spark, args.results).withColumnRenamed(
            "gate_passed", "passed"
        )
    )


def _recommend(spark: SparkSession, args: Namespace) -> int:
    """Score the proposed actions and write the decision register and pilot plan."""
    return _show_result(
        decisions.recommendations_build(
            spark, args.input, args.output, args.force, args.results
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Publish a warehouse's dimensions and marts, or only check the published tables for drift."""
    if args.validate_only:
        return _show_result(
            publishing.check_publication(
                Warehouse.open(spark, args.warehouse), args.target
            )
        )
    return _show_result(
        publishing.publish_marts(
            spark, args.warehouse, args.target, args.mode, args.force
        )
    )


def _report(spark: SparkSession, args: Namespace) -> int:
    """Run a single report, and show it or write it as a new Parquet table."""
    result = REPORTS[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return SUCCESS


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        folder_options: Sequence[str],
        flags: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(option, required=True, metavar="FOLDER")
        for flag in flags:
            subparser.add_argument(flag, action="store_true", help=_FLAG_HELP[flag])
        return subparser

    quality_parser = add_command(
        "quality", _quality, ["--input", "--output"], ["--json-profiles"]
    )
    quality_parser.add_argument(
        "--fail-on",
        choices=SEVERITIES,
        default=ERROR,
        help="the mildest severity that fails",
    )
    quality_parser.add_argument("--max-samples", type=int, default=MAX_SAMPLES)
    for command_parser in (
        quality_parser,
        add_command("quarantine", _quarantine, ["--input", "--output"]),
    ):
        command_parser.add_argument(
            "--as-of-year",
            type=int,
            default=AS_OF_YEAR,
            help="the latest year of manufacture",
        )

    add_command(
        "load-csv", _load_csv, ["--input", "--output"], ["--single-line", "--force"]
    )
    add_command("check-exports", _check_exports, ["--input", "--output"])
    add_command("load-exports", _load_exports, ["--input", "--output"])
    build_parser = add_command(
        "build", _build, ["--input", "--target"], ["--force", "--skip-quality"]
    )
    build_parser.add_argument(
        "--start-date",
        type=date.fromisoformat,
        help="of the period; by default, the manifest's",
    )
    build_parser.add_argument(
        "--months",
        type=int,
        default=Period.months,
        help="the period's length from --start-date",
    )
    add_command("info", _info, ["--warehouse"])
    add_command("validate", _validate, ["--warehouse"])
    add_command("baseline", _baseline, ["--warehouse"])

    explore_parser = add_command("explore", _explore, ["--warehouse", "--output"])
    explore_parser.add_argument("--top-n", type=int, default=rankings.TOP_N)
    explore_parser.add_argument(
        "--min-group-size", type=int, default=summaries.MIN_GROUP_SIZE
    )
    explore_parser.add_argument(
        "--observation-year",
        type=int,
        help="for vehicle ages; by default, the warehouse's",
    )

    hypotheses_parser = add_command(
        "hypotheses", _hypotheses, ["--warehouse", "--output"], ["--force"]
    )
    hypotheses_parser.add_argument("--alpha", type=float, default=protocol.ALPHA)
    hypotheses_parser.add_argument(
        "--min-group-size", type=int, default=protocol.MIN_CUSTOMER_TRIPS
    )
    hypotheses_parser.add_argument(
        "--hypotheses", nargs="+", default=list(protocol.QUESTIONS)
    )
    add_command("secondary", _secondary, ["--warehouse", "--output"], ["--force"])
    add_command("evidence", _evidence, ["--results"])

    recommend_parser = add_command(
        "recommend", _recommend, ["--input", "--output"], ["--force"]
    )
    recommend_parser.add_argument(
        "--results", metavar="FOLDER", help="go on only if these pass the evidence gate"
    )

    publish_parser = add_command(
        "publish", _publish, ["--warehouse", "--target"], ["--force", "--validate-only"]
    )
    publish_parser.add_argument("--mode", choices=publishing.MODES, default="create")

    report_parser = add_command("report", _report, ["--input"])
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help=", ".join(sorted(REPORTS))
    )
    report_parser.add_argument("--output", metavar="FOLDER")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    # If the input is a versioned folder written by `load-csv` or `build`, resolve it to the latest version.
    if "input" in args and (versions := VersionedFolder(spark, args.input).versions()):
        args.input = versions[-1].path
    try:
        return args.run(spark, args)
    except FleetmartError as error:
        print(f"fleetmart: {error}", file=sys.stderr)
        return CHECK_FAILED if isinstance(error, ValidationError) else CANNOT_RUN
