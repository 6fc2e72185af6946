"""Run all quality checks on a set of sources and report one issue per violated rule."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import aggregate, project, create_small_df, union_all
from fleetmart.operators.ranking import count_with_samples
from fleetmart.quality import consistency, keys, timelines
from fleetmart.quality.findings import (
    FINDING_KEYS,
    MAX_SAMPLES,
    SEVERITIES,
    drop_finding_details,
    aggregate_findings,
    verdict,
)
from fleetmart.quality.intake import Intake
from fleetmart.quality.row_rules import AS_OF_YEAR, all_row_rules, row_findings
from fleetmart.session import map_concurrently
from fleetmart.sources.csv_records import SHOWN_CHARACTERS
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.scratch import materialize

CROSS_ROW_CHECKS: tuple[Callable[[TableReader], DataFrame], ...] = (
    timelines.double_bookings,
    keys.duplicate_business_keys,
    timelines.falling_odometers,
    timelines.workshop_overlaps,
    keys.orphans,
    keys.duplicate_ids,
    consistency.contradicting_statuses,
    consistency.unexplained_failures,
    consistency.events_outside_delivery,
    consistency.overloads,
    consistency.unrepaired_breakdowns,
    timelines.unserviced_vehicles,
)
ISSUE_SCHEMA = (
    "check_id string, check_name string, severity string, table_name string, column_name string, "
    "issue_type string, affected_rows bigint, sample_ids array<bigint>, sample_values array<string>, advice string"
)
# Data is never corrected automatically, so each issue includes remediation advice for the data owner.
REMEDIATIONS = {
    "dq_parse": "Export the records again, with each value in its declared format and size.",
    "dq_primary_key": "Give every row one positive id, and send it once.",
    "dq_required": "Fill in the value at the source; don't substitute a default.",
    "dq_business_key": "Merge the records that describe the same thing.",
    "dq_foreign_key": "Send the missing parent rows, or correct the key.",
    "dq_category": "Map the spelling to an accepted value at the source.",
    "dq_numeric_ranges": "Check sign and unit; a rare value that is true should stay.",
    "dq_chronology": "Check the clocks and time zones behind both timestamps.",
    "dq_delivery_status": "Bring the status in line with the order, the times and the incidents.",
    "dq_event_interval": "Check that the incident is attached to the right delivery.",
    "dq_overload": "Check weight and capacity; a true overload is a matter for dispatch.",
    "dq_breakdown_repair": "Find out whether the repair is pending or was never recorded.",
    "dq_odometer_sequence": "Check both readings, and whether the odometer was replaced.",
    "dq_maintenance_overlap": "Check the times of the visit and which vehicle made the trip.",
    "dq_preperiod_maintenance": "Add the vehicle's last service before the period.",
    "dq_resource_overlap": "Check the assignment, and whether the earlier trip was ever closed.",
}
_STRUCTURAL_REMEDIATION = (
    "Export the tables and their manifest again, complete and as declared."
)


@dataclass(frozen=True)
class QualityReport:
    """`issues` is ordered by severity, table and check id; `severity_counts` counts issues, not rows."""

    issues: DataFrame
    severity_counts: dict[str, int]
    status: str

    def reaches(self, severity: str) -> bool:
        """Return whether any issue is at or above the given severity."""
        return any(
            self.severity_counts[level]
            for level in SEVERITIES[: SEVERITIES.index(severity) + 1]
        )


def _build_report(spark: SparkSession, issues: list[dict]) -> QualityReport:
    for issue in issues:
        issue["check_id"] = ".".join(
            filter(
                None, (issue["issue_type"], issue["table_name"], issue["column_name"])
            )
        )
        issue["advice"] = REMEDIATIONS.get(issue["check_name"], _STRUCTURAL_REMEDIATION)
    issues.sort(
        key=lambda issue: (
            SEVERITIES.index(issue["severity"]),
            issue["table_name"],
            issue["check_id"],
        )
    )
    issues_df = create_small_df(spark, issues, ISSUE_SCHEMA)
    counts = {severity: f"count_if(severity = '{severity}')" for severity in SEVERITIES}
    summary = aggregate(
        issues_df, [], **counts, status=verdict(*counts.values())
    ).first()
    return QualityReport(
        issues_df,
        {severity: summary[severity] for severity in SEVERITIES},
        summary.status,
    )


def _with_offending_value(findings: DataFrame) -> DataFrame:
    """Select the common finding columns, plus the truncated offending value or key if the check provides one."""
    value_expr = next(
        (name for name in ("offending_value", "key_value") if name in findings.columns),
        "NULL",
    )
    return project(
        findings,
        *drop_finding_details(findings).columns,
        value=f"left(string({value_expr}), {SHOWN_CHARACTERS})",
    )


def assess_quality(
    intake: Intake, as_of_year: int = AS_OF_YEAR, max_samples: int = MAX_SAMPLES
) -> QualityReport:
    """Run all checks as concurrent Spark jobs, collecting only the per-rule summary to the driver."""
    checks = [
        partial(row_findings, rules_of=partial(all_row_rules, as_of_year=as_of_year)),
        *CROSS_ROW_CHECKS,
    ]
    if intake.parse_findings is not None:
        checks.append(lambda raw: intake.parse_findings)
    findings = union_all(
        map_concurrently(
            intake.spark,
            lambda check: materialize(_with_offending_value(check(intake.raw))),
            checks,
        )
    )
    samples = count_with_samples(
        findings, FINDING_KEYS, "value", max_samples, "sample_values"
    ).drop("affected_rows")
    summary = aggregate_findings(findings, *FINDING_KEYS, max_samples=max_samples).join(
        samples, list(FINDING_KEYS)
    )
    issue_rows = keys.escalate_duplicate_ids(summary, intake.raw).collect()
    return _build_report(
        intake.spark,
        [*intake.structure_issues(), *(row.asDict() for row in issue_rows)],
    )
