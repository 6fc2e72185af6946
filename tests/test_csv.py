"""Tests for CSV folder and carrier export ingestion. All malformed files and cells are synthetic."""

import csv
import json
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from fleetmart.errors import InputError
from fleetmart.exports.queries import export_metadata_check
from fleetmart.functions.cells import is_unparsable, split_cells, try_parse_cell
from fleetmart.functions.frames import create_small_df
from fleetmart.plans.exploration import eda_run
from fleetmart.plans.exports import ExportStore, export_quality_gate, export_strict_load
from fleetmart.plans.quality import quality_issues
from fleetmart.session import session_settings
from fleetmart.sources.csv_folder import (
    load_csv_folder,
    read_csv_table,
    write_csv_folder,
)
from fleetmart.sources.parquet import read_table
from fleetmart.sources.schema import SOURCES, Field
from tests.awkward import generate_edge_case_tables, to_csv_rows
from tests.builders import (
    PERIOD_START,
    to_dataframe,
    make_valid_tables,
    make_customer,
    make_table_reader,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    get_current_output_path,
    to_records,
)

UNPARSABLE = "unparsable"
CELL_PARSING_CASES = {
    "bigint": {
        "12.0": 12,
        "1.5e1": 15,
        "1200e-2": 12,
        "9223372036854775807": 2**63 - 1,
        "0e999999999999": 0,
    }
    | {"NA": None, "9223372036854775808": None, "1e999999999999": None}
    | dict.fromkeys(
        ["12.5", "1e-999999999999", "9007199254740993.5", " 1", "1\n", "٣", "1_0"],
        UNPARSABLE,
    ),
    "decimal(4,1)": {
        "0.05": Decimal("0.1"),
        "-1e-999999999": 0,
        "999.94": Decimal("999.9"),
        "999.95": None,
    }
    | dict.fromkeys(["12.5f", ".5", "5.", "Infinity", "0x10"], UNPARSABLE),
    "boolean": {"TRUE": True, "0": False, "yes": UNPARSABLE, "falſe": UNPARSABLE},
    "date": {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(["2023-02-29", "2024-2-3", "2024-01-01 "], UNPARSABLE),
    "timestamp_ntz": {"2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30)}
    | dict.fromkeys(
        ["2024-03-10T02:30:00", "2024-03-10T24:00:00Z", "2024-02-30T00:00:00Z"],
        UNPARSABLE,
    ),
}


def make_valid_csv_files() -> dict[str, list[str]]:
    return {
        name: [",".join(cells) for cells in to_csv_rows(name, rows)]
        for name, rows in make_valid_tables().items()
    }


def make_manifest(files: dict[str, list[str]]) -> str:
    row_counts = {name: len(lines) - 1 for name, lines in files.items()}
    return json.dumps(
        {"row_counts": row_counts, "parameters": {"currency_code": "RUB"}}
    )


def write_csv_files(
    folder: Path,
    files: dict[str, list[str]],
    manifest: str | None,
    line_sep: str = "\n",
) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_bytes(
            "".join(line + line_sep for line in lines).encode()
        )
    if manifest:
        (folder / "metadata.json").write_text(manifest)
    return str(folder)


def to_export_rows(
    export_id: int, files: dict[str, list[str]]
) -> tuple[list[dict], list[dict]]:
    export = {
        "export_id": export_id,
        "carrier_code": "C",
        "received_at": PERIOD_START,
        "metadata_json": make_manifest(files),
    }
    return [export], [
        {
            "export_id": export_id,
            "file_name": f"{name}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("sql_type", CELL_PARSING_CASES)
def test_parses_cells_by_sql_type(cluster_like, sql_type):
    field = Field("value", sql_type)
    cells_df = create_small_df(
        cluster_like,
        ({"cell": cell} for cell in CELL_PARSING_CASES[sql_type]),
        "cell string",
    )
    parsed_rows = cells_df.selectExpr(
        "cell", is_unparsable(field.kind, "cell"), try_parse_cell(field, "cell")
    ).collect()
    assert {
        cell: UNPARSABLE if unparsable else value
        for cell, unparsable, value in parsed_rows
    } == CELL_PARSING_CASES[sql_type]


def test_splits_lines_into_cells(spark):
    expected = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '"", x ': ["", " x "],
        '"open,b': [],
        'a"b': [],
        '"a"b': [],
    }
    expected['"' + 'x""' * 50_000 + '"' + ',""' * 20_000] = ['x"' * 50_000] + [
        ""
    ] * 20_000
    lines_df = create_small_df(
        spark, ({"line": line} for line in expected), "line string"
    ).repartition(1)
    assert dict(lines_df.selectExpr("line", split_cells("line")).collect()) == expected


def test_csv_folder_round_trip_preserves_values(cluster_like, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    names = map(
        "".join,
        product(["", '"', "\\", ",", "\n", "\r", " ", "\0", "a", "\ufeff"], repeat=3),
    )
    tables["customers"] += [
        make_customer(customer_id, customer_name=name)
        for customer_id, name in enumerate(names)
    ]
    tables["drivers"] = []
    tables["routes"].append(dict.fromkeys(SOURCES["routes"].columns))
    read_source = make_table_reader(cluster_like, tables)
    write_csv_folder(cluster_like, read_source, str(tmp_path / "csv"))
    parquet_dir = load_csv_folder(
        cluster_like, str(tmp_path / "csv"), str(tmp_path / "typed")
    )
    for name in SOURCES:
        assert_same_rows(
            read_table(cluster_like, parquet_dir, name),
            (row.values() for row in to_records(read_source(name))),
        )


@pytest.mark.parametrize("multiline", [True, False])
def test_load_supports_crlf_table_alias_and_manifest_in_sibling_dir(
    spark, clean_dir, tmp_path, multiline
):
    files = {
        "orders" if name == "freight_orders" else name: lines
        for name, lines in make_valid_csv_files().items()
    }
    write_csv_files(tmp_path / "metadata", {}, make_manifest(files))
    parquet_dir = load_csv_folder(
        spark,
        write_csv_files(tmp_path / "raw", files, None, "\r\n"),
        str(tmp_path / "typed"),
        multiline,
    )
    for name in SOURCES:
        assert to_records(read_table(spark, parquet_dir, name)) == to_records(
            read_table(spark, clean_dir, name)
        )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda lines: None, "absent"),
        (lambda lines: lines[:-1], "manifest says"),
        (lambda lines: [*lines[:-1], lines[-1] + ",extra"], "malformed"),
        (lambda lines: [*lines[:-1], "x" + lines[-1]], "malformed"),
        (
            lambda lines: [*lines[:-1], lines[-1].replace("Shipper", '"Ship"per')],
            "malformed",
        ),
        (lambda lines: [lines[0].replace("industry", "sector"), *lines[1:]], "header"),
    ],
)
def test_corrupt_table_fails_load_without_writing_output(
    spark, tmp_path, damage, complaint
):
    files = make_valid_csv_files() | {
        "customers": damage(make_valid_csv_files()["customers"])
    }
    input_dir = write_csv_files(
        tmp_path / "raw",
        {name: lines for name, lines in files.items() if lines},
        make_manifest(make_valid_csv_files()),
    )
    with pytest.raises(InputError, match=complaint):
        load_csv_folder(spark, input_dir, str(tmp_path / "typed"))
    assert not list((tmp_path / "typed").rglob("*.parquet"))


@pytest.mark.parametrize("manifest", [None, "{", '{"row_counts": []}'])
def test_load_rejects_missing_or_invalid_manifest(spark, tmp_path, manifest):
    with pytest.raises(InputError, match="metadata.json"):
        load_csv_folder(
            spark,
            write_csv_files(tmp_path / "raw", make_valid_csv_files(), manifest),
            str(tmp_path / "typed"),
        )


def test_quality_checks_read_csv_folder_as_text(spark, tmp_path):
    files = make_valid_csv_files()
    manifest = make_manifest(files).replace("RUB", "XTS")
    files["customers"][2] = files["customers"][2].replace(
        "2023-01-01,", "2023-01-01,soon"
    )
    files["route_events"].pop()
    issues = index_by_key(
        quality_issues(spark, write_csv_files(tmp_path / "raw", files, manifest)),
        "check_id",
    )
    assert {check_id: issue["sample_ids"] for check_id, issue in issues.items()} == {
        "unparsable_value.customers.contract_end_date": [2],
        "metadata_row_count_mismatch.route_events": [],
        "unknown_currency.metadata.currency_code": [],
    }


def test_reads_multiline_csv_split_across_partitions(spark, tmp_path):
    names = {
        n: f'"{n}", said\r\n'
        + "\n" * (n % 3)
        + "a long, long line\n" * (n % 50) * (n % 7)
        for n in range(200)
    }
    with (tmp_path / "customers.csv").open("w", newline="") as stream:
        writer = csv.DictWriter(stream, SOURCES["customers"].columns)
        writer.writeheader()
        writer.writerows(
            make_customer(n, customer_name=name) for n, name in names.items()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert (
            spark.read.text(
                str(tmp_path / "customers.csv"), lineSep="\n"
            ).rdd.getNumPartitions()
            > 50
        )
        customers_df = read_csv_table(spark, str(tmp_path), "customers")
    assert dict(customers_df.select("customer_id", "customer_name").collect()) == names


def test_quality_checks_report_ragged_records_and_numeric_overflow_with_samples(
    spark, tmp_path
):
    files = make_valid_csv_files()
    files["customers"][2] += ",surplus,cells"
    files["maintenance"][1] = files["maintenance"][1].replace(",0.5,", ",999999999999,")
    files["drivers"].append(files["drivers"][1].replace("1,D-1", "two,D-2"))
    issues = index_by_key(
        quality_issues(
            spark, write_csv_files(tmp_path / "raw", files, make_manifest(files))
        ),
        "check_id",
    )
    assert {
        check_id: (issue["severity"], issue["sample_values"])
        for check_id, issue in issues.items()
    } == {
        "ragged_record.customers": ("error", [files["customers"][2]]),
        "unfitting_value.maintenance.downtime_hours": ("error", ["999999999999"]),
        "unparsable_value.drivers.driver_id": ("error", ["two"]),
        "missing_primary_key.drivers.driver_id": ("critical", []),
        "missing_required_value.drivers.driver_id": ("error", []),
    }


def test_manifest_allows_duplicate_keys_but_rejects_trailing_content(spark, tmp_path):
    (duplicate_key_exports, first_lines), (trailing_content_exports, second_lines) = (
        to_export_rows(export_id, make_valid_csv_files()) for export_id in (1, 2)
    )
    duplicate_key_exports[0]["metadata_json"] = duplicate_key_exports[0][
        "metadata_json"
    ].replace('"RUB"', '"XTS", "currency_code": "RUB"')
    trailing_content_exports[0]["metadata_json"] += ', "end of manifest"] junk'
    input_dir = write_tables(
        tmp_path,
        {
            "exports": duplicate_key_exports + trailing_content_exports,
            "export_lines": first_lines + second_lines,
        },
    )
    findings_df = export_metadata_check(spark, input_dir).select(
        "export_id", "issue_type"
    )
    assert findings_df.collect() == [(2, "unreadable_metadata")]
    outcomes = index_by_key(export_strict_load(spark, input_dir), "export_id")
    assert [outcomes[export_id]["outcome"] == "loaded" for export_id in (1, 2)] == [
        True,
        False,
    ]


def test_quality_gate_writes_findings_and_summary_per_export(spark, tmp_path):
    valid = to_export_rows(1, make_valid_csv_files())
    invalid = to_export_rows(
        2, make_valid_csv_files() | {"routes": make_valid_csv_files()["routes"][:1]}
    )
    input_dir = write_tables(
        tmp_path / "in",
        {"exports": valid[0] + invalid[0], "export_lines": valid[1] + invalid[1]},
    )
    export_quality_gate(spark, input_dir, str(tmp_path / "out"))
    output_dir = get_current_output_path(spark, tmp_path / "out")
    summaries = [
        json.loads(line)
        for part in output_dir.glob("summaries.json/*.json")
        for line in part.read_text().splitlines()
    ]
    assert {summary["export_id"]: summary["status"] for summary in summaries} == {
        1: "passed",
        2: "failed",
    }
    findings_df = spark.read.parquet(str(output_dir / "findings.parquet"))
    assert findings_df.select("export_id", "issue_type").collect() == [
        (2, "empty_table")
    ]


def test_export_load_is_atomic_idempotent_and_retryable(spark, tmp_path):
    store = ExportStore(spark, str(tmp_path))

    def load_exports(second_export_files: dict[str, list[str]]) -> dict[int, str]:
        first = to_export_rows(1, make_valid_csv_files())
        second = to_export_rows(2, second_export_files)
        store.load(
            to_dataframe(spark, "exports", first[0] + second[0]),
            to_dataframe(spark, "export_lines", first[1] + second[1]),
        )
        return dict(store.outcomes().collect())

    malformed_files = make_valid_csv_files() | {
        "drivers": [*make_valid_csv_files()["drivers"], "2,D-2"]
    }
    assert (
        load_exports(malformed_files)
        == load_exports(malformed_files)
        == {1: "loaded", 2: "bad_record"}
    )
    assert len(store.folder.versions()) == 1
    expected = to_records(
        to_dataframe(spark, "deliveries", make_valid_tables()["deliveries"])
    )
    assert_same_rows(
        store.table("deliveries"), ((1, *row.values()) for row in expected)
    )

    assert load_exports(make_valid_csv_files()) == {1: "loaded", 2: "loaded"}
    assert store.table("deliveries").count() == 2 * len(expected)
