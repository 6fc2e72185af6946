"""Small synthetic dataset of edge cases and dirty data that still fits the schemas. The corrupted text is synthetic too."""

import json
import random
from datetime import date, datetime, timedelta

from fleetmart.sources.schema import DIRECT_COSTS, RATINGS, SOURCES, TIME, Field
from tests import builders

EDGE_CASE_STRINGS = [
    *("", " ", "\t", "  ", "​", "Delivered", " truck", "vаn", "NULL", "NA", "#1"),
    *("é", "é", "😀", "￿", " padded ", "x" * 5000),
    *(
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "\r",
    ),
]
EDGE_CASE_CSV_CELLS = [
    *("", "NA", "#N/A N/A", '"nan"', "na", " 1"),
    *("12.0", "12.5", "12.5f", "1.25e2", "125e-1", "+7", "-0", ".5", "5.", "1e30"),
    *(
        "99999",
        "0.005",
        "٣",
        "TRUE",
        "yes",
        "0",
        "2024-02-29",
        "2023-02-29",
        "2024-2-3",
        "2024-01-01T24:00:00Z",
        '"3"',
    ),
    *(
        "2024-03-10T02:30:00Z",
        "2024-03-10 02:30:00",
        '"a,""b"""',
        '"open',
        'in"side',
        '"closed"after',
        "1,2",
    ),
]
# Near a Moscow month end, a New York DST transition, and a year when Moscow still observed DST.
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 2, 29, 21),
    datetime(2024, 3, 10, 2),
    datetime(2024, 11, 30, 20),
    datetime(2010, 6, 30, 20),
]


def _generate_edge_case_value(field: Field, rng: random.Random):
    if field.kind == "string":
        return rng.choice(EDGE_CASE_STRINGS)
    if field.kind == TIME:
        return rng.choice(
            [
                datetime(1969, 12, 31, 23, 59, 59, 500_000),
                datetime(2031, 1, 1),
                *_BOUNDARY_TIMESTAMPS,
            ]
        )
    if field.is_number:
        return rng.choice(
            [
                0,
                -1,
                -800,
                1,
                77,
                *([field.ceiling, field.ceiling + 1] if field.ceiling else []),
            ]
        )
    return {"date": date(1999, 12, 31), "boolean": False}[field.kind]


def _inject_dirty_data(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Randomize categorical values, then inject nulls, edge-case values, duplicate rows and duplicate keys."""
    fields = SOURCES[table_name].fields
    dirty_rows = []
    for row in rows:
        for field in fields:
            if field.accepted and rng.random() < (
                0.15 if field.name.endswith("status") else 0.8
            ):
                row[field.name] = rng.choice(field.accepted)
            if row[fields[0].name] != 1 and rng.random() < 0.03:
                row[field.name] = (
                    _generate_edge_case_value(field, rng)
                    if rng.random() < 0.7
                    else None
                )
        dirty_rows += [row] * rng.choices([1, 2, 5], [90, 8, 2])[0]
        if row[fields[0].name] != 1 and rng.random() < 0.04:
            changed_field = rng.choice(fields[1:])
            dirty_rows.append(
                row
                | {changed_field.name: _generate_edge_case_value(changed_field, rng)}
            )
    rng.shuffle(dirty_rows)
    return dirty_rows


def _sources(rng: random.Random) -> dict[str, list[dict]]:
    def sample_skewed_id(max_id: int) -> int:
        return 1 if rng.random() < 0.35 else rng.randint(1, max_id)

    def jitter_time(timestamp: datetime, max_hours: int) -> datetime:
        jitter = timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1, 59_000_000, 250_000])
        )
        return timestamp + timedelta(hours=rng.randint(-1, max_hours)) + jitter

    start_times = {
        number: jitter_time(rng.choice(_BOUNDARY_TIMESTAMPS), 60)
        for number in range(1, 401)
    }
    orders, deliveries = [], []
    for number, start in start_times.items():
        timestamps = {
            "created_at": start - timedelta(hours=1),
            "requested_pickup_at": start,
            "promised_delivery_at": jitter_time(start, 9),
        }
        weight = rng.choice([800, 800, 1000, "1000.01", 1050, "1050.01", -820])
        revenue = rng.choice([0, 500, 550, 700, rng.randint(300, 3000)])
        orders.append(
            builders.order(
                number,
                customer_id=sample_skewed_id(16),
                route_id=sample_skewed_id(9),
                cargo_weight_kg=weight,
                quoted_revenue=revenue,
                **timestamps,
            )
        )
        timestamps = {
            "planned_departure_at": start,
            "actual_departure_at": jitter_time(start, 1),
            "actual_delivery_at": jitter_time(start, 9),
        }
        trip_fields = {
            "driver_id": sample_skewed_id(60),
            "vehicle_id": sample_skewed_id(22),
            "distance_actual_km": rng.choice([480, 550, "550.01"]),
        }
        null_fields = dict.fromkeys(
            rng.sample(
                [*DIRECT_COSTS, "penalty_amount", "actual_delivery_at"],
                rng.random() < 0.15,
            )
        )
        deliveries.append(
            builders.delivery(number, **(trip_fields | timestamps | null_fields))
        )

    events = []
    for number in range(1, 701):
        timestamp = jitter_time(start_times[delivery_id := sample_skewed_id(400)], 5)
        metrics = {
            "delay_minutes": rng.choice([0, 5, 5, 40]),
            "extra_cost": rng.choice([0, 50, "0.01"]),
        }
        events.append(
            builders.make_event(
                number,
                delivery_id,
                event_at=timestamp,
                event_end_at=jitter_time(timestamp, 3),
                **metrics,
            )
        )
    visits = []
    for number in range(1, 151):
        timestamp = jitter_time(
            rng.choice(_BOUNDARY_TIMESTAMPS)
            - timedelta(days=rng.choice([0, 0, 30, 70])),
            60,
        )
        timestamps = {
            "started_at": timestamp,
            "completed_at": rng.choice(
                [
                    None,
                    jitter_time(timestamp, 5),
                    jitter_time(timestamp, 30),
                    jitter_time(timestamp, 2000),
                ]
            ),
        }
        visits.append(
            builders.make_service_visit(
                number,
                vehicle_id=sample_skewed_id(22),
                odometer_km=rng.choice([100, 200, 300]),
                **timestamps,
            )
        )
    return {
        "customers": [builders.make_customer(number) for number in range(1, 15)],
        "routes": [builders.make_route(number) for number in range(1, 9)],
        "drivers": [builders.make_driver(number) for number in range(1, 70)],
        "vehicles": [
            builders.make_vehicle(
                number,
                manufacture_year=2006 + number,
                capacity_kg={2: 0, 3: -800}.get(number, 1000),
            )
            for number in range(1, 21)
        ],
        "freight_orders": orders,
        "deliveries": deliveries,
        "route_events": events,
        "maintenance": visits,
    }


def to_csv_rows(table_name: str, rows: list[dict]) -> list[list[str]]:
    """Convert records to well-formed CSV rows, with the header first."""

    def format_cell(value) -> str:
        return (
            ""
            if value is None
            else (
                f"{value:%Y-%m-%dT%H:%M:%SZ}"
                if isinstance(value, datetime)
                else str(value)
            )
        )

    return [
        SOURCES[table_name].columns,
        *([format_cell(value) for value in row.values()] for row in rows),
    ]


def _corrupt_csv_rows(rows: list[list[str]], rng: random.Random) -> list[list[str]]:
    header, first_row, *other_rows = rows
    corrupted_variants = [
        [],
        [header],
        [row[::-1] for row in rows],
        [row[:-1] for row in rows],
        [[*row, row[-1] if row is header else "x"] for row in rows],
        [[header[0].upper(), *header[1:]], first_row, *other_rows],
        [['"broken', *header[1:]], first_row, *other_rows],
        [[""], *rows],
        [header, [""], first_row, *other_rows],
        [*rows, first_row],
        [*rows, first_row[:-1]],
        [*rows, [f"{first_row[0]}.0", *first_row[1:]]],
        [
            header,
            *(
                [rng.choice(EDGE_CASE_CSV_CELLS[:24]) for _ in header]
                for _ in range(12)
            ),
        ],
    ]
    if rng.random() < 0.4:
        return rng.choice(corrupted_variants)
    first_row[rng.randrange(len(first_row))] = rng.choice(EDGE_CASE_CSV_CELLS)
    return rows


def _generate_manifest(counts: dict[str, int], rng: random.Random) -> str | None:
    valid = {"row_counts": counts, "parameters": {"currency_code": "RUB"}}
    if rng.random() < 0.7:
        return json.dumps(valid)
    invalid = [
        *(
            valid | {"row_counts": value}
            for value in (None, [], {}, json.dumps(counts), counts | {"routes": 7})
        ),
        *(
            valid | {"row_counts": counts | {"routes": value}}
            for value in ("1", True, 1.0, None, [1])
        ),
        *(
            valid | {"parameters": value}
            for value in ("RUB", {"currency_code": "rub"}, {"currency_code": ["RUB"]})
        ),
        *([valid], {}, 5, None),
    ]
    malformed = [
        None,
        "",
        json.dumps(valid)[:-1],
        json.dumps(valid) + " x",
        json.dumps(valid) + "]",
        str(valid),
    ]
    return rng.choice([*map(json.dumps, invalid), *malformed])


def _generate_exports(rng: random.Random) -> dict[str, list[dict]]:
    exports, lines = [], []
    for export_id in range(1, 251):
        files = {
            name: to_csv_rows(name, rows)
            for name, rows in builders.make_valid_tables().items()
        }
        for name in rng.sample(list(files), rng.choice([0, 1, 1, 1, 2])):
            files[name] = _corrupt_csv_rows(files[name], rng)
        manifest = _generate_manifest(
            {
                name: sum(line != [""] for line in file[1:])
                for name, file in files.items()
            },
            rng,
        )
        exports.append(
            {
                "export_id": export_id,
                "carrier_code": "C",
                "received_at": builders.PERIOD_START,
                "metadata_json": manifest,
            }
        )
        lines += [
            {
                "export_id": export_id,
                "file_name": f"{name}.csv",
                "line_no": 3 * number,
                "line_text": ",".join(line),
            }
            for name, file in (files | {"notes": [["text"]]}).items()
            for number, line in enumerate(file, 1)
        ]
    exports[0]["export_id"] = 999
    rng.shuffle(lines)
    return {"exports": exports, "export_lines": lines}


def _generate_planning_tables(rng: random.Random) -> dict[str, list[dict]]:
    evidence_levels = [
        "strong_observational_evidence",
        "moderate_or_secondary_evidence",
        "descriptive_only",
        "insufficient_evidence",
    ]
    cards = [
        {"card_id": number, "title": f"Idea {number}", "owner_role": "planner"}
        | {
            "evidence_level": rng.choice(
                [*evidence_levels, *evidence_levels, "Strong", None]
            )
        }
        | {
            "action_type": rng.choice(
                [
                    "implement",
                    "pilot",
                    "pilot",
                    "monitor",
                    "collect_more_data",
                    "do_not_act_yet",
                    None,
                ]
            )
        }
        | {
            rating: rng.choices([1, 2, 3, 4, 5, 0, 6, None], [20] * 5 + [1] * 3)[0]
            for rating in RATINGS
        }
        | {
            "target_kpis": rng.choice(
                [None, [], ["margin"], [None, "margin"], ["on_time_rate", "margin"]]
            )
        }
        for number in range(1, 121)
    ]
    shares = [0, 1, "0.25", "0.33", "0.5", "0.75", "1.01", "-0.01", None]
    scenarios = [
        {
            "scenario_id": number,
            "card_id": rng.choice([None, *range(1, 60)]),
            "scenario": rng.choice(["base", "optimistic", None]),
        }
        | {
            "case_kind": rng.choice(["late_express", "breakdown_loss", "other", None]),
            "route_id": rng.choice([None, 1, 2, 99]),
        }
        | {
            "baseline_cases": rng.choice([None, None, 0, 40]),
            "coverage_share": rng.choice(shares),
        }
        | {
            "assumed_reduction_share": rng.choice(shares),
            "value_per_case": rng.choice([None, 0, "1234.56", 900]),
        }
        | {
            "program_cost": rng.choice([None, -1, 0, 5000, 7000]),
            "evaluation_period_months": rng.choice([None, 0, 6, 12]),
        }
        for number in range(1, 401)
    ]
    return {"action_cards": cards, "scenario_assumptions": scenarios}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sources = {
        name: _inject_dirty_data(name, rows, rng)
        for name, rows in _sources(rng).items()
    }
    return sources | _generate_exports(rng) | _generate_planning_tables(rng)
