"""Small fleet tables that satisfy their key constraints but are otherwise full of edge cases.

All ids, names and malformed strings are synthetic. Values are drawn from small pools so that ties
and exact boundary values are common. Each feed is skewed: one hot key holds a third of its rows.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

_BAD_NUMBERS = (None, nan, inf, -inf, -1.0, 0.0)
_SPECIAL_TIMES = (
    datetime(2023, 10, 29, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 4, 7, 1, 45),
)
_ZONES = (
    "Europe/Berlin",
    "Australia/Lord_Howe",
    "EST",
    "UTC",
    "europe/berlin",
    "+01:00",
    "",
    None,
)
_PLATES = (
    "T-ß-10",
    "\u3000\tİx-Σ\xa0",
    "-7",
    "+",
    "",
    " ",
    "😀-",
    "a--b-c-d-e-f-g-0",
    None,
)
_ROADS = (
    "urban",
    "urban",
    "rural",
    "gravel",
    "offroad",
    "Gravel",
    "gravel  ",
    "All",
    "n/a ",
    "",
    None,
)
_NOTES = ('a,"b"\r\nc', "\\", ' \\" ', "NULL", "\n", "#x", "\r", '""', "😀\t", "", None)


class _EdgeCaseRandom(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases or (None,))

    def number(self, default: float) -> float | None:
        return self.mostly(float(default), *_BAD_NUMBERS)

    def hot(self, keys: list):
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def time(self) -> datetime:
        base_time = datetime(2024, 2, 24) + timedelta(hours=2 * self.randrange(100))
        return self.mostly(base_time, *_SPECIAL_TIMES) + timedelta(
            microseconds=self.mostly(0, 1, 500_000)
        )

    def curve(self, length: int, step: float) -> list | None:
        values, level = [], 0.0
        for _ in range(length):
            level = self.mostly(level + step * self.randint(1, 4), level, step)
            values.append(self.number(level))
        return self.mostly(values, None, [], values[:-1])

    def quoted_time(self) -> str | None:
        timestamp = self.time()
        return self.mostly(
            f'"{timestamp}"', f"\t{timestamp}\n", '"2024-02-30 00:00:00"', "1 + 1", None
        )

    def with_copies(self, rows: list) -> list:
        return self.sample(
            rows + self.sample(rows, len(rows) // 10), len(rows) * 11 // 10
        )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every fleet table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    document_ids = [f"{n + 0xABC:024x}" for n in range(60)] + ["import-1", "F" * 24]
    series_keys = [(document_id, rng.randint(1, 3)) for document_id in document_ids]
    job_ids = [f"job-{n}" for n in range(150)] + ["Job-1", "😀", "\uffee", "", None]
    tables = {
        "vehicles": [_make_vehicle(rng, n) for n in range(1, 19)],
        "component_type_vehicle": [_make_component(rng, n) for n in range(1, 41)],
        "component_damages": [
            _make_document(rng, document_id) for document_id in document_ids
        ],
        "prognosis_history": [_make_prognosis(rng, n, series_keys) for n in range(200)],
        "requests": rng.with_copies([_make_request(rng, job_ids) for _ in range(500)]),
        "task_events": rng.with_copies(
            [_make_event(rng, n, job_ids, series_keys) for n in range(600)]
        ),
        "damage_exports": [_make_export_line(rng, n, document_ids) for n in range(60)],
        "damage_readings": rng.with_copies(
            [_make_reading(rng, n, series_keys) for n in range(700)]
        ),
        "trips": [_make_trip(rng, n) for n in range(900)],
        "service_visits": [_make_visit(rng, n) for n in range(90)],
        "submissions": [
            _make_submission(rng, n, job_ids, series_keys) for n in range(300)
        ],
    }
    limits = {1: 1.0, 2: 0.01, 3: None, 4: inf}
    tables["damage_types"] = [
        {"damage_type_id": n, "damage_limit": v} for n, v in limits.items()
    ]
    return tables


def _make_vehicle(rng: _EdgeCaseRandom, vehicle_id: int) -> dict:
    return {
        "vehicle_id": vehicle_id,
        "slug": rng.pick("van", None),
        "plate": _PLATES[vehicle_id % len(_PLATES)],
        "model": rng.mostly(rng.pick("A", "a", "All")),
        "powertrain": rng.mostly(rng.pick("diesel", "hybrid", "Diesel", "All")),
        "time_zone": _ZONES[(vehicle_id - 1) % len(_ZONES)],
        "user_id": rng.mostly(rng.pick(5, 5, 6, 0)),
        "updated_at": rng.mostly(rng.time()),
    }


def _make_component(rng: _EdgeCaseRandom, component_id: int) -> dict:
    return {
        "component_type_vehicle_id": component_id,
        "component_type_id": rng.mostly(rng.randint(1, 2)),
        "vehicle_id": rng.mostly(rng.hot(list(range(1, 19))), None, 99),
    }


def _make_document(rng: _EdgeCaseRandom, document_id: str) -> dict:
    length = rng.randint(1, 12)
    curve_fields = ("damage", "lower_damage", "upper_damage")
    curves = {
        str(damage_type_id): rng.mostly(
            {name: rng.curve(length, 0.003) for name in curve_fields}
        )
        for damage_type_id in rng.sample([0, 1, 2, 3, 4, 99], 5)
    }
    return {
        "_id": document_id,
        "component_type_vehicle_id": rng.mostly(rng.randint(1, 40), None, 99),
        "damages_types": rng.mostly(
            rng.choices([1, 2, 3, 4, 99, None], k=4), None, [], [None]
        ),
        "mileages": rng.curve(length, 250),
        "damages": rng.mostly(curves, None, {}),
        "created_at": rng.mostly(rng.time()),
        "updated_at": rng.mostly(rng.time()),
    }


def _make_prognosis(rng: _EdgeCaseRandom, index: int, series_keys: list) -> dict:
    document_id, damage_type_id = rng.hot(series_keys)
    return {
        "_id": f"p{index}",
        "damage_id": rng.mostly(document_id),
        "damage_type_id": rng.mostly(damage_type_id, None, 0, 99),
        "update_date_at": rng.quoted_time(),
        "results": rng.mostly(
            {"mileage": rng.curve(5, 250), "damage": rng.curve(5, 0.003)}
        ),
    }


def _make_request(rng: _EdgeCaseRandom, job_ids: list) -> dict:
    return {
        "job_id": rng.hot(job_ids),
        "status": "Pending",
        "success": False,
        "notify": False,
        "user_id": rng.mostly(rng.randint(0, 6)),
        "created_at": datetime(2024, 3, 31, rng.randint(1, 4))
        - timedelta(rng.mostly(0, 3, 9)),
        "algorithm": "prognosis",
    }


def _make_event(
    rng: _EdgeCaseRandom, event_id: int, job_ids: list, series_keys: list
) -> dict:
    document_id, damage_type_id = rng.hot(series_keys)
    callback = json.dumps(
        {
            "damage_id": rng.mostly(document_id, None, 7),
            "damage_type_id": rng.mostly(damage_type_id, None, "1", 1.5),
            "update_date_at": rng.quoted_time(),
        }
    )
    curve = json.dumps(
        {"mileage": rng.mostly([event_id, 9e3], [], None, ["x"]), "damage": [0.1]}
    )
    event_time = datetime(2024, 3, 31, rng.randint(1, 4)) - timedelta(
        rng.mostly(0, 3, 9)
    )
    return {
        "event_id": event_id,
        "job_id": rng.hot(job_ids),
        "status": rng.pick(
            "Finished", "Finished", "Finished", "finished", "In Progress", None
        ),
        "success": rng.mostly(True, False, None),
        "error": rng.pick(None, None, "", " refused "),
        "errors": rng.pick(None, [], [None], ["a", None, "", "b"]),
        "predictions": rng.mostly(curve, curve[:-1], curve + "x", None),
        "evaluations": rng.pick("{}", None),
        "callback_param": rng.mostly(callback, callback[:-1], "null", None),
        "status_code": rng.mostly(200, None, 399, 400, 499, 500, 599, 600),
        "event_time": event_time,
        "received_at": event_time + timedelta(hours=rng.mostly(0, -30, 24, 25)),
    }


def _make_submission(
    rng: _EdgeCaseRandom, submission_id: int, job_ids: list, series_keys: list
) -> dict:
    document_id, damage_type_id = rng.hot(series_keys)
    return {
        "submission_id": submission_id,
        "job_id": rng.pick(rng.hot(job_ids), rng.choice(job_ids), "lost"),
        "damage_id": rng.mostly(document_id, None, "unknown"),
        "damage_type_id": rng.mostly(damage_type_id),
        "submitted_at": datetime(2024, 4, 30, rng.randint(20, 23)),
    }


def _make_export_line(rng: _EdgeCaseRandom, line_id: int, document_ids: list) -> dict:
    millis = (rng.time() - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    iso_time = rng.time().isoformat() + rng.pick("", "Z", "+05:30", "-0500", "+01")
    date = {
        "$date": rng.mostly(
            rng.pick(iso_time, millis, {"$numberLong": str(millis)}), "soon"
        )
    }
    existing_id = rng.choice(document_ids)
    body = json.dumps(
        {
            "_id": {
                "$oid": rng.mostly(
                    existing_id, existing_id.upper(), f"{line_id:024x}", "abc"
                )
            },
            "component_type_vehicle_id": rng.pick(7, {"$numberLong": "8"}, None),
            "damages_types": rng.pick([1, None, {"$numberInt": "2"}], [], None),
            "mileages": rng.pick(
                [1, 2.5], [{"$numberDouble": "NaN"}], [3, None], [], None
            ),
            "damages": rng.mostly(
                {"1": {"damage": [0.5, None, {"$numberDouble": "1e-3"}]}}
            ),
            "updated_at": rng.mostly(date),
            "remark": {"mileages": [1, 2, 3]},
        }
    )
    return {
        "line_id": line_id,
        "body": rng.mostly(body, body[:-1], f"[{body}]", body + "}", " ", None),
    }


def _make_reading(rng: _EdgeCaseRandom, reading_id: int, series_keys: list) -> dict:
    document_id, damage_type_id = rng.hot(series_keys)
    return {
        "reading_id": reading_id,
        "damage_id": document_id,
        "damage_type_id": damage_type_id,
        "mileage": rng.number(250 * rng.randint(1, 40)),
        "damage": rng.number(rng.randint(1, 50) / 100),
        "read_at": rng.time(),
        "received_at": rng.time(),
    }


def _make_trip(rng: _EdgeCaseRandom, trip_id: int) -> dict:
    vehicle_id = rng.mostly(rng.hot(list(range(1, 16))), rng.randint(20, 80))
    started_at = (
        datetime(2024, 1, 1) + timedelta(trip_id) if trip_id < 4 else rng.time()
    )
    return {
        "trip_id": trip_id,
        "vehicle_id": 17 if trip_id < 4 else vehicle_id,
        "started_at": started_at,
        "ended_at": rng.mostly(
            started_at + timedelta(hours=rng.pick(-1, 0, 2, 2, 2, 900))
        ),
        "received_at": started_at + timedelta(hours=rng.pick(-1, 0, 3, 3, 48, 49)),
        "mileage": (
            rng.number(rng.randint(0, 9999))
            if vehicle_id != 3
            else rng.mostly(None, 7.0)
        ),
        "distance_km": rng.number(rng.pick(0.5, 10, 10, 33.3, 50, 200, 500, 501)),
        "load_kg": rng.mostly(
            rng.pick(0, 100, 300, 500, 800, 4000) if vehicle_id != 2 else 530
        ),
        "temp_c": rng.number(rng.pick(-999, -7.5, 21)),
        "harsh_brakes": rng.mostly(rng.randint(0, 5)),
        "road": rng.choice(_ROADS),
        "towing": rng.pick(True, False, None),
        "wear": rng.number(int(rng.paretovariate(2) * 100)),
    }


def _make_visit(rng: _EdgeCaseRandom, visit_id: int) -> dict:
    opened_at = rng.time()
    materials = rng.pick(
        None, [], [None, {"sku": None, "quantity": None}], [{"sku": "a"}] * 2
    )
    return {
        "visit_id": visit_id,
        "vehicle_id": rng.mostly(rng.hot(list(range(1, 12)))),
        "opened_at": rng.mostly(opened_at),
        "closed_at": rng.mostly(
            opened_at + timedelta(hours=rng.pick(-30, 0, 2, 24, 720, 90_000))
        ),
        "workshop": rng.pick("North", " South ", "", None),
        "odometer_text": rng.pick(
            " +007 ", "-1", "1.0", "٣", "9" * 19, "7\n", "  ", None
        ),
        "cost_text": rng.pick(
            ".5", "5.", "-1E+2", "1e999", "NaN", "1d", "1,5", "", None
        ),
        "labor_text": rng.pick(
            "-0:00:01", "100:59:59", "1:60:00", "9" * 17 + ":00:00", "1:2:3"
        ),
        "next_due_text": rng.pick(
            "29.02.2024", "29.02.2023", "1.2.2024", " 31.12.1999 ", None
        ),
        **{
            f"{p}_{axle}": rng.number(4)
            for p in ("tread", "pad")
            for axle in ("front", "rear")
        },
        "repairs": rng.mostly(
            [None, {"activity": rng.pick("fit", None), "materials": materials}]
        ),
        "notes": rng.choice(_NOTES),
    }
