"""DDL schemas for the fleet tables. All timestamps are UTC, stored without a time zone."""

VEHICLES = """
    vehicle_id bigint, slug string, plate string, model string, powertrain string,
    time_zone string, user_id bigint, curb_kg int, active boolean,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""

COMPONENTS = (
    "component_type_vehicle_id bigint, component_type_id bigint, vehicle_id bigint"
)

DOCUMENTS = """
    _id string, component_type_vehicle_id bigint, damages_types array<bigint>,
    mileages array<double>,
    damages map<string, struct<
        damage: array<double>, lower_damage: array<double>, upper_damage: array<double>>>,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""

# DOCUMENTS without the error bounds and audit timestamps, which make up two thirds of the data size.
DOCUMENT_CURVES = """
    _id string, component_type_vehicle_id bigint, damages_types array<bigint>,
    mileages array<double>, damages map<string, struct<damage: array<double>>>
"""

HISTORY = """
    _id string, damage_id string, damage_type_id bigint, update_date_at string,
    results struct<mileage: array<double>, damage: array<double>>
"""

REQUESTS = """
    job_id string, status string, success boolean, notify boolean, user_id bigint,
    created_at timestamp_ntz, algorithm string
"""

TASK_EVENTS = """
    event_id bigint, job_id string, status string, success boolean, error string,
    errors array<string>, predictions string, evaluations string, callback_param string,
    status_code int, event_time timestamp_ntz, received_at timestamp_ntz
"""

SUBMISSIONS = """
    submission_id bigint, job_id string, damage_id string, damage_type_id bigint,
    submitted_at timestamp_ntz
"""

EXPORT_LINES = "line_id bigint, body string"

READINGS = """
    reading_id bigint, damage_id string, damage_type_id bigint, mileage double, damage double,
    read_at timestamp_ntz, received_at timestamp_ntz
"""

TRIPS = """
    trip_id bigint, vehicle_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
    received_at timestamp_ntz, mileage double, distance_km double, load_kg int, temp_c double,
    harsh_brakes int, road string, towing boolean, wear double
"""

VISITS = """
    visit_id bigint, vehicle_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz,
    workshop string, odometer_text string, cost_text string, labor_text string,
    next_due_text string, tread_front double, tread_rear double, pad_front double, pad_rear double,
    repairs array<struct<activity: string, materials: array<struct<sku: string, quantity: int>>>>,
    notes string
"""

DAMAGE_TYPES = (
    "damage_type_id bigint, type_name string, family string, damage_limit double"
)

TABLES = {
    "vehicles": VEHICLES,
    "component_type_vehicle": COMPONENTS,
    "component_damages": DOCUMENTS,
    "prognosis_history": HISTORY,
    "requests": REQUESTS,
    "task_events": TASK_EVENTS,
    "submissions": SUBMISSIONS,
    "damage_exports": EXPORT_LINES,
    "damage_readings": READINGS,
    "trips": TRIPS,
    "service_visits": VISITS,
    "damage_types": DAMAGE_TYPES,
}

# A series is identified by its damage document and damage type.
SERIES_KEY = ["damage_id", "damage_type_id"]
