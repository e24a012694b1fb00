"""DuckDB SQL fragments shared by multiple queries."""

# Parses the update_date_at column as a timestamp; null if it cannot be parsed.
PARSED_PROGNOSIS_TIME = r"""TRY_CAST(regexp_extract(update_date_at,
    '^[\s"]*(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)[\s"]*$', 1)
    AS TIMESTAMP)"""

PROGNOSIS_TIME = f"coalesce({PARSED_PROGNOSIS_TIME}, TIMESTAMP '1900-01-01')"

FLEET_CTES = f"""
fitted AS (
    SELECT v.vehicle_id, v.slug, v.user_id, v.updated_at, component_type_vehicle_id,
           c.component_type_id, d._id AS damage_id, d.mileages, d.damages,
           coalesce(list_filter(d.damages_types, lambda t: t IS NOT NULL), []) AS types,
           coalesce(if(isnan(d.mileages[-1]), NULL, d.mileages[-1]), 0) AS last_km
    FROM vehicles v
    JOIN component_type_vehicle c USING (vehicle_id)
    JOIN component_damages d USING (component_type_vehicle_id)),
listed AS (SELECT *, unnest(if(len(types) > 0, types, [NULL])) AS damage_type_id FROM fitted),
series AS (
    SELECT *, damages[damage_type_id::VARCHAR].damage AS damage
    FROM (SELECT *, unnest(list_distinct(types)) AS damage_type_id FROM fitted)),
priors AS (
    SELECT _id AS prognosis_id, damage_id, damage_type_id, {PROGNOSIS_TIME} AS prior_at,
           coalesce(if(isnan(results.mileage[1]), NULL, results.mileage[1]), 0) AS prior_km
    FROM prognosis_history),
pairs AS (
    SELECT s.*, p.prognosis_id, coalesce(p.prior_km, 0) AS prior_km,
           coalesce(p.prior_at, TIMESTAMP '1900-01-01') AS prior_at
    FROM listed s LEFT JOIN priors p
      ON s.damage_id = p.damage_id AND s.damage_type_id IS NOT DISTINCT FROM p.damage_type_id),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY damage_id, damage_type_id) AS prognoses
    FROM priors
    QUALIFY row_number() OVER (
        PARTITION BY damage_id, damage_type_id ORDER BY prior_at DESC, prognosis_id DESC) = 1),
status AS (
    SELECT s.*, coalesce(prognoses, 0) AS prognoses, coalesce(n.prior_km, 0) AS prior_km,
           last_km - coalesce(n.prior_km, 0) AS gap, coalesce(gap > 1000 AND NOT isnan(gap)
               AND updated_at > coalesce(prior_at, TIMESTAMP '1900-01-01'), false) AS due
    FROM series s LEFT JOIN newest n USING (damage_id, damage_type_id))
"""

CURVES_CTES = """
curves AS (
    SELECT _id AS damage_id, damage_type_id, component_type_vehicle_id, mileages,
           damages[damage_type_id::VARCHAR] AS lists
    FROM (SELECT *, unnest(list_distinct(damages_types)) AS damage_type_id FROM component_damages)),
points AS (
    SELECT *, row_number() OVER (PARTITION BY damage_id, damage_type_id ORDER BY place) AS point_no,
           count(*) OVER (PARTITION BY damage_id, damage_type_id) AS n
    FROM (SELECT damage_id, damage_type_id, component_type_vehicle_id, unnest(mileages) AS km,
                 unnest(lists.damage) AS damage, generate_subscripts(mileages, 1) AS place
          FROM curves)
    WHERE isfinite(km) AND isfinite(damage)),
lines AS (
    SELECT damage_id, damage_type_id, component_type_vehicle_id,
           regr_slope(damage, km) AS slope, avg(km) AS mean_km, avg(damage) AS mean_damage,
           arg_max(km, place) AS end_km, arg_max(damage, place) AS end_damage
    FROM points GROUP BY ALL HAVING min(km) < max(km))
"""

CALLBACKS_CTES = f"""
replies AS (
    SELECT DISTINCT event_id, job_id, TRY_CAST(callback_param AS JSON) AS param,
           TRY_CAST(predictions AS JSON) -> '$.mileage' AS listed_km
    FROM task_events WHERE status = 'Finished' AND success),
callbacks AS (
    SELECT * EXCLUDE (update_date_at), {PROGNOSIS_TIME} AS made_at
    FROM (SELECT event_id, job_id, param ->> '$.damage_id' AS damage_id,
                 TRY_CAST(param ->> '$.damage_type_id' AS BIGINT) AS damage_type_id,
                 param ->> '$.update_date_at' AS update_date_at,
                 TRY_CAST(listed_km AS DOUBLE[]) AS km
          FROM replies
          WHERE json_type(param, '$.damage_id') = 'VARCHAR'
            AND json_type(param, '$.damage_type_id') IN ('BIGINT', 'UBIGINT')
            AND json_type(listed_km, '$[*]') <@ ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'])
    WHERE len(km) > 0)
"""

# Trips with non-finite distance and wear nulled out, and the per-vehicle trip window spec.
CLEAN_TRIPS_SUBQUERY = """(
    SELECT *, if(isfinite(distance_km), distance_km, NULL) AS km,
           if(isfinite(wear), wear, NULL) AS gauged
    FROM trips)"""

TRIP_WINDOW_SPEC = "PARTITION BY vehicle_id ORDER BY started_at, trip_id"
