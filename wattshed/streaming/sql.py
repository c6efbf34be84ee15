"""DuckDB reference queries for the expected output of each streaming job after a full replay."""

from __future__ import annotations

from wattshed.sql import (
    closing_readings,
    daily_rows_sql,
    json_text,
    minutes,
    newest,
    seconds,
    build_statement,
    status_id,
)

# Omits the surrogate key, which depends on micro-batch boundaries.
STREAM_SESSIONS_UPSERT = build_statement(f"""
    SELECT id AS source_id, start_clock AS start_date, stop_clock AS end_date, updated AS last_update_date,
        {minutes("started", "stopped")} AS total_duration_min, wh / 1000 AS total_energy_kwh, price AS total_price,
        {status_id("s.status", "session_status")} AS status
    FROM ({newest("session_versions", "started IS NOT NULL")}) s""")

STREAM_SESSION_DAILY = build_statement(daily_rows_sql("current_sessions"))

STREAM_AUTHORIZATIONS_UPSERT = build_statement("""
    SELECT id AS source_id, updated AS last_update_date, idTagUid AS card_id, rejectionReason AS rejection_reason,
        source AS source_type,
        CASE WHEN charger IN (SELECT id FROM charge_points) THEN charger END AS charger_source_id,
        CASE WHEN socket IN (SELECT id FROM evses) THEN socket END AS socket_source_id,
        CASE WHEN userId IN (SELECT id FROM app_users) THEN nullif(userId, 0) END AS user_source_id
    FROM current_authorizations""")

STREAM_AUTHORIZATION_SESSION_MATCH = build_statement(f"""
    SELECT DISTINCT a.id AS authorization_id, s.id AS session_id, created AS granted_at, started AS started_at,
        {seconds("created", "started")} AS wait_seconds
    FROM authorization_versions a JOIN session_versions s ON s.authorizationId = a.id
    WHERE coalesce(rejectionReason, '') = '' AND wait_seconds BETWEEN 0 AND 600""")

STREAM_METER_DAILY_ENERGY = build_statement(f"""
    SELECT id AS session_id, clock::DATE AS id_day, kwh AS closing_kwh,
        kwh - lag(kwh, 1, 0) OVER (PARTITION BY id ORDER BY clock) AS supplied_kwh
    FROM ({closing_readings("(FROM timed_readings WHERE kwh IS NOT NULL)")})""")

STREAM_METER_WINDOWS = build_statement("""
    SELECT window_start, count(*) AS reading_count, count(*) FILTER (kw > 0) AS charging_count,
        avg(kw) AS mean_power_kw, max(kw) AS max_power_kw
    FROM (
        SELECT kw, time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM (SELECT DISTINCT id, moment, kw FROM timed_readings WHERE moment IS NOT NULL AND kw IS NOT NULL))
    GROUP BY window_start""")

STREAM_OPEN_OUTAGES = build_statement("""
    SELECT evseId AS evse_id, count(*) AS open_count, min(started) AS down_since,
        first(id ORDER BY started, id) AS first_downtime_id
    FROM current_periods WHERE type = 'downtime' AND evseId <> 0 AND started IS NOT NULL AND ended IS NULL
    GROUP BY evseId""")

STREAM_PAGE_INGEST = build_statement(f"""
    SELECT p.endpoint, p.fetched_at::DATE AS fetch_date, count(DISTINCT page_id) FILTER (good) AS good_pages,
        count(DISTINCT page_id) FILTER (NOT good) AS bad_pages, count(record) AS record_count,
        count(DISTINCT {json_text("id")}) AS distinct_ids
    FROM judged_pages p LEFT JOIN page_entries USING (page_id) GROUP BY ALL""")
