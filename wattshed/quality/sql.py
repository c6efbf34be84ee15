"""DuckDB SQL equivalents of the data quality checks."""

from __future__ import annotations

from wattshed.sql import (
    closing_readings,
    daily_rows_sql,
    minutes,
    seconds,
    build_statement,
    system_id,
)

REFERENCED_SOURCE_IDS = build_statement("""
    SELECT DISTINCT * FROM (
        SELECT 'charger' AS entity, charger AS source_id, charger IN (SELECT id FROM charge_points) AS is_known
        FROM authorization_versions
        UNION ALL SELECT 'socket', socket, socket IN (SELECT id FROM evses) FROM authorization_versions
        UNION ALL SELECT 'user', userId, userId IN (SELECT id FROM app_users) FROM authorization_versions)
    WHERE source_id <> 0""")

ORPHAN_REFERENCES = build_statement(
    " UNION ALL ".join(
        f"""
        SELECT '{fk_name}' AS link, count(*) AS record_count, count(*) - count(named) AS missing_count,
            count(named) FILTER (NOT known) AS orphan_count, count(DISTINCT named) FILTER (NOT known) AS orphan_ids
        FROM (SELECT nullif(r.{field}, 0) AS named, r.{field} IN (SELECT id FROM {parent_table}) AS known FROM {child_table} r)"""
        for fk_name, child_table, field, parent_table in (
            ("charge_points.locationId", "current_chargers", "locationId", "locations"),
            ("charge_points.partner.id", "current_chargers", "partner.id", "partners"),
            (
                "evses.charge_point_id",
                "current_sockets",
                "charge_point_id",
                "charge_points",
            ),
            (
                "authorizations.chargePointId",
                "current_authorizations",
                "charger",
                "charge_points",
            ),
            ("authorizations.evseId", "current_authorizations", "socket", "evses"),
            ("authorizations.userId", "current_authorizations", "userId", "app_users"),
            ("charging_sessions.evseId", "current_sessions", "evseId", "evses"),
            ("charging_sessions.userId", "current_sessions", "userId", "app_users"),
            (
                "charging_sessions.authorizationId",
                "current_sessions",
                "authorizationId",
                "authorizations",
            ),
            ("downtime_periods.evseId", "current_periods", "evseId", "evses"),
        )
    )
)

UNMAPPED_STATUSES = build_statement(f"""
    SELECT dictionary, status_text, count(*) AS record_count, min(id) AS lowest_source_id
    FROM (
        SELECT 'charger_status' AS dictionary, lower(status) AS status_text, id FROM current_chargers
        UNION ALL SELECT 'charger_connection_status', lower(networkStatus), id FROM current_chargers
        UNION ALL SELECT 'charger_hardware_status', lower(hardwareStatus), id FROM current_chargers
        UNION ALL SELECT 'charger_socket_status', lower(status), id FROM current_sockets
        UNION ALL SELECT 'charger_socket_hardware_status', lower(hardwareStatus), id FROM current_sockets
        UNION ALL SELECT 'user_status', lower(status), id FROM current_users
        UNION ALL SELECT 'session_status', lower(status), id FROM current_sessions) texts
    WHERE NOT EXISTS (
        SELECT 1 FROM status_codes code WHERE code.source_entity = {system_id()}
            AND code.dictionary = texts.dictionary AND lower(code.source_status) IS NOT DISTINCT FROM status_text)
    GROUP BY ALL""")

DUPLICATE_SOCKET_KEYS = build_statement("""
    SELECT s.id AS source_id, coalesce(c.name, 'None') || '_' || coalesce(physicalReference, 'None') AS socket_id,
        c.id AS charger_source_id, count(*) OVER (PARTITION BY socket_id) AS key_count
    FROM current_sockets s JOIN current_chargers c ON c.id = s.charge_point_id
    QUALIFY key_count > 1""")

STALE_MEMBERSHIPS = build_statement("""
    SELECT id AS user_source_id, group_source_id, max(listed.updated) AS last_listed_at
    FROM (SELECT id, updated, unnest(userGroupIds) AS group_source_id FROM user_versions) listed
    JOIN current_users USING (id)
    WHERE group_source_id IN (SELECT id FROM user_groups) AND list_contains(userGroupIds, group_source_id) IS NOT TRUE
    GROUP BY ALL""")

CHARGER_RENAMES = build_statement("""
    SELECT *, (SELECT max(id) FROM current_chargers WHERE name = former_name) AS now_used_by FROM (
        SELECT id AS source_id, v.name AS former_name, c.name AS current_name, max(v.updated) AS last_used_at
        FROM charger_versions v JOIN current_chargers c USING (id)
        WHERE v.name IS NOT NULL AND v.name IS DISTINCT FROM c.name
        GROUP BY ALL)""")

CHARGER_STATUS_HISTORY = build_statement(
    """
    SELECT id AS source_id, updated AS valid_from, lead(updated) OVER (PARTITION BY id ORDER BY updated) AS valid_to,
        state[1] AS status, state[2] AS status_connectivity, state[3] AS status_hardware
    FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated))""",
    states="""
        SELECT id, updated, [lower(status), lower(networkStatus), lower(hardwareStatus)] AS state
        FROM charger_versions WHERE updated IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY fetched_at DESC) = 1""",
)

DAILY_LOAD_CHANGE_COUNTS = build_statement(
    """
    SELECT load_date, sum(row_count)::BIGINT AS rows_read, count(*) FILTER (known IS NULL) AS new_ids,
        count(*) FILTER (latest > known) AS newer_ids, count(*) FILTER (latest = known) AS same_ids,
        count(*) FILTER (latest < known) AS stale_ids
    FROM (
        SELECT *, (SELECT max(e.latest) FROM loads e WHERE e.id = l.id AND e.load_date < l.load_date) AS known
        FROM loads l)
    GROUP BY load_date""",
    loads="""
        SELECT id, fetched_at::DATE AS load_date, count(*) AS row_count,
            coalesce(max(updated), '-infinity'::TIMESTAMP) AS latest
        FROM session_versions GROUP BY ALL""",
)

LOOKBACK_MISSED_UPDATES = build_statement(
    """
    SELECT feed, source_id, updated_at, arrival_date, cutoff, superseded FROM (
        SELECT *, updated_at < max(updated_at) OVER (PARTITION BY feed, source_id) AS superseded,
            (SELECT coalesce(max(updated) - INTERVAL 4 DAY, TIMESTAMP '2022-01-01') FROM arrivals a
                WHERE a.feed = u.feed AND a.fetch_date < u.arrival_date) AS cutoff
        FROM (
            SELECT feed, id AS source_id, updated AS updated_at, min(fetch_date) AS arrival_date
            FROM arrivals GROUP BY ALL) u)
    WHERE updated_at <= cutoff""",
    arrivals="""
        SELECT 'sessions' AS feed, id, updated, fetched_at::DATE AS fetch_date FROM session_versions
        UNION ALL SELECT 'authorizations', id, updated, fetched_at::DATE FROM authorization_versions""",
)

SESSION_VALIDATION = build_statement(f"""
    SELECT * FROM (
        SELECT s.id AS session_id, unnest([
            CASE WHEN started IS NULL THEN 'no_start' END,
            CASE WHEN stopped < started THEN 'stop_before_start' END,
            CASE WHEN wh IS NULL OR wh < 0 THEN 'bad_energy' END,
            CASE WHEN price IS NULL OR price < 0 THEN 'bad_amount' END,
            CASE WHEN e.id IS NULL THEN 'unknown_socket' END,
            CASE WHEN stopped > started AND watts > 0 AND wh * 3600 > watts * {seconds("started", "stopped")}
                THEN 'impossible_energy' END]) AS rule_name
        FROM current_sessions s LEFT JOIN current_sockets e ON e.id = nullif(s.evseId, 0))
    WHERE rule_name IS NOT NULL""")

OVERLAPPING_SESSIONS = build_statement(
    f"""
    SELECT a.id AS session_id, b.id AS other_session_id, a.evseId AS evse_id,
        greatest(a.started, b.started) AS overlap_start,
        {seconds("overlap_start", "least(a.stopped, b.stopped)")} AS overlap_seconds
    FROM current_sessions a JOIN current_sessions b ON a.evseId = b.evseId AND a.id < b.id
    WHERE a.evseId <> 0 AND a.stopped > a.started AND b.stopped > b.started AND overlap_seconds > 0"""
)

SESSION_ENERGY_RECONCILIATION = build_statement("""
    SELECT id AS session_id, wh / 1000 AS billed_kwh, kwh AS metered_kwh,
        CASE WHEN kwh IS NULL THEN 'no_readings' WHEN wh IS NULL THEN 'no_total'
            WHEN round(abs(billed_kwh - kwh) * 1000) <= 100 THEN 'match'
            WHEN billed_kwh > kwh THEN 'overbilled' ELSE 'underbilled' END AS verdict
    FROM current_sessions LEFT JOIN (
        SELECT id, kwh FROM timed_readings WHERE moment IS NOT NULL AND kwh IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY moment DESC, kwh DESC) = 1
    ) USING (id)
    WHERE stopped IS NOT NULL""")

METER_FAULTS = build_statement(
    f"""
    SELECT id AS session_id, row_count, unusable_count, count(moment) AS point_count,
        count(*) FILTER (energies > 1) AS conflict_count, count(*) FILTER (kwh < previous_kwh) AS reset_count,
        max({minutes("previous_moment", "moment")}) AS longest_gap_minutes
    FROM (
        SELECT id, count(*) AS row_count, count(*) FILTER (moment IS NULL OR kwh IS NULL) AS unusable_count
        FROM timed_readings GROUP BY id)
    LEFT JOIN (
        SELECT *, lag(kwh) OVER series AS previous_kwh, lag(moment) OVER series AS previous_moment
        FROM points WINDOW series AS (PARTITION BY id ORDER BY moment)
    ) USING (id)
    GROUP BY ALL""",
    points="""
        SELECT id, moment, max(kwh) AS kwh, count(DISTINCT kwh) AS energies
        FROM timed_readings WHERE moment IS NOT NULL AND kwh IS NOT NULL GROUP BY id, moment""",
)

DAILY_SPLIT_DISCREPANCIES = build_statement(
    f"""
    SELECT session_id, session_days, wh / 1000 AS billed_kwh, split_kwh,
        CASE WHEN wh > 0 AND split_kwh > 100 * billed_kwh THEN 'unit_mismatch' WHEN min(delta) < 0 THEN 'meter_reset'
            WHEN count(delta) < session_days THEN 'partly_metered' ELSE 'meter_disagrees' END AS cause
    FROM (
        SELECT session_id, session_days, sum(total_energy_kwh) AS split_kwh
        FROM ({daily_rows_sql("current_sessions")}) GROUP BY ALL)
    JOIN current_sessions s ON s.id = session_id
    LEFT JOIN metered_days m ON m.id = session_id AND m.n <= session_days
    WHERE round(abs(split_kwh - wh / 1000) * 1000) > 100
    GROUP BY session_id, session_days, wh, split_kwh""",
    metered_days=f"""
        SELECT id, row_number() OVER days AS n, kwh - coalesce(lag(kwh) OVER days, 0) AS delta
        FROM ({closing_readings("timed_readings")}) WINDOW days AS (PARTITION BY id ORDER BY clock)""",
)
