"""DuckDB SQL defining the expected results of the loads, merges, extracts and page queries."""

from __future__ import annotations

from wattshed.sql import (
    closing_readings,
    daily_rows_sql,
    finite_or_null,
    parse_utc_timestamp,
    json_number,
    json_text,
    coerce_id,
    minutes,
    month,
    newest,
    parse_double,
    seconds,
    session_dates_sql,
    build_statement,
    status_id,
    system_id,
    parse_local_timestamp,
)

_INITIAL_CUTOFF = "TIMESTAMP '2022-01-01'"
_BEFORE_APRIL = "fetched_at < TIMESTAMP '2024-04-01'"
_SINCE_APRIL = f"NOT {_BEFORE_APRIL}"
_LATEST_PAGE_ORDER = "page_id DESC, record_no DESC"
_NEXT_CURSOR = "nullif(TRY(json_extract_string(body, '$.meta.next_cursor')), '')"
_QUARANTINE_REASON = """CASE WHEN good THEN NULL WHEN http_status <> 200 THEN 'http_error'
    WHEN coalesce(body, '') = '' THEN 'empty_body' ELSE 'malformed' END"""
_PAGE_SESSION_COLUMNS = f"""id, {parse_local_timestamp(json_text("startedAt"))} AS start_clock,
    {parse_local_timestamp(json_text("stoppedAt"))} AS stop_clock, {json_number("energy", "DOUBLE")} AS wh"""
_PAGE_READING_COLUMNS = f"{parse_local_timestamp(json_text('timestamp'))} AS clock, {json_number('energy', 'DOUBLE')} AS kwh"


def _cutoff(column: str, relation: str) -> str:
    return f"(SELECT coalesce(max({column}) - INTERVAL 4 DAY, {_INITIAL_CUTOFF}) FROM {relation})"


def _upsert_sql(first_batch: str, second_batch: str, key: str = "id") -> str:
    """Build SQL that upserts two batches by key, adding each row's last ``run``, ``outcome`` and ``surrogate`` id."""
    return f"""
        SELECT *, row_number() OVER (ORDER BY first_run, first_id) AS surrogate,
            CASE WHEN first_run = 2 THEN 'inserted' WHEN run = 2 THEN 'updated' ELSE 'untouched' END AS outcome
        FROM (
            SELECT *, min(run) OVER same_key AS first_run, arg_min(id, run) OVER same_key AS first_id
            FROM (SELECT *, 1 AS run FROM ({first_batch}) UNION ALL SELECT *, 2 FROM ({second_batch}))
            WINDOW same_key AS (PARTITION BY {key})
            QUALIFY run = max(run) OVER same_key)"""


def _chargers_by_name_sql(where: str = "true") -> str:
    return f"""
        SELECT c.*, s.no_socket, s.currentType, s.watts
        FROM ({newest("charger_versions", where)}) c
        JOIN (
            SELECT *, count(*) OVER (PARTITION BY charge_point_id) AS no_socket
            FROM ({newest("socket_versions", where)})
            QUALIFY row_number() OVER (PARTITION BY charge_point_id ORDER BY watts DESC NULLS LAST, id) = 1
        ) s ON s.charge_point_id = c.id
        WHERE c.name IS NOT NULL
        QUALIFY c.id = max(c.id) OVER (PARTITION BY c.name)"""


def _sockets_by_key_sql(sockets: str, chargers: str) -> str:
    return f"""
        SELECT s.*, c.name || '_' || coalesce(s.physicalReference, 'None') AS socket_id
        FROM {sockets} s JOIN {chargers} c ON c.id = s.charge_point_id
        QUALIFY s.id = max(s.id) OVER (PARTITION BY socket_id)"""


def _started_sessions_sql(where: str) -> str:
    return (
        f"SELECT * FROM ({newest('session_versions', where)}) WHERE started IS NOT NULL"
    )


def _loadable_outages_sql(where: str) -> str:
    return f"""
        SELECT * FROM ({newest("period_versions", where)})
        WHERE type = 'downtime' AND evseId IN (SELECT id FROM loaded_sockets)
        QUALIFY id = min(id) OVER (PARTITION BY evseId, started, ended)"""


def _child_entries_sql(endpoint: str) -> str:
    return f"""
        SELECT TRY_CAST(parent_ref AS BIGINT) AS parent, * FROM page_entries
        WHERE page_id IN (SELECT max(page_id) FROM judged_pages WHERE good AND endpoint = '{endpoint}'
            GROUP BY parent_ref)"""


def _resolve_id_sql(id_expr: str, relation: str) -> str:
    return f"CASE WHEN {id_expr} IN (SELECT id FROM {relation}) THEN {id_expr} END"


def _translation_sql(translations: str) -> str:
    locale_matches = f"list_filter({translations}, lambda entry: entry.locale IS NOT DISTINCT FROM country)"
    return f"coalesce({locale_matches}[1], {translations}[1]).translation"


_LOADED_CTES = {
    "loaded_chargers": _chargers_by_name_sql(),
    "loaded_sockets": _sockets_by_key_sql("current_sockets", "loaded_chargers"),
    "first_chargers": _chargers_by_name_sql(_BEFORE_APRIL),
    "first_sockets": _sockets_by_key_sql(
        f"({newest('socket_versions', _BEFORE_APRIL)})", "first_chargers"
    ),
    "loaded_memberships": """
        SELECT DISTINCT u.id AS user_source_id, g.id AS group_source_id, g.name AS group_name
        FROM (SELECT id, unnest(userGroupIds) AS group_id FROM current_users) u
        JOIN current_groups g ON g.id = u.group_id""",
    "first_authorizations": newest(
        "authorization_versions", f"{_BEFORE_APRIL} AND updated > {_INITIAL_CUTOFF}"
    ),
    "loaded_authorizations": _upsert_sql(
        "FROM first_authorizations",
        newest(
            "authorization_versions",
            f"updated > {_cutoff('updated', 'first_authorizations')}",
        ),
    ),
    "first_sessions": _started_sessions_sql(
        f"{_BEFORE_APRIL} AND updated > {_INITIAL_CUTOFF}"
    ),
    "second_sessions": _started_sessions_sql(
        f"updated > {_cutoff('updated', 'first_sessions')}"
    ),
    "coded_sessions": f"""
        SELECT *, {status_id("s.status", "session_status")} AS code
        FROM ({_upsert_sql("FROM first_sessions", "FROM second_sessions")}) s""",
    "first_outages": _loadable_outages_sql(
        f"{_BEFORE_APRIL} AND updated > {_INITIAL_CUTOFF}"
    ),
    "second_outages": _loadable_outages_sql(
        f"updated > {_cutoff('started', 'first_outages')}"
    ),
    "built_authorizations": newest(
        "authorization_versions", f"updated > {_INITIAL_CUTOFF}"
    ),
    "built_sessions": _started_sessions_sql(f"updated > {_INITIAL_CUTOFF}"),
    "built_outages": _loadable_outages_sql(f"updated > {_INITIAL_CUTOFF}"),
    "page_versions": f"""
        SELECT *, {json_number("id", "BIGINT")} AS id, {parse_utc_timestamp(json_text("lastUpdatedAt"))} AS updated
        FROM page_entries WHERE id IS NOT NULL""",
}


def _build_load_statement(query: str, **ctes: str) -> str:
    return build_statement(query, **_LOADED_CTES, **ctes)


def _latest_page_records_sql(endpoint: str) -> str:
    return newest("page_versions", f"endpoint = '{endpoint}'", _LATEST_PAGE_ORDER)


PARTNERS_LOAD = build_statement(f"""
    SELECT row_number() OVER (ORDER BY p.id) AS id, p.id AS source_id, {system_id()} AS source_system_id,
        name, vatNo AS vat_number, contactPerson AS contact_person
    FROM current_partners p""")

INVENTORY_LOAD_LOCATIONS = build_statement(f"""
    SELECT row_number() OVER (ORDER BY l.id) AS id, l.id AS source_id, {system_id()} AS source_system_id,
        {_translation_sql("l.name")} AS local, {_translation_sql("l.address")} AS address, country
    FROM current_locations l""")

INVENTORY_LOAD_CHARGERS = _build_load_statement(f"""
    SELECT row_number() OVER (ORDER BY c.id) AS id, c.name AS charger_id, c.id AS source_id, c.type AS network,
        {parse_utc_timestamp("c.integratedAt")} AS start_operation_date, upper(c.currentType) AS type,
        c.watts / 1000 AS max_power, c.no_socket,
        {finite_or_null("l.geoposition.latitude")} AS latitude, {finite_or_null("l.geoposition.longitude")} AS longitude,
        l.id AS location_source_id, p.id AS partner_source_id,
        {status_id("c.status", "charger_status")} AS status,
        {status_id("c.networkStatus", "charger_connection_status")} AS status_connectivity,
        {status_id("c.hardwareStatus", "charger_hardware_status")} AS status_hardware
    FROM loaded_chargers c
    LEFT JOIN current_locations l ON l.id = c.locationId
    LEFT JOIN current_partners p ON p.id = c.partner.id""")

INVENTORY_LOAD_SOCKETS = _build_load_statement(f"""
    SELECT row_number() OVER (ORDER BY s.id) AS id, socket_id, s.id AS source_id,
        charge_point_id AS charger_source_id, upper(currentType) AS type, watts / 1000 AS max_power,
        physicalReference AS physical_reference, {status_id("s.status", "charger_socket_status")} AS status,
        {status_id("s.hardwareStatus", "charger_socket_hardware_status")} AS status_hardware
    FROM loaded_sockets s""")

INVENTORY_REFRESH = build_statement(
    f"""
    SELECT surrogate AS id, name AS charger_id, c.id AS source_id, type AS network, no_socket, outcome,
        run = max(run) OVER (PARTITION BY c.id) AS is_current
    FROM ({_upsert_sql(_chargers_by_name_sql("fetched_at < TIMESTAMP '2024-02-01'"), _chargers_by_name_sql(), "name")}) c"""
)

USERS_LOAD = build_statement(f"""
    SELECT row_number() OVER (ORDER BY u.id) AS id, u.id AS source_id, {system_id()} AS source_system_id,
        firstName AS first_name, lastName AS last_name,
        CASE emailVerified WHEN 'true' THEN true WHEN 'false' THEN false END AS email_verified,
        receiveNewsAndPromotions AS receive_news_and_promotions, created AS created_at,
        {status_id("u.status", "user_status")} AS status
    FROM current_users u""")

USERS_LOAD_MEMBERSHIPS = _build_load_statement(f"""
    SELECT *, {system_id()} AS source_system_id FROM loaded_memberships""")

AUTHORIZATIONS_LOAD = _build_load_statement(f"""
    SELECT surrogate AS id, a.id AS source_id, updated AS last_update_date, idTagUid AS card_id,
        rejectionReason AS rejection_reason, source AS source_type, roaming.reference AS roaming_reference,
        {_resolve_id_sql("charger", "loaded_chargers")} AS charger_source_id,
        {_resolve_id_sql("socket", "loaded_sockets")} AS socket_source_id, {_resolve_id_sql("userId", "app_users")} AS user_source_id
    FROM loaded_authorizations a""")

SESSIONS_LOAD = _build_load_statement(f"""
    SELECT surrogate AS id, s.id AS source_id, start_clock AS start_date, stop_clock AS end_date,
        strftime(start_clock, '%H:00') AS start_hour, updated AS last_update_date,
        {minutes("started", "stopped")} AS total_duration_min, wh / 1000 AS total_energy_kwh, price AS total_price,
        net_price AS total_price_without_taxes, userId AS user_id, {status_id("s.status", "session_status")} AS status,
        {_resolve_id_sql("s.evseId", "loaded_sockets")} AS socket_source_id,
        {_resolve_id_sql("authorizationId", "loaded_authorizations")} AS authorization_source_id
    FROM ({_upsert_sql("FROM first_sessions", "FROM second_sessions")}) s""")

SESSIONS_LOAD_DAILY = _build_load_statement(daily_rows_sql("built_sessions"))

SESSIONS_LOAD_RESTART = _build_load_statement(f"""
    SELECT * FROM (
        SELECT *, 1 AS written_by_run FROM ({daily_rows_sql("first_sessions")})
        UNION ALL SELECT *, 2 FROM ({daily_rows_sql("second_sessions")}))
    QUALIFY written_by_run = max(written_by_run) OVER (PARTITION BY sub_session_id)""")

SESSIONS_LOAD_FROM_PAGES = _build_load_statement(
    daily_rows_sql("page_sessions", "page_readings"),
    page_sessions=f"SELECT {_PAGE_SESSION_COLUMNS} FROM ({_latest_page_records_sql('sessions')})",
    page_readings=f"SELECT parent AS id, {_PAGE_READING_COLUMNS} FROM ({_child_entries_sql('consumption')})",
)


def _landed_sessions_sql(fetch_filter: str, cutoff: str) -> str:
    versions = newest(
        "page_versions",
        f"endpoint = 'sessions' AND {fetch_filter} AND updated > {cutoff}",
        _LATEST_PAGE_ORDER,
    )
    return f"SELECT {_PAGE_SESSION_COLUMNS}, updated FROM ({versions}) WHERE start_clock IS NOT NULL"


def _landed_readings_sql(fetch_filter: str) -> str:
    """Build a subquery that selects the meter readings from each session's latest completed pull."""
    return f"""(
        SELECT TRY_CAST(parent_ref AS BIGINT) AS id, {_PAGE_READING_COLUMNS} FROM page_entries WHERE page_id IN (
            SELECT page_id FROM (
                SELECT parent_ref, pull_id, max(page_id) AS page_id, arg_max({_NEXT_CURSOR} IS NULL, page_id) AS is_last
                FROM judged_pages WHERE good AND endpoint = 'consumption' AND {fetch_filter}
                GROUP BY parent_ref, pull_id, request_cursor)
            QUALIFY pull_id = arg_max(pull_id, CASE WHEN is_last THEN page_id END) OVER (PARTITION BY parent_ref)))"""


SESSIONS_LOAD_FROM_LANDING = _build_load_statement(
    f"""
    SELECT * EXCLUDE (run),
        CASE WHEN run = 1 THEN 'untouched' WHEN count(*) OVER same = 2 THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (
        SELECT *, 1 AS run FROM ({daily_rows_sql("first_night", _landed_readings_sql(_BEFORE_APRIL))})
        UNION ALL SELECT *, 2 FROM ({daily_rows_sql("second_night", _landed_readings_sql("true"))}))
    WINDOW same AS (PARTITION BY sub_session_id) QUALIFY run = max(run) OVER same""",
    first_night=_landed_sessions_sql(_BEFORE_APRIL, _INITIAL_CUTOFF),
    second_night=_landed_sessions_sql(_SINCE_APRIL, _cutoff("updated", "first_night")),
)

SESSIONS_BACKFILL_BY_START = build_statement(
    f"""
    SELECT id AS source_id, start_clock AS start_date, stop_clock AS end_date, wh / 1000 AS total_energy_kwh,
        price AS total_price, outcome
    FROM ({_upsert_sql(_started_sessions_sql(_BEFORE_APRIL), "FROM current_sessions WHERE started > '2024-03-01'")})"""
)

DOWNTIME_LOAD = _build_load_statement(f"""
    SELECT surrogate AS id, d.id AS source_id, evseId AS socket_source_id, started AS start_date, ended AS end_date,
        {minutes("started", "ended")} AS total_downtime_minutes, {seconds("started", "ended")} AS total_downtime_seconds
    FROM ({_upsert_sql("FROM first_outages", "FROM second_outages")}) d""")

TWO_SOURCE_SYSTEMS_LOAD = _build_load_statement(
    f"""
    SELECT {system_id()} AS source_system_id, id AS source_id, lastName AS last_name,
        {status_id("u.status", "user_status")} AS status,
        (SELECT count(*) FROM current_authorizations a WHERE a.userId = u.id) AS authorization_count
    FROM current_users u
    UNION ALL
    SELECT {system_id("PLATFORM_B")}, id, {json_text("lastName")},
        {status_id(json_text("status"), "user_status", "PLATFORM_B")},
        (SELECT count(*) FROM page_requests a WHERE a.user_id = u.id)
    FROM ({_latest_page_records_sql("users")}) u""",
    page_requests=f"SELECT {coerce_id(json_text('userId'))} AS user_id FROM ({_latest_page_records_sql('authorizations')})",
)

WAREHOUSE_BUILD = _build_load_statement(
    f"""
    SELECT 'partners' AS table_name, count(*) AS row_count, NULL::TIMESTAMP AS next_cutoff FROM current_partners
    UNION ALL SELECT 'locations', count(*), NULL FROM current_locations
    UNION ALL SELECT 'ev_charger', count(*), NULL FROM loaded_chargers
    UNION ALL SELECT 'ev_charger_socket', count(*), NULL FROM loaded_sockets
    UNION ALL SELECT 'users', count(*), NULL FROM current_users
    UNION ALL SELECT 'user_group', count(*), NULL FROM current_groups
    UNION ALL SELECT 'user_group_user', count(*), NULL FROM loaded_memberships
    UNION ALL SELECT 'authorizations_history', count(*), {_cutoff("updated", "built_authorizations")}
        FROM built_authorizations
    UNION ALL SELECT 'ev_charger_session', count(*), {_cutoff("updated", "built_sessions")} FROM built_sessions
    UNION ALL SELECT 'ev_charger_session_daily', count(*), NULL FROM ({session_dates_sql("built_sessions")})
    UNION ALL SELECT 'socket_downtime', count(*), {_cutoff("started", "built_outages")} FROM built_outages"""
)

WAREHOUSE_REPORTING_EXPORT = _build_load_statement(f"""
    SELECT sub_session_id, session_id, id_day, total_duration_min, total_energy_kwh,
        CASE WHEN id_day = start_clock::DATE THEN price END AS total_price, s.userId AS user_id,
        (SELECT min(source_status) FROM status_codes WHERE dictionary = 'session_status' AND id = s.code)
            AS status_text,
        a.source AS source_type, k.socket_id, upper(k.currentType) AS current_type, c.name AS charger_name,
        {_translation_sql("l.name")} AS location_name, l.country, p.name AS partner_name
    FROM ({daily_rows_sql("built_sessions")}) d
    JOIN (SELECT *, {status_id("b.status", "session_status")} AS code FROM built_sessions b) s ON s.id = session_id
    LEFT JOIN built_authorizations a ON a.id = nullif(s.authorizationId, 0)
    LEFT JOIN loaded_sockets k ON k.id = nullif(s.evseId, 0)
    LEFT JOIN loaded_chargers c ON c.id = nullif(k.charge_point_id, 0)
    LEFT JOIN current_locations l ON l.id = nullif(c.locationId, 0)
    LEFT JOIN current_partners p ON p.id = nullif(c.partner.id, 0)""")

DATABASE_CONTROL_TOTALS = _build_load_statement("""
    SELECT sessions, count(id) AS count_source_id, sum(wh / 1000) AS sum_total_energy_kwh,
        avg(price) AS avg_total_price, min(start_clock) AS min_start_date, max(updated) AS max_last_update_date
    FROM (VALUES ('all'), ('open'), ('unknown_status')) kinds(sessions)
    LEFT JOIN coded_sessions ON sessions = 'all' OR sessions = 'open' AND stop_clock IS NULL
        OR sessions = 'unknown_status' AND code IS NULL
    GROUP BY sessions""")

DATABASE_FETCH_DISTINCT = _build_load_statement(
    "SELECT DISTINCT userId AS user_id, code AS status FROM coded_sessions"
)

DATABASE_UPSERT = build_statement(
    f"""
    SELECT surrogate AS id, c.id AS source_id, name AS charger_id, type AS network, locationId AS location_source_id,
        {parse_utc_timestamp("integratedAt")} AS start_operation_date
    FROM ({_upsert_sql(newest("charger_versions", _BEFORE_APRIL), newest("charger_versions", _SINCE_APRIL))}) c"""
)

UPSERT_PROTECTED_COLUMNS = build_statement(
    f"""
    SELECT u.id AS source_id, u.lastName AS last_name, u.status,
        u.receiveNewsAndPromotions AS receive_news_and_promotions,
        CASE WHEN outcome = 'inserted' THEN u.created ELSE e.created END AS created_at, outcome
    FROM ({_upsert_sql("FROM early_users", newest("user_versions", "fetched_at >= '2024-03-01'"))}) u
    LEFT JOIN early_users e ON e.id = u.id""",
    early_users=newest("user_versions", "fetched_at < '2024-03-01'"),
)

UPSERT_CONFORM_SCHEMA = build_statement(
    f"""
    SELECT id AS source_id, status, CASE WHEN run = 1 THEN paymentType END AS payment_type,
        wh / 1000 AS total_energy_kwh, price AS total_price
    FROM ({_upsert_sql(newest("session_versions", _BEFORE_APRIL), newest("session_versions", _SINCE_APRIL))})"""
)

SURROGATE_KEY_ASSIGNMENT = f"""
    SELECT source_id, row_number() OVER (ORDER BY first_load, source_id) AS id, first_load
    FROM (SELECT id AS source_id, {month("min(fetched_at)")} AS first_load FROM authorizations GROUP BY id)"""

WAREHOUSE_FETCH_DISTINCT = """
    SELECT DISTINCT evseId AS evse_id, userId AS user_id, status FROM charging_sessions
    WHERE paymentType = 'card' AND status IN ('finished', 'failed') AND extendingSessionId IS NULL"""

WAREHOUSE_NAMED_AGGREGATES = build_statement("""
    SELECT payment_type, count(id) AS count_id, sum(wh) AS sum_energy, avg(price) AS avg_amount,
        min(status) AS min_status, max(fetched_at) AS max_fetched_at
    FROM (VALUES ('card'), ('barter')) requests(payment_type) LEFT JOIN session_versions ON paymentType = payment_type
    GROUP BY payment_type""")

SCRUB_USER_TEXT = build_statement(r"""
    SELECT id AS source_id, texts[1] AS first_name, texts[2] AS last_name, texts[3] AS status,
        length(concat(firstName, lastName, u.status)) - length(concat(texts[1], texts[2], texts[3])) AS removed_count
    FROM (
        SELECT *, list_transform([firstName, lastName, status],
            lambda text: regexp_replace(text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]', '', 'g')) AS texts
        FROM current_users) u""")

SOCKET_NUMBERING = build_statement("""
    SELECT id AS source_id, charge_point_id AS charger_source_id,
        row_number() OVER (PARTITION BY charge_point_id ORDER BY id)::INT AS socket_number,
        count(*) OVER (PARTITION BY charge_point_id) AS no_socket, watts / 1000 AS max_power,
        row_number() OVER (PARTITION BY charge_point_id ORDER BY watts DESC NULLS LAST, id) = 1 AS is_strongest
    FROM current_sockets""")

CROSS_DAY_SESSIONS = build_statement("""
    SELECT id AS session_id, start_clock::DATE AS start_day, stop_clock::DATE AS stop_day,
        day(start_clock) = day(stop_clock) AS same_day_of_month, id IN (SELECT id FROM meter_readings) AS has_readings
    FROM current_sessions WHERE start_day <> stop_day""")

METER_DAILY_DELTAS = build_statement(
    f"""
    SELECT id AS session_id, clock::DATE AS id_day, (row_number() OVER days)::INT AS day_no, clock AS closed_at,
        kwh AS closing_kwh, kwh - coalesce(lag(kwh) OVER days, 0) AS supplied_kwh
    FROM ({closing_readings("timed_readings")}) WINDOW days AS (PARTITION BY id ORDER BY clock)"""
)

SESSION_DAILY_BY_DATE = build_statement(f"""
    SELECT s.id AS session_id, id_day, greatest(start_clock, id_day::TIMESTAMP) AS segment_start,
        least(coalesce(stop_clock, start_clock), (id_day + 1)::TIMESTAMP) AS segment_end,
        session_days > 1 AND count(kwh) OVER (PARTITION BY s.id) > 0 AS metered,
        CASE WHEN metered THEN coalesce(kwh - coalesce(lag(kwh IGNORE NULLS) OVER (PARTITION BY s.id ORDER BY n), 0), 0)
            WHEN n = 1 THEN wh / 1000 ELSE 0 END AS energy_kwh
    FROM ({session_dates_sql("current_sessions")}) s
    LEFT JOIN ({closing_readings("(FROM timed_readings WHERE kwh IS NOT NULL)")}) r
        ON r.id = s.id AND r.clock::DATE = id_day""")

PAGE_SCAN_SESSIONS = build_statement(f"""
    SELECT page_id, record_no, {json_number("id", "BIGINT")} AS session_id,
        {json_number("evseId", "BIGINT")} AS evse_id,
        {json_text("status")} AS status, {json_text("startedAt")} AS started_at, {json_text("stoppedAt")} AS stopped_at,
        {json_number("energy", "DOUBLE")} AS energy_wh, {json_number("totalAmount.withoutTax", "DOUBLE")} AS net_amount
    FROM page_entries WHERE endpoint = 'sessions'""")

PAGE_CHILD_SOCKETS = _build_load_statement(
    f"""
    SELECT parent AS charge_point_id, record_no, {json_number("id", "BIGINT")} AS evse_id,
        {json_text("physicalReference")} AS physical_reference, upper({json_text("currentType")}) AS current_type,
        {parse_double(json_text("powerOptions.maxPower"))} / 1000 AS max_power_kw
    FROM ({_child_entries_sql("evses")}) WHERE parent IN (SELECT id FROM page_versions WHERE endpoint = 'charge_points')"""
)

PAGE_AUTHORIZATIONS_FLATTEN = _build_load_statement(f"""
    SELECT id AS source_id, updated AS last_update_date, {coerce_id(json_text("chargePointId"))} AS charger_source_id,
        {coerce_id(json_text("evseId"))} AS socket_source_id, {coerce_id(json_text("userId"))} AS user_source_id,
        {json_text("idTagUid")} AS card_id, {json_text("rejectionReason")} AS rejection_reason,
        {json_text("roaming.reference")} AS roaming_reference, {json_text("roaming.emsp")} AS roaming_emsp
    FROM ({_latest_page_records_sql("authorizations")})""")

PAGE_ENVELOPES = build_statement(f"""
    SELECT page_id, endpoint, strlen(body) AS body_bytes, {_QUARANTINE_REASON} AS reason,
        (SELECT count(*) FROM page_entries e WHERE e.page_id = p.page_id)::INT AS record_count,
        CASE WHEN good THEN {_NEXT_CURSOR} END AS next_cursor
    FROM judged_pages p""")

CHILD_REQUEST_BACKLOG = _build_load_statement(
    """
    SELECT endpoint, parent_id,
        CASE WHEN attempt_count = 0 THEN 'never_asked' WHEN last_good_at IS NULL THEN 'failed'
            WHEN last_good_at < parent_updated_at THEN 'stale' END AS reason,
        attempt_count, parent_updated_at, last_good_at
    FROM (
        SELECT n.endpoint, id AS parent_id, updated AS parent_updated_at, count(page_id) AS attempt_count,
            arg_max(fetched_at, page_id) FILTER (good) AS last_good_at
        FROM needed_children n LEFT JOIN judged_pages p ON p.endpoint = n.endpoint AND parent_ref = id::VARCHAR
        GROUP BY ALL)
    WHERE reason IS NOT NULL""",
    needed_children=f"""
        SELECT 'evses' AS endpoint, id, updated FROM ({_latest_page_records_sql("charge_points")})
        UNION ALL
        SELECT 'consumption', id, updated FROM (SELECT {_PAGE_SESSION_COLUMNS}, updated FROM ({_latest_page_records_sql("sessions")}))
        WHERE start_clock::DATE <> stop_clock::DATE""",
)

PAGE_SUPERSEDED_PULLS = build_statement(
    """
    SELECT endpoint, parent_ref, pull_id, page_count, body_bytes FROM child_pulls p
    WHERE EXISTS (
        SELECT 1 FROM child_pulls later JOIN final_answers USING (endpoint, parent_ref, pull_id)
        WHERE later.endpoint = p.endpoint AND later.parent_ref = p.parent_ref AND later.first_page > p.last_page)""",
    child_pulls="""
        SELECT endpoint, parent_ref, pull_id, count(*) AS page_count, min(page_id) AS first_page,
            max(page_id) AS last_page, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
        FROM api_pages WHERE endpoint IN ('evses', 'consumption') GROUP BY ALL""",
    final_answers=f"""
        SELECT endpoint, parent_ref, pull_id FROM judged_pages WHERE good
        QUALIFY page_id = max(page_id) OVER (PARTITION BY endpoint, parent_ref, pull_id, request_cursor)
            AND CASE WHEN good THEN {_NEXT_CURSOR} END IS NULL""",
)

PAGE_QUARANTINE = build_statement(f"""
    SELECT page_id, pull_id, endpoint, http_status, {_QUARANTINE_REASON} AS reason,
        bool_or(good) OVER (PARTITION BY pull_id, endpoint, parent_ref, request_cursor) AS recovered
    FROM judged_pages QUALIFY NOT good""")

PAGE_CURSOR_WALK = build_statement(
    """
    SELECT pull_id, endpoint, coalesce(outcome, 'broken') AS outcome, coalesce(page_count, 0) AS page_count,
        coalesce(record_count, 0) AS record_count, page_id AS last_page_id
    FROM (SELECT DISTINCT pull_id, endpoint FROM api_pages WHERE endpoint NOT IN ('evses', 'consumption'))
    LEFT JOIN (
        SELECT *, CASE WHEN stops THEN 'empty_page' WHEN following IS NULL THEN 'complete'
            WHEN list_contains(visited, following) THEN 'loop' END AS outcome
        FROM steps QUALIFY page_count = max(page_count) OVER (PARTITION BY pull_id, endpoint)
    ) USING (pull_id, endpoint)""",
    answers=f"""
        SELECT page_id, pull_id, endpoint, request_cursor, {_NEXT_CURSOR} AS following,
            (SELECT count(*) FROM page_entries e WHERE e.page_id = p.page_id) AS records,
            endpoint IN ('partners', 'authorizations', 'sessions', 'downtime') AS stops_when_empty
        FROM judged_pages p WHERE good
        QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, endpoint, request_cursor)""",
    steps="""
        SELECT pull_id, endpoint, page_id, following, stops_when_empty AND records = 0 AS stops,
            1::BIGINT AS page_count, records AS record_count, []::VARCHAR[] AS visited
        FROM answers WHERE request_cursor IS NULL
        UNION ALL
        SELECT a.pull_id, a.endpoint, a.page_id, a.following, a.stops_when_empty AND a.records = 0,
            s.page_count + 1, s.record_count + a.records, list_append(s.visited, a.request_cursor)
        FROM steps s
        JOIN answers a ON a.pull_id = s.pull_id AND a.endpoint = s.endpoint AND a.request_cursor = s.following
        WHERE NOT s.stops AND NOT list_contains(s.visited, s.following)""",
)

PAGE_SCHEMA_DRIFT = build_statement("""
    SELECT endpoint, field_name,
        CASE json_type(record, '$."' || field_name || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
        count(*) AS record_count, endpoint_records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (
        SELECT *, unnest(json_keys(record)) AS field_name
        FROM (SELECT *, count(*) OVER (PARTITION BY endpoint) AS endpoint_records FROM page_entries))
    GROUP BY ALL""")

PAGE_TRIAL_LOAD = build_statement(
    f"""
    SELECT endpoint, pull_id, page_no, record_no, {json_number("id", "BIGINT")} AS source_id
    FROM page_entries JOIN (
        SELECT min(page_id) AS page_id,
            row_number() OVER (PARTITION BY pull_id, endpoint ORDER BY min(page_id))::INT AS page_no
        FROM judged_pages WHERE good GROUP BY pull_id, endpoint, request_cursor
    ) USING (page_id)
    WHERE page_no <= CASE endpoint WHEN 'sessions' THEN 20 WHEN 'authorizations' THEN 3 END"""
)

PREVIEW_PARTNERS = build_statement(
    """
    SELECT id AS source_id, name, vatNo AS vat_number, contactPerson AS contact_person FROM current_partners"""
)

PREVIEW_LOCATIONS = build_statement(f"""
    SELECT id AS source_id, country, {_translation_sql("l.address")} AS address, {_translation_sql("l.name")} AS local,
        {finite_or_null("geoposition.latitude")} AS latitude, {finite_or_null("geoposition.longitude")} AS longitude
    FROM current_locations l""")

PREVIEW_CHARGERS = build_statement(
    f"""
    SELECT c.id AS source_id, c.name AS charger_id, c.type AS network, locationId AS local, c.status,
        networkStatus AS status_connectivity, c.hardwareStatus AS status_hardware, c.partner.id AS partner,
        {parse_utc_timestamp("integratedAt")} AS start_operation_date, count(*) OVER (PARTITION BY c.id) AS no_socket,
        s.id AS strongest_socket, upper(currentType) AS type, watts / 1000 AS max_power,
        {finite_or_null("geoposition.latitude")} AS latitude, {finite_or_null("geoposition.longitude")} AS longitude
    FROM current_chargers c
    JOIN current_sockets s ON s.charge_point_id = c.id
    LEFT JOIN current_locations l ON l.id = c.locationId
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY watts DESC NULLS LAST, s.id) = 1"""
)

PREVIEW_SOCKETS = build_statement("""
    SELECT s.id AS source_id, physicalReference AS physical_reference, s.status, s.hardwareStatus AS status_hardware,
        charge_point_id AS charge_point_source_id, upper(currentType) AS type, watts / 1000 AS max_power,
        coalesce(c.name, 'None') || '_' || coalesce(physicalReference, 'None') AS socket_id
    FROM current_sockets s JOIN current_chargers c ON c.id = s.charge_point_id""")

PREVIEW_USERS = build_statement("""
    SELECT id AS source_id, firstName AS first_name, lastName AS last_name,
        receiveNewsAndPromotions AS receive_news_and_promotions, status,
        CASE emailVerified WHEN 'true' THEN true WHEN 'false' THEN false END AS email_verified, created AS created_at
    FROM current_users""")

PREVIEW_USER_GROUPS = build_statement("""
    SELECT id AS source_id, name FROM current_groups""")

PREVIEW_MEMBERSHIPS = build_statement("""
    SELECT DISTINCT * FROM (SELECT id AS user_id, unnest(userGroupIds) AS user_group_id FROM current_users)
    WHERE user_group_id IS NOT NULL""")

PREVIEW_AUTHORIZATIONS = build_statement("""
    SELECT id AS source_id, idTagUid AS card_id, rejectionReason AS rejection_reason, source AS source_type,
        roaming.reference AS roaming_reference, to_json(roaming) ->> 'emsp' AS roaming_emsp, charger AS charger_id,
        socket AS socket_id, nullif(userId, 0) AS user_id, updated AS last_update_date
    FROM current_authorizations""")

PREVIEW_SESSIONS = build_statement(f"""
    SELECT id AS source_id, evseId AS socket_id, userId AS user_id, authorizationId AS authorization_id, status,
        id AS session_id, start_clock AS start_date, stop_clock AS end_date,
        strftime(start_clock, '%H:00') AS start_hour,
        updated AS last_update_date, {minutes("started", "stopped")} AS total_duration_min,
        wh / 1000 AS total_energy_kwh, price AS total_price, net_price AS total_price_without_taxes
    FROM current_sessions WHERE started IS NOT NULL""")

PREVIEW_SESSION_DAYS = build_statement(daily_rows_sql("current_sessions"))

PREVIEW_DOWNTIME = build_statement(f"""
    SELECT min(id) AS source_id, evseId AS socket_id, started AS start_date, ended AS end_date,
        {minutes("started", "ended")} AS total_downtime_minutes, {seconds("started", "ended")} AS total_downtime_seconds
    FROM current_periods WHERE type = 'downtime' GROUP BY ALL""")

PREVIEW_TOUCHED_SOCKETS = _build_load_statement("""
    SELECT id AS source_id, charge_point_id AS charge_point_source_id, upper(currentType) AS type,
        watts / 1000 AS max_power
    FROM current_sockets WHERE id IN (SELECT evseId FROM second_sessions)""")

SURPLUS_DAILY_ROWS = _build_load_statement(f"""
    SELECT sub_session_id, session_id, id_day, session_days, current_days, total_duration_min, total_energy_kwh
    FROM ({daily_rows_sql("first_sessions")}) JOIN (
        SELECT id AS session_id,
            greatest(coalesce(stop_clock, start_clock)::DATE - start_clock::DATE + 1, 0) AS current_days
        FROM second_sessions) USING (session_id)
    WHERE split_part(sub_session_id, '_', 2)::BIGINT > current_days""")

_FIRST_PAGES, _LATER_PAGES = (
    newest(
        "page_versions",
        f"endpoint = 'authorizations' AND {fetch_filter}",
        _LATEST_PAGE_ORDER,
    )
    for fetch_filter in (_BEFORE_APRIL, _SINCE_APRIL)
)

UNDECLARED_FIELDS_LOAD = _build_load_statement(f"""
    SELECT surrogate AS id, a.id AS source_id, {json_text("idTagUid")} AS card_id,
        {json_text("roaming.reference")} AS roaming_reference,
        CASE WHEN run = 2 THEN {json_text("roaming.emsp")} END AS roaming_emsp, NULL::VARCHAR AS platform_role
    FROM ({_upsert_sql(_FIRST_PAGES, _LATER_PAGES)}) a""")


def _foreign_key_targets_sql(run_number: int) -> str:
    """Build SQL that lists the source ids each foreign key can resolve to after the first or second run."""
    tables = {
        "charger": (
            "first_chargers",
            f"({_upsert_sql('FROM first_chargers', 'FROM loaded_chargers', 'name')})",
        ),
        "socket": (
            "first_sockets",
            f"({_upsert_sql('FROM first_sockets', 'FROM loaded_sockets', 'socket_id')})",
        ),
        "user": (f"app_users WHERE {_BEFORE_APRIL}", "app_users"),
        "authorization": ("first_authorizations", "loaded_authorizations"),
    }
    queries = (
        f"SELECT {run_number} AS run, '{fk}' AS link, id FROM {relations[run_number - 1]}"
        for fk, relations in tables.items()
    )
    return " UNION ".join(queries)


LATE_REFERENCE_REPAIR = _build_load_statement(
    """SELECT table_name, source_id, link, target AS target_source_id FROM stored_links l
    WHERE target <> 0
        AND NOT EXISTS (FROM targets t WHERE t.run = l.run AND t.link = l.link AND t.id = target)
        AND EXISTS (FROM targets t WHERE t.run >= 2 AND t.link = l.link AND t.id = target)""",
    targets=f"""{_foreign_key_targets_sql(1)} UNION {_foreign_key_targets_sql(2)}
        UNION SELECT 3, 'authorization', id FROM built_authorizations""",
    stored_links=f"""
        SELECT 'authorizations_history' AS table_name, id AS source_id, run,
            unnest(['charger', 'socket', 'user']) AS link, unnest([charger, socket, userId]) AS target
        FROM loaded_authorizations
        UNION ALL
        SELECT 'ev_charger_session', id, run, unnest(['socket', 'authorization']), unnest([evseId, authorizationId])
        FROM ({_upsert_sql("FROM first_sessions", "FROM second_sessions")})""",
)


def _drift_sql(table: str, stored: str, fresh: str, **columns: str) -> str:
    """Build SQL that diffs two relations. ``<requests>`` in a column expands to each side's authorizations CTE."""
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    stored_cols, fresh_cols = (
        select_list.replace("<requests>", f"{prefix}_authorizations")
        for prefix in ("loaded", "built")
    )
    diff_exprs = ", ".join(
        f"CASE WHEN s.{name} IS DISTINCT FROM f.{name} THEN '{name}' END"
        for name in sorted(columns)
    )
    return f"""
        SELECT '{table}' AS table_name, coalesce(s.key, f.key) AS source_id,
            CASE WHEN s.key IS NULL THEN 'missing' WHEN f.key IS NULL THEN 'obsolete' ELSE 'changed' END AS finding,
            CASE WHEN s.key = f.key THEN concat_ws(',', {diff_exprs}) END AS changed_columns
        FROM (SELECT r.id AS key, {stored_cols} FROM ({stored}) r) s
        FULL JOIN (SELECT r.id AS key, {fresh_cols} FROM {fresh} r) f ON s.key = f.key
        WHERE changed_columns IS DISTINCT FROM ''"""


_DRIFT_QUERIES = (
    _drift_sql(
        "authorizations_history",
        "FROM loaded_authorizations",
        "built_authorizations",
        last_update_date="updated",
        card_id="idTagUid",
        rejection_reason="rejectionReason",
        source_type="source",
        roaming_reference="roaming.reference",
        charger_source_id=_resolve_id_sql("charger", "loaded_chargers"),
        socket_source_id=_resolve_id_sql("socket", "loaded_sockets"),
        user_source_id=_resolve_id_sql("userId", "app_users"),
    ),
    _drift_sql(
        "ev_charger_session",
        _upsert_sql("FROM first_sessions", "FROM second_sessions"),
        "built_sessions",
        start_date="start_clock",
        end_date="stop_clock",
        start_hour="hour(start_clock)",
        last_update_date="updated",
        total_duration_min=minutes("started", "stopped"),
        total_energy_kwh="wh / 1000",
        total_price="price",
        total_price_without_taxes="net_price",
        user_id="userId",
        status=status_id("r.status", "session_status"),
        socket_source_id=_resolve_id_sql("r.evseId", "loaded_sockets"),
        authorization_source_id=_resolve_id_sql("authorizationId", "<requests>"),
    ),
    _drift_sql(
        "socket_downtime",
        _upsert_sql("FROM first_outages", "FROM second_outages"),
        "built_outages",
        socket_source_id="evseId",
        start_date="started",
        end_date="ended",
        total_downtime_minutes=minutes("started", "ended"),
        total_downtime_seconds=seconds("started", "ended"),
    ),
)

WAREHOUSE_DRIFT_AUDIT = _build_load_statement(" UNION ALL ".join(_DRIFT_QUERIES))
