"""Helpers for building reference queries in DuckDB SQL.

Each package has a ``sql`` module that defines the expected results of its queries in simple SQL, without
regard for scale. The tests compare the two implementations. The statements expect one view per feed table.
"""

from __future__ import annotations

import re

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
_DECIMAL_PATTERN = r"-?\d+(\.\d+)?"


def parse_local_timestamp(text: str) -> str:
    local = rf"regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '')"
    return f"CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN TRY_CAST({local} AS TIMESTAMP) END"


def parse_utc_timestamp(text: str) -> str:
    sign = f"CASE {text}[-6] WHEN '-' THEN -1 ELSE 1 END"
    offset = (
        f"{sign} * (TRY_CAST({text}[-5:-4] AS INT) * 60 + TRY_CAST({text}[-2:] AS INT))"
    )
    return f"({parse_local_timestamp(text)} - to_minutes(CASE WHEN {text} LIKE '%Z' THEN 0 ELSE {offset} END))"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def parse_double(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN TRY_CAST({text} AS DOUBLE) END"


def coerce_id(text: str) -> str:
    first_value = f"CASE WHEN {text} LIKE '[%' THEN TRY(json_extract_string({text}, '$[0]')) ELSE {text} END"
    integer_part = f"nullif(TRY_CAST(split_part({first_value}, '.', 1) AS BIGINT), 0)"
    return f"CASE WHEN regexp_full_match({first_value}, '{_DECIMAL_PATTERN}') THEN {integer_part} END"


def json_text(path: str) -> str:
    return f"json_extract_string(record, '$.{path}')"


def json_number(path: str, sql_type: str) -> str:
    is_number = f"json_type(record, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({json_text(path)} AS {sql_type}) END"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def minutes(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 6e7)"


def month(timestamp: str) -> str:
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def system_id(name: str = "PLATFORM_A") -> str:
    return f"(SELECT min(source_entity) FROM status_codes WHERE source_name = '{name}')"


def status_id(text: str, dictionary: str, system: str = "PLATFORM_A") -> str:
    return f"""(SELECT min(code.id) FROM status_codes code
        WHERE code.dictionary = '{dictionary}' AND code.source_entity = {system_id(system)}
          AND lower(code.source_status) IS NOT DISTINCT FROM lower({text}))"""


def newest(
    versions: str, condition: str = "true", tiebreaker: str = "fetched_at DESC"
) -> str:
    """Build a query for the latest version of each id among the rows that match `condition`."""
    return f"""SELECT * FROM {versions} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, {tiebreaker}) = 1"""


def daily_rows_sql(sessions: str, readings: str = "timed_readings") -> str:
    """Build a query that splits a sessions relation into the warehouse's daily rows."""
    daily_minutes = minutes(
        "greatest(start_clock, id_day::TIMESTAMP)",
        "least(coalesce(stop_clock, start_clock), (id_day + 1)::TIMESTAMP)",
    )
    return f"""
        SELECT printf('%d_%02d', id, n) AS sub_session_id, id AS session_id, id_day, session_days,
            round({daily_minutes}, 2) AS total_duration_min,
            CASE WHEN session_days > 1 AND delta IS NOT NULL THEN delta WHEN n = 1 THEN wh / 1000 ELSE 0 END
                AS total_energy_kwh
        FROM ({session_dates_sql(sessions)})
        LEFT JOIN (
            SELECT id, row_number() OVER days AS n, kwh - coalesce(lag(kwh) OVER days, 0) AS delta
            FROM ({closing_readings(readings)}) WINDOW days AS (PARTITION BY id ORDER BY clock)
        ) USING (id, n)"""


def session_dates_sql(sessions: str) -> str:
    return f"""
        SELECT *, start_clock::DATE + (n - 1)::INT AS id_day FROM (
            SELECT *, unnest(range(1, session_days + 1)) AS n FROM (
                SELECT *, coalesce(stop_clock, start_clock)::DATE - start_clock::DATE + 1 AS session_days
                FROM {sessions}))"""


def closing_readings(readings: str) -> str:
    return f"""SELECT id, clock, kwh FROM {readings} WHERE clock IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, clock::DATE ORDER BY clock DESC, kwh DESC NULLS LAST) = 1"""


def _versions(table: str, **columns: str) -> str:
    columns = {"updated": parse_utc_timestamp("lastUpdatedAt"), **columns}
    derived = ", ".join(f"{value} AS {name}" for name, value in columns.items())
    return f"SELECT *, {derived} FROM {table}"


_VERSION_QUERIES = {
    "partner": _versions("partners"),
    "group": _versions("user_groups"),
    "location": _versions("locations"),
    "charger": _versions("charge_points"),
    "socket": _versions("evses", watts=parse_double("powerOptions.maxPower")),
    "user": _versions("app_users", created=parse_utc_timestamp("createdAt")),
    "authorization": _versions(
        "authorizations",
        created=parse_utc_timestamp("createdAt"),
        charger=coerce_id("chargePointId"),
        socket=coerce_id("evseId"),
    ),
    "session": _versions(
        "charging_sessions",
        started=parse_utc_timestamp("startedAt"),
        stopped=parse_utc_timestamp("stoppedAt"),
        start_clock=parse_local_timestamp("startedAt"),
        stop_clock=parse_local_timestamp("stoppedAt"),
        wh=finite_or_null("energy"),
        price=finite_or_null("amount"),
        net_price=finite_or_null("totalAmount.withoutTax"),
    ),
    "period": _versions(
        "downtime_periods",
        started=parse_utc_timestamp("startedAt"),
        ended=parse_utc_timestamp("endedAt"),
    ),
}

# CTEs that statements can reference by name. Each depends only on those defined before it.
SHARED_CTES = {
    **{f"{name}_versions": query for name, query in _VERSION_QUERIES.items()},
    **{f"current_{name}s": newest(f"{name}_versions") for name in _VERSION_QUERIES},
    "timed_readings": f"""
        SELECT id, {parse_local_timestamp("r.timestamp")} AS clock, {parse_utc_timestamp("r.timestamp")} AS moment,
            {finite_or_null("energy")} AS kwh, {finite_or_null("power")} AS kw
        FROM meter_readings r""",
    "socket_sites": """
        SELECT s.id AS evseId, upper(s.currentType) AS current_type, c.id AS charger_id, c.name AS charger_name,
            c.partner.id AS owner_id, l.id AS location_id, l.country
        FROM current_sockets s
        LEFT JOIN current_chargers c ON c.id = s.charge_point_id
        LEFT JOIN current_locations l ON l.id = c.locationId""",
    "judged_pages": """
        SELECT *, coalesce(http_status = 200 AND TRY(json_type(body)) = 'OBJECT', false) AS good FROM api_pages""",
    "page_entries": """
        SELECT * FROM (
            SELECT page_id, pull_id, endpoint, parent_ref, fetched_at, unnest(entries) AS record,
                generate_subscripts(entries, 1)::INT AS record_no
            FROM (SELECT *, json_extract(CASE WHEN good THEN body END, '$.data[*]') AS entries FROM judged_pages))
        WHERE json_type(record) = 'OBJECT'""",
}


def build_statement(query: str, **extra_ctes: str) -> str:
    """Prepend a WITH clause containing the shared and extra CTEs that the query depends on, if any."""
    required_ctes: list[str] = []
    for name, definition in reversed({**SHARED_CTES, **extra_ctes}.items()):
        if any(re.search(rf"\b{name}\b", text) for text in (query, *required_ctes)):
            required_ctes.insert(0, f"{name} AS ({definition})")
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + "\n" + query
        if required_ctes
        else query
    )
