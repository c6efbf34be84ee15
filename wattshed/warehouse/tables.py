"""Table definitions for the EV charging warehouse."""

from __future__ import annotations

from wattshed.warehouse.base import TableSpec

_SOURCE_KEY_COLUMNS = ("source_id", "source_system_id")


def _table(
    name: str, columns: str, keys: tuple[str, ...] = _SOURCE_KEY_COLUMNS, **options
) -> TableSpec:
    """Build a table spec with the standard surrogate id, source system and run audit columns."""
    ddl = f"id BIGINT, source_system_id BIGINT, {columns}, created_by_run BIGINT, written_by_run BIGINT"
    return TableSpec(name, ddl, keys, **options)


PARTNERS = _table(
    "partners",
    "source_id BIGINT, name STRING, vat_number STRING, contact_person STRING",
)
LOCATIONS = _table(
    "locations", "source_id BIGINT, local STRING, address STRING, country STRING"
)
CHARGERS = _table(
    "ev_charger",
    "charger_id STRING, source_id BIGINT, network STRING, start_operation_date TIMESTAMP_NTZ, type STRING, "
    "max_power DOUBLE, no_socket BIGINT, latitude DOUBLE, longitude DOUBLE, local BIGINT, partner BIGINT, "
    "status BIGINT, status_connectivity BIGINT, status_hardware BIGINT",
    keys=("charger_id", "source_system_id"),
    foreign_keys={"local": LOCATIONS, "partner": PARTNERS},
    statuses={
        "status": "charger_status",
        "status_connectivity": "charger_connection_status",
        "status_hardware": "charger_hardware_status",
    },
)
SOCKETS = _table(
    "ev_charger_socket",
    "socket_id STRING, source_id BIGINT, charger_id BIGINT, charge_point_source_id BIGINT, type STRING, "
    "max_power DOUBLE, physical_reference STRING, status BIGINT, status_hardware BIGINT",
    keys=("socket_id", "source_system_id"),
    foreign_keys={"charger_id": CHARGERS},
    statuses={
        "status": "charger_socket_status",
        "status_hardware": "charger_socket_hardware_status",
    },
)
USERS = _table(
    "users",
    "source_id BIGINT, first_name STRING, last_name STRING, email_verified BOOLEAN, "
    "receive_news_and_promotions BOOLEAN, created_at TIMESTAMP_NTZ, status BIGINT",
    statuses={"status": "user_status"},
)
USER_GROUPS = _table("user_group", "source_id BIGINT, name STRING")
MEMBERSHIPS = _table(
    "user_group_user",
    "user_id BIGINT, user_group_id BIGINT",
    keys=("user_id", "user_group_id"),
    id_order=("user_id", "user_group_id"),
    foreign_keys={"user_id": USERS, "user_group_id": USER_GROUPS},
    required=("user_id", "user_group_id"),
)
AUTHORIZATIONS = _table(
    "authorizations_history",
    "source_id BIGINT, last_update_date TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, card_id STRING, "
    "rejection_reason STRING, source_type STRING, roaming_reference STRING, roaming_emsp STRING, "
    "charger_id BIGINT, socket_id BIGINT, user_id BIGINT",
    bucket_by="source_id",
    foreign_keys={"charger_id": CHARGERS, "socket_id": SOCKETS, "user_id": USERS},
    cutoff_column="last_update_date",
)
SESSIONS = _table(
    "ev_charger_session",
    "source_id BIGINT, session_id BIGINT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, start_hour STRING, "
    "last_update_date TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, total_duration_min DOUBLE, total_energy_kwh DOUBLE, "
    "total_price DOUBLE, total_price_without_taxes DOUBLE, user_id BIGINT, status BIGINT, socket_id BIGINT, "
    "authorization_id BIGINT",
    bucket_by="source_id",
    foreign_keys={"socket_id": SOCKETS, "authorization_id": AUTHORIZATIONS},
    statuses={"status": "session_status"},
    cutoff_column="last_update_date",
)
SESSION_DAYS = _table(
    "ev_charger_session_daily",
    "sub_session_id STRING, session_serial_id BIGINT, session_id BIGINT, id_day DATE, session_days BIGINT, "
    "total_duration_min DOUBLE, total_energy_kwh DOUBLE",
    keys=("sub_session_id", "session_serial_id"),
    id_order=("session_serial_id", "id_day"),
    bucket_by="session_serial_id",
    foreign_keys={"session_serial_id": SESSIONS},
)
DOWNTIME = _table(
    "socket_downtime",
    "source_id BIGINT, socket_id BIGINT, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, "
    "total_downtime_minutes DOUBLE, total_downtime_seconds DOUBLE",
    bucket_by="source_id",
    foreign_keys={"socket_id": SOCKETS},
    required=("socket_id",),
    cutoff_column="start_date",
)

TABLES = (
    PARTNERS,
    LOCATIONS,
    CHARGERS,
    SOCKETS,
    USERS,
    USER_GROUPS,
    MEMBERSHIPS,
    AUTHORIZATIONS,
    SESSIONS,
    SESSION_DAYS,
    DOWNTIME,
)

# Quarantine tables: records the jobs could not load, retained for manual review.
REJECTED_CHARGERS = _table(
    "ev_charger_reject", "source_id BIGINT, charger_id STRING, reason STRING"
)
DUPLICATE_SOCKETS = _table(
    "ev_charger_socket_duplicate",
    "source_id BIGINT, socket_id STRING, charge_point_source_id BIGINT, key_count BIGINT",
)
QUARANTINED_PAGES = _table(
    "page_quarantine",
    "page_id BIGINT, pull_id BIGINT, endpoint STRING, parent_ref STRING, request_cursor STRING, http_status INT, "
    "body STRING, fetched_at TIMESTAMP_NTZ, reason STRING",
    keys=("page_id", "source_system_id"),
    id_order=("page_id",),
    bucket_by="page_id",
)

# High-water mark for each job and landing folder.
LANDING_BOOKMARKS = _table(
    "landing_bookmark",
    "landing STRING, job STRING, loaded_until TIMESTAMP_NTZ",
    keys=("source_system_id", "landing", "job"),
    id_order=("source_system_id", "landing", "job"),
)
