"""DuckDB reference queries that define the expected output of the exact (non-approximate) reports."""

from __future__ import annotations

from wattshed.sql import daily_rows_sql, minutes, month, seconds, build_statement


def _interval_islands_sql(table: str, partition_by: str) -> str:
    """Build a gaps-and-islands query that gives contiguous ``started``/``ended`` intervals the same ``island``."""
    return f"""
        SELECT *, sum(opens) OVER (PARTITION BY {partition_by} ORDER BY started) AS island FROM (
            SELECT *, coalesce(started > max(ended) OVER (
                PARTITION BY {partition_by} ORDER BY started
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens
            FROM {table})"""


def _time_buckets_sql(start: str, end: str, unit: str) -> str:
    return f"unnest(range(date_trunc('{unit}', {start})::TIMESTAMP, {end}, INTERVAL 1 {unit}))"


_OUTAGE_CTES = {
    "outages": """
        SELECT * FROM (
            SELECT id, evseId, started, coalesce(ended, TIMESTAMP '2024-05-01') AS ended, p.ended IS NULL AS is_open
            FROM current_periods p WHERE type = 'downtime' AND evseId <> 0)
        WHERE ended > started""",
    "incidents": f"""
        SELECT evseId, min(started) AS started, max(ended) AS ended, count(*) AS outage_count,
            bool_or(is_open) AS is_open
        FROM ({_interval_islands_sql("outages", "evseId")}) GROUP BY evseId, island""",
}

LOCATION_DAILY_ENERGY = build_statement(f"""
    SELECT *, sum(energy_kwh) OVER (
        PARTITION BY location_id ORDER BY id_day
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS energy_kwh_7d
    FROM (
        SELECT location_id, id_day, count(*) AS session_count, coalesce(sum(total_duration_min), 0) AS duration_min,
            coalesce(sum(total_energy_kwh), 0) AS energy_kwh
        FROM ({daily_rows_sql("(FROM current_sessions WHERE updated > '2022-01-01')")}) d
        JOIN current_sessions s ON s.id = d.session_id JOIN socket_sites USING (evseId)
        WHERE location_id IS NOT NULL GROUP BY ALL)""")

ENERGY_ROLLUP = build_statement("""
    SELECT (3 - grouping(c) - grouping(t) - grouping(m))::INT AS depth, coalesce(c, 'all') AS country,
        coalesce(t, 'all') AS current_type, coalesce(m, 'all') AS start_month, count(*) AS session_count,
        count(DISTINCT nullif(userId, 0)) AS user_count, coalesce(sum(wh / 1000), 0) AS energy_kwh
    FROM (
        SELECT coalesce(country, 'unknown') AS c, coalesce(current_type, 'unknown') AS t,
            strftime(start_clock, '%Y-%m') AS m, userId, wh
        FROM current_sessions LEFT JOIN socket_sites USING (evseId) WHERE started IS NOT NULL)
    GROUP BY ROLLUP (c, t, m) HAVING count(*) > 0""")

HOURLY_LOAD_CURVE = build_statement(f"""
    SELECT coalesce(country, 'unknown') AS country, hour_start, count(*) AS session_count,
        sum(wh / 1000 * {seconds("greatest(started, hour_start)", "least(stopped, hour_start + INTERVAL 1 HOUR)")}
            / {seconds("started", "stopped")}) AS energy_kwh
    FROM (
        SELECT *, {_time_buckets_sql("started", "stopped", "hour")} AS hour_start
        FROM current_sessions LEFT JOIN socket_sites USING (evseId) WHERE stopped > started AND wh >= 0)
    GROUP BY 1, 2""")

TOP_CHARGERS_BY_COUNTRY = build_statement(f"""
    SELECT country, month_start,
        row_number() OVER (PARTITION BY country, month_start ORDER BY round(wh) DESC, charger_id)::INT AS place,
        charger_id AS charger_source_id, charger_name, wh / 1000 AS energy_kwh,
        wh / sum(wh) OVER (PARTITION BY country, month_start) AS energy_share
    FROM (
        SELECT country, {month("start_clock")} AS month_start, charger_id, charger_name, sum(wh) AS wh
        FROM current_sessions JOIN socket_sites USING (evseId)
        WHERE started IS NOT NULL AND wh > 0 AND country IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10""")

PARTNER_MONTHLY_REVENUE = build_statement(f"""
    SELECT p.id AS partner_id, {month("stop_clock")} AS month_start, vatNo AS vat_number, count(*) AS session_count,
        count(*) - count(price) AS unpriced_count, coalesce(sum(wh / 1000), 0) AS energy_kwh,
        coalesce(sum(price), 0) AS gross_revenue, coalesce(sum(net_price), 0) AS net_revenue
    FROM current_sessions LEFT JOIN socket_sites USING (evseId) LEFT JOIN current_partners p ON p.id = owner_id
    WHERE stopped IS NOT NULL GROUP BY ALL""")

USER_GROUP_MONTHLY_USAGE = build_statement(
    f"""
    SELECT group_id, {month("start_clock")} AS month_start, g.name AS group_name, member_count,
        count(DISTINCT userId) AS active_members, count(*) AS session_count,
        coalesce(sum(wh / 1000), 0) AS energy_kwh, coalesce(sum(price), 0) AS total_price
    FROM current_sessions JOIN members USING (userId) JOIN current_groups g ON g.id = group_id
    WHERE started IS NOT NULL GROUP BY ALL""",
    members="""
        SELECT *, count(*) OVER (PARTITION BY group_id) AS member_count
        FROM (SELECT DISTINCT id AS userId, unnest(userGroupIds) AS group_id FROM current_users)""",
)

ROAMING_SETTLEMENT = build_statement(f"""
    SELECT roaming.platformId AS platform_id, {month("stopped")} AS month_start, count(*) AS session_count,
        count(DISTINCT nullif(idTagUid, '')) AS card_count, count(nullif(rejectionReason, '')) AS refused_count,
        coalesce(sum(wh / 1000), 0) AS energy_kwh, coalesce(sum(price), 0) AS total_price
    FROM current_sessions s JOIN current_authorizations a ON a.id = s.authorizationId
    WHERE stopped IS NOT NULL AND roaming.platformId IS NOT NULL GROUP BY ALL""")

USER_COHORT_RETENTION = build_statement(
    """
    SELECT cohort_month, date_diff('month', cohort_month, started::DATE)::INT AS months_since, cohort_size,
        count(DISTINCT userId) AS active_users, count(DISTINCT userId) / cohort_size AS retention
    FROM current_sessions JOIN cohorts USING (userId) WHERE started >= cohort_month GROUP BY 1, 2, 3""",
    cohorts=f"""
        SELECT id AS userId, {month("created")} AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM current_users""",
)

SOCKET_DAILY_UTILIZATION = build_statement(
    f"""
    SELECT evseId AS evse_id, midnight::DATE AS id_day, sum(sessions)::BIGINT AS session_count,
        sum(length) AS occupied_minutes, sum(length) / 1440 AS utilization
    FROM (
        SELECT evseId, midnight, count(*) AS sessions, {minutes("min(started)", "max(ended)")} AS length
        FROM ({_interval_islands_sql("pieces", "evseId, midnight")}) GROUP BY evseId, midnight, island)
    GROUP BY ALL""",
    pieces=f"""
        SELECT evseId, midnight, greatest(started, midnight) AS started,
            least(stopped, midnight + INTERVAL 1 DAY) AS ended
        FROM (
            SELECT *, {_time_buckets_sql("started", "stopped", "day")} AS midnight
            FROM current_sessions WHERE stopped > started AND evseId IN (SELECT id FROM evses))""",
)

LOCATION_PEAK_CONCURRENCY = build_statement(
    """
    SELECT location_id, socket_count, max(active) AS peak_sessions,
        first(moment ORDER BY active DESC, moment) AS peak_at,
        coalesce(sum(length) FILTER (active >= socket_count), 0) AS full_minutes
    FROM levels JOIN (SELECT location_id, count(*) AS socket_count FROM socket_sites GROUP BY ALL) USING (location_id)
    GROUP BY ALL""",
    levels=f"""
        SELECT location_id, moment, (sum(sum(change)) OVER timeline)::BIGINT AS active,
            {minutes("moment", "lead(moment) OVER timeline")} AS length
        FROM (
            SELECT location_id, unnest([started, stopped]) AS moment, unnest([1, -1]) AS change
            FROM current_sessions JOIN socket_sites USING (evseId) WHERE stopped > started)
        GROUP BY location_id, moment WINDOW timeline AS (PARTITION BY location_id ORDER BY moment)""",
)

SESSION_IDLE_TIME = build_statement(f"""
    SELECT id AS session_id, kwh AS peak_kwh, moment AS charged_at, {minutes("started", "moment")} AS charging_minutes,
        {minutes("moment", "stopped")} AS idle_minutes
    FROM current_sessions JOIN timed_readings USING (id)
    WHERE stopped > started AND kwh IS NOT NULL AND moment BETWEEN started AND stopped
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY kwh DESC, moment) = 1""")

CHARGER_STATUS_AT_SESSION_START = build_statement(
    """
    SELECT s.id AS session_id, e.charge_point_id AS charger_source_id, v.updated AS version_at,
        v.partner.id AS partner_source_id, lower(v.networkStatus) AS status_connectivity,
        lower(v.hardwareStatus) AS status_hardware
    FROM current_sessions s
    LEFT JOIN current_sockets e ON e.id = s.evseId
    LEFT JOIN charger_versions v ON v.id = e.charge_point_id AND v.updated <= s.started
    WHERE s.started IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY v.updated DESC, v.fetched_at DESC) = 1"""
)

SESSION_EXTENSION_CHAINS = build_statement(
    """
    SELECT id AS session_id, root AS root_session_id, depth,
        CASE WHEN root IS NOT NULL THEN count(*) OVER stay END AS stay_sessions,
        CASE WHEN root IS NOT NULL THEN coalesce(sum(wh / 1000) OVER stay, 0) END AS stay_energy_kwh,
        root IS NULL AS in_loop
    FROM current_sessions LEFT JOIN descendants USING (id) WINDOW stay AS (PARTITION BY root)""",
    descendants="""
        SELECT id, id AS root, 0 AS depth FROM current_sessions
        WHERE (nullif(extendingSessionId, 0) IN (SELECT id FROM charging_sessions)) IS NOT TRUE
        UNION ALL
        SELECT s.id, d.root, d.depth + 1 FROM descendants d
        JOIN current_sessions s ON nullif(s.extendingSessionId, 0) = d.id""",
)

NEAREST_ALTERNATIVE_LOCATIONS = build_statement(
    """
    SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY distance_m, alternative_id)::INT AS place,
        alternative_id, distance_m
    FROM (
        SELECT a.id AS location_id, b.id AS alternative_id,
            round(2 * 6371000 * asin(least(1, sqrt(pow(sin((b.north - a.north) / 2), 2)
                + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2)))))::BIGINT AS distance_m
        FROM places a JOIN places b ON a.id <> b.id)
    WHERE distance_m <= 5000 QUALIFY place <= 3""",
    places="""
        SELECT id, radians(geoposition.latitude) AS north, radians(geoposition.longitude) AS east FROM current_locations
        WHERE geoposition.latitude BETWEEN -90 AND 90 AND geoposition.longitude BETWEEN -180 AND 180""",
)

MERGED_OUTAGES = build_statement(
    f"""
    SELECT evseId AS evse_id, started AS started_at, ended AS ended_at, {minutes("started", "ended")} AS down_minutes,
        outage_count, is_open,
        {minutes("lag(ended) OVER (PARTITION BY evseId ORDER BY started)", "started")} AS minutes_since_previous
    FROM incidents""",
    **_OUTAGE_CTES,
)

DOWNTIME_DAILY_MINUTES = build_statement(
    f"""
    SELECT id AS downtime_id, midnight::DATE AS id_day, (midnight::DATE - started::DATE + 1)::INT AS day_no,
        evseId AS evse_id,
        round({minutes("greatest(started, midnight)", "least(ended, midnight + INTERVAL 1 DAY)")}, 2) AS down_minutes
    FROM (
        SELECT *, {_time_buckets_sql("started", "ended + INTERVAL 1 MICROSECOND", "day")} AS midnight
        FROM (SELECT min(id) AS id, evseId, started, ended FROM outages GROUP BY ALL)
        WHERE evseId IN (SELECT id FROM evses))""",
    **_OUTAGE_CTES,
)

SOCKET_MONTHLY_AVAILABILITY = build_statement(
    f"""
    SELECT id AS evse_id, opening::DATE AS month_start,
        coalesce(sum({minutes("greatest(started, opening)", "least(ended, closing)")}) FILTER (evseId IS NOT NULL), 0)
            AS down_minutes,
        1 - down_minutes / {minutes("opening", "closing")} AS availability,
        count(*) FILTER (started >= opening) AS incident_count,
        avg({minutes("started", "ended")}) FILTER (started >= opening) AS mean_repair_minutes
    FROM (
        SELECT *, opening + INTERVAL 1 MONTH AS closing
        FROM (SELECT id, {_time_buckets_sql("DATE '2023-12-01'", "TIMESTAMP '2024-05-01'", "month")} AS opening
            FROM current_sockets))
    LEFT JOIN incidents ON evseId = id AND started < closing AND ended > opening
    GROUP BY id, opening, closing""",
    **_OUTAGE_CTES,
)

CHARGER_FULL_OUTAGES = build_statement(
    f"""
    SELECT b.charge_point_id AS charger_source_id, b.started AS started_at, min(i.ended) AS ended_at,
        {minutes("b.started", "min(i.ended)")} AS down_minutes, count(*) AS socket_count
    FROM (SELECT DISTINCT charge_point_id, started FROM charger_incidents) b
    JOIN charger_incidents i ON i.charge_point_id = b.charge_point_id AND i.started <= b.started AND i.ended > b.started
    GROUP BY b.charge_point_id, b.started
    HAVING count(*) = (SELECT count(*) FROM current_sockets s WHERE s.charge_point_id = b.charge_point_id)""",
    **_OUTAGE_CTES,
    charger_incidents="""
        SELECT charge_point_id, started, ended FROM incidents JOIN current_sockets ON id = evseId
        WHERE charge_point_id IN (SELECT id FROM charge_points)""",
)

SESSIONS_DURING_DOWNTIME = build_statement(
    f"""
    SELECT s.id AS session_id, o.id AS downtime_id, evseId AS evse_id,
        {seconds("greatest(s.started, o.started)", "least(s.stopped, o.ended)")} AS overlap_seconds,
        s.started >= o.started AS began_while_down
    FROM current_sessions s JOIN outages o USING (evseId) WHERE s.stopped > s.started AND overlap_seconds > 0""",
    **_OUTAGE_CTES,
)

AUTHORIZATION_FUNNEL = build_statement(
    """
    SELECT id_day, channel, count(*) AS attempt_count, count(reason) AS refused_count,
        count(*) FILTER (reason IS NULL AND id IN (SELECT authorizationId FROM current_sessions)) AS started_count,
        count(*) FILTER (reason IS NULL AND id IN (SELECT authorizationId FROM current_sessions WHERE wh > 0))
            AS charged_count,
        first(reason ORDER BY frequency DESC, reason) FILTER (reason IS NOT NULL) AS top_reason
    FROM requests GROUP BY id_day, channel""",
    requests="""
        SELECT id, created::DATE AS id_day, coalesce(lower(source), 'unknown') AS channel,
            lower(nullif(rejectionReason, '')) AS reason,
            count(*) OVER (PARTITION BY id_day, channel, reason) AS frequency
        FROM current_authorizations WHERE created IS NOT NULL""",
)

CARD_REJECTION_BURSTS = build_statement(
    f"""
    SELECT card_id, min(started) AS started_at, max(started) AS ended_at, count(*) AS refusal_count,
        count(DISTINCT reason) AS reason_count
    FROM ({_interval_islands_sql("refusals", "card_id")}) GROUP BY card_id, island HAVING count(*) >= 3""",
    refusals="""
        SELECT upper(idTagUid) AS card_id, lower(rejectionReason) AS reason, created AS started,
            created + INTERVAL 600 SECOND AS ended
        FROM current_authorizations WHERE created IS NOT NULL AND rejectionReason <> '' AND idTagUid <> ''""",
)

SHARED_CARD_USER_CLUSTERS = build_statement(
    """
    SELECT user_id, cluster_id, user_count, card_count FROM clusters JOIN (
        SELECT cluster_id, count(DISTINCT user_id) AS user_count, count(DISTINCT card) AS card_count
        FROM clusters JOIN uses USING (user_id) GROUP BY cluster_id
    ) USING (cluster_id)""",
    uses="""
        SELECT DISTINCT userId AS user_id, upper(idTagUid) AS card FROM current_authorizations
        WHERE userId <> 0 AND idTagUid <> ''""",
    # Seed the recursion with users who have the lowest ID on all their cards; only they can be a cluster's minimum.
    reached="""
        SELECT user_id AS origin, card FROM (SELECT *, min(user_id) OVER (PARTITION BY card) AS lowest FROM uses)
        QUALIFY user_id = min(lowest) OVER (PARTITION BY user_id)
        UNION
        SELECT origin, other.card FROM reached JOIN uses USING (card) JOIN uses other USING (user_id)""",
    clusters="SELECT user_id, min(origin) AS cluster_id FROM reached JOIN uses USING (card) GROUP BY user_id",
)
