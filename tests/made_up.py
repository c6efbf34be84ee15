"""Builders for small test feeds. All names, cards and malformed values are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.sources import catalog
from wattshed.warehouse.tables import TABLES

SYSTEM_IDS = {"PLATFORM_A": 3, "PLATFORM_B": 7}
STATUS_CODES = [
    dict(
        id=10 * entity + n,
        dictionary=dictionary,
        source_status=status,
        source_entity=entity,
        source_name=name,
    )
    for table in TABLES
    for dictionary in table.statuses.values()
    for name, entity in SYSTEM_IDS.items()
    for n, status in enumerate(
        ["Active", "ACTIVE", "failed", *([None] if "hardware" in dictionary else [])]
    )
]
SCHEMAS = {
    **{feed.name: feed.table_schema for feed in catalog.FEEDS},
    "status_codes": catalog.STATUS_CODES_SCHEMA,
    "api_pages": catalog.PAGE_SCHEMA,
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def write_feeds(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to `folder` and return its path. Omitted tables are empty, except for default status codes."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            {"status_codes": STATUS_CODES, **tables}.get(name, []),
        )
    return str(folder)


def record(
    source_id: int, updated: str = "2024-03-10", fetched: str | None = None, **fields
) -> dict:
    """Build a record version updated at noon on `updated` and fetched on `fetched` (the same date by default)."""
    fetched_at = datetime.fromisoformat(fetched or updated) + timedelta(hours=13)
    return {
        "id": source_id,
        "lastUpdatedAt": f"{updated}T12:00:00Z",
        "fetched_at": fetched_at,
        **fields,
    }


def page(
    page_id: int,
    endpoint: str,
    body: str | list | None,
    next_cursor: str | None = None,
    **columns,
) -> dict:
    """Build a landed API page. If `body` is a list, wrap it in a JSON response envelope."""
    if isinstance(body, list):
        body = json.dumps({"data": body, "meta": {"next_cursor": next_cursor}})
    defaults = {
        "pull_id": 1,
        "http_status": 200,
        "fetched_at": datetime(2024, 3, 1) + timedelta(hours=page_id),
    }
    return {
        "page_id": page_id,
        "endpoint": endpoint,
        "body": body,
        **defaults,
        **columns,
    }


def to_api_record(row: dict, *excluded_fields: str) -> dict:
    """Convert a feed row to an API record. NaN and infinity become null because JSON cannot represent them."""
    serialized = json.dumps(
        {
            name: value
            for name, value in row.items()
            if name not in ("fetched_at", *excluded_fields)
        }
    )
    return json.loads(serialized, parse_constant=lambda _: None)


class _EdgeCaseFeedGenerator:
    """Samples from small pools of edge-case values so that ties, duplicates and collisions are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.arrivals = iter(self.random.sample(range(100 * 24 * 60), 5000))

    def pick(self, *values):
        return self.random.choice(values)

    def link(self, max_id: int) -> int | None:
        """Return a foreign key up to `max_id`, or a null or orphan key. About a third of the keys are 1."""
        return self.pick(
            None, 0, 999, *[1] * 6, *(self.random.randint(1, max_id) for _ in range(9))
        )

    def loose_link(self, max_id: int) -> str | None:
        template = self.pick(
            "{}",
            "{}",
            "{}.0",
            "{}.7",
            "[{}]",
            "[{}, 2]",
            '["{}"]',
            "[]",
            "",
            "n/a",
            "[{}",
            None,
        )
        return template and template.format(self.link(max_id) or 0)

    def moment(self) -> datetime:
        day = datetime.fromisoformat(
            self.pick(*["2024-03-30"] * 8, "2024-02-28", "2024-04-29", "2021-12-30")
        )
        return day + timedelta(
            hours=self.random.randrange(0, 72, 2), minutes=self.pick(0, 0, 0, 5, 10, 20)
        )

    def text(self, timestamp: datetime) -> str | None:
        if self.random.random() < 0.08:
            return self.pick(
                None,
                "",
                "n/a",
                "2024-02-30T10:00:00Z",
                "2024-03-01",
                "2024-03-01T10:00:00",
            )
        return timestamp.isoformat() + self.pick(
            *["Z"] * 6, "+00:00", "+02:00", "-04:00", ".25Z"
        )

    def period(self, end_field: str) -> dict:
        start = self.moment()
        hours = self.pick(0, 0.01, 0.5, 2, 2, 4, 4, 10, 24, 50, -1, -30, 31 * 24)
        return {
            "startedAt": self.text(start),
            end_field: self.text(start + timedelta(hours=hours)),
        }

    def number(self, *typical_values: float) -> float | None:
        return self.pick(
            None, math.nan, math.inf, 0.0, -typical_values[0], *typical_values * 4
        )

    def status(self) -> str | None:
        return self.pick("active", "ACTIVE", " active", "failed", "finished", "", None)

    def name(self) -> str | None:
        return self.pick("Ana", "ana ", "Zoë\x00\x9f", "\t語\n😀\xa0", "\x07", "", None)

    def translations(self) -> list | None:
        count = self.pick(0, 1, 3)
        entries = [
            {"locale": self.pick("PT", "pt", None), "translation": self.name()}
            for _ in range(count)
        ]
        return self.pick(entries, entries, None)

    def versions(self, num_ids: int, make_fields) -> list[dict]:
        rows = [
            {
                "id": source_id,
                **make_fields(source_id),
                "lastUpdatedAt": self.text(self.moment()),
                "fetched_at": datetime(2024, 1, 15)
                + timedelta(minutes=next(self.arrivals)),
            }
            for source_id in range(1, num_ids + 1)
            for _ in range(self.pick(1, 1, 2, 4))
        ]
        return self.random.sample(rows + rows[::9], len(rows) + len(rows[::9]))

    def location(self, _: int) -> dict:
        nearby_coords = [*[(38.7, -9.1)] * 3, (38.71, -9.1), (38.7, -9.15)]
        latitude, longitude = self.pick(
            *nearby_coords, (0.0, 179.99), (0.0, -179.99), (95.0, 0.0), (math.nan, 1.0)
        )
        return {
            "country": self.pick("PT", "PT", "pt", "ES", None),
            "name": self.translations(),
            "address": self.translations(),
            "geoposition": self.pick(
                *[{"latitude": latitude, "longitude": longitude}] * 9, None
            ),
        }

    def charger(self, source_id: int) -> dict:
        return {
            "name": self.pick(
                *[f"CP-{source_id}"] * 6, f"cp-{source_id}", "shared", "None", None
            ),
            "type": self.pick("public", "private", None),
            "locationId": self.link(6),
            "status": self.status(),
            "networkStatus": self.pick("active", "Active"),
            "hardwareStatus": self.pick(None, None, "failed"),
            "integratedAt": self.text(self.moment()),
            "partner": self.pick({"id": self.link(4)}, {"id": self.link(4)}, None),
            "network": "wlan",
        }

    def socket(self, _: int) -> dict:
        ratings = ("22000", "22000.0", "7400", "0", "22 kW", "1e3")
        return {
            "charge_point_id": self.link(14) or 2,
            "currentType": self.pick("ac", "AC", "dc", None),
            "powerOptions": self.pick(
                *({"maxPower": watts} for watts in ratings), None
            ),
            "physicalReference": self.pick("1", "2", "3", "4", "", None),
            "status": self.status(),
            "hardwareStatus": self.status(),
        }

    def user(self, _: int) -> dict:
        return {
            "firstName": self.name(),
            "lastName": self.name(),
            "emailVerified": self.pick("true", "false", "TRUE", "", None),
            "receiveNewsAndPromotions": self.pick(True, False, None),
            "createdAt": self.text(self.moment()),
            "status": self.status(),
            "userGroupIds": self.pick(
                None, [], *([self.link(4) for _ in range(3)] for _ in range(3))
            ),
        }

    def authorization(self, _: int) -> dict:
        user_id = self.link(40)
        return {
            "userId": user_id,
            "idTagUid": self.pick(
                f"card{user_id}",
                f"CARD{user_id}",
                f"card{user_id}",
                f"card{(user_id or 0) // 4 * 4}",
                "",
                None,
            ),
            "chargePointId": self.loose_link(14),
            "evseId": self.loose_link(24),
            "rejectionReason": self.pick(None, "", "Blocked", "blocked", "expired"),
            "source": self.pick("rfid", "RFID", "app", None),
            "roaming": self.pick(
                None, {"platformId": self.pick(0, 5, None), "reference": self.name()}
            ),
            "createdAt": self.text(
                self.pick(
                    self.moment(),
                    datetime(2024, 3, 30, 10, self.pick(0, 10, 20, 31, 35)),
                )
            ),
        }

    def session(self, source_id: int) -> dict:
        return {
            "evseId": self.link(24),
            "userId": self.link(20),
            "authorizationId": self.link(150),
            "extendingSessionId": self.pick(
                None, None, source_id - 1, source_id - 1, source_id + 1, self.link(120)
            ),
            "status": self.status(),
            **self.period("stoppedAt"),
            "energy": self.number(500.0, 12000.0, 30000.0),
            "amount": self.number(2.5, 10.0),
            "totalAmount": self.pick({"withoutTax": self.number(2.0)}, None),
            "paymentType": self.pick("card", "card", "Card", None),
        }

    def downtime(self, _: int) -> dict:
        period_types = [*["downtime"] * 5, "Downtime", None]
        return {
            "evseId": self.link(24),
            "type": self.pick(*period_types),
            **self.period("endedAt"),
        }

    def reading(self) -> dict:
        return {
            "id": self.link(120) or 2,
            "timestamp": self.text(self.moment()),
            "energy": self.number(0.5, 12.0, 12.1, 29.8),
            "power": self.number(7.0, 22.0),
        }

    def damaged(self, valid_page: dict) -> list[dict]:
        """Simulate the responses landed for one page: usually one success, sometimes duplicates or failures."""
        body = valid_page["body"]
        malformed_bodies = (
            "",
            None,
            "<html>",
            body[:-9],
            body + "x",
            body + body,
            "[]",
            '"text"',
            "{}",
            '{"data": {"id": 1}}',
        )
        failed_page = {
            **valid_page,
            **self.pick(
                {"http_status": 500}, *({"body": text} for text in malformed_bodies)
            ),
        }
        return self.pick(
            *[[valid_page]] * 12,
            [valid_page, valid_page],
            [failed_page, valid_page],
            [failed_page, valid_page],
            [valid_page, failed_page],
            [failed_page],
        )

    def pages(self, tables: dict[str, list[dict]]) -> list[dict]:
        landed = []
        for feed in catalog.LIST_FEEDS:
            for pull_id in range(1, 4):
                records = [to_api_record(row) for row in tables[feed.name][pull_id::3]]
                for offset in range(0, len(records), 8):
                    malformed_records = self.pick(
                        [],
                        [],
                        [None, 7, [1]],
                        [{}],
                        [{"id": "5", "energy": "12", "totalAmount": 3}],
                    )
                    next_cursor = (
                        f"c{offset + 8}"
                        if offset + 8 < len(records)
                        else self.pick(None, "", "c8", "gone")
                    )
                    columns = {
                        "pull_id": pull_id,
                        "request_cursor": f"c{offset}" if offset else None,
                    }
                    landed += self.damaged(
                        page(
                            0,
                            feed.endpoint,
                            malformed_records + records[offset : offset + 8],
                            next_cursor,
                            **columns,
                        )
                    )
        for feed in (catalog.EVSES, catalog.READINGS):
            for parent_id in sorted(
                {row[feed.parent_key] for row in tables[feed.name]}
            ):
                records = [
                    to_api_record(row, feed.parent_key)
                    for row in tables[feed.name]
                    if row[feed.parent_key] == parent_id
                ]
                landed += self.damaged(
                    page(
                        0,
                        feed.endpoint,
                        records,
                        pull_id=parent_id,
                        parent_ref=str(parent_id),
                    )
                )
        start = datetime(2024, 3, 1)
        return [
            {**row, "page_id": n, "fetched_at": start + timedelta(minutes=20 * n)}
            for n, row in enumerate(landed)
        ]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate all feed tables with many nulls, duplicates, ties, unparseable values and hot keys."""
    generator = _EdgeCaseFeedGenerator(seed)
    tables = {
        "partners": generator.versions(
            4,
            lambda _: {
                "name": generator.name(),
                "vatNo": generator.name(),
                "contactPerson": generator.name(),
            },
        ),
        "user_groups": generator.versions(4, lambda _: {"name": generator.name()}),
        "locations": generator.versions(16, generator.location),
        "charge_points": generator.versions(14, generator.charger),
        "evses": generator.versions(24, generator.socket),
        "app_users": generator.versions(20, generator.user),
        "authorizations": generator.versions(150, generator.authorization),
        "charging_sessions": generator.versions(120, generator.session),
        "downtime_periods": generator.versions(80, generator.downtime),
        "meter_readings": [
            row
            for _ in range(700)
            for row in [generator.reading()] * generator.pick(1, 1, 1, 2)
        ],
    }
    return {**tables, "api_pages": generator.pages(tables)}
