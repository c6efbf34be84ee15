"""Feed definitions for a charging platform: schemas and API endpoint behavior."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class Feed:
    """The schema and API settings for one record type.

    name: the name of its Parquet table.
    endpoint: the API endpoint that serves it.
    fields: its fields as DDL. Timestamps and fields whose JSON type varies are read as strings.
    parent_key: for a child endpoint, the column that holds the parent id, which the API records omit.
    stops_when_empty: whether an empty page ends pagination, regardless of its cursor.
    incremental: whether the endpoint can filter by update time.
    first_cursor: the cursor to send for the first page, if any.
    versioned: whether records have an id and are sent again when they change.
    lifted: a nested object whose fields are promoted to the top level. Top-level fields take precedence.
    further: additional, undeclared fields to read; see `with_further`.
    """

    name: str
    endpoint: str
    fields: str
    parent_key: str | None = None
    stops_when_empty: bool = False
    incremental: bool = False
    first_cursor: str | None = "null"
    versioned: bool = True
    lifted: str | None = None
    further: tuple[StructField, ...] = field(default=(), compare=False)

    def with_further(self, columns: Iterable[StructField]) -> Feed:
        """Return this feed with an extra field of each column's exact name and type, null where missing.

        Skips declared fields, which the jobs handle, and fields in `EXCLUDED_FIELDS`.
        """
        if not (columns := list(columns)):
            return self
        reserved = {
            name.lower()
            for name in (
                *StructType.fromDDL(self.table_schema).names,
                "page_id",
                "record_no",
            )
        }
        excluded = EXCLUDED_FIELDS.get(self.name, "").split()
        return replace(
            self,
            further=tuple(
                c
                for c in columns
                if c.name.lower() not in reserved and c.name not in excluded
            ),
        )

    @property
    def record_schema(self) -> str:
        """The DDL schema of a record as returned by the API."""
        return (
            f"id BIGINT, {self.fields}, lastUpdatedAt STRING"
            if self.versioned
            else self.fields
        )

    @property
    def table_schema(self) -> str:
        """The DDL schema of the feed's Parquet table."""
        parent_fields = [f"{self.parent_key} BIGINT"] if self.parent_key else []
        arrival_fields = ["fetched_at TIMESTAMP_NTZ"] if self.versioned else []
        return ", ".join([self.record_schema, *parent_fields, *arrival_fields])


_TRANSLATIONS_TYPE = "ARRAY<STRUCT<locale: STRING, translation: STRING>>"

PARTNERS = Feed(
    "partners",
    "partners",
    "name STRING, vatNo STRING, contactPerson STRING, monthlyPlatformFee DOUBLE",
    stops_when_empty=True,
)
USER_GROUPS = Feed("user_groups", "user_groups", "name STRING, partnerId BIGINT")
LOCATIONS = Feed(
    "locations",
    "locations",
    f"country STRING, name {_TRANSLATIONS_TYPE}, address {_TRANSLATIONS_TYPE}, "
    "geoposition STRUCT<latitude: DOUBLE, longitude: DOUBLE>, description STRING",
)
CHARGE_POINTS = Feed(
    "charge_points",
    "charge_points",
    "name STRING, type STRING, locationId BIGINT, status STRING, networkStatus STRING, hardwareStatus STRING, "
    "integratedAt STRING, partner STRUCT<id: BIGINT>, network STRING",
)
EVSES = Feed(
    "evses",
    "evses",
    "currentType STRING, powerOptions STRUCT<maxPower: STRING>, physicalReference STRING, status STRING, "
    "hardwareStatus STRING, allowsReservation BOOLEAN",
    parent_key="charge_point_id",
)
USERS = Feed(
    "app_users",
    "users",
    "firstName STRING, lastName STRING, emailVerified STRING, receiveNewsAndPromotions BOOLEAN, "
    "createdAt STRING, status STRING, userGroupIds ARRAY<BIGINT>, requirePasswordReset BOOLEAN",
)
AUTHORIZATIONS = Feed(
    "authorizations",
    "authorizations",
    "userId BIGINT, idTagUid STRING, chargePointId STRING, evseId STRING, rejectionReason STRING, source STRING, "
    "roaming STRUCT<platformId: BIGINT, platformRoleId: BIGINT, platformRole: STRING, sessionIds: ARRAY<STRING>, "
    "reference: STRING, emsp: STRING>, createdAt STRING",
    stops_when_empty=True,
    incremental=True,
    lifted="roaming",
)
SESSIONS = Feed(
    "charging_sessions",
    "sessions",
    "evseId BIGINT, userId BIGINT, authorizationId BIGINT, extendingSessionId BIGINT, status STRING, "
    "startedAt STRING, stoppedAt STRING, energy DOUBLE, amount DOUBLE, totalAmount STRUCT<withoutTax: DOUBLE>, "
    "paymentType STRING",
    stops_when_empty=True,
    incremental=True,
)
READINGS = Feed(
    "meter_readings",
    "consumption",
    "timestamp STRING, energy DOUBLE, power DOUBLE",
    parent_key="id",
    versioned=False,
)
DOWNTIME = Feed(
    "downtime_periods",
    "downtime",
    "evseId BIGINT, type STRING, startedAt STRING, endedAt STRING, entryMode STRING",
    stops_when_empty=True,
    incremental=True,
    first_cursor=None,
)

FEEDS = (
    PARTNERS,
    USER_GROUPS,
    LOCATIONS,
    CHARGE_POINTS,
    EVSES,
    USERS,
    AUTHORIZATIONS,
    SESSIONS,
    READINGS,
    DOWNTIME,
)
LIST_FEEDS = tuple(feed for feed in FEEDS if not feed.parent_key)
PARENT_FEEDS = {EVSES: CHARGE_POINTS, READINGS: SESSIONS}

# API fields excluded from the warehouse even if a table has a matching column, keyed by feed name.
EXCLUDED_FIELDS = {
    "partners": "regNo postcode faultNotificationsEmail options corporateBilling externalId operatorId",
    "user_groups": "description",
    "locations": "status shortDescription additionalDescription streetAddress postCode workingHours "
    "roamingOperatorId tags facilities",
    "charge_points": "networkType capabilities security user usesRenewableEnergy chargingZoneId managedByOperator "
    "monitoringEnabled autoRecoveryEnabled communicationMode displayTariffAndCosts enableAutoFaultRecovery "
    "autoStartWithoutAuthorization disableAutoStartEmulation tags uptimeTrackingEnabled uptimeTrackingActivatedAt "
    "modelId createdAt",
    "evses": "networkId bookingEnabled roamingOperatorId createdAt tariffGroupId label",
    "app_users": "middleName postCode address vehicleNo personal_id skipPreAuthorization subscriptionId externalId "
    "createdBy options termsAndPoliciesIdsWithConsent",
    "authorizations": "platformId platformRoleId platformRole sessionIds",
    "charging_sessions": "chargePointId connectorId reason powerKw tax currency nonBillableEnergy paymentMethodId "
    "terminalId paymentStatus idTagLabel reimbursementEligibility tariffSnapshotId electricityCost externalSessionId "
    "evsePhysicalReference paymentStatusUpdatedAt receiptId energyConsumption billingStatus power socPercent idTag",
    "downtime_periods": "chargePointId locationId statuses",
}

STATUS_CODES_SCHEMA = "id BIGINT, dictionary STRING, source_status STRING, source_entity BIGINT, source_name STRING"

# One raw API response as landed, before parsing.
PAGE_SCHEMA = (
    "page_id BIGINT, pull_id BIGINT, endpoint STRING, parent_ref STRING, request_cursor STRING, "
    "http_status INT, body STRING, fetched_at TIMESTAMP_NTZ"
)
