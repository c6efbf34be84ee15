"""Transforms for charging authorization requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattshed.functions.times import instant
from wattshed.operators.columns import flatten_struct, reshape
from wattshed.operators.lookups import parse_id_column

_FOREIGN_KEY_FIELDS = {
    "charger_id": "chargePointId",
    "socket_id": "evseId",
    "user_id": "userId",
}
# Fields of the roaming struct that are only used to route messages between platforms.
_ROAMING_ROUTING_FIELDS = ("platformId", "platformRoleId", "platformRole", "sessionIds")


def clean_authorizations(authorizations: DataFrame) -> DataFrame:
    """Flatten ``roaming`` into ``roaming_*`` columns and normalize foreign keys to integer ids."""
    renames = {
        "id": "source_id",
        "idTagUid": "card_id",
        "rejectionReason": "rejection_reason",
        "source": "source_type",
    }
    foreign_keys = {
        name: parse_id_column(authorizations, field)
        for name, field in _FOREIGN_KEY_FIELDS.items()
    }
    flattened = flatten_struct(authorizations, "roaming", drop=_ROAMING_ROUTING_FIELDS)
    derived = flattened.withColumns(
        {**foreign_keys, "last_update_date": instant("lastUpdatedAt")}
    )
    return reshape(
        derived,
        renames,
        drop=[*_FOREIGN_KEY_FIELDS.values(), "createdAt", "lastUpdatedAt"],
    )
