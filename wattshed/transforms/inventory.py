"""Transforms for locations, chargers and sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.text import localized_text, socket_key
from wattshed.functions.times import instant
from wattshed.functions.values import (
    decimal_number,
    finite_or_null,
    nested_field,
    to_kilo,
)
from wattshed.operators.columns import reshape
from wattshed.operators.lookups import lookup
from wattshed.operators.versions import latest_per_key


def clean_locations(locations: DataFrame) -> DataFrame:
    """Select the name (``local``) and address in the country's language, and flatten the coordinates."""
    derived = locations.withColumns(
        {
            "local": localized_text("name", "country"),
            "address": localized_text("address", "country"),
            "latitude": finite_or_null(nested_field("geoposition", "latitude")),
            "longitude": finite_or_null(nested_field("geoposition", "longitude")),
        }
    )
    return reshape(
        derived,
        {"id": "source_id"},
        drop=["name", "geoposition", "description", "lastUpdatedAt"],
    )


def clean_chargers(charge_points: DataFrame) -> DataFrame:
    """Use the name as the ``charger_id`` key and replace the uplink in ``network`` with the access type."""
    renames = {
        "id": "source_id",
        "name": "charger_id",
        "type": "network",
        "locationId": "local",
        "networkStatus": "status_connectivity",
        "hardwareStatus": "status_hardware",
    }
    derived = charge_points.withColumns(
        {
            "partner": nested_field("partner", "id"),
            "start_operation_date": instant("integratedAt"),
        }
    )
    return reshape(derived, renames, drop=["network", "integratedAt", "lastUpdatedAt"])


def clean_sockets(evses: DataFrame) -> DataFrame:
    """Map EVSEs to sockets, with the uppercased current type as ``type`` and ``max_power`` in kW."""
    renames = {
        "id": "source_id",
        "charge_point_id": "charge_point_source_id",
        "physicalReference": "physical_reference",
        "hardwareStatus": "status_hardware",
    }
    watts = decimal_number(nested_field("powerOptions", "maxPower"))
    derived = evses.withColumns(
        {"type": F.upper("currentType"), "max_power": to_kilo(watts)}
    )
    return reshape(
        derived,
        renames,
        drop=["currentType", "powerOptions", "allowsReservation", "lastUpdatedAt"],
    )


def summarize_sockets(sockets: DataFrame) -> DataFrame:
    """Return each charger's socket count (``no_socket``) and highest-power socket (nulls last, lowest id on ties)."""
    sort_key = F.struct(
        F.col("max_power").isNull(),
        -F.col("max_power"),
        "source_id",
        "type",
        "max_power",
    )
    summary = sockets.groupBy("charge_point_source_id").agg(
        F.count("*").alias("no_socket"), F.min(sort_key).alias("strongest")
    )
    return summary.select(
        "charge_point_source_id",
        "no_socket",
        F.col("strongest.source_id").alias("strongest_socket"),
        "strongest.type",
        "strongest.max_power",
    )


def join_socket_summary(chargers: DataFrame, sockets: DataFrame) -> DataFrame:
    """Join chargers to their socket summary, dropping chargers without sockets."""
    summary = summarize_sockets(sockets).withColumnRenamed(
        "charge_point_source_id", "source_id"
    )
    return chargers.join(summary, "source_id")


def deduplicate_chargers(chargers: DataFrame) -> DataFrame:
    """Drop unnamed chargers and deduplicate by name (the natural key), keeping the highest source id."""
    return latest_per_key(
        chargers.dropna(subset=["charger_id"]), ["charger_id"], ["source_id"]
    )


def get_rejected_chargers(chargers: DataFrame) -> DataFrame:
    """Return the chargers dropped by `deduplicate_chargers`, with the rejection ``reason``."""
    rejected = chargers.join(deduplicate_chargers(chargers), "source_id", "left_anti")
    reason = F.when(F.col("charger_id").isNull(), "no_name").otherwise("shared_name")
    return rejected.select("source_id", "charger_id", reason.alias("reason"))


def add_charger_coordinates(chargers: DataFrame, locations: DataFrame) -> DataFrame:
    """Enrich chargers with the coordinates of their location."""
    valid_locations = locations.where(F.col("source_id") != 0)
    return lookup(
        chargers,
        valid_locations.select(
            F.col("source_id").alias("local"), "latitude", "longitude"
        ),
        "local",
    )


def add_socket_keys(sockets: DataFrame, chargers: DataFrame) -> DataFrame:
    """Build the ``socket_id`` key from charger name and socket label, dropping sockets with no matching charger."""
    names = chargers.select(
        F.col("source_id").alias("charge_point_source_id"),
        F.col("charger_id").alias("_name"),
    )
    joined = lookup(sockets, names, "charge_point_source_id", "inner")
    return joined.withColumn(
        "socket_id", socket_key("_name", "physical_reference")
    ).drop("_name")


def deduplicate_sockets(sockets: DataFrame, chargers: DataFrame) -> DataFrame:
    """Deduplicate the given chargers' sockets by ``socket_id``, keeping the highest source id."""
    deduplicated = latest_per_key(
        add_socket_keys(sockets, chargers), ["socket_id"], ["source_id"]
    )
    return deduplicated.withColumn("charger_id", F.col("charge_point_source_id"))
