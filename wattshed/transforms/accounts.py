"""Transforms for partners, users and user groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import instant
from wattshed.functions.values import nullable_boolean
from wattshed.operators.columns import reshape


def clean_partners(partners: DataFrame) -> DataFrame:
    """Map partners (companies that own chargers) to the warehouse column names."""
    renames = {
        "id": "source_id",
        "vatNo": "vat_number",
        "contactPerson": "contact_person",
    }
    return reshape(partners, renames, drop=["monthlyPlatformFee", "lastUpdatedAt"])


def clean_user_groups(groups: DataFrame) -> DataFrame:
    """Map user groups (fleets and clubs) to the warehouse column names."""
    return reshape(groups, {"id": "source_id"}, drop=["partnerId", "lastUpdatedAt"])


def clean_users(users: DataFrame) -> DataFrame:
    """Return users with a boolean ``email_verified`` and a UTC ``created_at``. Personal names are not normalized."""
    renames = {
        "id": "source_id",
        "firstName": "first_name",
        "lastName": "last_name",
        "receiveNewsAndPromotions": "receive_news_and_promotions",
    }
    typed = users.withColumns(
        {
            "email_verified": nullable_boolean("emailVerified"),
            "created_at": instant("createdAt"),
        }
    )
    drop_columns = [
        "emailVerified",
        "createdAt",
        "userGroupIds",
        "requirePasswordReset",
        "lastUpdatedAt",
    ]
    return reshape(typed, renames, drop=drop_columns)


def explode_memberships(users: DataFrame) -> DataFrame:
    """Return one (``user_id``, ``user_group_id``) row per distinct group in each user record."""
    group_ids = F.array_distinct(F.array_compact("userGroupIds"))
    return users.select(
        F.col("id").alias("user_id"), F.explode(group_ids).alias("user_group_id")
    )
