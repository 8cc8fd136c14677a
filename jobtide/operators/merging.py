"""Upserts by key: the last write wins and replaces the whole row, including nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from jobtide.core.keyed import get_latest_records
from jobtide.functions.fields import changed_fields, content_struct


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str] = ("id",),
    order_col: str = "seq",
) -> DataFrame:
    """Merge ``updates`` into ``target``; ``action`` marks each row as inserted, replaced or kept.

    Both inputs must have ``order_col``, which is null on target rows that were never updated. Keys
    must not be null. Target rows are joined only to the update keys, so they are not shuffled as
    long as that key set is small enough to broadcast.
    """
    update_versions = updates.groupBy(*keys).agg(F.max(order_col).alias("update_order"))
    unchanged = (
        target.join(update_versions, list(keys), "left")
        .filter(col("update_order").isNull() | (col("update_order") < col(order_col)))
        .select(*target.columns, lit("kept").alias("action"))
    )
    target_versions = target.select(
        *keys, col(order_col).alias("stored_order"), lit(True).alias("known")
    )
    action = when(col("known"), "replaced").otherwise("inserted")
    upserted = (
        get_latest_records(updates, keys, order_col)
        .join(target_versions, list(keys), "left")
        .filter(col("stored_order").isNull() | (col("stored_order") <= col(order_col)))
        .select(*target.columns, action.alias("action"))
    )
    return unchanged.unionByName(upserted)


def with_null_seq(vacancies: DataFrame) -> DataFrame:
    """Add a null ``seq`` to vacancies of unknown arrival order, so any update can replace them."""
    return vacancies.withColumn("seq", lit(None).cast("long"))


def filter_updates_with_id(updates: DataFrame) -> DataFrame:
    """Return the updates that have an id and can therefore be upserted."""
    return updates.filter(col("id").isNotNull())


def filter_updates_without_id(updates: DataFrame) -> DataFrame:
    """Return the updates with a null id, deduplicated by ``seq``."""
    return updates.filter(col("id").isNull()).dropDuplicates(["seq"])


def find_pending_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each ``id`` and its latest update ``seq``, where that is newer than in ``target``."""
    target_versions = target.select("id", col("seq").alias("stored_seq"))
    update_versions = (
        filter_updates_with_id(updates).groupBy("id").agg(F.max("seq").alias("seq"))
    )
    is_newer = col("stored_seq").isNull() | (col("stored_seq") < col("seq"))
    return (
        update_versions.join(target_versions, "id", "left")
        .filter(is_newer)
        .drop("stored_seq")
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Compare two snapshots and return the ``status`` and ``changed_fields`` of each id."""
    old = col("old")
    new = col("new")
    changes = col("changed_fields")
    status = (
        when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(changes == "", "same")
        .otherwise("changed")
    )
    return (
        old_snapshot.select("id", content_struct().alias("old"))
        .join(new_snapshot.select("id", content_struct().alias("new")), "id", "full")
        .withColumn("changed_fields", changed_fields(old, new))
        .select(
            "id",
            status.alias("status"),
            nullif(changes, lit("")).alias("changed_fields"),
        )
    )
