"""Build the version history (SCD Type 2) of each vacancy.

Change detection reads an id's updates in order, which a window does in a single task. To limit
skew, hot ids are split into slices of consecutive ``seq``. Each slice is reduced to runs of
identical content, and one summary row per slice is enough to merge runs across slice boundaries.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    size,
    struct,
    when,
)

from jobtide.functions.fields import changed_fields, content_struct
from jobtide.operators.merging import filter_updates_with_id

SLICE_ROWS = 50_000
MAX_SLICES = 1_000


def build_version_history(
    updates: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return one row per vacancy version, with its content and validity range.

    A version is valid from ``from_seq`` until ``to_seq``, where the next one starts. ``saves``
    counts its updates, and ``changed_fields`` lists what differs from the previous version.
    """
    records = filter_updates_with_id(updates).select(
        "id", "seq", content_struct().alias("content")
    )
    slice_number = _slice_number(records, slice_rows)
    runs = _find_run_starts(
        records.dropDuplicates(["id", "seq"]).withColumn("slice", slice_number)
    )
    boundaries = _get_slice_boundaries(runs.filter(col("slice").isNotNull()))

    is_first_run = col("run") == 1
    is_last_run = col("to_seq").isNull()
    carried_saves = coalesce(when(is_last_run, col("carried_saves")), lit(0))
    return (
        runs.join(boundaries, ["id", "slice"], "left")
        .filter(~(is_first_run & col("seam_changes").eqNullSafe("")))
        .select(
            "id",
            (col("run") + coalesce("version_offset", lit(0)))
            .cast("int")
            .alias("version"),
            col("seq").alias("from_seq"),
            coalesce("to_seq", "next_version_seq").alias("to_seq"),
            (col("saves") + carried_saves).alias("saves"),
            coalesce("changes", "seam_changes").alias("changed_fields"),
            "content.*",
        )
    )


def _slice_number(records: DataFrame, slice_rows: int) -> Column:
    """Return the slice number for updates of hot ids, and null for all other updates.

    An unsliced id has at most ``slice_rows`` updates, or at most ``1 / MAX_SLICES`` of all updates.
    """
    id_counts = records.groupBy("id").count().filter(col("count") > slice_rows)
    hot_id_counts = dict(id_counts.orderBy(desc("count"), "id").head(MAX_SLICES))
    if not hot_id_counts:
        return lit(None).cast("int")
    is_hot = col("id").isin(list(hot_id_counts))
    num_slices = min(math.ceil(sum(hot_id_counts.values()) / slice_rows), MAX_SLICES)
    quantiles = percentile_approx("seq", [i / num_slices for i in range(1, num_slices)])
    split_points = records.filter(is_hot).agg(quantiles).first()[0]
    return when(
        is_hot, size(F.filter(lit(split_points), lambda point: point < col("seq")))
    )


def _find_run_starts(records: DataFrame) -> DataFrame:
    """Return the first update of each run of identical content within a slice."""
    slice_window = Window.partitionBy("id", "slice")
    ordered_window = slice_window.orderBy("seq")
    run_starts = records.select(
        "*",
        changed_fields(lag("content").over(ordered_window), col("content")).alias(
            "changes"
        ),
        (row_number().over(ordered_window) - 1).alias("position"),
        count("*").over(slice_window).alias("slice_saves"),
    ).filter(~col("changes").eqNullSafe(""))
    run_end = coalesce(lead("position").over(ordered_window), "slice_saves")
    return run_starts.select(
        "id",
        "slice",
        "seq",
        "content",
        "changes",
        row_number().over(ordered_window).alias("run"),
        lead("seq").over(ordered_window).alias("to_seq"),
        (run_end - col("position")).alias("saves"),
    )


def _get_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return the metadata needed to merge each slice's first and last runs with adjacent slices."""
    id_window = Window.partitionBy("id")
    ordered_window = id_window.orderBy("slice")
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    first_run = col("opening")

    slices = runs.groupBy("id", "slice").agg(
        min_by(struct("seq", "to_seq", "saves", "content"), "seq").alias("opening"),
        max_by("content", "seq").alias("closing"),
        count("*").alias("runs"),
        F.sum("saves").alias("saves"),
    )
    slices = slices.select(
        "*",
        changed_fields(lag("closing").over(ordered_window), first_run["content"]).alias(
            "seam_changes"
        ),
        F.sum("saves").over(ordered_window).alias("end"),
    )

    is_continuation = col("seam_changes").eqNullSafe("")
    slice_start = col("end") - col("saves")

    def version_struct(seq: Column, position: Column) -> Column:
        return struct(seq.alias("seq"), position.alias("position"))

    first_version = when(
        ~is_continuation, version_struct(first_run["seq"], slice_start)
    ).when(
        col("runs") > 1,
        version_struct(first_run["to_seq"], slice_start + first_run["saves"]),
    )
    next_version = F.min(first_version).over(following_window)
    cumulative_versions = F.sum(col("runs") - is_continuation.cast("int")).over(
        ordered_window
    )
    last_run_end = coalesce(next_version["position"], F.sum("saves").over(id_window))
    return slices.select(
        "id",
        "slice",
        "seam_changes",
        (cumulative_versions - col("runs")).alias("version_offset"),
        next_version["seq"].alias("next_version_seq"),
        (last_run_end - col("end")).alias("carried_saves"),
    )
