"""Backfill a streaming job by replaying stored tables as newly arriving data."""

import fnmatch
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, percentile_approx

from jobtide.core import files
from jobtide.core.keyed import join_lookup
from jobtide.sources.inputs import read_input
from jobtide.sources.tables import (
    writer_with_success_marker,
    make_version_name,
    iter_versions,
)
from jobtide.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def replay(
    job: StreamJob,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    only: Column | str = "true",
) -> DataFrame:
    """Run ``job`` over its stored input tables, filtered by ``only``, and return its result.

    Rows not loaded by a previous backfill are split into ``deliveries`` partitions and landed
    unchanged, in arrival order. The job stops after each delivery and resumes from its checkpoint
    for the next, so an interrupted backfill is safe to rerun. Afterwards the job can be started on
    a live landing directory.
    """
    spark = job.spark
    landing_dir = f"{job.folder}/replay/landing"
    pending_moves = defaultdict(list)
    for table in job.inputs:
        staging_path = f"{job.folder}/replay/staging/{table}"
        landing_path = f"{landing_dir}/{table}"
        files.create_directory(spark, landing_path)
        _stage_deliveries(
            read_input(spark, data_dir, table).filter(only),
            staging_path,
            landing_path,
            deliveries,
        )
        for version_number, version_name, path in iter_versions(spark, staging_path):
            for partition in fnmatch.filter(
                files.list_directory(spark, path), "delivery=*"
            ):
                pending_moves[version_number, partition].append(
                    (
                        f"{path}/{partition}",
                        f"{landing_path}/{version_name}-{partition}",
                    )
                )

    # Run once even with no pending moves, as a previous run may have stopped during its last batch.
    for moves in [pending_moves[key] for key in sorted(pending_moves)] or [[]]:
        for source, target in moves:
            files.move_path(spark, source, target)
        job.start(landing_dir).awaitTermination()
    return job.result()


def _stage_deliveries(
    df: DataFrame, staging_path: str, landing_path: str, deliveries: int
) -> None:
    """Write rows not yet staged or landed to a new staging version, partitioned by delivery."""
    spark = df.sparkSession
    order_col = "seq" if "seq" in df.columns else "id"
    staged_paths = [v.path for v in iter_versions(spark, staging_path)]
    if staged_paths:
        existing_df = spark.read.schema(df.schema).parquet(
            landing_path, *staged_paths, recursiveFileLookup=True
        )
        df = join_lookup(
            df, existing_df.select(order_col).distinct(), [order_col], "anti"
        )
    quantiles = [(i + 1) / deliveries for i in range(deliveries)]
    bounds = (df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or [])[
        :-1
    ]
    delivery = sum(((col(order_col) > bound).cast("int") for bound in bounds), lit(0))
    writer_with_success_marker(
        df.withColumn("delivery", format_string("%04d", delivery))
    ).parquet(
        f"{staging_path}/{make_version_name(len(staged_paths))}", partitionBy="delivery"
    )
