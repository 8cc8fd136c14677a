"""Jobs that update, diff, import and export the stored vacancy table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobtide.core.keyed import get_latest_records
from jobtide.core.scratch import cached, materialize
from jobtide.functions.fields import flat_content_columns
from jobtide.operators import merging
from jobtide.operators.history import build_version_history
from jobtide.operators.reports import stack_statistics
from jobtide.operators.statistics import STATISTICS, add_tallies, tally, tally_change
from jobtide.schemas import CONTENT_FIELDS, LONG, STRING
from jobtide.sources import documents
from jobtide.sources.inputs import read_dump, read_input
from jobtide.sources.responses import decode_details, select_rejected, select_usable
from jobtide.warehouse import Warehouse


def _read_merge_target(
    warehouse: Warehouse, data_dir: str, version: str | None
) -> DataFrame:
    """Read the merge target: a stored vacancy table ``version`` if given, else the input table."""
    if version is None:
        return merging.with_null_seq(read_input(warehouse.spark, data_dir, "vacancies"))
    target = warehouse.vacancies.with_columns(action=STRING).read(version)
    # A load takes seq from the detail responses, so it is not comparable with the seq of updates.
    update_seq = when(col("action").isNotNull(), col("seq"))
    return target.withColumn("seq", update_seq).drop("action")


def _merge_and_store(
    warehouse: Warehouse, target: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert into ``target`` and store the result, updating the tally if ``target`` has one."""
    tally_table = warehouse.current_tally()
    warehouse.rejected_updates.replace(merging.filter_updates_without_id(updates))
    updates = merging.filter_updates_with_id(updates)
    vacancy_table = warehouse.vacancies.with_columns(action=STRING)
    merged = vacancy_table.replace(merging.upsert(target, updates))
    if tally_table.current_path():
        updated_tally = add_tallies(tally_table.read(), tally_change(target, updates))
        warehouse.current_tally().replace(updated_tally)
    return merged


def upsert_vacancies(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending updates into the vacancy table; the last write replaces the whole record.

    The merge target is the warehouse table if it exists, otherwise the input table.
    Updates without an id are quarantined.
    """
    warehouse = Warehouse(spark, out_dir)
    target = _read_merge_target(warehouse, data_dir, warehouse.vacancies.current_path())
    merged = _merge_and_store(
        warehouse, target, read_input(spark, data_dir, "vacancy_updates")
    )
    return merged.select("id", "action", "seq", *flat_content_columns())


def refresh_stats_after_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored statistics after an upsert and return their before and after values.

    Updates that ``upsert_vacancies`` has not merged yet are merged here. The full table is counted
    only on the first run. Each later merge incrementally updates the tally for the next table
    version, counting only the changed vacancies.
    """
    warehouse = Warehouse(spark, out_dir)
    updates = read_input(spark, data_dir, "vacancy_updates")
    version = warehouse.vacancies.current_path()
    target = _read_merge_target(warehouse, data_dir, version)
    is_merged = (
        version is not None and merging.find_pending_updates(target, updates).isEmpty()
    )
    if version is None or warehouse.current_tally().current_path() is None:
        warehouse.current_tally().replace(tally(target))

    if version is None or not all(
        warehouse.statistic(stat).current_path() for stat in STATISTICS
    ):
        baseline_tally = warehouse.current_tally().read()
        if is_merged:
            previous_version = next(iter(warehouse.vacancies.obsolete_paths()), None)
            baseline_tally = materialize(
                tally(_read_merge_target(warehouse, data_dir, previous_version))
            )
        warehouse.store_statistics(baseline_tally)
    before = stack_statistics(
        {stat: warehouse.statistic(stat).read() for stat in STATISTICS}
    )
    if not is_merged:
        _merge_and_store(warehouse, target, updates)
    after = stack_statistics(
        warehouse.store_statistics(warehouse.current_tally().read())
    )
    return (
        before.withColumnRenamed("count", "count_before")
        .join(
            after.withColumnRenamed("count", "count_after"), ["stat", "keyword"], "full"
        )
        .fillna(0.0)
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored table against the latest fetched records to preview a full reload."""
    fetched = select_usable(decode_details(read_input(spark, data_dir, "raw_details")))
    return merging.diff_snapshots(
        read_input(spark, data_dir, "vacancies"), get_latest_records(fetched, ["id"])
    )


def vacancy_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store each vacancy's full version history, which an upsert does not retain."""
    history = build_version_history(read_input(spark, data_dir, "vacancy_updates"))
    return (
        Warehouse(spark, out_dir).vacancy_history.replace(history).drop(*CONTENT_FIELDS)
    )


def import_vacancy_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    dump: str | None = None,
) -> DataFrame:
    """Import a document-store dump into the vacancy table, keeping the last line for each id.

    Lines are read from the input table, or from the JSON Lines file or directory ``dump`` under
    ``data_dir``. Unusable lines are quarantined with their line numbers.
    """
    warehouse = Warehouse(spark, out_dir)
    if dump is None:
        raw_lines = read_input(spark, data_dir, "vacancy_export")
    else:
        raw_lines = read_dump(spark, f"{data_dir}/{dump}")
    with cached(documents.decode_vacancy_documents(raw_lines)) as lines:
        warehouse.rejected_lines.replace(select_rejected(lines, "line_no", "doc"))
        vacancies = merging.with_null_seq(
            get_latest_records(select_usable(lines, "line_no"), ["id"], "line_no")
        )
        stored_vacancies = warehouse.vacancies.with_columns(line_no=LONG).replace(
            vacancies
        )
    return stored_vacancies.select("id", "line_no", *flat_content_columns())


def export_vacancy_documents(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the vacancy table losslessly as JSON Lines that a document store can import."""
    encoded = documents.encode_vacancy_documents(
        read_input(spark, data_dir, "vacancies")
    )
    stored_documents = Warehouse(spark, out_dir).vacancy_documents.replace(encoded)
    return documents.describe_vacancy_documents(stored_documents)
