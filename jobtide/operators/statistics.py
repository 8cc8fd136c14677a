"""Statistics for skill demand, work schedules and experience levels.

Each is derived from a *tally*: an integer count of ``mentions`` per ``keyword``. A skill tally also
has one *base row*, with a null keyword, that holds the denominator for shares: the number of
vacancies with a skill list. Counting the base along with the names takes a single scan. Unlike
shares, tallies are additive, so they can be updated incrementally.

Names are compared exactly: case, spacing and Unicode form matter, and empty names are counted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from jobtide.core.keyed import get_latest_records, union_all
from jobtide.functions.numbers import percent
from jobtide.operators.quality import require_named_labels
from jobtide.schemas import DOUBLE, LONG, STRING, build_struct


@dataclass(frozen=True)
class Statistic:
    """A statistic's stored name, the vacancy field it counts and the type of its ``count``."""

    name: str
    field: str
    count_type: DataType

    @property
    def schema(self) -> StructType:
        """The schema of the stored statistic."""
        return build_struct(keyword=STRING, count=self.count_type)


# Downstream consumers look up the stored statistics by these names.
SKILL = Statistic("skillWordCount", "key_skills", DOUBLE)
SCHEDULE = Statistic("scheduleWordCount", "schedule", LONG)
EXPERIENCE = Statistic("experienceWordCount", "experience", LONG)
STATISTICS = (SKILL, SCHEDULE, EXPERIENCE)
STATISTIC_NAMES = tuple(statistic.name for statistic in STATISTICS)


def get_statistics_by_name(names: Iterable[str]) -> list[Statistic]:
    """Return the distinct statistics named. Raise ``ValueError`` on unknown names or no names."""
    requested = set(names)
    if not requested or not requested.issubset(STATISTIC_NAMES):
        raise ValueError(
            f"expected statistics among {STATISTIC_NAMES}, got {sorted(requested)}"
        )
    return [statistic for statistic in STATISTICS if statistic.name in requested]


def explode_skill_mentions(
    vacancies: DataFrame, keep_cols: Sequence[Column | str] = ("id",)
) -> DataFrame:
    """Explode non-null skill names into rows of ``keep_cols``, ``position`` and ``keyword``."""
    entries = posexplode("key_skills.name").alias("position", "keyword")
    return vacancies.select(*keep_cols, entries).filter(col("keyword").isNotNull())


def is_base_row() -> Column:
    """Return a predicate that matches the base row of a tally."""
    return col("keyword").isNull()


def _build_label_array(statistic: Statistic) -> Column:
    """Build a vacancy's array of labels to count. Skills get a leading null for the base row."""
    names = col(f"{statistic.field}.name")
    if statistic == SKILL:
        return array_prepend(names, lit(None).cast("string"))
    return when(names.isNotNull(), array(names))


def _count_labels(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        df.select(*group_cols, posexplode("labels").alias("position", "keyword"))
        .filter(col("keyword").isNotNull() | (col("position") == 0))
        .groupBy(*group_cols, "keyword")
        .agg(count("*").alias("mentions"))
    )


def count_skill_mentions(
    vacancies: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the skill tally for each group of vacancies.

    A name listed twice counts as two mentions. Entries with a null name are skipped, but their
    vacancy still counts toward the base, as does a vacancy with an empty skill list.
    """
    return _count_labels(
        vacancies.select(*group_cols, _build_label_array(SKILL).alias("labels")),
        group_cols,
    )


def tally(
    vacancies: DataFrame,
    statistics: Sequence[Statistic] = STATISTICS,
    strict: bool = False,
) -> DataFrame:
    """Compute the tallies of several statistics in a single scan, keyed by ``stat``.

    With ``strict``, a label without a name fails the job instead of being skipped.
    """
    if strict:
        vacancies = require_named_labels(vacancies, [stat.field for stat in statistics])
    label_arrays = vacancies.select(
        *[_build_label_array(stat).alias(stat.name) for stat in statistics]
    )
    return _count_labels(label_arrays.unpivot([], None, "stat", "labels"), ["stat"])


def add_tallies(*tallies: DataFrame) -> DataFrame:
    """Sum the tallies, dropping keywords whose mentions net to zero."""
    return (
        union_all(tallies)
        .groupBy("stat", "keyword")
        .agg(F.sum("mentions").alias("mentions"))
        .filter(col("mentions") != 0)
    )


def tally_change(
    target: DataFrame, updates: DataFrame, statistics: Sequence[Statistic] = STATISTICS
) -> DataFrame:
    """Compute the tally delta from upserting ``updates`` into the ``target`` vacancies.

    Only updated vacancies are counted: new versions are added and old versions subtracted. Both
    inputs must have a ``seq`` column. An update that is no newer than its target row is ignored.
    """

    def select_labels(df: DataFrame, state: str) -> DataFrame:
        label_structs = [
            struct(
                lit(stat.name).alias("stat"), _build_label_array(stat).alias("labels")
            )
            for stat in statistics
        ]
        return df.select(
            "id", col("seq").alias(f"{state}_seq"), array(*label_structs).alias(state)
        )

    changes = (
        select_labels(get_latest_records(updates, ["id"]), "new")
        .join(select_labels(target, "old"), "id", "left")
        .filter(col("old_seq").isNull() | (col("old_seq") < col("new_seq")))
        .unpivot([], ["old", "new"], "state", "parts")
        .select("state", inline("parts"))
    )
    delta = when(col("state") == "old", -col("mentions")).otherwise(col("mentions"))
    return add_tallies(
        _count_labels(changes, ["state", "stat"]).withColumn("mentions", delta)
    )


def with_shares(skill_tally: DataFrame) -> DataFrame:
    """Add a ``share`` column to an ungrouped skill tally and drop its base row."""
    base_count = skill_tally.agg(F.sum(when(is_base_row(), col("mentions")))).scalar()
    # A predicate on the keyword alone would be pushed down below the aggregation, preventing the
    # base count subquery from reusing its shuffle.
    is_skill_row = when(~is_base_row(), col("mentions")) > 0
    return skill_tally.filter(is_skill_row).withColumn(
        "share", percent(col("mentions"), base_count)
    )


def extract_statistic(tallies: DataFrame, statistic: Statistic) -> DataFrame:
    """Extract one statistic from the output of ``tally`` as ``keyword`` and ``count``."""
    stat_tally = tallies.filter(col("stat") == statistic.name)
    if statistic == SKILL:
        return with_shares(stat_tally).select("keyword", col("share").alias("count"))
    return stat_tally.select("keyword", col("mentions").alias("count"))


def compute_statistic(
    vacancies: DataFrame, statistic: Statistic, strict: bool = False
) -> DataFrame:
    """Compute one statistic as ``keyword`` and ``count``.

    For schedules and experience levels the count is the number of vacancies. For skills it is the
    mentions per 100 vacancies that have a skill list, and so can exceed 100.
    """
    return extract_statistic(tally(vacancies, [statistic], strict=strict), statistic)
