"""Employer hiring profiles and entity resolution across employer accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, max_by, when

from jobtide.core.graph import with_connected_components
from jobtide.core.keyed import join_lookup, most_frequent
from jobtide.core.scratch import materialize
from jobtide.functions.text import lower_trimmed


def _filter_known_employers(vacancies: DataFrame) -> DataFrame:
    return vacancies.withColumn("employer_id", col("employer.id")).dropna(
        subset="employer_id"
    )


def build_employer_profiles(vacancies: DataFrame) -> DataFrame:
    """Return each employer's latest name, vacancy/area/skill counts, top skill and top schedule.

    A single scan unpivots each vacancy into attribute-value rows, such as its area or a skill.
    Pre-aggregating by value spreads a high-volume employer across tasks to reduce skew.
    """
    attribute_counts = (
        _filter_known_employers(vacancies)
        .select(
            "employer_id",
            "id",
            array("employer.name").alias("name"),
            array("area.id").alias("area"),
            array("schedule.name").alias("schedule"),
            col("key_skills.name").alias("skill"),
        )
        .unpivot(["employer_id", "id"], None, "kind", "values")
        .withColumn("value", explode("values"))
        .groupBy("employer_id", "kind", "value")
        .agg(count("*").alias("count"), F.max("id").alias("newest"))
    )

    def get_attribute(kind: str, column: str = "value") -> Column:
        return when(col("kind") == kind, col(column))

    latest_id_with_name = when(get_attribute("name").isNotNull(), col("newest"))
    return attribute_counts.groupBy("employer_id").agg(
        max_by("value", latest_id_with_name).alias("employer_name"),
        F.sum(get_attribute("name", "count")).alias("vacancies"),
        count(get_attribute("area")).alias("areas"),
        count(get_attribute("skill")).alias("skills"),
        most_frequent(get_attribute("skill"), col("count")).alias("top_skill"),
        most_frequent(get_attribute("schedule"), col("count")).alias("top_schedule"),
    )


def resolve_employer_groups(vacancies: DataFrame) -> DataFrame:
    """Assign each employer id to a group of accounts connected by current or former names.

    Each id is linked to the smallest id for every name it has used. This gives the same connected
    components as linking all pairs, with only one edge per id and name.
    """
    accounts = materialize(
        _filter_known_employers(vacancies)
        .groupBy(
            col("employer_id").alias("node"),
            lower_trimmed(col("employer.name")).alias("alias"),
        )
        .count()
    )
    named_accounts = accounts.dropna(subset="alias")
    min_id_per_alias = named_accounts.groupBy("alias").agg(F.min("node").alias("b"))
    edges = join_lookup(named_accounts, min_id_per_alias, ["alias"]).select(
        col("node").alias("a"), "b"
    )
    members = with_connected_components(
        accounts.groupBy("node").agg(F.sum("count").alias("count")), edges
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("count").alias("group_vacancies"),
    )
    return join_lookup(members, groups, ["component"]).select(
        col("node").alias("employer_id"), "group_id", "group_size", "group_vacancies"
    )
