"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

from jobtide.core.scratch import materialize
from jobtide.functions.dates import report_dates
from jobtide.functions.numbers import percent
from jobtide.operators.paging import hits
from jobtide.operators.reports import REPORT_SIZE, report
from jobtide.operators.statistics import SKILL, explode_skill_mentions

# A HyperLogLog sketch with 2**13 registers takes at most 8 KiB; its standard error is 1.1%.
HLL_PRECISION = 13

# A frequent-items sketch has a load factor of 0.75 and overestimates an item's count by at most
# 3.5 * total mentions / number of slots.
OVERCOUNT_FACTOR = 3.5
MIN_TRACKED, MAX_TRACKED = 3072, 1_000_000
SKETCHES_PER_MERGE = 1024
MAX_SHARE_ERROR = 0.25
NAME_BUCKETS_PER_RANK = 20


def estimate_skill_report(
    vacancies: DataFrame, top: int = REPORT_SIZE, max_error: float = MAX_SHARE_ERROR
) -> DataFrame:
    """Estimate the skill report within ``max_error`` percentage points, without shuffling by skill.

    The first scan measures mentions per vacancy to size a frequent-items sketch. In the second,
    each task builds a sketch, and the sketches are merged in two levels. Any skill the sketch does
    not report as frequent has a share below ``max_error``. If the distribution is too uniform to
    fill the report, any such skills can pad it, so the first scan also keeps a few as fallbacks
    with a count of one.
    """
    exploded_skills = vacancies.filter(col("key_skills").isNotNull()).select(
        floor(spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group"),
        posexplode_outer("key_skills.name").alias("position", "keyword"),
    )
    num_buckets = top * NAME_BUCKETS_PER_RANK
    bucket_stats = materialize(
        exploded_skills.groupBy(
            pmod(xxhash64("keyword"), lit(num_buckets)).alias("bucket")
        ).agg(
            F.min("keyword").alias("keyword"),
            count("keyword").alias("mentions"),
            count_if(coalesce("position", lit(0)) == 0).alias("base"),
        )
    )
    mention_count, vacancy_count = (
        total or 1
        for total in bucket_stats.agg(F.sum("mentions"), F.sum("base")).first()
    )
    capacity = max(
        _compute_sketch_capacity(mention_count, vacancy_count, max_error),
        MIN_TRACKED,
        num_buckets,
    )

    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top})"
    )
    top_skills = (
        exploded_skills.dropna(subset="keyword")
        .groupBy("merge_group")
        .agg(expr(f"approx_top_k_accumulate(keyword, {capacity})").alias("sketch"))
        .groupBy(lit(SKILL.name))
        .agg(expr(top_k_expr).alias("leaders"))
        .select(inline("leaders").alias("keyword", "count"))
    )
    candidates = top_skills.union(
        bucket_stats.dropna().select("keyword", lit(1))
    ).groupBy("keyword")
    return report(
        candidates.agg(percent(F.max("count"), lit(vacancy_count)).alias("count")), top
    )


def _compute_sketch_capacity(
    mention_count: int, vacancy_count: int, max_error: float
) -> int:
    """Return the number of items the sketch must track to stay within ``max_error``.

    The count of a skill omitted from the sketch is at most twice the maximum overcount.
    """
    num_slots = 2 * OVERCOUNT_FACTOR * mention_count / (vacancy_count * max_error / 100)
    capacity = min(math.ceil(num_slots * 3 / 4), mention_count)
    if capacity > MAX_TRACKED:
        raise ValueError(
            f"no sketch is large enough for an error of {max_error} on these lists"
        )
    return capacity


def estimate_employers_per_skill(vacancies: DataFrame) -> DataFrame:
    """Return exact ``mentions`` and an approximate count of distinct ``employers`` per skill."""
    # Hash the id first, because the sketch would ignore an empty string.
    employer_hash = when(col("employer.id").isNotNull(), xxhash64("employer.id"))
    employer_count = hll_sketch_estimate(hll_sketch_agg("employer_hash", HLL_PRECISION))
    return (
        explode_skill_mentions(
            vacancies.withColumn("employer_hash", employer_hash), ["employer_hash"]
        )
        .groupBy(col("keyword").alias("skill"))
        .agg(count("*").alias("mentions"), employer_count.alias("employers"))
    )


def build_daily_reach_sketches(pages: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of distinct vacancy ids per keyword and day from decoded pages."""
    sketch = hll_sketch_agg("id", HLL_PRECISION)
    return hits(pages).groupBy("keyword", "date_from").agg(sketch.alias("sketch"))


def estimate_monthly_reach(
    daily_sketches: DataFrame, first_as_of: date, last_as_of: date
) -> DataFrame:
    """Count ``days`` with hits and estimate distinct vacancies per keyword and ``as_of``."""
    return (
        daily_sketches.withColumn(
            "as_of", explode(report_dates(col("date_from"), first_as_of, last_as_of))
        )
        .groupBy("keyword", "as_of")
        .agg(
            count("*").cast("int").alias("days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vacancies"),
        )
    )
