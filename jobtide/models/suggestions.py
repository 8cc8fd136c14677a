"""Suggest skills from a posting's text.

The text features, called *cues*, are the title words and the known skill names found in the title
or description. The probability of each skill given each cue is estimated from earlier postings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    log1p,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from jobtide.core.keyed import join_lookup, get_top_n_per_group
from jobtide.core.scratch import materialize
from jobtide.core.terms import TermFinder
from jobtide.functions.fields import skill_set
from jobtide.functions.text import lower_trimmed, prefix_with_tag
from jobtide.models.features import split_train_test, title_words
from jobtide.operators.search import TEXT_FIELDS, lowercase_text_columns
from jobtide.operators.skill_network import count_vacancies_per_skill
from jobtide.operators.statistics import is_base_row, count_skill_mentions

NUM_SUGGESTIONS = 5
MIN_TERM_VACANCIES = 2

# Added to each cue's posting count to down-weight cues seen only once or twice.
SMOOTHING_ROWS = 3

# Evidence is stored as fixed-point integers. Integer sums are order-independent, so near ties rank
# deterministically.
EVIDENCE_UNIT = 1 << 30
TOP_TIER = EVIDENCE_UNIT.bit_length()


def suggest_skills(
    vacancies: DataFrame, cutoff: date, top_n: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Suggest ``top_n`` ranked skills per vacancy from ``cutoff`` onward, ignoring its own skills.

    If the cues yield too few suggestions, the list is padded with the most popular skills.
    """
    train_df, test_df = split_train_test(vacancies, cutoff)
    skill_counts = materialize(count_vacancies_per_skill(train_df))
    popular_skills = [
        row["member"]
        for row in skill_counts.orderBy(desc("count"), "member").head(top_n)
    ]
    terms = skill_counts.filter(col("count") >= MIN_TERM_VACANCIES).select(
        lower_trimmed(col("member")).alias("term")
    )
    finder = TermFinder(terms.dropna(), whole_words=True)

    evidence = materialize(_learn(train_df, finder))
    cues = materialize(_extract_cues(test_df, finder))
    sorted_skills = sort_array(collect_list(struct(-col("evidence"), "skill")))["skill"]
    ranked = (
        _score_candidate_skills(cues, evidence, top_n)
        .groupBy("id")
        .agg(sorted_skills.alias("skills"))
    )
    candidates = cues.join(ranked, "id", "left")
    padded_skills = array_union(
        coalesce("skills", array()), lit(popular_skills).cast("array<string>")
    )
    return candidates.select(
        "id", posexplode(F.slice(padded_skills, 1, top_n)).alias("rank", "skill")
    ).withColumn("rank", col("rank") + 1)


def _score_candidate_skills(
    cues: DataFrame, evidence: DataFrame, top_n: int
) -> DataFrame:
    """Sum the ``evidence`` per ``id`` for every ``skill`` that could rank in its ``top_n``.

    A common cue has some evidence for nearly every skill, so candidates are pruned. The top skills
    of each cue first give a score threshold (``bar``). To reach it, a skill needs at least
    ``bar / cue_count`` from some cue, and only those skills are fully scored (Cao and Wang, 2004).
    """
    exploded_cues = cues.select(
        "id", size("cues").alias("cue_count"), explode("cues").alias("cue")
    )
    evidence_sum = F.sum("evidence").alias("evidence")
    top_per_cue = get_top_n_per_group(
        evidence, ["cue"], [desc("evidence"), "skill"], top_n
    )
    nth_score = get(sort_array(collect_list("evidence"), asc=False), top_n - 1)
    thresholds = (
        join_lookup(exploded_cues, top_per_cue, ["cue"])
        .groupBy("id", "skill")
        .agg(evidence_sum)
        .groupBy("id")
        .agg(coalesce(nth_score, lit(1)).alias("bar"))
    )
    cue_threshold = ceil(col("bar") / col("cue_count"))
    # Including the order of magnitude in the join key prunes each cue's low-evidence skills.
    tiers = explode(sequence(_evidence_tier(cue_threshold), lit(TOP_TIER)))
    tiered_cues = (
        exploded_cues.join(thresholds, "id")
        .withColumn("share", cue_threshold)
        .withColumn("tier", tiers)
    )
    tiered_evidence = evidence.withColumn("tier", _evidence_tier(col("evidence")))
    candidates = (
        join_lookup(tiered_cues, tiered_evidence, ["cue", "tier"])
        .groupBy("id", "skill", "bar", "share", "cue_count")
        .agg(evidence_sum, (col("cue_count") - count("*")).alias("unseen"))
        .filter(col("evidence") + col("unseen") * col("share") >= col("bar"))
        .select("id", "skill")
    )
    candidate_evidence = join_lookup(
        candidates.join(exploded_cues, "id"), evidence, ["cue", "skill"]
    )
    return candidate_evidence.groupBy("id", "skill").agg(evidence_sum)


def _evidence_tier(evidence: Column) -> Column:
    return least(length(F.bin(evidence)), lit(TOP_TIER))


def _extract_cues(
    vacancies: DataFrame, finder: TermFinder, *extra_cols: str
) -> DataFrame:
    """Return each vacancy ``id`` with its distinct ``cues``."""
    texts = vacancies.select(
        "id", *extra_cols, title_words().alias("title"), *lowercase_text_columns()
    )
    cues = concat("title", prefix_with_tag("named", col("found")))
    return finder.find(texts, "id", TEXT_FIELDS).select(
        "id", *extra_cols, cues.alias("cues")
    )


def _learn(vacancies: DataFrame, finder: TermFinder) -> DataFrame:
    """Compute the ``evidence`` for every co-occurring ``cue`` and ``skill``.

    Evidence is the negative log probability that the skill is absent, so it is additive over
    independent cues.
    """
    distinct_skills = transform(skill_set(), lambda name: struct(name.alias("name")))
    examples = vacancies.withColumn("key_skills", distinct_skills).filter(
        size("key_skills") > 0
    )
    exploded_cues = _extract_cues(examples, finder, "key_skills").withColumn(
        "cue", explode("cues")
    )
    counts = materialize(count_skill_mentions(exploded_cues, ["cue"]))
    cue_totals = counts.filter(is_base_row()).select(
        "cue", col("mentions").alias("base")
    )
    probability = col("mentions") / (col("base") + SMOOTHING_ROWS)
    evidence = ceil(-log1p(-probability) * EVIDENCE_UNIT).alias("evidence")
    pair_counts = join_lookup(counts.filter(~is_base_row()), cue_totals, ["cue"])
    return pair_counts.select("cue", col("keyword").alias("skill"), evidence)
