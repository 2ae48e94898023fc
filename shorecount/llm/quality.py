"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoffs, from level 0 (disabled) to its strictest. Within a stratum, all
rules are tightened together as long as an exact binomial test on the labelled good documents shows
that the false rejection rate is below the limit. Fixed-sequence testing needs no correction across
levels; a Bonferroni correction is applied across strata. Each rule is then relaxed to the level
with the fewest errors, which can only reduce rejections.

A rule may not apply to a stratum at all, such as word length for a script without spaces. A small
holdout of the labels is used to disable such rules first, so that the others can be tightened.

See Angelopoulos et al., "Learn then Test" (2021).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_prepend,
    ceil,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shorecount.llm.columns import document_key, key_documents, index_range
from shorecount.llm.quality_signals import compute_signals
from shorecount.operators.tables.joins import broadcast_if_few, join_parent
from shorecount.session import checkpoint, stored

NUM_LEVELS = 32
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_ALL_RULES = -1

# One in this many good labelled documents is held out from the tests to screen the rules.
_SCREENING = 16


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document if the ratio of two signals is beyond a cutoff.

    The cutoff is interpolated linearly from ``lenient`` at level 1 to ``strict`` at the top level.
    It is an upper bound if ``lenient`` is greater than ``strict``, and a lower bound otherwise.
    """

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff at ``level``, or null if the rule is disabled."""
        return when(level > 0, self.lenient + (level - 1) * self._step)

    def first_level(self) -> Column:
        """Return the lowest level that rejects the row, or ``NUM_LEVELS + 1`` if none does."""
        steps = (
            try_divide(self.numerator, self.denominator) - self.lenient
        ) / self._step
        level = when(steps < 0, 1).when(steps < NUM_LEVELS - 1, floor(steps) + 2)
        return level.otherwise(NUM_LEVELS + 1).cast("int")

    @property
    def _step(self) -> float:
        return (self.strict - self.lenient) / (NUM_LEVELS - 1)


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=0.6, strict=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.7, strict=0.05),
    QualityRule("non_letters", "n_non_letters", "word_chars", lenient=0.9, strict=0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.15),
    QualityRule("long_words", "word_chars", "n_words", lenient=25.0, strict=6.0),
    QualityRule("short_words", "word_chars", "n_words", lenient=1.2, strict=3.8),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the statistical guarantee that their cutoffs must satisfy.

    With probability at least ``confidence``, simultaneously across strata, the rules reject at most
    a ``false_rejection`` fraction of the good documents that pass the base checks. This assumes the
    labelled documents are a random sample of their stratum, defined by the ``stratum`` column.

    Strata with too few good labels for their own guarantee are pooled: the bound then holds for the
    pool, not for each stratum. If no level can be certified, the rules are disabled.
    """

    rules: Sequence[QualityRule] = RULES
    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
            )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``base_failed, kept, failed_rules`` and ``guarantee``.

    ``guarantee`` is ``own`` (per stratum), ``pooled``, or ``none`` (all rules disabled).

    The base checks need no labels: a document fails them if it has fewer than 10 words (including
    null or empty text) or over 20% of its words are in repeated windows. ``labels`` maps a subset
    of ``doc_id`` values to a ``quality`` of 0 or 1. Null labels are ignored, and conflicts resolve
    to good. Duplicate rows are all evaluated but count once for calibration. Null is treated as its
    own stratum. A ratio exactly at a cutoff passes, and long texts are not truncated. Other columns
    are ignored, and either input may be empty.
    """
    return _apply_rules(documents, labels, policy).select("key.doc_id", "*").drop("key")


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns."""
    rejected = _apply_rules(documents, labels, policy).filter("NOT kept").select("key")
    rejected = broadcast_if_few(checkpoint(rejected))
    accepted = join_parent(
        key_documents(documents, policy.stratum), rejected, ["key"], "left_anti"
    )
    return accepted.select("row.*")


def calibrate_cutoffs(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per ``stratum`` with a cutoff column per rule, null if the rule is disabled.

    Strata with too few good labels are ``pooled`` and share one guarantee. If the pool still has
    too few, their rules are disabled.
    """
    calibration = _calibrate(_compute_signals(documents, policy), labels, policy)
    levels = col("levels")
    cutoffs = [
        rule.cutoff(levels[i]).alias(rule.name) for i, rule in enumerate(policy.rules)
    ]
    return calibration.select("stratum", "pooled", *cutoffs)


def allowed_errors(trials: Column, rate: float, significance: float) -> Column:
    """Return the maximum errors in ``trials`` that certify a true rate below ``rate``, or -1.

    This is the largest k with P(Binomial(trials, rate) <= k) <= significance. Terms are computed by
    recurrence in log space to avoid underflow. Terms beyond the mean cannot affect the result.
    """
    log_odds = math.log(rate) - math.log1p(-rate)

    def make_state(log_term: Column, tail: Column, allowed: Column) -> Column:
        return struct(
            log_term.alias("log_term"), tail.alias("tail"), allowed.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + exp(acc["log_term"])
        next_term = acc["log_term"] + log((trials - k) / (k + 1)) + log_odds
        return make_state(
            next_term, tail, when(tail <= significance, k).otherwise(acc["allowed"])
        )

    initial = make_state(trials * math.log1p(-rate), lit(0.0), lit(-1))
    return aggregate(index_range(ceil(trials * rate).cast("int")), initial, add_term)[
        "allowed"
    ]


def _compute_signals(documents: DataFrame, policy: QualityPolicy) -> DataFrame:
    signals = documents.select(
        document_key(policy.stratum), col(policy.stratum).alias("stratum"), "text"
    ).select("key", "stratum", inline(array(compute_signals("text"))))
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    base_failed = expr(f"n_words < {MIN_WORDS} OR {is_repetitive}")
    return stored(signals.withColumn("base_failed", base_failed), "quality-signals")


def _apply_rules(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    signals = _compute_signals(documents, policy)
    calibration = broadcast_if_few(checkpoint(_calibrate(signals, labels, policy)))
    failures = [
        when(rule.first_level() <= col("levels")[i], rule.name)
        for i, rule in enumerate(policy.rules)
    ]
    failed_rules = array_compact(array(*failures))
    return join_parent(signals, calibration, ["stratum"]).select(
        *signals.columns,
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        "guarantee",
    )


def _calibrate(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return the ``pooled`` flag, ``guarantee`` and rule ``levels`` for each ``stratum``."""
    labelled = checkpoint(_join_labels(signals, labels, policy.rules))
    is_holdout = col("is_good") & (pmod(xxhash64("key"), lit(_SCREENING)) == 0)
    inapplicable = checkpoint(
        _find_inapplicable_rules(labelled.filter(is_holdout), len(policy.rules))
    )
    calibration_set = join_parent(labelled, inapplicable, ["stratum"]).withColumns(
        {
            "is_good": when(~is_holdout, col("is_good")),
            "firsts": _mask_inapplicable_rules("firsts", NUM_LEVELS + 1),
        }
    )
    histogram = checkpoint(_label_histogram(calibration_set))
    strata = histogram.filter(col("rule") == _ALL_RULES).groupBy("stratum")
    strata = strata.agg(F.sum("good").alias("good"))

    # Strata are selected for testing by label count alone, so the tests remain valid.
    alpha = 1 - policy.confidence
    max_tests = strata.filter("good > 0").count() + 1
    is_pooled = col("good") < math.log(alpha / max_tests) / math.log1p(
        -policy.false_rejection
    )
    pool = struct(
        is_pooled.alias("pooled"), when(~is_pooled, col("stratum")).alias("name")
    )
    pools = checkpoint(strata.select("stratum", pool.alias("pool")))
    num_tests = max(pools.select("pool").distinct().count(), 1)

    pooled_histogram = join_parent(histogram, pools, ["stratum"])
    levels = _choose_levels(pooled_histogram, policy.false_rejection, alpha / num_tests)
    return join_parent(
        join_parent(pools, levels, ["pool"]), inapplicable, ["stratum"]
    ).select(
        "stratum",
        "pool.pooled",
        expr(
            "if(certified = 0, 'none', if(pool.pooled, 'pooled', 'own')) AS guarantee"
        ),
        _mask_inapplicable_rules("levels", 0).alias("levels"),
    )


def _find_inapplicable_rules(good_documents: DataFrame, num_rules: int) -> DataFrame:
    """Flag rules as ``unfit`` for a ``stratum`` if they reject most good documents at level 1."""
    rejection_counts = (count_if(col("firsts")[i] == 1) for i in range(num_rules))
    inapplicable = array(
        *((count > 1) & (2 * count > F.count("*")) for count in rejection_counts)
    )
    return good_documents.groupBy("stratum").agg(inapplicable.alias("unfit"))


def _mask_inapplicable_rules(array_column: str, fill_value: int) -> Column:
    return transform(
        array_column,
        lambda value, i: when(get("unfit", i), fill_value).otherwise(value),
    )


def _join_labels(
    signals: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return distinct labelled documents, with each rule's lowest rejecting level in ``firsts``."""
    valid_labels = labels.select("doc_id", "quality").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("quality") > 0).alias("is_good")
    )
    joined = join_parent(
        signals.withColumn("doc_id", col("key.doc_id")), valid_labels, ["doc_id"]
    )
    is_eligible = col("is_good").isNotNull() & ~col("base_failed")
    # Ineligible rows collapse to one row per stratum, so that every stratum gets cutoffs.
    return joined.select(
        "stratum",
        when(is_eligible, col("key")).alias("key"),
        when(is_eligible, col("is_good")).alias("is_good"),
        array(*(when(is_eligible, rule.first_level()) for rule in rules)).alias(
            "firsts"
        ),
    ).distinct()


def _label_histogram(labelled: DataFrame) -> DataFrame:
    """Count good and bad documents by stratum, rule and lowest rejecting level.

    A bad document counts only for the rules that reject it at the lowest level, so that no rule is
    tightened to catch documents that another rule catches at lower cost.
    """
    min_level = array_min("firsts")
    by_rule = labelled.select(
        "*",
        posexplode(array_prepend("firsts", min_level)).alias("place", "first_level"),
    )
    return by_rule.groupBy(
        "stratum", (col("place") - 1).alias("rule"), "first_level"
    ).agg(
        count_if("is_good").alias("good"),
        count_if(~col("is_good") & (col("first_level") == min_level)).alias("bad"),
    )


def _choose_levels(
    histogram: DataFrame, false_rejection: float, significance: float
) -> DataFrame:
    """Select each rule's certified level with the fewest errors per ``pool``; ties use the median."""
    level_stats = (
        histogram.withColumn("level", explode(index_range(lit(NUM_LEVELS + 1))))
        .groupBy("pool", "rule", "level")
        .agg(
            F.sum("good").alias("good"),
            expr("sum(if(first_level <= level, good, 0)) AS rejected"),
            expr("sum(if(first_level > level, bad, 0)) AS missed"),
        )
    )
    # Each pool has one row per rule and level here. Rejections never decrease with the level, so
    # the highest passing level is the last one before the first failure.
    pool_window = Window.partitionBy("pool")
    is_all_rules = col("rule") == _ALL_RULES
    level = col("level")
    allowed = allowed_errors(col("good"), false_rejection, significance)
    passes_test = is_all_rules & (col("rejected") <= col("allowed"))
    errors = col("rejected") + col("missed")
    best_levels = (
        level_stats.withColumn(
            "allowed",
            F.max(when(is_all_rules & (level == 0), allowed)).over(pool_window),
        )
        .withColumn(
            "certified", F.max(when(passes_test, level).otherwise(0)).over(pool_window)
        )
        .filter(~is_all_rules & (level <= col("certified")))
        .withColumn("fewest", F.min(errors).over(Window.partitionBy("pool", "rule")))
        .filter(errors == col("fewest"))
        .groupBy("pool", "certified", "rule")
        .agg(expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY level)) AS level"))
    )
    by_rule = sort_array(collect_list(struct("rule", "level")))
    return best_levels.groupBy("pool", "certified").agg(
        by_rule["level"].alias("levels")
    )
