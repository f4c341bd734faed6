"""Heuristic quality rules whose cutoffs come with a guarantee on the good documents that they reject.

Each rule has a customary limit. A document's *severity* is the largest ratio of one of its measures to
that measure's limit, so one cutoff on severity tightens or loosens all rules together and their joint risk
can be tested directly. For each stratum, every cutoff on a fixed grid is a hypothesis, "it rejects more than
``risk`` of the good documents", that labelled documents can refute by an exact binomial test. Testing from
the loosest cutoff to the strictest costs no correction within a stratum; across strata, Bonferroni's applies.

Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    rank,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from periodgrid.llm.columns import (
    WORD_REGEX,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
    split_words,
)
from periodgrid.llm.hot_keys import join_null_safe, lookup
from periodgrid.storage import stage

SYMBOL_REGEX = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# The value at which each measure counts as severity 1.
DEFAULT_LIMITS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.3,
    "repeated_word_share": 0.3,
    "capital_share": 0.3,
    "chars_per_word": 10.0,
    "words_per_char": 1 / 3,
}
# Candidate cutoffs are the multiples of 1 / GRID_STEPS up to LOOSEST_CUTOFF.
GRID_STEPS = 20
MAX_CUTOFF = 50


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    limits: Mapping[str, float] = DEFAULT_LIMITS,
) -> DataFrame:
    """Measure and judge every row of ``docs`` (doc_id, text), with cutoffs chosen on ``labels`` (doc_id, quality).

    A document fails the base rules if it has under 20 words, or if over 30% of its words lie in repeated
    8-word windows. The others are kept unless their severity is above their stratum's cutoff. With
    probability ``confidence``, no stratum loses more than ``risk`` of its good documents to its cutoff,
    provided that the labelled documents are a random draw. A stratum with too few labels to prove that has a
    null cutoff, and only the base rules apply to it.

    A null text counts as empty and fails; a null stratum is a stratum. Rows with null or repeated ids are
    judged like any other, each by its own text. Copies of a labelled text count once, as good if any label
    says so; labels other than 0 and 1 are ignored. Other columns are not returned, and no rows give no rows.
    """
    measures = stage(compute_quality_metrics(docs, stratum, limits), "quality_measures")
    cutoffs = stage(
        calibrate_cutoffs(measures, labels, risk, confidence), "quality_cutoffs"
    )
    judged = lookup(
        measures, cutoffs.select("stratum", "cutoff"), ["stratum"], "doc_id"
    )
    kept = ~col("base_failed") & coalesce(col("severity") <= col("cutoff"), lit(True))
    grounds = ["stratum", "worst_rule", "severity", "cutoff", "text_hash"]
    return judged.select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed", kept.alias("kept"), *grounds
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **settings: object
) -> DataFrame:
    """The rows of ``docs`` that `judge_quality` keeps, with all their columns and repeats."""
    identity = ["doc_id", "stratum", "text_hash"]
    verdicts = evaluate_quality(docs, labels, stratum, **settings)
    rejected = stage(
        verdicts.filter(~col("kept")).select(*identity).distinct(), "rejected"
    )
    rows = pack_columns(
        docs,
        doc_id=col("doc_id"),
        stratum=col(stratum),
        text_hash=xxhash64(text_or_empty()),
    )
    return unpack_columns(lookup(rows, rejected, identity, "doc_id", "left_anti"))


def compute_quality_metrics(
    docs: DataFrame, stratum: str = "lang", limits: Mapping[str, float] = DEFAULT_LIMITS
) -> DataFrame:
    """Each document's counts, base verdict and severity, in one pass without a shuffle."""
    text = text_or_empty()
    counted = docs.select(
        "doc_id",
        col(stratum).alias("stratum"),
        xxhash64(text).alias("text_hash"),
        inline(array(_compute_text_counts(text))),
    )
    shares = {
        "symbols_per_word": _safe_ratio("n_symbols", "n_words"),
        "duplicate_line_share": _safe_ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": _safe_ratio("n_repeat_words", "n_words"),
        "capital_share": _safe_ratio("n_capitals", "word_chars"),
        "chars_per_word": _safe_ratio("word_chars", "n_words"),
        "words_per_char": _safe_ratio("n_words", "word_chars"),
    }
    ratios = [
        struct((shares[rule] / limits[rule]).alias("ratio"), lit(rule).alias("rule"))
        for rule in limits
    ]
    worst = array_max(array(*ratios))
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counted.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | repetitive,
            "worst_rule": worst["rule"],
            "severity": ceil(worst["ratio"] * GRID_STEPS) / GRID_STEPS,
        }
    )


def calibrate_cutoffs(
    measures: DataFrame, labels: DataFrame, risk: float, confidence: float
) -> DataFrame:
    """One row for each stratum in which some cutoff is certified, with the evidence for it.

    All certified cutoffs hold at once, so the choice among them is free: the one that misjudges the fewest
    labelled documents, and the middle one of several such.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    verdicts = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    holdout = (
        measures.filter(~col("base_failed"))
        .join(verdicts, "doc_id")
        .groupBy("stratum", "text_hash", "severity")
        .agg(F.max("good").alias("good"))
    )
    last_step = MAX_CUTOFF * GRID_STEPS
    step = least(F.round(col("severity") * GRID_STEPS), lit(last_step + 1)).cast("int")
    histogram = holdout.groupBy("stratum", step.alias("step")).agg(
        F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad")
    )
    histogram = stage(histogram, "quality_histogram")
    strata = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    level = (1 - confidence) / max(strata.count(), 1)
    candidates = strata.withColumn(
        "tolerated", binomial_critical_value(col("n_good"), risk, level)
    ).withColumn("step", explode(sequence(lit(0), lit(last_step))))
    up_to_cutoff = Window.partitionBy("stratum").orderBy("step")
    certified = (
        join_null_safe(candidates, histogram, ["stratum", "step"], "left")
        .fillna(0, ["good", "bad"])
        .withColumn("good_rejected", col("n_good") - F.sum("good").over(up_to_cutoff))
        .withColumn("bad_accepted", F.sum("bad").over(up_to_cutoff))
        .filter(col("good_rejected") <= col("tolerated"))
    )
    errors = col("good_rejected") + col("bad_accepted")
    fewest_errors_first = Window.partitionBy("stratum").orderBy(errors)
    best = certified.withColumn("place", rank().over(fewest_errors_first)).filter(
        "place = 1"
    )
    option = struct(
        (col("step") / GRID_STEPS).alias("cutoff"), "good_rejected", "bad_accepted"
    )
    tied = best.groupBy("stratum", "n_good", "tolerated").agg(
        sort_array(collect_list(option)).alias("options")
    )
    middle = get("options", (size("options") / 2).cast("int"))
    return tied.withColumn("chosen", middle).select(
        "stratum", "chosen.*", "n_good", "tolerated"
    )


def binomial_critical_value(trials: Column, risk: float, level: float) -> Column:
    """The largest k with P(Binomial(trials, risk) <= k) <= level, or -1 if there is none.

    The terms are summed as logarithms, since the first ones underflow beyond some thousands of trials.
    """

    def state(term: Column, total: Column, errors: Column) -> Column:
        return struct(
            term.alias("term"),
            total.alias("total"),
            errors.cast("long").alias("errors"),
        )

    def admit(known: Column, errors: Column) -> Column:
        term = (
            known["term"]
            + log((trials - errors) / (errors + 1))
            + math.log(risk / (1 - risk))
        )
        total = greatest(known["total"], term) + log1p(
            exp(-F.abs(known["total"] - term))
        )
        return when(
            known["total"] <= math.log(level), state(term, total, errors)
        ).otherwise(known)

    none = trials * math.log1p(-risk)
    counts = sequence(lit(0).cast("long"), floor(trials * risk))
    return aggregate(counts, state(none, none, lit(-1)), admit)["errors"]


def _compute_text_counts(text: Column) -> Column:
    def of(all_words: Column, lines: Column) -> Column:
        counts = (
            size(all_words),
            length(array_join(all_words, "")),
            regexp_count(text, lit(SYMBOL_REGEX)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(all_words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
        )
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(COUNT_COLUMNS, counts)
            )
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_REGEX))
    return let(
        split_words(text),
        lambda all_words: let(worded_lines, lambda lines: of(all_words, lines)),
    )


def _count_repeated_words(all_words: Column) -> Column:
    """The words covered by windows that occur twice or more. Only texts that have such a window are sorted."""
    starts = sequence(lit(1), size(all_words) - WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(all_words, start, WINDOW_WORDS))
    )

    def covered(texts: Column) -> Column:
        placed = transform(
            texts, lambda text, start: struct(text.alias("text"), start.alias("start"))
        )
        repeated = let(sort_array(placed), _find_duplicate_window_starts)
        return when(
            size(array_distinct(texts)) < size(texts),
            let(repeated, _count_covered_words),
        ).otherwise(0)

    return when(size(all_words) > WINDOW_WORDS, let(windows, covered)).otherwise(0)


def _find_duplicate_window_starts(ordered: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        return window["text"].isin(
            get(ordered, place - 1)["text"], get(ordered, place + 1)["text"]
        )

    return sort_array(F.filter(ordered, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    fresh = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(fresh, lit(0), lambda total, count: total + count)


def _safe_ratio(part: str, whole: str) -> Column:
    return col(part) / greatest(col(whole), lit(1))
