import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql.functions import ceil, col, lit, pmod, when, xxhash64

from periodgrid.llm.quality_rules import (
    calibrate_cutoffs,
    evaluate_quality,
    filter_by_quality,
    compute_quality_metrics,
    binomial_critical_value,
)
from periodgrid.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_plan_string,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_folder, make_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_case_and_long_texts(spark):
    phrase = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{phrase} {generate_text(2, 42)} {phrase}",
        "a\n \na\n \na \nb#\r\nb#\r",
    ]
    texts.append(f"{phrase} {generate_text(3, 150_000)} {phrase}")
    metrics_df = compute_quality_metrics(
        make_documents(spark, texts).withColumn("lang", lit("en"))
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *BASE_COLUMNS) == [
        (doc_id, *expected_base_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert "Python" not in get_plan_string(
        metrics_df
    ) and "Exchange" not in get_plan_string(metrics_df)


def test_critical_value_matches_exact_binomial_distribution(spark):
    def exact_critical_value(n, risk=Fraction(1, 20)):
        cdf = accumulate(
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            for k in range(n // 20 + 1)
        )
        return sum(probability <= 0.01 for probability in cdf) - 1

    sample_sizes = [0, 1, 89, 90, 130, 500, 2000]
    result_df = make_df(spark, "n long", zip([*sample_sizes, 10**6])).select(
        "n", binomial_critical_value(col("n"), 0.05, 0.01)
    )
    *small_sample_rows, (_, large_sample_value) = collect_sorted_rows(result_df)
    assert small_sample_rows == [(n, exact_critical_value(n)) for n in sample_sizes]
    assert abs(large_sample_value - (50_000 - 2.326 * math.sqrt(47_500))) < 3


def test_risk_bound_holds_per_stratum_even_when_stricter_cutoffs_reduce_errors(spark):
    # Severity is uniform up to 10 for good documents and above 5 for the bad majority, so minimizing errors alone would set the cutoff at 5.
    labels_df = spark.range(60_000).select(
        col("id").alias("doc_id"),
        (col("id") % 20).alias("stratum"),
        (col("id") < 12_000).cast("int").alias("quality"),
        (pmod(xxhash64("id"), lit(200)) + 1).alias("step"),
    )
    severity = (
        when(col("quality") == 1, col("step")).otherwise(100 + ceil(col("step") / 2))
        / 20
    )
    metrics_df = labels_df.withColumns(
        {"severity": severity, "text_hash": col("doc_id"), "base_failed": lit(False)}
    )
    cutoffs = calibrate_cutoffs(metrics_df, labels_df, 0.05, 0.95).collect()
    assert len(cutoffs) == 20
    assert all(
        0 < 1 - row.cutoff / 10 <= 0.05 and row.good_rejected <= row.tolerated
        for row in cutoffs
    )


def test_filters_low_quality_documents_only_in_strata_with_enough_labels(
    spark, no_broadcasts
):
    # Synthetic, deliberately corrupted text.
    corrupted_texts = [
        generate_text(seed, 30).replace(" ", "### ") for seed in range(13)
    ]
    good_rows = [(doc_id, generate_text(doc_id, 30), None) for doc_id in range(150)]
    bad_rows = [(200 + i, text, None) for i, text in enumerate(corrupted_texts[:10])]
    small_stratum_rows = [
        (300, generate_text(300, 30), "xx"),
        (301, corrupted_texts[10], "xx"),
    ]
    edge_case_rows = [
        good_rows[0],
        (None, generate_text(400, 30), None),
        (None, corrupted_texts[11], None),
        (1, corrupted_texts[12], "yy"),
        (500, None, None),
    ]
    labels = (
        [(row[0], 1) for row in good_rows]
        + [(row[0], 0) for row in bad_rows]
        + [(300, 1), (301, 0), (None, 1), (2, None), (2, 1)]
    )
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            DOCS_SCHEMA,
            good_rows + bad_rows + small_stratum_rows + edge_case_rows,
        )
    )
    filtered_df = filter_by_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert filtered_df.columns == docs_df.columns
    assert Counter(
        collect_sorted_rows(filtered_df, "doc_id", "text", "lang")
    ) == Counter(
        [
            *good_rows,
            *small_stratum_rows,
            edge_case_rows[0],
            edge_case_rows[1],
            edge_case_rows[3],
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_df(spark, DOCS_SCHEMA, []), make_df(spark, LABELS_SCHEMA, [])
        ).count()
        == 0
    )


def test_keeps_good_and_rejects_bad_documents_in_sample_corpus(spark):
    verdicts = {
        row.doc_id: row
        for row in quality_verdicts(spark, data_folder("sf0.01")).collect()
    }
    for doc in read_sample_rows("documents", "sf0.01"):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in BASE_COLUMNS
        ) == expected_base_counts(doc["text"])
    labeled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_sample_rows("labels", "sf0.01")
    ]
    confusion_matrix = Counter(
        (quality, row.kept)
        for quality, row in labeled_verdicts
        if row.cutoff and not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]
    )
    assert not any(row.kept and row.base_failed for row in verdicts.values())
