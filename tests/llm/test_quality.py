import re
from collections import Counter

from marketyard.llm.corpus import read_corpus
from marketyard.llm.jobs import judge_document_quality
from marketyard.llm.quality import evaluate_quality, filter_by_quality
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    generate_text,
    load_sample_rows,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_markup_text(seed):
    return " ".join(f"*{word}*" for word in generate_words(seed, 120))


def test_edge_case_metrics_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c a b c"),
        (21, "a a a a"),
        (22, "a b c"),
        (23, "x\n \n \nx\nx\r"),
    ]
    result = evaluate_quality(documents(spark, rows, clashing=True))
    assert collect_sorted_rows(result, *BASE_COLUMNS) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )


def test_sample_metrics_match_reference_and_predictions_match_labels(spark, sample_dir):
    result = judge_document_quality(spark, sample_dir)
    assert collect_sorted_rows(result, *BASE_COLUMNS) == sort_rows(
        reference_quality_metrics(*row) for row in load_sample_rows(spark, sample_dir)
    )
    labelled_df = result.filter("NOT base_failed").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rows = [(n, generate_text(n), "en", "news") for n in range(90)]
    rows += [(n, generate_markup_text(n), "de", None) for n in range(100, 140)]
    groups = [("en", "news"), ("de", "new"), (None, "new")]
    rows += [
        (n, generate_markup_text(n), *group)
        for n, group in enumerate(groups, start=200)
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert collect_sorted_rows(
        rejected_df, "doc_id", "contains(broken_rules, 'symbols')"
    ) == [(200, True), (202, True)]


def test_low_quality_duplicates_do_not_skew_thresholds_and_passing_rows_are_unchanged(
    spark,
):
    clean_rows = [(n, generate_text(n), "en", "web") for n in range(40)] + [
        (None, generate_text(50), "en", "web")
    ] * 2
    low_quality_rows = [
        (n % 100, generate_markup_text(0), "en", "web") for n in range(200)
    ] + [(None, None, None, None)]
    filtered_df = filter_by_quality(
        documents(spark, clean_rows + low_quality_rows, clashing=True)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, clean_rows, clashing=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0
