"""Secret scanning tests. All credentials are synthetic, generated by hashing a counter."""

import base64
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from marketyard.errors import InputError
from marketyard.llm.corpus import read_corpus
from marketyard.llm.secret_examples import (
    generate_synthetic_findings,
    train_baseline_forest,
)
from marketyard.llm.secret_scan import (
    find_candidates,
    learn_dictionary,
    scan_secrets,
    train_secret_forest,
)
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    load_sample_rows,
)


def make_hex_secret(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def make_base64_secret(seed):
    return base64.b64encode(
        hashlib.sha256(str(seed).encode()).digest(), b"Qz"
    ).decode()[:36]


@pytest.fixture(scope="module")
def forest(spark, sample_dir):
    return train_baseline_forest(read_corpus(spark, sample_dir))


def test_detects_sample_tokens_without_false_positives(spark, sample_dir, forest):
    scanned_df = scan_secrets(read_corpus(spark, sample_dir), forest)
    expected = [
        (doc_id, *match.span(1))
        for doc_id, text in load_sample_rows(spark, sample_dir)
        for match in re.finditer('(?i)token = "([0-9a-f]{40})"', text)
    ]
    assert expected and collect_sorted_rows(
        scanned_df.select("doc_id", F.inline("secrets")).drop("probability")
    ) == sort_rows(expected)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scanned_df))


def test_context_distinguishes_credentials_from_benign_strings(spark, forest):
    secret_templates = ['é😀 api_key = "{hex}" ok', "Authorization: Bearer {opaque}"]
    secret_templates += ["AWS_SECRET_ACCESS_KEY={opaque}", "?token={hex}&a=1"]
    benign_templates = ["fixed in commit {hex}.", 'sha1 = "{hex}"']
    benign_templates += [
        'token = "your_api_key_here"',
        "see AbstractSessionFactoryManager",
    ]
    templates = [
        f"{generate_text(n, 9)} {template} {generate_text(n, 5)}"
        for n, template in enumerate((secret_templates + benign_templates) * 10)
    ]
    rows = [
        (n, template.format(hex=make_hex_secret(n), opaque=make_base64_secret(n)))
        for n, template in enumerate(templates)
    ]
    expected = [
        re.sub(r"\{\w+\}", "<SECRET>", template) if n % 8 < 4 else rows[n][1]
        for n, template in enumerate(templates)
    ]
    actual = dict(
        scan_secrets(documents(spark, rows), forest).select("doc_id", "text").collect()
    )
    assert sum(actual[n] == text for n, text in enumerate(expected)) >= 0.95 * len(rows)


def test_held_out_accuracy_is_at_least_95_percent(spark, forest):
    findings_df = generate_synthetic_findings(
        documents(spark, [(n, generate_text(n)) for n in range(50)]), size=1000, seed=1
    )
    docs_df = findings_df.selectExpr(
        "before || value || ' ' || after AS text", "path AS source", "is_secret"
    )
    assert (
        scan_secrets(docs_df, forest).filter("(size(secrets) > 0) = is_secret").count()
        >= 950
    )


def test_learns_path_feature_from_labelled_candidates(spark):
    docs_df = documents(
        spark,
        [
            (n, f"x {make_hex_secret(n)} y", None, [".env", "tests/a.py"][n % 2])
            for n in range(120)
        ],
    )
    labelled_df = find_candidates(docs_df.filter("doc_id < 80")).withColumn(
        "is_secret", F.col("path") == ".env"
    )
    scanned_df = scan_secrets(
        docs_df.filter("doc_id >= 80"),
        train_secret_forest(labelled_df, [], trees=9, depth=3),
    )
    assert collect_sorted_rows(
        scanned_df.filter("size(secrets) > 0"), "doc_id"
    ) == sort_rows((n,) for n in range(80, 120, 2))
    with pytest.raises(InputError):
        train_secret_forest(labelled_df.withColumn("is_secret", F.lit(None)), [])


def test_offsets_are_correct_for_thousands_of_candidates(spark):
    text = " ".join(f"é{n} {make_hex_secret(n)}" for n in range(3000))
    candidates = find_candidates(documents(spark, [(1, text)])).collect()
    assert [text[row.start : row.end] for row in candidates] == [
        make_hex_secret(n) for n in range(3000)
    ]


def test_edge_case_rows_and_empty_input_pass_through_unchanged(spark, forest):
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assert collect_sorted_rows(
        scan_secrets(docs_df, forest).drop("n_candidates", "secrets")
    ) == collect_sorted_rows(docs_df)
    assert scan_secrets(documents(spark, []), forest).count() == 0


def test_dictionary_contains_most_frequent_words(spark):
    assert learn_dictionary(
        documents(spark, [(1, "The cat, the dog; a cat THE"), (2, None)]), 2
    ) == ["the", "cat"]
