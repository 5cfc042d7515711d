"""Tests for PII detection. All names, addresses and numbers are fictitious."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketyard.errors import InputError
from marketyard.llm.jobs import find_document_pii
from marketyard.llm.pii import PATTERN_KINDS, detect_pii, pattern_spans, train_tagger
from marketyard.llm.pii_examples import generate_synthetic_examples
from marketyard.llm.semi_crf import (
    viterbi_decode,
    fit_semi_crf,
    compute_segment_marginals,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    load_sample_rows,
)

PII_FRAGMENTS = [
    *"a@.-+ (1é",
    "b.c",
    "@x.y",
    "255",
    "256.",
    "0.0.",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+44 20 7946 0958",
]


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(sum(map(int, str(2 * digit))) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def enumerate_segmentations(num_tokens, max_length, num_labels, start=0):
    """Yield every segmentation into entities and single non-entity tokens, as a list of (start, end, label)."""
    if start == num_tokens:
        yield []
    for end in range(start + 1, min(start + max_length, num_tokens) + 1):
        for label in range(end - start > 1, num_labels):
            yield from (
                [(start, end, label), *rest]
                for rest in enumerate_segmentations(
                    num_tokens, max_length, num_labels, end
                )
            )


@pytest.fixture(scope="module")
def tagger():
    return fit_semi_crf(
        *zip(
            *generate_synthetic_examples(
                [generate_text(seed, 24) for seed in range(1000)], 4000
            )
        )
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1.5, (7, 3, 3))
    transitions = rng.normal(size=(3, 3))
    scores[:, 1:, 0] = scores[6:, :, 1:] = scores[5, 1:] = scores[4, 2] = -np.inf
    scores[:, 0, 0] = transitions[0, 0] = 0

    def score(segmentation):
        labels = [0, *(label for _, _, label in segmentation), 0]
        emission_score = sum(
            scores[start, end - start - 1, label] for start, end, label in segmentation
        )
        return emission_score + transitions[labels[:-1], labels[1:]].sum()

    segmentations = list(enumerate_segmentations(6, 3, 3))
    entities = {
        segment
        for segmentation in segmentations
        for segment in segmentation
        if segment[2]
    }
    candidates = [
        (start, end, label, scores[start, end - start - 1, label])
        for start, end, label in entities
    ]
    assert viterbi_decode(candidates, transitions) == [
        segment for segment in max(segmentations, key=score) if segment[2]
    ]

    normalizer = sum(math.exp(score(segmentation)) for segmentation in segmentations)
    expected = defaultdict(float)
    for segmentation in segmentations:
        for start, end, label in segmentation:
            expected[start, end - start - 1, label, 0] += (
                math.exp(score(segmentation)) / normalizer
            )
    marginals, _ = compute_segment_marginals(scores[..., None], transitions)
    assert {index: marginals[index] for index in expected} == pytest.approx(
        dict(expected)
    )


def test_detects_held_out_entities_with_exact_boundaries(tagger):
    texts, spans = zip(
        *generate_synthetic_examples(
            [generate_text(seed, 24) for seed in range(2000, 2500)], 500, seed=1
        )
    )
    expected, predicted = (
        {
            (doc_index, span)
            for doc_index, doc_spans in enumerate(spans_by_doc)
            for span in doc_spans
        }
        for spans_by_doc in (spans, tagger.tag(pa.array(texts), stripe=100))
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_tagger_supplements_patterns_without_flagging_edge_cases(spark, tagger):
    text = "Ünï 😀 so Dr. Maria Quenell lives at 12 Larch Road, call (555) 010-4477 or mq@example.org today"
    rows = [
        *EDGE_CASE_ROWS,
        (20, text),
        (21, "7" * 200_000 + " " + "a" * 200_000 + "@"),
    ]
    result = detect_pii(documents(spark, rows, clashing=True), tagger).collect()
    assert sort_rows((row.doc_id,) for row in result) == sort_rows(
        row[:1] for row in rows
    )
    spans = [(row.doc_id, span) for row in result for span in row.spans]
    assert [
        (doc_id, span.kind, text[span.start : span.end], span.by_pattern)
        for doc_id, span in spans
    ] == [
        (20, "name", "Maria Quenell", False),
        (20, "address", "12 Larch Road", False),
        (20, "phone", "(555) 010-4477", False),
        (20, "email", "mq@example.org", True),
    ]
    assert detect_pii(documents(spark, []), tagger).count() == 0


def test_learns_new_entity_type_from_labelled_rows(spark):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    rows = [
        (f"é badge K{n:04} {generate_text(n, 6)}", [("badge", 8, 13), None])
        for n in range(600)
    ] + [(None, None)]
    tagger = train_tagger(spark.createDataFrame(rows, schema), max_examples=500)
    result = detect_pii(documents(spark, [(1, "her badge K7312 was lost")]), tagger)
    assert collect_sorted_rows(result, "spans") == [([("badge", 10, 15, False)],)]
    with pytest.raises(InputError):
        train_tagger(spark.createDataFrame([], schema))


def test_sample_retains_all_pattern_matches_with_low_false_positive_rate(
    spark, sample_dir
):
    texts = dict(load_sample_rows(spark, sample_dir))
    clean_doc_flags = []
    for row in find_document_pii(spark, sample_dir).collect():
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        if not re.search("[0-9]{2}", texts[row.doc_id]):
            clean_doc_flags.append(bool(row.spans))
    assert sum(clean_doc_flags) <= 0.005 * len(clean_doc_flags)
