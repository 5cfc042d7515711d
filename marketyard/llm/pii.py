"""Detect PII using strict regex patterns for four entity types and a semi-Markov CRF for what patterns cannot match."""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.errors import InputError
from marketyard.llm.corpus import bounded_sample, text_or_empty
from marketyard.llm.semi_crf import SemiCRF, Span, fit_semi_crf
from marketyard.llm.tasks import Columns, map_blocks

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches; it avoids retrying at every position in a long run of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


def train_tagger(examples_df: DataFrame, max_examples: int = 5000) -> SemiCRF:
    """Fit the CRF on at most `max_examples` short texts, given as rows of `text` and `spans` (`kind`, `start`, `end`).

    Null `text` and `spans` are treated as empty, and incomplete spans are dropped. Raises `InputError` if no spans
    remain.
    """
    rows = bounded_sample(
        examples_df.select(text_or_empty().alias("text"), "spans").distinct(),
        max_examples,
    ).collect()
    complete_spans = (
        [span for span in row.spans or [] if span and None not in span] for row in rows
    )
    spans = [
        [Span(span.kind, span.start, span.end) for span in row_spans]
        for row_spans in complete_spans
    ]
    if not any(spans):
        raise InputError("There are no labelled spans to learn from")
    return fit_semi_crf([row.text for row in rows], spans)


def detect_pii(docs_df: DataFrame, tagger: SemiCRF) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` (`kind`, `start`, `end`, `by_pattern`) for each input row.

    Offsets are in code points with an exclusive end, and spans are sorted by start and then by kind. The result
    includes all `pattern_spans` matches, plus any entities from the tagger that do not overlap them.

    Null text is treated as empty and has no spans. Rows with null IDs and duplicate rows are tagged normally. Other
    columns are ignored, and empty input produces an empty result.
    """

    def tag_block(block: pa.RecordBatch) -> Columns:
        texts = block["text"].to_numpy(zero_copy_only=False)
        return block["doc_id"], list(
            map(_merge_spans, map(pattern_spans, texts), tagger.tag(block["text"]))
        )

    input_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return map_blocks(input_df, tag_block, f"doc_id long, spans {_SPANS_TYPE}")


def pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers.

    Each kind is matched independently, from left to right. A match that fails validation is dropped and not retried.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each @.

    This runs in linear time, whereas a single regex would retry at every position in a long word.
    """
    scan_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        scan_start = match.end() if start < match.start() else match.start() + 1


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[tuple]:
    match_mask = bytearray(max((span.end for span in matched), default=0))
    for span in matched:
        match_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    non_overlapping = [
        (*span, False) for span in tagged if 1 not in match_mask[span.start : span.end]
    ]
    return sorted(
        [*((*span, True) for span in matched), *non_overlapping],
        key=lambda span: span[1],
    )
