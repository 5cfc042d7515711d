"""Credential detection in text: a high-recall regex extracts candidates, and a random forest drops false positives.

The forest is trained with MLlib on a bounded sample of labelled findings and then compiled to a SQL expression.
Scanning is therefore a single projection of built-in functions, with no Python UDFs and no shuffle.
"""

import re
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketyard.errors import InputError
from marketyard.llm.corpus import (
    bounded_sample,
    columns_except,
    unpack_struct,
    let,
    text_or_empty,
)
from marketyard.scratch import materialize, new_scratch_path
from marketyard.sources.files import HadoopFolder

CONTEXT_CHARS = 48
FINDING_COLUMNS = ["value", "path", "before", "after"]

# Matches a quoted assigned value, a long token with up to two dotted parts, or an unquoted assigned value.
_CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"""(?<=["'])(?<=[=:] ?.)(?![a-z]{2,12}://)[^\s"']{6,}+"""
    r"|[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}+(?:={1,2}+(?![\w\x22\x27]))?"
    r"""|(?<=[=:] ?)[^\s"',;:=&?@/]{8,}+)"""
)
_SECRET_KEYWORD_PATTERN = "secret|token|pass(?:w|ph)|pwd|key|auth|bearer|credential"
_NON_SECRET_KEYWORD_PATTERN = r"commit|sha-?[0-9]|md5|checksum|hash|digest|etag|integrity|revision|[gu]uid|(?:\b|_)id\b|public"
_PLACEHOLDER_PATTERN = (
    r"example|sample|dummy|placeholder|change|your|redacted|xxxx|0000|^[$<{%*]|[(\[]"
)


class SecretForest(NamedTuple):
    """A trained random forest: its probability as a SQL expression over the feature array `x`, and its dictionary."""

    probability_sql: str
    dictionary: list[str]


def learn_dictionary(docs: DataFrame, size: int = 2000) -> list[str]:
    """Return the `size` most frequent words of 3 to 12 ASCII letters in the corpus, lowercased."""
    words_df = docs.select(
        F.explode(F.split(text_or_empty(), "[^A-Za-z]+")).alias("word")
    )
    counts_df = (
        words_df.filter(F.octet_length("word").between(3, 12))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return [
        row.word
        for row in counts_df.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate for labelling: `doc_id`, `start`, `end`, `value`, `path`, `before` and `after`."""
    return docs.select(
        "doc_id",
        F.inline(
            _extract_candidates(
                text_or_empty(),
                F.col(path_col),
                F.split(text_or_empty(), _CANDIDATE_PATTERN),
            )
        ),
    )


def train_secret_forest(
    findings_df: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 20_000,
    trees: int = 20,
    depth: int = 9,
) -> SecretForest:
    """Train the forest on at most `max_findings` rows with the `find_candidates` schema and an `is_secret` label.

    Unlabelled rows are dropped. Raises `InputError` if no rows remain.
    """
    spark, dictionary = findings_df.sparkSession, sorted(set(dictionary))
    labelled_df = findings_df.select(
        *(text_or_empty(name).alias(name) for name in FINDING_COLUMNS),
        F.col("is_secret").cast("double"),
    )
    sample_df = bounded_sample(
        materialize(labelled_df.dropna().distinct()), max_findings
    )
    features = array_to_vector(
        let(
            F.struct(*FINDING_COLUMNS),
            lambda finding: _build_feature_vector(finding, dictionary),
        )
    )
    training_df = materialize(sample_df.select(features.alias("features"), "is_secret"))
    if training_df.isEmpty():
        raise InputError("There are no labelled findings to learn from")
    classifier = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="0.4",
        minInstancesPerNode=3,
        seed=0,
    )
    model_dir = HadoopFolder(spark, new_scratch_path(spark))
    classifier.fit(training_df).save(model_dir.path)
    model_dir.remove_at_exit()
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(model_dir / "data").collect()
    }
    return SecretForest(
        f"({' + '.join(_tree_to_sql(nodes, tree_id, 0) for tree_id in range(trees))}) / {trees}",
        dictionary,
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each candidate in `text` that scores at least `threshold` with `mask`, preserving all rows and columns.

    Adds `n_candidates` and `secrets`, an array of `start`, `end` (code point offsets in the input, end exclusive) and
    `probability`, overwriting existing columns of those names. `path_col` is the column with each text's source path.
    A null text has no candidates and stays null, a null path is treated as empty, and duplicate rows are each scanned.
    """
    df = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        "text",
        F.col(path_col).alias("path"),
        F.split(text_or_empty(), _CANDIDATE_PATTERN).alias("gaps"),
    )
    df = df.withColumn(
        "found", _extract_candidates(text_or_empty(), F.col("path"), F.col("gaps"))
    )
    df = df.withColumn(
        "features",
        F.transform(
            "found",
            lambda candidate: _build_feature_vector(candidate, forest.dictionary),
        ),
    )
    df = df.withColumn(
        "probabilities", F.expr(f"transform(features, x -> {forest.probability_sql})")
    )

    def to_scored_span(candidate: Column, probability: Column) -> Column:
        return F.struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            probability.alias("probability"),
        )

    def mask_if_secret(candidate: Column, probability: Column) -> Column:
        return F.when(probability >= threshold, mask).otherwise(candidate["value"])

    masked_values = F.zip_with("found", "probabilities", mask_if_secret)
    masked_text = F.concat_ws(
        "",
        F.zip_with(
            "gaps", masked_values, lambda gap, value: F.concat_ws("", gap, value)
        ),
    )
    secrets = F.filter(
        F.zip_with("found", "probabilities", to_scored_span),
        lambda span: span["probability"] >= threshold,
    )
    result_cols = {"n_candidates": F.size("found").cast("long"), "secrets": secrets}
    scanned_df = df.withColumns(
        {
            "row": F.col("row").withField(
                "text", F.when(F.isnotnull("text"), masked_text)
            ),
            **result_cols,
        }
    )
    return scanned_df.select(
        *unpack_struct("row", columns_except(docs, *result_cols)), *result_cols
    )


def _extract_candidates(text: Column, path: Column, gaps: Column) -> Column:
    """Extract the candidates in a text, deriving their offsets and context from `gaps`, the text between matches."""

    def build_candidates(gaps: Column, values: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            before = F.concat_ws(
                "", F.get(values, index - 1), F.right(gaps[index], F.lit(CONTEXT_CHARS))
            )
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                text_or_empty(path.cast("string")).alias("path"),
                F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            values,
            lambda value, index: (F.length(gaps[index]) + F.length(value)).cast("long"),
        )
        return F.transform(_prefix_sums(offset_deltas), build_candidate)

    def extract_matches(gaps: Column) -> Column:
        values = F.regexp_extract_all(
            F.when(F.size(gaps) > 1, text).otherwise(""), F.lit(_CANDIDATE_PATTERN), 0
        )
        return let(values, lambda values: build_candidates(gaps, values))

    return let(gaps, extract_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending one array element at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, index: x + F.coalesce(F.get(sums, index - stride), F.lit(0))
        )

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
            numbers,
            add_shifted,
        )

    return let(numbers, scan)


def _build_feature_vector(finding: Column, dictionary: list[str]) -> Column:
    value, path, before, after = (finding[name] for name in FINDING_COLUMNS)
    length = F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def matches(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}")

    transition_features = [
        match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate("[0-9](?=[0-9])"),
        match_rate(r"(.)(?=\1)"),
    ]
    lexical_features = [
        1
        - F.length(F.regexp_replace(value, f"(?i){_build_trie_regex(dictionary)}", ""))
        / length,
        matches(value, _PLACEHOLDER_PATTERN),
    ]
    path_features = [
        matches(
            path,
            r"\.env|conf|settings|secret|credential|deploy|\.(ya?ml|ini|toml|properties|tfvars)$",
        ),
        matches(path, r"test|fixture|example|sample|mock|docs?/|\.md$"),
        matches(path, r"lock|\.sum$|vendor/|\.min\.js$|\.svg$"),
    ]
    context_features = [
        matches(before, rf"(?:{_SECRET_KEYWORD_PATTERN})\w{{0,12}}(?: is)?\W{{1,5}}\z"),
        matches(before, rf"(?:{_NON_SECRET_KEYWORD_PATTERN})\w{{0,12}}\W{{1,5}}\z"),
        matches(before, r"""[=:] ?["']?\z"""),
        matches(F.concat_ws(" ", before, after), _SECRET_KEYWORD_PATTERN),
        matches(F.concat_ws(" ", before, after), _NON_SECRET_KEYWORD_PATTERN),
    ]
    return F.array(
        *(
            feature.cast("double")
            for feature in [
                length,
                *transition_features,
                *lexical_features,
                *path_features,
                *context_features,
            ]
        )
    )


def _build_trie_regex(words: list[str]) -> str:
    """Build a longest-match regex from sorted words. Nesting by prefix keeps match cost independent of the word count."""
    branches = [
        re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1):.4f}D"
    branches = ", ".join(
        _tree_to_sql(nodes, tree_id, child_id)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"if(x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D, {branches})"
