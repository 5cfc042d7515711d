"""Synthetic labelled findings for bootstrapping the secret classifier before any reviewed findings exist.

Credentials and common false positives are generated from hashes of a counter, so none of them is real. Their
context and paths are sampled from the corpus. Reviewed findings can be unioned with the generated ones.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketyard.llm.corpus import bounded_sample, text_or_empty
from marketyard.llm.secret_scan import (
    CONTEXT_CHARS,
    SecretForest,
    learn_dictionary,
    train_secret_forest,
)
from marketyard.scratch import materialize

# Common words in source code identifiers.
CODE_WORDS = (
    "access account admin api application build cache client config connection context create data default error"
    " factory file get handler index key list local manager message name password path provider public read request"
    " response secret server service session set settings store string test token update user value version write"
).split()

# Variable names, assignment separators and file paths for the generated findings.
_SECRET_NAMES = "token secret api_key apiKey access_token client_secret SECRET_KEY auth TOKEN private_key".split()
_PASSWORD_NAMES = "password passwd db_password PASSWORD pwd passphrase".split()
_NON_SECRET_NAMES = "commit sha256 md5 checksum etag integrity request_id uuid revision digest public_key".split()
_NEUTRAL_NAMES = "name value class handler file title note data target".split()
_ASSIGNMENT_SEPARATORS = [' = "', "='", "=", ": ", '": "', " = "]
_CONFIG_PATHS = [
    ".env",
    "config/production.yaml",
    "deploy/values.yml",
    "app/settings.py",
]
_GENERATED_PATHS = [
    "package-lock.json",
    "go.sum",
    "vendor/app.min.js",
    "tests/fixtures/data.json",
]
_OTHER_PATHS = ["src/client.py", "README.md", "tests/test_login.py", ""]


def train_baseline_forest(
    docs: DataFrame, path_col: str = "source", size: int = 6000
) -> SecretForest:
    """Train a random forest on `size` synthetic findings, using a dictionary learned from the whole corpus."""
    return train_secret_forest(
        generate_synthetic_findings(docs, path_col, size),
        [*CODE_WORDS, *learn_dictionary(docs)],
        size,
    )


def generate_synthetic_findings(
    docs: DataFrame, path_col: str = "source", size: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `size` findings labelled by `is_secret`, with context sampled from at most `size` documents."""
    salt_counter = count()

    def random_int(upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(next(salt_counter)), F.lit(seed)), F.lit(upper_bound)
        ).cast("int")

    def random_choice(choices: Sequence[Column | str]) -> Column:
        return F.array(*map(F.lit, choices))[random_int(len(choices))]

    def random_text(chars_col: str, min_length: int, max_length: int) -> Column:
        return F.substring(
            chars_col,
            1 + random_int(8),
            min_length + random_int(max_length - min_length + 1),
        )

    def random_assignment(names: Sequence[str]) -> Column:
        return F.concat(random_choice(names), random_choice(_ASSIGNMENT_SEPARATORS))

    def random_identifier(separator: str, case_fn=lambda word: word) -> Column:
        return F.concat_ws(
            separator, *(case_fn(random_choice(CODE_WORDS)) for _ in range(4))
        )

    hex_digest = F.left("hex", random_choice([32, 40, 64]))
    values_by_type = {
        "digest": random_choice(
            [
                hex_digest,
                hex_digest,
                F.upper(hex_digest),
                F.regexp_replace(
                    "hex", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
                ),
            ]
        ),
        "opaque": random_choice(
            [random_text("letters", 20, 48), random_text("base64", 32, 56)]
        ),
        "issued": random_choice(
            [
                F.concat(
                    random_choice(["ghp_", "sk_live_", "xoxb-", "glpat-"]),
                    random_text("letters", 24, 40),
                ),
                F.concat(F.lit("AKIA"), F.upper(random_text("letters", 16, 16))),
                F.concat(
                    F.lit("eyJ"),
                    F.concat_ws(
                        ".", *(random_text("letters", 20, 44) for _ in range(3))
                    ),
                ),
            ]
        ),
        "password": random_choice(
            [
                random_text("letters", 9, 16),
                F.concat(
                    F.initcap(random_choice(CODE_WORDS)),
                    random_text("digits", 3, 4),
                    random_choice(["!", "#x", "_Q"]),
                ),
            ]
        ),
        "identifier": random_choice(
            [
                random_identifier("_"),
                random_identifier("_", F.upper),
                random_identifier("", F.initcap),
                random_identifier("/"),
                random_identifier("-"),
            ]
        ),
        "placeholder": random_choice(
            [
                "your_api_key_here",
                "changeme",
                "x" * 24,
                "<insert-token>",
                "${ACCESS_TOKEN}",
                "os.environ[",
                "0" * 32,
            ]
        ),
        "ordinary": random_choice(
            [F.col("long_word"), F.col("long_word"), random_text("digits", 16, 20)]
        ),
    }
    any_path = random_choice(
        [*[F.col("path")] * 12, *_CONFIG_PATHS, *_GENERATED_PATHS, *_OTHER_PATHS]
    )
    neutral_prefix = random_choice(["", "", random_assignment(_NEUTRAL_NAMES)])
    templates = [
        ("digest", random_assignment(_SECRET_NAMES), any_path, True),
        ("digest", random_assignment(_SECRET_NAMES + _PASSWORD_NAMES), any_path, True),
        (
            "opaque",
            random_choice([random_assignment(_SECRET_NAMES), "Authorization: Bearer "]),
            any_path,
            True,
        ),
        (
            "opaque",
            random_assignment(_NEUTRAL_NAMES),
            random_choice(_CONFIG_PATHS),
            True,
        ),
        (
            "issued",
            random_choice([neutral_prefix, random_assignment(_SECRET_NAMES)]),
            any_path,
            True,
        ),
        ("password", random_assignment(_PASSWORD_NAMES), any_path, True),
        (
            "digest",
            random_choice(
                [neutral_prefix, "commit ", random_assignment(_NON_SECRET_NAMES)]
            ),
            any_path,
            False,
        ),
        ("opaque", random_assignment(_NON_SECRET_NAMES), any_path, False),
        (
            "opaque",
            random_assignment(_NEUTRAL_NAMES),
            random_choice(_GENERATED_PATHS),
            False,
        ),
        (
            "placeholder",
            random_assignment(_SECRET_NAMES + _PASSWORD_NAMES),
            any_path,
            False,
        ),
        (
            "identifier",
            random_choice([neutral_prefix, random_assignment(_SECRET_NAMES)]),
            any_path,
            False,
        ),
        ("ordinary", neutral_prefix, any_path, False),
        ("ordinary", F.lit(""), any_path, False),
    ]
    finding = random_choice(
        [
            F.struct(
                F.col(value_type).alias("value"),
                prefix.alias("lead"),
                path.alias("path"),
                F.lit(label).alias("label"),
            )
            for value_type, prefix, path, label in templates
        ]
    )
    inputs_df = _sample_generator_inputs(docs, path_col, size, seed).withColumns(
        values_by_type
    )
    return inputs_df.select("wording", F.inline(F.array(finding))).select(
        "value",
        "path",
        F.expr(
            f"right(concat_ws(' ', left(wording, {CONTEXT_CHARS}), lead), {CONTEXT_CHARS}) AS before"
        ),
        F.substring("wording", CONTEXT_CHARS + 1, CONTEXT_CHARS).alias("after"),
        F.col("label").alias("is_secret"),
    )


def _sample_generator_inputs(
    docs: DataFrame, path_col: str, size: int, seed: int
) -> DataFrame:
    """Return one row per finding: random strings in four alphabets, and a document's `path`, `wording` and `long_word`."""
    context = F.right("text", F.lit(2 * CONTEXT_CHARS)).alias("wording")
    excerpts_df = docs.select(F.col(path_col).cast("string").alias("path"), context)
    excerpt_index = F.row_number().over(Window.orderBy("wording", "path")) - 1
    excerpts_df = materialize(
        bounded_sample(excerpts_df, size).withColumn("excerpt", excerpt_index)
    )
    findings_df = docs.sparkSession.range(size, numPartitions=1).select(
        "id",
        (F.col("id") % max(excerpts_df.count(), 1)).alias("excerpt"),
        F.sha2(F.concat_ws(":", F.lit(seed), "id"), 512).alias("hex"),
    )
    base64_text = F.left(F.base64(F.unhex("hex")), F.lit(76))
    compound_word = F.concat(
        F.regexp_replace(text_or_empty("wording"), r"\S*[0-9]\S*|[^a-z]", ""),
        F.lit("internationalization"),
    )
    input_cols = {
        "base64": base64_text,
        "letters": F.translate(base64_text, "+/", ""),
        "digits": F.translate("hex", "abcdef", ""),
        "long_word": F.left(compound_word, (16 + F.col("id") % 9).cast("int")),
    }
    return materialize(
        findings_df.join(F.broadcast(excerpts_df), "excerpt", "left").withColumns(
            input_cols
        )
    )
