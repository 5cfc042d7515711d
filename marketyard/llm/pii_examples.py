"""Generate synthetic training data to bootstrap the PII tagger when no annotations are available.

Synthetic PII and hard negatives (non-PII strings that resemble it) are inserted into excerpts from the corpus. The
tagger learns entity formats from the templates and ordinary text from the corpus.
"""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.llm.corpus import bounded_sample, text_or_empty
from marketyard.llm.semi_crf import SemiCRF, Span, fit_semi_crf

_EXCERPT_CHARS = 160
_FILLER_WORDS = "We wrote to the office last week, and they have not replied. Please look at the note below.".split()

# Common given names and street suffixes.
_GIVEN_NAMES = "James Mary John Linda David Susan Michael Maria Carlos Sophie Pierre Julia Klaus Fatima Priya".split()
_STREET_SUFFIXES = "Street Road Avenue Lane Drive Boulevard St Ave".split()

# Context prefixes and templates for each entity kind. In a template, # is a digit and {name} refers to a generator.
_ENTITY_TEMPLATES = {
    "email": (
        ["", "", "email: ", "write to "],
        ["{word}.{word}@{word}.com", "{word}##@{word}.org", "{word} at {word} dot com"],
    ),
    "ip": (["", "", "IP ", "host: "], ["{byte}.{byte}.{byte}.{byte}"]),
    "card": (
        ["", "", "card ", "card number: "],
        [
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ],
    ),
    "phone": (
        ["", "", "call ", "Tel. ", "phone: "],
        [
            "+# (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "+## ## #### ####",
            "+###########",
            "0### #######",
        ],
    ),
    "government_id": (["", "SSN ", "social security number: "], ["###-##-####"]),
    "bank_account": (
        ["", "IBAN ", "account: "],
        ["{LL}## #### #### #### #### ##", "{LL}####################"],
    ),
    "birth_date": (
        ["born on ", "born ", "date of birth: ", "DOB "],
        ["19##-0#-1#", "1#/0#/19##", "2#.0#.19##"],
    ),
    "address": (
        ["", "lives at ", "address: "],
        ["## {Word} {Street}", "### {Word} {Word} {Street}", "# {Word} {Street}"],
    ),
    "name": (
        ["Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Dear ", "my name is "],
        ["{Given} {Word}", "{Word} {Word}", "{Word}"],
    ),
}
_HARD_NEGATIVE_TEMPLATES = [
    "version #.#",
    "Version #.#.",
    "#.##.#",
    "in 19##",
    "20##-0#-1#",
    "on 1#/0#/20##",
    "$#,###.##",
    "page ###",
    "#",
    "## ## ## ##",
    "order ########",
    "19##-20##",
    "1#:##",
    "ISBN 978-#-###-#####-#",
    'id = "{hex}"',
    "{hex}",
    "##%",
    "{Word} {Word}",
    "the {Word} {Word} {Word}",
    "{Word}",
    "is {Word}",
    "{LL} {LL}-{LL} #.#",
    "## {Word}",
    "at {Word}",
]


def train_baseline_tagger(docs_df: DataFrame, max_examples: int = 4000) -> SemiCRF:
    """Fit a tagger on `max_examples` synthetic examples built from excerpts of at most that many documents."""
    start = 1 + F.pmod(
        F.xxhash64(text_or_empty()),
        F.greatest(F.length(text_or_empty()) - _EXCERPT_CHARS, F.lit(1)),
    ).cast("int")
    excerpts_df = docs_df.select(
        F.substring(text_or_empty(), start, _EXCERPT_CHARS).alias("text")
    )
    # Skip excerpts with a digit or an @: they may contain real PII, which would be labelled as ordinary text.
    clean_excerpts = [
        row.text
        for row in bounded_sample(excerpts_df, max_examples).collect()
        if not re.search("[0-9@]", row.text)
    ]
    return fit_semi_crf(
        *zip(*generate_synthetic_examples(clean_excerpts, max_examples))
    )


def generate_synthetic_examples(
    excerpts: Sequence[str], num_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `num_examples` short texts with their spans. Each has two insertions, either PII or hard negatives."""
    rng = random.Random(seed)
    contexts = [
        words for excerpt in excerpts if len(words := excerpt.split(" ")[1:-1]) >= 4
    ] or [_FILLER_WORDS]
    vocabulary = re.findall(
        r"[^\W\d_]{3,}",
        " ".join(word for words in [*contexts, _FILLER_WORDS] for word in words),
    )
    generators = {
        "#": lambda: rng.choice(string.digits),
        "{word}": lambda: rng.choice(vocabulary).lower(),
        "{Word}": lambda: rng.choice(vocabulary).capitalize(),
        "{Given}": lambda: rng.choice(_GIVEN_NAMES),
        "{Street}": lambda: rng.choice(_STREET_SUFFIXES),
        "{byte}": lambda: str(rng.randrange(256)),
        "{LL}": lambda: "".join(rng.choices(string.ascii_uppercase, k=2)),
        "{hex}": lambda: rng.choice([str.lower, str.upper])(
            rng.randbytes(rng.choice([4, 16, 20])).hex()
        ),
    }

    def render_random_template(templates: Sequence[str]) -> str:
        return re.sub(
            r"#|\{\w+\}", lambda match: generators[match[0]](), rng.choice(templates)
        )

    def build_example(words: list[str]) -> tuple[str, list[Span]]:
        text, spans, cursor = "", [], 0
        for position in sorted(rng.sample(range(len(words) + 1), 2)):
            text += "".join(f"{word} " for word in words[cursor:position])
            cursor = position
            if rng.random() < 0.55:
                kind, (prefixes, templates) = rng.choice(
                    list(_ENTITY_TEMPLATES.items())
                )
                text += rng.choice(prefixes)
                spans.append(
                    Span(
                        kind,
                        len(text),
                        len(text := text + render_random_template(templates)),
                    )
                )
            else:
                text += render_random_template(_HARD_NEGATIVE_TEMPLATES)
            text += rng.choice([" "] * 6 + [", ", ". ", "\n", "! "])
        return (text + " ".join(words[cursor:])).rstrip(), spans

    return [
        build_example(contexts[index % len(contexts)][:18])
        for index in range(num_examples)
    ]
