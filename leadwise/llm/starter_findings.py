"""Synthetic labelled findings for training the secret classifier until a team has triaged its own.

Every value is generated from a row number, in the format of a credential or of a common false
positive. None of them is a real credential.
"""

import re
import string
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from leadwise.llm.secret_scan import DICTIONARY, SecretForest, train_secret_forest
from leadwise.session import create_local_df

SYLLABLES = [
    onset + vowel
    for onset in ("", *"bdghlmnrstw", "ch", "nd", "st", "th")
    for vowel in "aeio"
]
# Symbols used to fill each `{name:count}` or `{name:min-max}` placeholder in a template.
SYMBOL_SETS = {
    "digit": list(string.digits),
    "hex": list("0123456789abcdef"),
    "HEX": list("0123456789ABCDEF"),
    "CAPITAL": list(string.ascii_uppercase + string.digits),
    "mixed": list(string.ascii_letters + string.digits),
    "base64": list(string.ascii_letters + string.digits + "+/"),
    "typed": list(string.ascii_letters + string.digits + "!#$%&*"),
    "Word": [word.title() for word in DICTIONARY],
    "WORD_": [f"{word.upper()}_" for word in DICTIONARY],
    "word_": [f"{word}_" for word in DICTIONARY],
    "word/": [word + separator for word in DICTIONARY for separator in "/-"],
    "syllable": SYLLABLES,
    "SYLLABLE": [
        syllable.upper() for syllable in (*SYLLABLES, "th", "sch", "nt", "r", "n")
    ],
    "x": ["x"],
    "variable": ["$", "${", "{{", "%"],
    "constant": [
        "true",
        "false",
        "null",
        "None",
        "required",
        "TODO",
        "****",
        "...",
        "$VALUE",
        "=",
    ],
}

QUOTED_PASSWORD_PREFIXES = ('password = "', '"pwd": "')
PASSWORD_PREFIXES = ("password: ", "DB_PASSWD=", *QUOTED_PASSWORD_PREFIXES)
URL_PREFIXES = ("db://admin:", "https://ci-bot:")
SECRET_KEYWORD_PREFIXES = (
    'token = "',
    "API_KEY=",
    '"secret": "',
    "password: ",
    "Bearer ",
    "the access key is ",
)
IDENTIFIER_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"id": "',
    "etag: ",
    "revision ",
    "md5 ",
)
PROSE_PREFIXES = ("", "and then ", "as follows.\n", "see ", "first | ", "(")
GENERAL_PREFIXES = SECRET_KEYWORD_PREFIXES + PROSE_PREFIXES
NEUTRAL_PREFIXES = ("MAILER=", "upstream: ", 'signing = "')
EXAMPLE_PREFIXES = ('for example, token = "', "a dummy API_KEY=", 'FAKE_SECRET = "')

SUFFIXES = ("", ",", " and so on", "\n", " at https://example.org", " # rotate monthly")
DISCLAIMER_SUFFIXES = (" # a fake value", " (just an example)", " is a placeholder")

CONFIG_FILES = (".env", "deploy/app.yaml", "config/production.ini")
OTHER_FILES = ("", "web", "src/main.py", "forum")
PRODUCTION_FILES = CONFIG_FILES + OTHER_FILES
EXAMPLE_FILES = (
    "tests/test_api.py",
    "docs/intro.md",
    "fixtures/user.json",
    ".env.example",
)
ALL_FILES = PRODUCTION_FILES + EXAMPLE_FILES


class FindingTemplate(NamedTuple):
    """A value template (`shape`) with its possible prefixes, file paths and suffixes."""

    shape: str
    before: tuple[str, ...]
    path: tuple[str, ...] = ALL_FILES
    after: tuple[str, ...] = SUFFIXES


# Provider-issued credentials are secrets in any file. A generic random value is a secret if it follows
# a secret keyword or is in a config file, but not if it is in tests or docs or marked as an example.
SECRET_TEMPLATES = (
    FindingTemplate("AKIA{CAPITAL:16}", PROSE_PREFIXES),
    FindingTemplate("ASIA{CAPITAL:16}", GENERAL_PREFIXES),
    FindingTemplate("ghp_{mixed:36}", GENERAL_PREFIXES),
    FindingTemplate("xoxb-{digit:12}-{digit:12}-{mixed:24}", GENERAL_PREFIXES),
    FindingTemplate("sk_live_{mixed:24-40}", GENERAL_PREFIXES),
    FindingTemplate("AIza{mixed:35}", GENERAL_PREFIXES),
    FindingTemplate("eyJ{mixed:20-40}.eyJ{mixed:30-90}.{mixed:43}", GENERAL_PREFIXES),
    FindingTemplate(
        "-----BEGIN PRIVATE KEY-----\n{base64:60-900}\n-----END PRIVATE KEY-----",
        GENERAL_PREFIXES,
    ),
    FindingTemplate("{hex:32-64}", SECRET_KEYWORD_PREFIXES, PRODUCTION_FILES),
    FindingTemplate("{HEX:32-64}", SECRET_KEYWORD_PREFIXES, PRODUCTION_FILES),
    FindingTemplate("{mixed:16-48}", SECRET_KEYWORD_PREFIXES, PRODUCTION_FILES),
    FindingTemplate("{base64:40-300}", SECRET_KEYWORD_PREFIXES, PRODUCTION_FILES),
    FindingTemplate("{typed:8-20}", SECRET_KEYWORD_PREFIXES, PRODUCTION_FILES),
    FindingTemplate("{typed:4-8}", PASSWORD_PREFIXES, PRODUCTION_FILES),
    FindingTemplate(
        "{syllable:2-5}{digit:1-4}{typed:0-2}",
        PASSWORD_PREFIXES + SECRET_KEYWORD_PREFIXES,
        PRODUCTION_FILES,
    ),
    FindingTemplate("{syllable:3-7}", QUOTED_PASSWORD_PREFIXES, PRODUCTION_FILES),
    FindingTemplate(
        "{syllable:1-4} {syllable:1-4} {syllable:1-4}",
        QUOTED_PASSWORD_PREFIXES,
        PRODUCTION_FILES,
    ),
    FindingTemplate("{mixed:4-40}", URL_PREFIXES, PRODUCTION_FILES, ("@host/app",)),
    FindingTemplate(
        "{syllable:1-3}{typed:1-6}", URL_PREFIXES, PRODUCTION_FILES, ("@host/app",)
    ),
    FindingTemplate("{mixed:24-48}", NEUTRAL_PREFIXES, CONFIG_FILES),
    FindingTemplate("{hex:32-64}", NEUTRAL_PREFIXES, CONFIG_FILES),
    FindingTemplate("{HEX:32-64}", NEUTRAL_PREFIXES, CONFIG_FILES),
)
NON_SECRET_TEMPLATES = (
    FindingTemplate("{hex:32-64}", SECRET_KEYWORD_PREFIXES, EXAMPLE_FILES),
    FindingTemplate("{mixed:16-48}", SECRET_KEYWORD_PREFIXES, EXAMPLE_FILES),
    FindingTemplate(
        "{typed:4-20}", PASSWORD_PREFIXES + SECRET_KEYWORD_PREFIXES, EXAMPLE_FILES
    ),
    FindingTemplate(
        "{hex:32-64}", SECRET_KEYWORD_PREFIXES, PRODUCTION_FILES, DISCLAIMER_SUFFIXES
    ),
    FindingTemplate(
        "{typed:4-20}",
        PASSWORD_PREFIXES + SECRET_KEYWORD_PREFIXES,
        PRODUCTION_FILES,
        DISCLAIMER_SUFFIXES,
    ),
    FindingTemplate("{mixed:16-48}", EXAMPLE_PREFIXES, PRODUCTION_FILES),
    FindingTemplate(
        "{mixed:24-48}", NEUTRAL_PREFIXES + PROSE_PREFIXES, OTHER_FILES + EXAMPLE_FILES
    ),
    FindingTemplate("{hex:32-64}", IDENTIFIER_PREFIXES),
    FindingTemplate("{hex:32-64}", PROSE_PREFIXES, OTHER_FILES + EXAMPLE_FILES),
    FindingTemplate(
        "{HEX:32-64}", IDENTIFIER_PREFIXES + PROSE_PREFIXES, OTHER_FILES + EXAMPLE_FILES
    ),
    FindingTemplate(
        "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}", IDENTIFIER_PREFIXES + PROSE_PREFIXES
    ),
    FindingTemplate("{base64:20-200}", (*IDENTIFIER_PREFIXES, "image/png;base64,")),
    FindingTemplate("{digit:16-24}", IDENTIFIER_PREFIXES + PROSE_PREFIXES),
    FindingTemplate("{digit:4}-{digit:4}-{digit:4}-{digit:4}", PROSE_PREFIXES),
    FindingTemplate("{SYLLABLE:7-14}", PROSE_PREFIXES),
    FindingTemplate("{syllable:4-8}-{syllable:4-8}{digit:0-4}", PROSE_PREFIXES),
    FindingTemplate("{syllable:1-4}", ("key: ", "token=", 'sort_key = "')),
    FindingTemplate(
        "{syllable:2-5}{digit:0-3}", ("mailto:", "email:"), after=("@example.org",)
    ),
    FindingTemplate("{digit:1-3}", ("key: ", "token=")),
    FindingTemplate("{mixed:1-3}", ("key: ", "token=")),
    FindingTemplate("{constant:1}", PASSWORD_PREFIXES + SECRET_KEYWORD_PREFIXES),
    FindingTemplate(
        "{variable:1}{SYLLABLE:1-4}_{WORD_:0-2}TOKEN}",
        PASSWORD_PREFIXES + SECRET_KEYWORD_PREFIXES,
    ),
    FindingTemplate("{Word:1-6}{digit:0-2}", GENERAL_PREFIXES),
    FindingTemplate("{WORD_:1-4}HERE", GENERAL_PREFIXES),
    FindingTemplate("{word_:1-4}value", GENERAL_PREFIXES),
    FindingTemplate("<{word_:1-3}key>", SECRET_KEYWORD_PREFIXES),
    FindingTemplate("{word/:3-8}{digit:0-5}", PROSE_PREFIXES),
    FindingTemplate("{x:3-40}", GENERAL_PREFIXES),
    FindingTemplate("ghp_{x:20-36}", GENERAL_PREFIXES),
    FindingTemplate("sk_live_{word_:2-4}here", GENERAL_PREFIXES),
    FindingTemplate("AKIA{CAPITAL:9}EXAMPLE", GENERAL_PREFIXES),
)

_TEMPLATE_SCHEMA = (
    "kind long, segments array<struct<text: string, symbols: array<string>, least: int, most: int>>"
    ", before array<string>, path array<string>, after array<string>, is_secret boolean"
)


def _parse_segments(shape: str) -> list[tuple[str, list[str], int, int]]:
    """Parse a value template into a list of (literal text, symbols, min count, max count)."""
    matches = re.findall(r"(?s)([^{]*)(?:\{(\S+?):(\d+)-?(\d*)\}|$)", shape)
    return [
        (
            text,
            SYMBOL_SETS.get(name, []),
            int(min_count or 0),
            int(max_count or min_count or 0),
        )
        for text, name, min_count, max_count in matches
    ]


def _choose_by_hash(choices: Column | str, *salt: Column) -> Column:
    return get(choices, pmod(xxhash64("kind", "nth", *salt), size(choices)).cast("int"))


def generate_synthetic_findings(spark: SparkSession, per_shape: int = 120) -> DataFrame:
    """Generate deterministic training rows for `train_secret_forest`."""
    template_rows = [
        (
            template_id,
            _parse_segments(shape),
            *context,
            template_id < len(SECRET_TEMPLATES),
        )
        for template_id, (shape, *context) in enumerate(
            SECRET_TEMPLATES + NON_SECRET_TEMPLATES
        )
    ]

    def render_segment(segment: Column, segment_index: Column) -> Column:
        slots = array_repeat(
            segment_index,
            _choose_by_hash(sequence(segment["least"], segment["most"]), segment_index),
        )
        symbols = transform(
            slots,
            lambda _, slot_index: _choose_by_hash(
                segment["symbols"], segment_index, slot_index
            ),
        )
        return concat(segment["text"], array_join(symbols, ""))

    before, after, path = (
        _choose_by_hash(name, lit(name)) for name in ("before", "after", "path")
    )
    closing_quote = when(before.endswith('"'), '"').otherwise("")
    return (
        create_local_df(spark, template_rows, _TEMPLATE_SCHEMA)
        .select("*", posexplode(array_repeat(lit(0), per_shape)).alias("nth", "unused"))
        .select(
            array_join(transform("segments", render_segment), "").alias("value"),
            before.alias("before"),
            concat(closing_quote, after).alias("after"),
            path.alias("path"),
            "is_secret",
        )
    )


@lru_cache(maxsize=1)
def starter_forest(spark: SparkSession) -> SecretForest:
    """Train a forest on the synthetic findings. Cached per session, as it depends on no input."""
    return train_secret_forest(generate_synthetic_findings(spark))
