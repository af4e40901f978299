"""Detect credentials in text, using a random forest to filter out false positives.

A broad regex extracts candidates. MLlib fits the forest on labelled findings, and its trees are
then compiled to a single SQL expression, so scanning and redaction are plain column expressions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadwise.errors import InputError
from leadwise.llm.tables import sample_by_hash
from leadwise.sources.scratch import materialize

CONTEXT_CHARS = 40
REDACTION_MASK = "[SECRET]"
FINDING_FIELDS = ("value", "before", "after", "path")

# Match through the END line. For a truncated key, match the headers and encoded lines that follow.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN (?:[A-Z0-9]++ )*?PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]*+-----"
    r"|(?:(?:\s|\\[rn])*+(?:[\w-]++: [^\r\n\\]*+|[\w+/=]{20,}+|[\w+/=]++(?![^\r\n\\\"'])))*+)"
)
_ASSIGNMENT_PATTERN = (
    r"(?<=(?i:password|passwd|pwd|secret|token|key)[\"']? ?[=:] ?[\"']?)"
    r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|[^\s\"',;]++)"
)
# The second alternative matches the password after a username of any length.
_URL_PASSWORD_PATTERN = r"(?<=\S:)(?:(?<=://[\w.%+-]{0,40}:)[^\s@/]++|[^\s@/:]++)(?=@)"
_KEYWORD_PREFIXED_PATTERN = (
    r"(?<=[rsRS] )(?<=(?i:bearer|(?:password|secret|token|key) is) )"
    r"(?![\p{L}-]++\p{Punct}?(?!\S))[^\s\"',;]++"
)
_BARE_TOKEN_PATTERN = r"(?=[\w+/-]{16})(?![A-Za-z][a-z]*+(?![\w+/-]))[\w+/-]++(?:\.[\w-]{10,}+)*+(?:==?(?!\w))?"

# Matches a private key; a value of any length that is assigned to a name like `password`, embedded
# in a URL or preceded by a keyword in prose; or a bare token of 16+ characters that is not a word.
CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?:{_PRIVATE_KEY_PATTERN}|(?<=[=:] |[=:\"'])(?:{_URL_PASSWORD_PATTERN}|{_ASSIGNMENT_PATTERN})"
    rf"|{_KEYWORD_PREFIXED_PATTERN}|{_BARE_TOKEN_PATTERN})"
)

# Credential prefixes of well-known providers.
PROVIDER_PREFIX_PATTERN = (
    r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|AIza|eyJ"
    r"|-----BEGIN)"
)
SECRET_KEYWORD_PATTERN = "secret|token|passw(?:or)?d|pwd|key|credential|bearer|auth"
IDENTIFIER_KEYWORD_PATTERN = (
    r"commit|sha\d*|md5|checksum|hash|digest|etag|uuid|(?<![a-z])id|revision|version"
)
EXAMPLE_KEYWORD_PATTERN = "example|sample|dummy|placeholder|fake"
CONFIG_PATH_PATTERN = r"\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.ini$"
EXAMPLE_PATH_PATTERN = r"test|fixture|example|sample|docs?/|readme|\.lock$|\.sum$"

# Words that commonly appear in identifiers and placeholders.
DICTIONARY = tuple("""
    abstract access account admin api application article auth bean bucket builder cache change
    client cloud code com config connection content context controller create data default delete
    document download dummy enter environ error event example factory file function get handler
    here home http image index insert item key list local manager message method model name new
    none null object page password path placeholder private process product project property
    public redacted replace request resource response sample secret server service session set
    source static string system test the token type update user value version view with xxx your
    """.split())


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL, with the dictionary used to compute its features.

    `votes` is a SQL expression over `c.features` for the fraction of trees that predict a secret.
    """

    votes: str
    dictionary: Sequence[str]

    @classmethod
    def of(
        cls, model: RandomForestClassificationModel, dictionary: Sequence[str]
    ) -> "SecretForest":
        tree_exprs = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        ]
        return cls(f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}", tuple(dictionary))


def train_secret_forest(
    findings: DataFrame, dictionary: Sequence[str] = DICTIONARY, **fit_params: int
) -> SecretForest:
    """Call `fit_random_forest` with `fit_params` and compile the resulting trees to SQL."""
    return SecretForest.of(
        fit_random_forest(findings, dictionary, **fit_params), dictionary
    )


def build_feature_array(dictionary: Sequence[str] = DICTIONARY) -> Column:
    """Build the feature array from a finding's `value`, `before`, `after` and `path` columns."""
    return _features(*(coalesce(name, lit("")) for name in FINDING_FIELDS), dictionary)


def fit_random_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 31,
    depth: int = 10,
    max_findings: int = 200_000,
) -> RandomForestClassificationModel:
    """Fit a random forest on labelled findings (`value`, `before`, `after`, `path`, `is_secret`).

    At most `max_findings` rows are sampled, by hash. Rows without a value or label are ignored.
    Raises `InputError` if no rows remain.
    """
    labelled_df = materialize(
        findings.filter("value != '' AND is_secret IS NOT NULL"), "findings"
    )
    if labelled_df.isEmpty():
        raise InputError("there are no labelled findings to learn from")
    sampled_df = sample_by_hash(labelled_df, max_findings, *FINDING_FIELDS, "is_secret")
    training_df = sampled_df.select(
        array_to_vector(build_feature_array(dictionary)).alias("features"),
        col("is_secret").cast("double").alias("label"),
    ).persist()
    try:
        classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1)
        return classifier.setFeatureSubsetStrategy("0.5").fit(training_df)
    finally:
        training_df.unpersist()


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate secret in `documents`.

    The input needs `doc_id`, `text` and the source path column named by `path`. In the output,
    `start` and `end` are code point offsets, `score` is the fraction of trees that predict a
    secret, and `is_secret` is true if the score is at least `threshold`. Rows also include `value`,
    `before`, `after` and `path`, so they can be triaged and passed to `train_secret_forest`.

    Null or empty texts yield no candidates, a null path is treated as empty, duplicate rows are
    reported once, and other columns are ignored. Empty input gives empty output. Texts and
    candidates may be of any length.
    """
    input_df = documents.select("doc_id", "text", col(path).alias("path"))
    candidates_df = (
        _with_candidates(input_df, forest, "path")
        .select(
            "row.doc_id", "row.path", xxhash64("row").alias("row_key"), "candidates"
        )
        .select("*", posexplode_outer("candidates").alias("place", "c"))
        .filter("place IS NOT NULL")
        .selectExpr(
            *("doc_id", "path", "row_key", "place", "length(c.gap) AS gap"),
            *("c.value", "c.before", "c.after", "c.score"),
        )
        .distinct()
    )
    row_window = Window.partitionBy("doc_id", "row_key").orderBy("place")
    end_offset = F.sum(col("gap") + F.length("value")).over(row_window)
    return candidates_df.select(
        "doc_id",
        (end_offset - F.length("value")).alias("start"),
        end_offset.alias("end"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
        *("value", "before", "after", "path"),
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace the values that `scan_secrets` classifies as secrets with `REDACTION_MASK`.

    Runs row by row, without a shuffle. All other text, null texts and other columns are unchanged.
    """

    def redact_candidate(candidate: Column) -> Column:
        replacement = when(candidate["score"] >= threshold, REDACTION_MASK).otherwise(
            candidate["value"]
        )
        return concat(candidate["gap"], replacement)

    redacted_text = concat(
        array_join(transform("candidates", redact_candidate), ""), "tail"
    )
    row = col("row").withField("text", coalesce(redacted_text, "row.text"))
    return (
        _with_candidates(documents, forest, path)
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_candidates(
    documents: DataFrame, forest: SecretForest, path: str
) -> DataFrame:
    """Return each input `row` as a struct, along with its scored `candidates`.

    A candidate's `gap` is the text before it, and `tail` is the text after the last candidate.
    """
    matching_text = when(col("text").rlike(CANDIDATE_PATTERN), col("text"))
    split_df = documents.select(
        struct(documents["*"]).alias("row"), matching_text.alias("suspect")
    ).select(
        "row",
        regexp_extract_all("suspect", lit(CANDIDATE_PATTERN), 0).alias("value"),
        split("suspect", CANDIDATE_PATTERN).alias("gaps"),
    )
    num_candidates = array_size("gaps") - 1
    zipped = arrays_zip(
        "value",
        F.slice("gaps", 1, num_candidates).alias("gap"),
        F.slice("gaps", 2, num_candidates).alias("next"),
    )

    def with_context(c: Column) -> Column:
        before = right(c["gap"], lit(CONTEXT_CHARS)).alias("before")
        after = left(c["next"], lit(CONTEXT_CHARS)).alias("after")
        return struct(c["value"].alias("value"), c["gap"].alias("gap"), before, after)

    def with_features(c: Column) -> Column:
        source_path = coalesce(col("row")[path].cast("string"), lit(""))
        return c.withField(
            "features",
            _features(
                c["value"], c["before"], c["after"], source_path, forest.dictionary
            ),
        )

    featurized = transform(transform(zipped, with_context), with_features)
    scored_expr = f"struct(c.value, c.gap, c.before, c.after, {forest.votes} AS score)"
    return split_df.select("row", featurized.alias("described"), "gaps").selectExpr(
        "row",
        f"transform(described, c -> {scored_expr}) AS candidates",
        "element_at(gaps, -1) AS tail",
    )


def _features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = F.length(value)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def preceded_by(keyword_pattern: str) -> Column:
        return before.rlike(rf"(?i)(?:{keyword_pattern})s?(?:\W+is)?\W*$")

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    # A long username can fill the context window, or be a candidate itself and leave only the colon.
    in_url = before.rlike(rf"(?://[^\s/]*|^\S{{{CONTEXT_CHARS - 1}}}|^):$")
    in_url &= after.startswith("@")
    # Exclude hostnames such as example.org, which don't imply that the adjacent value is an example.
    example_pattern = rf"(?i)(?<![a-z.@/])(?:{EXAMPLE_KEYWORD_PATTERN})(?![a-z]|\.\w)"
    features = {
        "length": length,
        "class changes": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]"))
        / length,
        "repeats": match_ratio(r"(.)(?=\1)"),
        "vowel and consonant changes": match_ratio("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_/.]"),
        "hexadecimal": match_ratio("[0-9a-fA-F]"),
        "issuer's prefix": value.rlike(PROVIDER_PREFIX_PATTERN),
        "dictionary coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "settings path": path.rlike(f"(?i){CONFIG_PATH_PATTERN}"),
        "example path": path.rlike(f"(?i){EXAMPLE_PATH_PATTERN}"),
        "named as a secret": preceded_by(SECRET_KEYWORD_PATTERN) | in_url,
        "named as a password": preceded_by("passw(?:or)?d|pwd") | in_url,
        "named as an identifier": preceded_by(IDENTIFIER_KEYWORD_PATTERN),
        "called an example": concat_ws(" ", before, after).rlike(example_pattern),
    }
    return array(*(feature.cast("double") for feature in features.values()))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in an MLlib tree's debug string to nested SQL `if` expressions."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    right_sql = _tree_to_sql(lines)
    split_sql = (
        f"if(c.features[{feature_index}] <= {threshold}D, {left_sql}, {right_sql})"
    )
    return left_sql if left_sql == right_sql else split_sql
