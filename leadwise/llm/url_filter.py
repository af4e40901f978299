"""URL filtering with rules, falling back to the likelihood ratio of two character n-gram models.

Implemented with the DataFrame API. The models are count tables built from all labelled URLs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from leadwise.llm.tables import ascii_lower, hash_partition_id, skew_safe_left_join
from leadwise.sources.scratch import materialize

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
START, END = "\x02", "\x03"
UNSEEN_CHAR_PROBABILITY = 1 / 256
CALIBRATION_FOLDS = 5
# Hostname keywords that indicate gambling, drug, adult and advertising sites.
SPAM_WORDS = "ads adult bet bets betting casino loans pills poker porn tracker viagra xxx".split()


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains, and the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """One Markov model per verdict, with a linear calibration from log ratio to `block` log odds.

    Under Witten-Bell smoothing, P(character | context) = share + escape * P(character | shorter
    context). `shares` has one row per context and character, and `escapes` one row per context.
    """

    order: int
    shares: DataFrame
    escapes: DataFrame
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict` to (`page_id`, `url`) rows.

    Ties go to the rule with the longer host, then to a block rule. A URL that is null or has no
    `://` gets an empty host and path. Other input columns are dropped.
    """
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        "page_id",
        "url",
        ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        matches = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        rule_result = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        best_match = best_match.when(matches, rule_result)
    return parsed_urls.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def weak_label_urls(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Derive weak labels from the output of `apply_rules` for a corpus with no manual labels.

    A URL is labelled `block` if a rule blocks it or its host contains one of `spam_words`, and
    `allow` otherwise. Training on rule matches alone would teach the model to block any URL that
    the rules don't cover.
    """
    is_spam = arrays_overlap(split("host", "[^a-z]+"), lit(list(spam_words)))
    is_blocked = is_spam | (col("verdict") == "block")
    return rule_results.select(
        "url", when(is_blocked, "block").otherwise("allow").alias("verdict")
    )


def train_url_model(
    labelled_urls: DataFrame, order: int = 4, min_context_count: int = 3
) -> UrlModel:
    """Train on (`url`, `verdict`) rows, ignoring verdicts other than `allow` and `block`.

    Contexts are up to `order` characters long. A context seen fewer than `min_context_count` times
    for a verdict backs off to shorter ones, giving a variable-order model. The log ratio is
    calibrated on a 20% holdout scored by a model fitted on the rest, with balanced class weights.
    The returned model is refitted on all deduplicated URLs.
    """
    examples = labelled_urls.filter(col("verdict").isin(*VERDICTS)).select(
        _normalized_url(), "verdict"
    )
    examples = materialize(examples.distinct(), "labelled-urls")
    is_holdout = hash_partition_id(CALIBRATION_FOLDS, "address") == 0
    train_split_model = _fit_markov_models(
        examples.filter(~is_holdout), order, min_context_count
    )
    calibrated = _calibrate_model(train_split_model, examples.filter(is_holdout))
    model = _fit_markov_models(examples, order, min_context_count)
    return replace(model, slope=calibrated.slope, intercept=calibrated.intercept)


def _fit_markov_models(
    examples: DataFrame, order: int, min_context_count: int
) -> UrlModel:
    """Fit uncalibrated Markov models on (`address`, `verdict`) rows."""
    ngram_counts = (
        examples.select("verdict", _char_ngrams(order))
        .groupBy("gram")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
    )
    counts = _with_suffixes(ngram_counts, order).groupBy("suffix", "context")
    counts = materialize(
        counts.agg(*(F.sum(name).alias(name) for name in VERDICTS)), "url-grams"
    )

    mass_cols, escape_cols = [], []
    for verdict in VERDICTS:
        context_count = F.sum(verdict)
        distinct_chars = count_if(col(verdict) > 0)
        mass = when(
            context_count >= max(min_context_count, 1), context_count + distinct_chars
        )
        mass_cols.append(mass.alias(f"{verdict}_mass"))
        escape_cols.append((distinct_chars / mass).alias(f"{verdict}_escape"))
    contexts = materialize(
        counts.groupBy("context").agg(*mass_cols, *escape_cols), "url-contexts"
    )
    shares = skew_safe_left_join(counts, contexts, "context", "suffix").selectExpr(
        "suffix",
        *(f"{verdict} / {verdict}_mass AS {verdict}_share" for verdict in VERDICTS),
    )
    return UrlModel(
        order,
        materialize(shares, "url-shares"),
        contexts.drop("allow_mass", "block_mass"),
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Apply the rules and score each URL, using the model's `verdict` where no rule matches.

    `log_ratio` is the per-character log-likelihood under the block model minus that under the
    allow model. The model blocks a URL if `block_probability` exceeds `threshold`, so a model
    trained on no data allows everything. A null URL is scored as an empty string, and duplicate
    rows are preserved. URLs are never truncated, and empty input produces empty output.
    """
    rule_results = apply_rules(pages, rules).withColumn("address", _normalized_url())
    ratios = materialize(
        compute_log_ratios(rule_results.select("address").distinct(), model),
        "url-ratios",
    )
    probability = 1 / (1 + exp(-model.slope * col("log_ratio") - model.intercept))
    model_verdict = when(probability > threshold, "block").otherwise("allow")
    return skew_safe_left_join(rule_results, ratios, "address", "page_id").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def compute_log_ratios(addresses: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the `log_ratio` of each distinct `address`, smoothing each distinct n-gram once."""
    ngrams = addresses.select(
        xxhash64("address").alias("address_key"), _char_ngrams(model.order)
    )
    backoff_levels = _with_suffixes(ngrams.select("gram").distinct(), model.order)
    backoff_levels = skew_safe_left_join(backoff_levels, model.shares, "suffix", "gram")
    backoff_levels = skew_safe_left_join(
        backoff_levels, model.escapes, "context", "gram"
    )

    def smoothed_probability(verdict: str) -> Column:
        smoothed = lit(UNSEEN_CHAR_PROBABILITY)
        for length in range(model.order + 1):
            length_filter = f"FILTER (WHERE context_length = {length})"
            share = expr(f"coalesce(max({verdict}_share) {length_filter}, 0)")
            escape = expr(f"coalesce(max({verdict}_escape) {length_filter}, 1)")
            smoothed = share + escape * smoothed
        return smoothed

    # Decimal sums are order-independent, which keeps each URL's verdict deterministic across runs.
    ratio = log(smoothed_probability("block") / smoothed_probability("allow")).cast(
        "decimal(8, 5)"
    )
    ngram_ratios = materialize(
        backoff_levels.groupBy("gram").agg(ratio.alias("ratio")), "gram-ratios"
    )
    mean_ratios = (
        skew_safe_left_join(ngrams, ngram_ratios, "gram", "address_key")
        .groupBy("address_key")
        .agg((F.sum("ratio").cast("double") / count("*")).alias("log_ratio"))
    )
    return addresses.join(mean_ratios, xxhash64("address") == col("address_key")).drop(
        "address_key"
    )


def _normalized_url() -> Column:
    """Return the model input: the lowercased URL without its scheme and fragment."""
    stripped_url = regexp_replace(coalesce("url", lit("")), r"(?s)^[^/?#]*://|#.*", "")
    return ascii_lower(stripped_url).alias("address")


def _char_ngrams(order: int) -> Column:
    """Explode `address` into n-grams: each character and the end marker, with its left context."""
    padded = concat(lit(START * order), "address", lit(END))
    overlapping_pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded, overlapping_pattern, 1)).alias("gram")


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.withColumn(
        "context_length", explode(sequence(lit(0), lit(order)))
    )
    return exploded.selectExpr(
        "*",
        "right(gram, context_length + 1) AS suffix",
        "left(right(gram, context_length + 1), context_length) AS context",
    )


def _calibrate_model(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Fit Platt scaling on a histogram of all holdout log ratios.

    The model is returned unchanged unless the holdout has both classes and the fit has a positive
    slope and a finite intercept.
    """
    histogram = (
        examples.join(
            compute_log_ratios(examples.select("address").distinct(), model), "address"
        )
        .groupBy(
            F.round("log_ratio", 2).alias("ratio"),
            expr("int(verdict = 'block') AS label"),
        )
        .count()
    )
    histogram = materialize(histogram.repartition(1), "ratio-histogram")
    class_counts = dict(histogram.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return model
    weighted = histogram.select(
        array_to_vector(array("ratio")).alias("features"),
        "label",
        expr(f"count / if(label = 1, {class_counts[1]}, {class_counts[0]})").alias(
            "weight"
        ),
    )
    calibrator = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25).fit(
        weighted
    )
    slope = float(calibrator.coefficients[0])
    if slope <= 0 or not math.isfinite(calibrator.intercept):
        return model
    return replace(model, slope=slope, intercept=calibrator.intercept)
