"""Test URL rules against hand-written cases and the n-gram models against a Python reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from leadwise.llm import queries, url_filter
from leadwise.llm.tables import hash_partition_id
from leadwise.session import create_local_df
from tests.llm.support import generate_words, physical_plan, with_conflicting_columns
from tests.support import collect_sorted_tuples

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"

URL_RULE_CASES = {
    "HTTP://A.Example.ORG/es/x?q=/#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://x.com:80/de/": ("x.com:80", "/de/", None, None),
    "http://É.net/a://b\nc": ("É.net", "/a://b\nc", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_applies_longest_matching_rule(spark):
    result_df = url_filter.apply_rules(
        create_local_df(spark, enumerate(URL_RULE_CASES), PAGES), queries.URL_RULES
    )
    assert {url: tuple(rest) for _, url, *rest in result_df.collect()} == URL_RULE_CASES


def generate_urls(seed: int, count: int) -> list[tuple[str, str]]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, page = generate_words(rng, 2)
        rows.append((f"{site}.test/🙂{page}", "allow"))
        rows.append(
            (
                f"{site}-{rng.choice(['win', 'prize'])}{rng.randint(1, 999)}.test/{page}",
                "block",
            )
        )
    return sorted(set(rows))


def log_likelihood(train_urls: list[str], url: str, order: int = 4) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = url_filter.START * order + text + url_filter.END
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    total = 0.0
    for context, character in (
        ngram for train_url in train_urls for ngram in extract_ngrams(train_url)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    for context, character in extract_ngrams(url):
        probability = url_filter.UNSEEN_CHAR_PROBABILITY
        for counts in (
            counts_by_context[context[start:]] for start in range(order, -1, -1)
        ):
            if counts.total() >= 3:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total


def test_log_ratios_match_witten_bell_and_classify_held_out_urls(spark):
    labelled_df = create_local_df(spark, generate_urls(1, 150), LABELLED)
    held_out = generate_urls(2, 25)
    model = url_filter.train_url_model(
        labelled_df.union(create_local_df(spark, [("x", None)], LABELLED))
    )
    pages_df = create_local_df(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(held_out)], PAGES
    )
    result_df = url_filter.filter_urls(pages_df, [], model)
    assert (
        not re.search("Python|Arrow|Pandas|UDF", physical_plan(result_df))
        and model.slope != 1
    )

    train_rows = labelled_df.collect()
    allowed, blocked = (
        [row.url for row in train_rows if row.verdict == verdict]
        for verdict in url_filter.VERDICTS
    )
    assert collect_sorted_tuples(result_df, "page_id", "verdict", "log_ratio") == [
        (
            page_id,
            verdict,
            pytest.approx(
                (log_likelihood(blocked, url) - log_likelihood(allowed, url))
                / (len(url) + 1),
                abs=1e-4,
            ),
        )
        for page_id, (url, verdict) in enumerate(held_out)
    ]


def test_blocks_host_seen_only_in_calibration_fold(spark):
    rare_df = create_local_df(
        spark, [(f"qxzzyqj.test/{page}", "block") for page in range(40)], LABELLED
    )
    rare_df = rare_df.where(hash_partition_id(url_filter.CALIBRATION_FOLDS, "url") == 0)
    common_df = create_local_df(spark, generate_urls(1, 50), LABELLED)
    model = url_filter.train_url_model(common_df.union(rare_df))
    assert model.shares.where("suffix = 'qxzzy' AND block_share > 0").count() == 1
    pages_df = create_local_df(spark, [(1, "http://qxzzyqj.test/")], PAGES)
    assert collect_sorted_tuples(
        url_filter.filter_urls(pages_df, [], model), "verdict"
    ) == [("block",)]


def test_untrained_model_allows_urls_not_blocked_by_rules(spark):
    model = url_filter.train_url_model(create_local_df(spark, [], LABELLED))
    rows = [
        (1, None),
        (2, "http://a.com/de/"),
        (2, "http://a.com/de/"),
        (None, "http://a/" + "x" * 200_000),
    ]
    pages_df = with_conflicting_columns(create_local_df(spark, rows, PAGES))
    result_df = url_filter.filter_urls(pages_df, queries.URL_RULES, model)
    assert collect_sorted_tuples(result_df, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
        (2, "block"),
        (None, "allow"),
    ]
    assert url_filter.filter_urls(pages_df.limit(0), [], model).isEmpty()


def test_sample_spam_hosts_are_blocked_and_most_others_allowed(spark, medium_dir):
    verdicts_pdf = (
        queries.url_verdicts(spark, medium_dir).where("rule IS NULL").toPandas()
    )
    is_spam = verdicts_pdf.host.str.contains("-")
    is_blocked = verdicts_pdf.verdict == "block"
    assert is_blocked[is_spam].mean() >= 0.9 and is_blocked[~is_spam].mean() <= 0.2
