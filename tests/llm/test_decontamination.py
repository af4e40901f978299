"""Tests for the q-gram filter and banded alignment against a full edit-distance matrix."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark import SparkConf

from leadwise.llm import decontamination, qgram_filter, queries
from leadwise.llm.arrays import code_points
from leadwise.llm.decontamination import MatchRules
from leadwise.session import create_local_df
from tests.llm.support import documents, generate_words, sample_rows
from tests.support import collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(passage: str, text: str) -> int:
    text_codes = code_points(text)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for code in code_points(passage):
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_codes != code))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt the text with random insertions, deletions, substitutions or a mix of all three."""
    edit_ops = rng.choice(
        [[(0, "x")], [(1, "")], [(1, "x")], [(0, "x"), (1, ""), (1, "x")]]
    )
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize(
    ("percent", "hits_at_once"), [(0, 10**6), (10, 10**6), (10, 50), (30, 10**6)]
)
def test_search_has_no_false_negatives_or_false_positives(
    monkeypatch, percent, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(percent)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcš", k=length))

    passages = [random_text(length) for length in (3, 12, 20, 35, 60, 81, 200)] + [
        "ab" * 20
    ]
    texts = ["", "ab" * 300]
    for passage in passages * 12:
        edited = apply_random_edits(
            passage, rng.randint(0, len(passage) * percent // 100 + 2), rng
        )
        texts.append(
            random_text(rng.choice([0, 70])) + edited + random_text(rng.choice([0, 70]))
        )
    texts += [passages[5][:40], passages[5][40:]]

    index = qgram_filter.PassageIndex(list(map(code_points, passages)), percent)
    actual, corpus = {}, "".join(texts)
    for matches in index.search(code_points(corpus), np.cumsum([0, *map(len, texts)])):
        for row, passage, start, end, edits, _ in zip(*matches, strict=True):
            if edits < actual.get((row, passage), 999):
                assert min_edit_distance(passages[passage], corpus[start:end]) <= edits
                actual[row, passage] = edits
    assert actual == {
        (row, passage_idx): edits
        for row, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= len(passage) * percent // 100
    }


def contains_excerpt(passage: str, text: str, percent: int, min_length: int) -> bool:
    """Check by brute force whether the text contains a fuzzy match of a passage excerpt.

    Computes a full edit-distance matrix for every start offset in the passage. Each row of `dp`
    holds the current matrix row for one offset.
    """
    passage_codes = code_points(passage)
    text_codes = code_points(text)
    offsets = np.arange(len(text) + 1)
    dp = np.zeros((len(passage) + 1, len(text) + 1), int)
    for size in range(1, len(passage) + 1):
        dp = dp[:-1]
        mismatches = passage_codes[size - 1 :, None] != text_codes
        dp = np.hstack(
            [dp[:, :1] + 1, np.minimum(dp[:, 1:] + 1, dp[:, :-1] + mismatches)]
        )
        dp = np.minimum.accumulate(dp - offsets, axis=1) + offsets
        if size >= min(min_length, len(passage)) and dp.min() <= size * percent // 100:
            return True
    return False


@pytest.mark.parametrize(
    ("percent", "least", "hits_at_once"),
    [(0, 20, 10**6), (10, 60, 10**6), (10, 25, 50), (20, 30, 10**6)],
)
def test_fuzzy_excerpt_search_matches_brute_force(
    monkeypatch, percent, least, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(least)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcdeš", k=length))

    passages = [random_text(length) for length in (3, least, least + 9, 2 * least + 15)]
    texts = [""]
    for passage in passages[1:] * 25:
        size = rng.randint(least - 5, len(passage))
        start = rng.randint(0, len(passage) - size)
        num_edits = max(size * percent // 100 + rng.randint(-2, 3), 0)
        edited = apply_random_edits(passage[start : start + size], num_edits, rng)
        texts.append(
            random_text(rng.choice([0, 30])) + edited + random_text(rng.choice([0, 30]))
        )

    index = qgram_filter.PassageIndex(list(map(code_points, passages)), percent, least)
    actual, corpus = set(), "".join(texts)
    for matches in index.search(code_points(corpus), np.cumsum([0, *map(len, texts)])):
        for row, passage, start, end, _, match_length in zip(*matches, strict=True):
            if (row, passage) not in actual:
                assert contains_excerpt(
                    passages[passage], corpus[start:end], percent, match_length
                )
                actual.add((row, passage))
    assert actual == {
        (row, passage_idx)
        for row, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if contains_excerpt(passage, text, percent, least)
    }


def test_excerpts_are_found_at_every_offset_of_an_item(spark):
    rng = random.Random(5)
    items = ["".join(generate_words(rng, 200))[:length] for length in (90, 200, 430)]
    excerpts = [
        (item_id, item[start : start + size])
        for item_id, item in enumerate(items)
        for size in (50, 60, 150)
        for start in range(len(item) - size + 1)
    ]
    docs_df = documents(
        spark, [(doc_id, f"Zzz, {text}") for doc_id, (_, text) in enumerate(excerpts)]
    )
    matches_df = decontamination.find_passages(
        docs_df, create_local_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, item_id, 5, 5 + len(text))
        for doc_id, (item_id, text) in enumerate(excerpts)
        if len(text) >= 60
    ]
    assert set(collect_sorted_tuples(matches_df, "doc_id", "item_id")) == {
        row[:2] for row in expected
    }
    exact_matches = matches_df.filter("edits = 0").groupBy("doc_id", "item_id")
    spans_df = exact_matches.agg({"start": "min", "end": "max"})
    assert (
        collect_sorted_tuples(spans_df, "doc_id", "item_id", "min(start)", "max(end)")
        == expected
    )


def test_detects_reformatted_and_partial_leaks_and_handles_edge_cases(spark):
    rng = random.Random(12)
    question = "Which river flows through Köln, and where does it end?"
    essay = " ".join(generate_words(rng, 200))
    reformatted = "WHICH RIVER -- FLOWS THROUGH KÖLN\n\nAND WHERE DOES IT END"
    filler = "🙂 lorem " * 200_000
    texts = [
        None,
        "",
        "yes",
        f"{filler}{reformatted}!",
        question.replace("river", "rivr"),
        essay[300:700],
        question[:30],
    ]
    docs_df = documents(spark, [*enumerate(texts), (4, texts[4]), (None, question)])
    items_df = create_local_df(
        spark,
        [(1, question), (1, question), (2, essay), (3, "yes"), (4, None), (None, "")],
        ITEMS_SCHEMA,
    )

    matches_df = decontamination.find_passages(
        docs_df, items_df, batch_chars=1500
    ).filter("item_id = 1")
    assert collect_sorted_tuples(matches_df, "doc_id", "start", "end", "edits") == [
        (3, len(filler), len(filler + reformatted), 0),
        (4, 0, 52, 1),
        (4, 0, 52, 1),
        (None, 0, 53, 0),
    ]
    flags = collect_sorted_tuples(
        decontamination.flag_contaminated(docs_df, items_df),
        "doc_id",
        "contaminated",
        "n_items",
    )
    assert flags == [
        (doc_id, doc_id in (3, 4, 5), doc_id in (3, 4, 5))
        for doc_id in (0, 1, 2, 3, 4, 4, 5, 6, None)
    ]
    clean_df = decontamination.drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(0,), (1,), (2,), (6,), (None,)]
    assert (
        decontamination.drop_contaminated(docs_df, items_df.limit(0)).count()
        == docs_df.count()
    )
    assert decontamination.flag_contaminated(docs_df.limit(0), items_df).isEmpty()
    with pytest.raises(ValueError):
        MatchRules(edit_percent=80)


@pytest.mark.parametrize(
    ("executor", "chars"),
    [
        ({}, 1 << 19),
        ({"pyspark.memory": "8g"}, 1 << 19),
        ({"cores": "4", "memoryOverhead": "2048"}, 1 << 20),
        ({"cores": "4", "memoryOverhead": "2048", "pyspark.memory": "8g"}, 1 << 22),
        ({"cores": "1", "pyspark.memory": "64g"}, 1 << 23),
    ],
)
def test_batch_size_scales_with_worker_memory(spark, executor, chars):
    settings = [(f"spark.executor.{name}", value) for name, value in executor.items()]
    assert decontamination.max_batch_chars(SparkConf(False).setAll(settings)) == chars


def test_index_build_stays_within_memory_budget():
    # Worst case: a q-gram count just above a power of two maximizes table slots per q-gram.
    passages = list(np.random.default_rng(0).integers(97, 123, (675, 200), np.uint32))
    tracemalloc.start()
    qgram_filter.PassageIndex(passages, 10, 60)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes <= 675 * 200 * qgram_filter.INDEX_BYTES_PER_CHAR


def test_short_items_match_exactly_and_are_reported_separately(spark):
    question = "中国的首都是哪一座城市？答案是北京"
    items_df = create_local_df(
        spark, [(1, question), (2, "Yes."), (3, "YES"), (4, "北京")], ITEMS_SCHEMA
    )
    docs_df = documents(
        spark, enumerate(["yes", question, "eyes yet", "?", "Oh, yes, yes", "去北京了"])
    )
    assert collect_sorted_tuples(
        decontamination.find_passages(docs_df, items_df).drop("passage_no", "edits")
    ) == [
        (0, 2, 0, 3, True),
        (0, 3, 0, 3, True),
        (1, 1, 0, 17, False),
        (1, 4, 15, 17, True),
        (4, 2, 4, 7, True),
        (4, 3, 4, 7, True),
        (5, 4, 1, 3, True),
    ]
    flags_df = decontamination.flag_contaminated(docs_df, items_df).filter(
        "size(short_matches) > 0"
    )
    assert collect_sorted_tuples(flags_df, "doc_id", "contaminated") == [
        (0, 0),
        (1, 1),
        (4, 0),
        (5, 0),
    ]
    short_items_df = items_df.filter("item_id > 1")
    strict_rules = MatchRules(short_items_count=True)
    clean_df = decontamination.drop_contaminated(docs_df, short_items_df, strict_rules)
    assert collect_sorted_tuples(clean_df, "doc_id") == [(2,), (3,)]


def test_flags_only_sample_documents_containing_benchmark_text(spark, medium_dir):
    items = [item["text"] for item in sample_rows(medium_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in sample_rows(medium_dir, "documents")}
    flagged_df = queries.benchmark_contamination(spark, medium_dir).filter(
        "contaminated"
    )
    flagged_ids = {row.doc_id for row in flagged_df.collect()}
    assert (
        flagged_ids
        >= {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        != set()
    )
    fragments = [
        item[start : start + 30]
        for item in items
        for start in range(0, len(item) - 30, 15)
    ]
    assert all(
        any(fragment in texts[doc_id] for fragment in fragments)
        for doc_id in flagged_ids
    )
