"""Tests for per-section token counts against the reference tokenizer's offsets."""

import random

import pytest
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from leadwise.errors import InputError
from leadwise.llm import queries, token_counts
from leadwise.llm.vocabulary import (
    DEFAULT_TOKENIZER_FILE,
    Vocabulary,
    default_tokenizer_path,
)
from leadwise.session import create_local_df
from tests.llm.support import documents, physical_plan, sample_rows
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [
    "the ",
    "unbelievable",
    "'s",
    "\n",
    "  ",
    "é",
    "漢字",
    "🙂",
    "\u00a0",
    "42",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def test_ids_and_spans_match_reference_tokenizer(spark, tokenizer):
    rng = random.Random(1)
    vocabulary = Vocabulary(spark)
    fragments = TEXT_FRAGMENTS + [
        chr(code) for code in (*range(0x250), *range(0x2000, 0x2070), 0x180E, 0xFEFF)
    ]
    texts = [
        "".join(rng.choices(fragments + TEXT_FRAGMENTS * 30, k=40)) for _ in range(500)
    ]
    for text in [*texts, "", " " * 9000 + "x", "ab" * 9000]:
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert vocabulary.encode(text).tolist() == expected.ids
        assert list(zip(*vocabulary.spans(text), strict=True)) == expected.offsets


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(InputError, match="byte-level"):
        Vocabulary(
            spark,
            default_tokenizer_path().replace(
                DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"
            ),
        )


@pytest.mark.parametrize("rule", ["majority", "first", "last"])
def test_tokens_are_assigned_to_sections_by_rule(spark, tokenizer, rule):
    rng, rows, expected = random.Random(2), [], []
    for doc_id in range(60):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        split_points = sorted(rng.choices(range(len(text) + 1), k=9))
        bounds = list(zip([0, *split_points], [*split_points, len(text)], strict=True))
        rows.append((doc_id, text, [("part", end - start) for start, end in bounds]))
        counts = [[0, 0, 0.0] for _ in bounds]
        for token_start, token_end in tokenizer.encode(
            text, add_special_tokens=False
        ).offsets:
            overlaps = [
                min(token_end, end) - max(token_start, start) for start, end in bounds
            ]
            overlapping = [
                section_no for section_no, overlap in enumerate(overlaps) if overlap > 0
            ]
            majority_section = overlaps.index(max(overlaps))
            counts[
                {
                    "majority": majority_section,
                    "first": overlapping[0],
                    "last": overlapping[-1],
                }[rule]
            ][0] += 1
            for section_no in overlapping:
                counts[section_no][1] += len(overlapping) > 1
                counts[section_no][2] += overlaps[section_no] / (
                    token_end - token_start
                )
        expected += [
            (
                doc_id,
                section_no,
                "part",
                *bounds[section_no],
                n_tokens,
                n_crossing,
                pytest.approx(n_fractional),
            )
            for section_no, (n_tokens, n_crossing, n_fractional) in enumerate(counts)
        ]
    docs_df = create_local_df(
        spark, rows, f"doc_id long, text string, parts {token_counts.SECTIONS_TYPE}"
    )
    assert (
        collect_sorted_tuples(token_counts.count_tokens(docs_df, col("parts"), rule))
        == expected
    )


def test_handles_edge_case_documents_and_sections(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "a\n\nb"), (3, "x"), (3, "x")]
    )
    counts_df = token_counts.count_tokens(docs_df, token_counts.paragraph_sections())
    assert collect_sorted_tuples(
        counts_df, "doc_id", "section_no", "section", "end", "n_tokens"
    ) == [
        (1, 0, None, 0, 0),
        (2, 0, None, 0, 0),
        (3, 0, "title", 1, 1),
        (3, 0, "title", 1, 1),
        (None, 0, "title", 3, 3),
        (None, 1, "paragraph", 4, 1),
    ]
    assert "Exchange" not in physical_plan(counts_df)
    assert token_counts.count_tokens(
        docs_df.limit(0), token_counts.paragraph_sections()
    ).isEmpty()

    sections = expr("array(('none', NULL), NULL, ('minus', -4), ('head', 3))")
    long_doc_df = documents(spark, [(1, "one" + " two" * 300_000)])
    assert collect_sorted_tuples(
        token_counts.count_tokens(long_doc_df, sections), "section", "n_tokens"
    ) == [("head", 1), ("minus", 0), ("none", 0), (None, 300_000)]


def test_token_spanning_two_fields_is_counted_once(spark):
    records_df = create_local_df(
        spark,
        [(1, "infor", "mation"), (2, None, "x")],
        "doc_id long, q string, a string",
    )
    counts_df = token_counts.count_field_tokens(records_df, ["q", "a"], separator="")
    assert collect_sorted_tuples(
        counts_df, "doc_id", "section", "n_tokens", "n_crossing"
    ) == [(1, "a", 1, 1), (1, "q", 0, 1), (2, "a", 1, 0), (2, "q", 0, 0)]


def test_sample_section_counts_sum_to_document_totals(spark, tokenizer, small_dir):
    totals_df = (
        queries.section_token_counts(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(totals_df.collect()) == {
        row["doc_id"]: len(tokenizer.encode(row["text"], add_special_tokens=False))
        for row in sample_rows(small_dir, "documents")
    }
