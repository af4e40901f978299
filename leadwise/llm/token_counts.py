"""Token counts per field or section, from a single tokenization of the whole document.

Tokenizing sections separately gives counts that don't sum to the document's, because tokens can
cross section boundaries. Instead, each token's character span is joined to the sections that it
overlaps, and an allocation rule assigns tokens that overlap more than one.
"""

from collections.abc import Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from leadwise.llm.arrays import blocks, find_runs, group_offsets, expand_groups
from leadwise.llm.tables import text_or_empty
from leadwise.llm.vocabulary import Vocabulary

AllocationRule = Literal["majority", "first", "last"]

BLOCK_BYTES = 1 << 19
SECTIONS_TYPE = "array<struct<name: string, length: long>>"
COUNTS_SCHEMA = (
    "doc_id long, section_no int, section string, start long, end long, "
    "n_tokens long, n_crossing long, token_share double"
)


def paragraph_sections(text_column: str = "text") -> Column:
    """Split plain text into a `title` and `paragraph` sections, including trailing newlines."""
    return transform(
        regexp_extract_all(text_or_empty(text_column), lit(r"[^\n]+\n*|\n+"), 0),
        lambda paragraph, i: struct(
            when(i == 0, "title").otherwise("paragraph"), F.length(paragraph)
        ),
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "majority",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens per column, for records whose `fields` are concatenated into one training text.

    Each separator counts towards the preceding field. Null fields are treated as empty.
    """
    field_texts = [concat(text_or_empty(name), lit(separator)) for name in fields[:-1]]
    field_texts.append(text_or_empty(fields[-1]))
    sections = [
        struct(lit(name).alias("name"), F.length(field_text).alias("length"))
        for name, field_text in zip(fields, field_texts, strict=True)
    ]
    documents = records.select(
        "doc_id", concat(*field_texts).alias("text"), array(*sections).alias("sections")
    )
    return count_tokens(documents, col("sections"), rule, tokenizer_path)


def count_tokens(
    documents: DataFrame,
    sections: Column,
    rule: AllocationRule = "majority",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row of token counts per section of each document (`doc_id`, `text`).

    `sections` is an array of (name, length in code points), contiguous from the start of the text.
    A token that crosses a boundary is assigned to the section containing most of its characters,
    the earlier one on a tie (`majority`), or to its `first` or `last` section.

    `n_tokens` sums to the document's token count. So does `token_share`, which splits crossing
    tokens in proportion to character overlap instead. `n_crossing` counts the crossing tokens that
    overlap the section.

    Sections are truncated at the end of the text, and a null or negative length is treated as 0.
    Any remaining text, or a document without sections, gets an extra section with a null name. Null
    text is treated as empty, and text is never truncated for tokenization. Rows are processed
    independently, without a shuffle or deduplication. Other columns are ignored, and empty input
    gives empty output.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"rule must be one of {get_args(AllocationRule)}")
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            yield _count_block_tokens(block, vocabulary, rule)

    return documents.select(
        col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
        sections.cast(SECTIONS_TYPE).alias("sections"),
    ).mapInArrow(count_partition, COUNTS_SCHEMA)


def _fit_sections_to_length(
    sections: list[dict | None] | None, length: int
) -> list[tuple[str | None, int]]:
    """Return section names and lengths, adjusted to cover exactly `length` characters."""
    adjusted, remaining = [], length
    for section in filter(None, sections or ()):
        section_length = min(max(section["length"] or 0, 0), remaining)
        adjusted.append((section["name"], section_length))
        remaining -= section_length
    return adjusted + [(None, remaining)] if remaining or not adjusted else adjusted


def _count_block_tokens(
    block: pa.RecordBatch, vocabulary: Vocabulary, rule: AllocationRule
) -> pa.RecordBatch:
    """Count tokens per section, using block-wide offsets so one interval join covers all texts."""
    texts = block["text"].to_pylist()
    text_offsets = group_offsets(np.fromiter(map(len, texts), np.int64))
    spans = [
        np.stack(vocabulary.spans(text)) + offset
        for text, offset in zip(texts, text_offsets, strict=True)
    ]
    layouts = list(
        map(_fit_sections_to_length, block["sections"].to_pylist(), map(len, texts))
    )
    row_idx, section_no = expand_groups(np.fromiter(map(len, layouts), np.int64))
    names, lengths = zip(
        *(section for layout in layouts for section in layout), strict=True
    )
    ends = np.cumsum(lengths)
    starts = ends - lengths
    return pa.record_batch(
        {
            "doc_id": pc.take(block["doc_id"], row_idx),
            "section_no": section_no.astype(np.int32),
            "section": pa.array(names, pa.string()),
            "start": starts - text_offsets[row_idx],
            "end": ends - text_offsets[row_idx],
            **_allocate_tokens(*np.concatenate(spans, axis=1), starts, ends, rule),
        }
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: AllocationRule,
) -> dict[str, np.ndarray]:
    """Join sorted token spans to contiguous sections of the same text, and count per section."""
    first_section = np.searchsorted(section_ends, token_starts, "right")
    is_crossing = token_ends > section_ends[first_section]
    contained_counts = np.bincount(
        first_section[~is_crossing], minlength=len(section_ends)
    )

    token_starts = token_starts[is_crossing]
    token_ends = token_ends[is_crossing]
    first_section = first_section[is_crossing]
    token_idx, section_offset = expand_groups(
        np.searchsorted(section_ends, token_ends, "left") - first_section + 1
    )
    section_idx = first_section[token_idx] + section_offset
    overlap = np.minimum(token_ends[token_idx], section_ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], section_starts[section_idx])
    token_idx = token_idx[overlap > 0]
    section_idx = section_idx[overlap > 0]
    overlap = overlap[overlap > 0]

    sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[rule]
    assigned_sections = section_idx[np.lexsort((section_idx, sort_key, token_idx))][
        find_runs(token_idx)[0]
    ]
    shares = overlap / (token_ends - token_starts)[token_idx]
    return {
        "n_tokens": contained_counts
        + np.bincount(assigned_sections, minlength=len(section_ends)),
        "n_crossing": np.bincount(section_idx, minlength=len(section_ends)),
        "token_share": contained_counts.astype(float)
        + np.bincount(section_idx, shares, len(section_ends)),
    }
