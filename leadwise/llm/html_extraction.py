"""Main-text extraction from web pages using a tree-structured CRF over the DOM."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from leadwise.errors import InputError
from leadwise.llm.arrays import blocks
from leadwise.llm.html_tree import (
    FEATURE_CARDINALITY,
    NUM_FEATURES,
    FRAME_HINT,
    HIDDEN,
    PageTree,
)
from leadwise.llm.tables import sample_by_hash, text_or_empty
from leadwise.llm.tree_crf import TreeBatch, fit_weights, derive_node_states
from leadwise.sources.scratch import materialize

BLOCK_BYTES = 1 << 19
PAGES_PER_BATCH = 25
EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_chars long, block_marginals array<float>"
)


def weak_label_pages(pages: DataFrame, sample_pages: int = 250) -> DataFrame:
    """Sample `sample_pages` pages by hash and weakly label those whose markup identifies an article.

    The labels are used to adapt a model to the sites in a corpus that has no manual annotations.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                PageTree(html).declared_text() for html in batch["html"].to_pylist()
            ]
            yield batch.append_column("text", pa.array(texts, pa.string())).drop_null()

    sampled_df = sample_by_hash(pages, sample_pages, "page_id", "html").select(
        text_or_empty("html").alias("html")
    )
    return materialize(
        sampled_df.mapInArrow(label_batches, "html string, text string"),
        "labelled-pages",
    )


def train_extractor(
    labelled_pages: DataFrame,
    sample_pages: int = 2000,
    max_nodes: int = 3000,
    epochs: int = 10,
) -> np.ndarray:
    """Fit the model weights on labelled pages (`html`, `text`), where `text` has one line per block.

    Up to `sample_pages` pages are sampled by hash, then parsed and labelled on the executors. The
    features and states of pages with at most `max_nodes` nodes are collected to the driver. Rows
    containing a null are ignored. Raises `InputError` if no pages remain.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html", BLOCK_BYTES):
            trees = [PageTree(html) for html in block["html"].to_pylist()]
            yield pa.record_batch(
                {
                    "parents": [tree.parents for tree in trees],
                    "features": [
                        np.array(tree.features(), np.uint8).tobytes() for tree in trees
                    ],
                    "states": list(
                        map(_derive_gold_states, trees, block["text"].to_pylist())
                    ),
                }
            )

    sampled_df = sample_by_hash(
        labelled_pages.select("html", "text").dropna(), sample_pages, "html", "text"
    )
    schema = "parents array<long>, features binary, states binary"
    pages = (
        sampled_df.mapInArrow(featurize_batches, schema)
        .filter(size("parents") <= max_nodes)
        .collect()
    )
    if not pages:
        raise InputError("there are no labelled pages to learn from")
    batches = []
    for start in range(0, len(pages), PAGES_PER_BATCH):
        parents, features, states = zip(
            *pages[start : start + PAGES_PER_BATCH], strict=True
        )
        tree_batch = TreeBatch(
            parents, [np.frombuffer(values, np.uint8) for values in features]
        )
        batches.append((tree_batch, np.frombuffer(b"".join(states), np.uint8)))
    return fit_weights(batches, (NUM_FEATURES, FEATURE_CARDINALITY), epochs)


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Return the main `text`, `n_chars` and `block_marginals` of each page (`page_id`, `url`, `html`).

    The text consists of the leaves whose content probability is at least `threshold`, in document
    order with one block per line. Pages are never truncated and no shuffle is needed. Null HTML, or
    a page with no qualifying leaves, yields an empty string. Rows are processed independently,
    including duplicates. Other columns are ignored, and empty input yields empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html", BLOCK_BYTES):
            trees = [PageTree(html) for html in block["html"].to_pylist()]
            tree_batch = TreeBatch(
                [tree.parents for tree in trees], [tree.features() for tree in trees]
            )
            page_marginals = np.split(
                tree_batch.content_marginals(weights), tree_batch.roots[1:]
            )
            texts, leaf_marginals = [], []
            for tree, marginals in zip(trees, page_marginals, strict=True):
                content_nodes = np.flatnonzero(marginals >= threshold).tolist()
                content_leaves = [node for node in content_nodes if tree.texts[node]]
                texts.append(tree.text_of(content_leaves))
                leaf_marginals.append(marginals[content_leaves].astype(np.float32))
            yield pa.record_batch(
                {
                    "page_id": block["page_id"],
                    "url": block["url"],
                    "text": texts,
                    "n_chars": list(map(len, texts)),
                    "block_marginals": pa.array(leaf_marginals, pa.list_(pa.float32())),
                }
            )

    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    ).mapInArrow(extract_batches, EXTRACTED_SCHEMA)


def _derive_gold_states(tree: PageTree, main_text: str) -> bytes:
    """Align the lines of the main text with the page's blocks and derive each node's gold state.

    A forward pass finds where the text ends. A backward pass from there picks the last matching
    block for each line, which skips menus that repeat the headline. A block can match either in
    full or with its boilerplate and hidden parts removed.
    """
    blocks_by_text = defaultdict(list)
    for leaves in tree.by_line(range(len(tree.texts))):
        clean_leaves = [
            leaf
            for leaf in leaves
            if not tree.hints[tree.parents[leaf]] & (FRAME_HINT | HIDDEN)
        ]
        for candidate in (
            [leaves] if clean_leaves in ([], leaves) else [leaves, clean_leaves]
        ):
            blocks_by_text[tree.text_of(candidate)].append(candidate)
    line_candidates, position = [], 0
    for line in filter(
        None, (" ".join(line.split()) for line in main_text.split("\n"))
    ):
        candidates = blocks_by_text[line]
        if (index := bisect_left(candidates, [position])) < len(candidates):
            line_candidates.append(candidates)
            position = candidates[index][-1] + 1
    is_content = [False] * len(tree.texts)
    for candidates in reversed(line_candidates):
        candidate = candidates[bisect_left(candidates, [position]) - 1]
        position = candidate[0]
        for leaf in candidate:
            is_content[leaf] = True
    return bytes(derive_node_states(tree.parents, is_content))
