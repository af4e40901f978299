"""Tests for the corpus pipeline stages, using sample data plus synthetic and edge-case rows."""

import random

import numpy as np
import pytest

import corpus_pipeline
from leadwise.llm import packing
from leadwise.llm.secret_scan import REDACTION_MASK
from leadwise.llm.vocabulary import Vocabulary
from leadwise.session import create_local_df
from leadwise.sources.scratch import materialize
from tests.llm.support import documents, sample_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, medium_dir):
    """Build documents that exercise each stage. The insults and the secret token are synthetic."""
    sentences = [
        f"The {n} of the {n + 1} is in the {n + 2}." for n in range(0, 30_000, 3)
    ]
    texts = {
        1: " ".join(sentences[:40]),
        2: " ".join(sentences[1:40]),
        3: " ".join([*sentences[50:55], "The stupid idiot is a moron."]),
        4: " ".join(
            [*sentences[60:70], sample_rows(medium_dir, "benchmark")[2]["text"]]
        ),
        5: f'{sentences[80]} token = "{random.Random(15).randbytes(20).hex()}"',
        6: None,
        7: "",
        8: " ".join(sentences[100:]),
        None: sentences[90],
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    return with_conflicting_columns(
        create_local_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    )


def test_each_stage_removes_only_targeted_documents(spark, planted, medium_dir):
    docs_df, ids_by_stage = planted, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_dir), name)
        assert docs_df.dtypes == planted.dtypes
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]
    assert ids_by_stage == {
        "toxicity": [1, 1, 2, 4, 5, 6, 7, 8, None],
        "near_duplicates": [1, 4, 5, 6, 7, 8, None],
        "decontamination": [1, 5, 6, 7, 8, None],
        "secrets": [1, 5, 6, 7, 8, None],
    }
    [(text, n_chars)] = collect_sorted_tuples(
        docs_df.filter("doc_id = 5"), "text", "n_chars"
    )
    assert text.endswith(f'token = "{REDACTION_MASK}"') and n_chars == len(text)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, medium_dir)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_tuples(pieces_df.filter("piece = 0"), "doc_id")
    ] == ids_by_stage["secrets"]


def test_final_stage_output_is_sufficient_to_assemble_sequences(spark, small_dir):
    texts = {1: f'token = "{REDACTION_MASK}"', 2: "A short text."}
    pieces_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, texts.items()), small_dir
    )
    [sequence], vocabulary = packing.assemble_sequences(
        pieces_df
    ).collect(), Vocabulary(spark, None)
    assert sorted(sequence.doc_ids) == [1, 2]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        token
        for doc_id in sequence.doc_ids
        for token in [*vocabulary.encode(texts[doc_id]), 0]
    ]


def test_empty_tables_produce_no_sequences(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
