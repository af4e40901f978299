"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, processes texts of any length without
truncation, and returns no rows for empty input. All but the last preserve their input columns.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from leadwise.llm import (
    decontamination,
    jaccard_join,
    packing,
    queries,
    secret_scan,
    toxicity,
)
from leadwise.llm.starter_findings import starter_forest
from leadwise.llm.tables import read_table
from leadwise.llm.workers import release_driver_memory, shrink_executor_heaps
from leadwise.sources.scratch import materialize_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def releasing_memory(stage: Stage) -> Stage:
    """Decorate a stage to release memory before and after it runs.

    This frees the previous stage's memory first, then what query planning and training used.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        shrink_executor_heaps(spark)
        release_driver_memory(spark)
        result = stage(spark, docs, sf_dir)
        release_driver_memory(spark)
        return result

    return run_stage


@releasing_memory
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in `sf_dir`.

    Rows with null or empty text or a null id are kept. Rows that share an id are kept or dropped
    together.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


@releasing_memory
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts never count as duplicates, and rows with a null id are kept. Rows that
    share an id are deduplicated to one row.
    """
    return jaccard_join.deduplicate_documents(docs)


@releasing_memory
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Rows with null or empty text or a null id are kept. Rows that share an id are kept or dropped
    together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@releasing_memory
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars` for the redacted documents.

    All rows are kept, including duplicates, and null text stays null.
    """
    redacted_df = secret_scan.redact_secrets(docs, starter_forest(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    new_length = when(col("text").contains(secret_scan.REDACTION_MASK), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(new_length, "n_chars"))


@releasing_memory
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, with its token `ids`, to a sequence of 2,048 tokens.

    `packing.assemble_sequences` needs only this output to build one row per sequence. Null or
    empty text produces just the end token, and duplicate rows are each packed.
    """
    return packing.pack(packing.tokenize_and_split(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
