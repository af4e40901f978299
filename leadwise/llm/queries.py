"""Queries that run each corpus operator on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    get,
    lit,
    posexplode_outer,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from leadwise.llm import (
    decontamination,
    embedding_join,
    html_extraction,
    jaccard_join,
    mixing,
    packing,
    secret_scan,
    token_counts,
    toxicity,
    url_filter,
    warc,
    whitening,
)
from leadwise.llm.starter_findings import starter_forest
from leadwise.llm.starter_pages import generate_synthetic_pages
from leadwise.llm.tables import broadcast_if_small, read_table
from leadwise.llm.url_filter import UrlRule
from leadwise.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Scale and zero point for fixed-point quantization of embedding values.
CODE_STEPS, ZERO_CODE = 64, 1_000_000
SOURCE_WEIGHTS = (1, 2, 3)


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's title and in each of its paragraphs."""
    documents = read_table(spark, sf_dir, "documents")
    return token_counts.count_tokens(documents, token_counts.paragraph_sections())


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each candidate secret with the forest's prediction and a redacted preview."""
    documents = read_table(spark, sf_dir, "documents")
    findings = secret_scan.scan_secrets(documents, starter_forest(spark))
    preview = expr(
        "concat(left(value, least(4, length(value) DIV 4)), '...') AS preview"
    )
    return findings.select("doc_id", "start", "end", "score", "is_secret", preview)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    archives = warc.write_archives(
        read_table(spark, sf_dir, "pages"), new_scratch_path(spark, "warc")
    )
    return warc.index_pages(warc.read_archives(archives))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, sf_dir, "pages")
    labelled = generate_synthetic_pages(spark).union(
        html_extraction.weak_label_pages(pages)
    )
    return html_extraction.extract_main_text(
        pages, html_extraction.train_extractor(labelled)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark passages contained in each document."""
    return decontamination.flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, replacing its token ids with their checksum."""
    pieces = packing.tokenize_and_split(documents)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2,048-token sequences."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine similarity of at least 0.9."""
    return embedding_join.cluster_embeddings(read_table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to models of accepted and rejected URLs."""
    pages = read_table(spark, sf_dir, "pages")
    labelled = url_filter.weak_label_urls(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.filter_urls(
        pages, URL_RULES, url_filter.train_url_model(labelled)
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train on the labelled documents, excluding a 20% holdout chosen by a `doc_id` checksum."""
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", "toxic")
    )
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.train_toxicity(texts.join(broadcast_if_small(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    documents = read_table(spark, sf_dir, "documents")
    scores = toxicity.score_toxicity(documents, toxicity_model(spark, sf_dir))
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "worst_passage"
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize and whiten embeddings, returning one row per valid vector and leading component.

    `deviation` is the quantized vector's exact squared distance from the mean, times the square of
    the vector count `n`; it is null on 64-bit overflow. A vector whose quantized values overflow
    64 bits is invalid.
    """
    # Null out NaN and infinities, which `floor` would otherwise convert to ordinary integers.
    finite_expr = "IF(abs(double(entry)) < double('inf'), double(entry), NULL)"
    quantize_expr = f"try_add(floor({CODE_STEPS} * {finite_expr}), {ZERO_CODE})"
    vectors = read_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, entry -> {quantize_expr}) AS embedding"
    )
    model = whitening.fit_whitening(vectors)
    n = lit(model.count).cast("long")
    sums = lit(model.sums).cast("array<long>")
    centered = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(n, x), s)
    )
    squares = transform(centered, lambda x: try_multiply(x, x))
    deviation = aggregate(squares, expr("0L"), lambda acc, x: try_add(acc, x))
    coordinates = whitening.whiten(
        vectors.withColumn("deviation", deviation), model
    ).select(
        "vec_id", "deviation", posexplode_outer("whitened").alias("place", "whitened")
    )
    return coordinates.filter("place IS NOT NULL").select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
        lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's usage under a curriculum that ramps up to `SOURCE_WEIGHTS`."""
    sizes = mixing.measure_documents(read_table(spark, sf_dir, "documents"))
    schedule = mixing.build_ramp_schedule(sizes, SOURCE_WEIGHTS)
    return mixing.summarize_document_usage(mixing.mix_sources(sizes, schedule))
