"""Tests for the random forest secret classifier: held-out accuracy, exact spans and redaction.

All credentials in this module are synthetic, generated with a seeded RNG.
"""

import random
import re
import string

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr, lit, struct

from leadwise.errors import InputError
from leadwise.llm import queries, secret_scan
from leadwise.llm.starter_findings import generate_synthetic_findings, starter_forest
from leadwise.session import create_local_df
from tests.llm.support import documents, physical_plan, sample_rows
from tests.support import collect_sorted_tuples


def random_string(alphabet: str, length: int) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string("0123456789abcdef", 40)
ACCESS_KEY = "AKIA" + random_string(string.ascii_uppercase + string.digits, 16)
PASSWORD = random_string(string.ascii_letters + string.digits, 14)


@pytest.fixture(scope="module")
def forest(spark) -> secret_scan.SecretForest:
    return starter_forest(spark)


def with_null_source(df):
    return df.withColumn("source", lit(None).cast("string"))


def make_documents_with_paths(spark, texts_and_paths):
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts_and_paths)]
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def redacted_texts(spark, forest, texts_and_paths) -> list[str]:
    redacted_df = secret_scan.redact_secrets(
        make_documents_with_paths(spark, texts_and_paths), forest
    )
    return [text for _, text in collect_sorted_tuples(redacted_df, "doc_id", "text")]


def test_sql_forest_votes_match_fitted_tree_predictions(spark):
    model = secret_scan.fit_random_forest(
        generate_synthetic_findings(spark, per_shape=10), trees=5
    )
    forest = secret_scan.SecretForest.of(model, secret_scan.DICTIONARY)
    held_out_df = generate_synthetic_findings(spark, per_shape=14).exceptAll(
        generate_synthetic_findings(spark, per_shape=10)
    )
    features_df = held_out_df.select(
        struct(secret_scan.build_feature_array().alias("features")).alias("c")
    )
    rows = features_df.select(
        array_to_vector(col("c.features")), expr(forest.votes)
    ).collect()
    trees = model.trees
    assert len({votes for _, votes in rows}) > 2
    for features, votes in rows:
        assert votes == sum(tree.predict(features) for tree in trees) / 5


def test_features_match_hand_computed_values(spark):
    finding = [("myKey_00aB", 'a fake password = "', '"', "tests/.env")]
    finding_df = create_local_df(
        spark, finding, "value string, before string, after string, path string"
    )
    length_and_transitions = [10, 0.7, 0.1, 0.2]
    char_class_ratios = [0.2, 0.2, 0.1, 0.5]
    prefix_and_dictionary = [0, 0.3]
    path_features = [1, 1]
    context_features = [1, 1, 0, 1]
    assert finding_df.select(secret_scan.build_feature_array()).first()[
        0
    ] == pytest.approx(
        length_and_transitions
        + char_class_ratios
        + prefix_and_dictionary
        + path_features
        + context_features
    )


def test_path_and_context_words_affect_classification(spark, forest):
    with_keyword = f'token = "{HEX}"'
    without_keyword = "MAILER=" + random_string(string.hexdigits + "xyzXYZ", 32)
    is_secret = {
        (with_keyword, ".env"): True,
        (with_keyword, "tests/fixtures/example.py"): False,
        (without_keyword, ".env"): True,
        (without_keyword, "web"): False,
        (f"{with_keyword} # a dummy value", ".env"): False,
        (f"{with_keyword} for https://example.com", "web"): True,
        (f'checksum = "{HEX}"', "web"): False,
        ('password = "correct horse battery"', "web"): True,
        ("export DEPLOY_TOKEN=${DEPLOY_TOKEN}", "web"): False,
        ("Key: C major", "web"): False,
    }
    is_redacted = [
        secret_scan.REDACTION_MASK in text
        for text in redacted_texts(spark, forest, is_secret)
    ]
    assert is_redacted == list(is_secret.values())


def test_secrets_of_any_length_are_fully_redacted(spark, forest):
    body = "\n".join(
        re.findall(
            ".{64}", random_string(string.ascii_letters + "0123456789+/", 20_000)
        )
    )
    encrypted = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX[:32]}\n\n{body}"

    def format_pem_block(label: str, content: str) -> str:
        return f"-----BEGIN {label}-----\n{content}\n-----END {label}-----"

    cases = [
        ("Key:\n{}\nThat is all.", format_pem_block("RSA PRIVATE KEY", encrypted)),
        (
            "{}",
            format_pem_block(
                "PGP PRIVATE KEY BLOCK", f"Version: 2\n\n{body * 20}\n=Ab1c"
            ),
        ),
        ("{}\nThe rest was cut off.", f"-----BEGIN RSA PRIVATE KEY-----\n{encrypted}"),
        ('password = "{}", key: 3, token = None', "Zq7#kx"),
        (
            f"db://{'user' * 30}:{{}}@host",
            random_string(string.ascii_letters + string.digits, 300),
        ),
    ]
    texts = [(template.format(secret), "web") for template, secret in cases]
    assert redacted_texts(spark, forest, texts) == [
        template.format(secret_scan.REDACTION_MASK) for template, _ in cases
    ]


def test_precision_and_recall_on_held_out_findings(spark, forest):
    held_out = (
        generate_synthetic_findings(spark, per_shape=150)
        .exceptAll(generate_synthetic_findings(spark))
        .collect()
    )
    docs_df = make_documents_with_paths(
        spark, [(row.before + row.value + row.after, row.path) for row in held_out]
    )
    findings = secret_scan.scan_secrets(docs_df, forest).collect()
    flagged_ids = {row.doc_id for row in findings if row.is_secret}
    secret_ids = {doc_id for doc_id, row in enumerate(held_out) if row.is_secret}
    assert len(flagged_ids & secret_ids) >= 0.97 * max(
        len(secret_ids), len(flagged_ids)
    )


def test_classifies_by_context_and_reports_exact_spans(spark, forest):
    filler = "🙂 Donaudampfschifffahrtsgesellschaft " * 30_000
    template = (
        f'{filler}commit {HEX} sets token = "{{}}", calls AbstractRequestFactoryBean with\n'
        "API_KEY=your_api_key_here and db://admin:{}@host, card 4026083977531332 and {}"
    )
    text = template.format(HEX, PASSWORD, ACCESS_KEY)
    docs_df = with_null_source(
        documents(spark, [(1, text), (1, text), (2, None), (3, ""), (None, ACCESS_KEY)])
    )

    findings_df = secret_scan.scan_secrets(docs_df, forest)
    spans = collect_sorted_tuples(
        findings_df, "doc_id", "start", "end", "value", "is_secret"
    )
    assert spans.pop() == (None, 0, 20, ACCESS_KEY, True)
    assert len(spans) == 7 and all(
        text[start:end] == value for _, start, end, value, _ in spans
    )
    assert [value for *_, value, is_secret in spans if is_secret] == [
        HEX,
        PASSWORD,
        ACCESS_KEY,
    ]

    redacted_df = secret_scan.redact_secrets(docs_df, forest)
    expected_text = template.format(*[secret_scan.REDACTION_MASK] * 3)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (1, expected_text),
        (1, expected_text),
        (2, None),
        (3, ""),
        (None, secret_scan.REDACTION_MASK),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|UDF",
        physical_plan(findings_df) + physical_plan(redacted_df),
    )
    assert "Exchange" not in physical_plan(redacted_df)
    assert secret_scan.scan_secrets(docs_df.limit(0), forest).isEmpty()


def test_training_raises_without_labelled_findings(spark):
    with pytest.raises(InputError, match="no labelled findings"):
        secret_scan.train_secret_forest(generate_synthetic_findings(spark, per_shape=0))


def test_detects_sample_credentials_without_false_positives(spark, medium_dir):
    credential_pattern = re.compile(r'(?i:(?<=token = ")[0-9a-f]{40})|AKIA[0-9A-Z]{16}')
    assert collect_sorted_tuples(
        queries.secret_findings(spark, medium_dir).where("is_secret"),
        "doc_id",
        "start",
        "end",
    ) == sorted(
        (row["doc_id"], *match.span())
        for row in sample_rows(medium_dir, "documents")
        for match in credential_pattern.finditer(row["text"])
    )
