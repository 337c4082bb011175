"""All names, addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import queries
from lotwatch.llm.crf import Graph, SkipChainCrf
from lotwatch.llm.entities import EntityTagger
from lotwatch.llm.entity_examples import generate_synthetic_examples, starter_tagger
from lotwatch.llm.pii import SPANS_TYPE, find_pattern_spans, detect_pii_spans, redact
from lotwatch.llm.texts import TextBatch
from tests.llm.corpora import index_by_doc_id, documents, make_edge_case_documents

SAMPLE_TEXT = "Né à 東京, Dr. Alba Wendover came to Lyon. Later Wendover left Lyon, and we met WENDOVER."


def find_pii_by_regex(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def is_luhn_valid(match):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 12 <= len(extract_digits(s)) <= 19 and is_luhn_valid(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_.@ -+(1é٣", "@b.c", "0000", "255.", "256.", "007.", "4242"]
        )
    )
)
def test_pattern_spans_match_regex_reference(fragments):
    assert list(find_pattern_spans("".join(fragments))) == find_pii_by_regex(
        "".join(fragments)
    )


def test_beliefs_and_gradient_are_exact_on_acyclic_graph():
    rng = np.random.default_rng(0)
    weights = [rng.normal(size=size).astype(np.float32) for size in ((3, 6), (3, 3), 1)]
    model = SkipChainCrf(*weights)
    true_labels = (0, 2, 1, 1, 2)
    graph = Graph(
        np.arange(1, 6)[None], offsets=np.array([0, 3, 5]), skips=np.array([[1], [4]])
    )

    def count_features(labels):
        emission = np.zeros((3, 6))
        transition = np.zeros((3, 3))
        emission[labels, range(1, 6)] = 1
        for left in (0, 1, 3):
            transition[labels[left], labels[left + 1]] += 1
        return np.concatenate(
            [emission, transition, [labels[1] == labels[4]]], axis=None
        )

    feature_counts = np.array(list(map(count_features, product(range(3), repeat=5))))
    potentials = np.exp(feature_counts @ np.concatenate(weights, axis=None))
    expected = potentials @ feature_counts / potentials.sum()
    marginals = expected[:18].reshape(3, 6)[:, 1:]
    assert model.beliefs(graph).tokens == pytest.approx(marginals, abs=1e-5)
    gradient = np.concatenate(
        model.likelihood_gradient(graph, np.array(true_labels)), axis=None
    )
    assert gradient == pytest.approx(count_features(true_labels) - expected, abs=1e-5)


def test_skip_edges_propagate_labels_only_within_a_document():
    tagger = starter_tagger()
    batch = TextBatch.of([SAMPLE_TEXT, "Later Wendover left."])
    sample_spans, other_spans = tagger.tag(batch)
    assert [SAMPLE_TEXT[a:b] for _, a, b in sample_spans] == [
        "Alba Wendover",
        "Wendover",
        "WENDOVER",
    ]
    assert other_spans == []
    linear_chain = replace(
        tagger, crf=replace(tagger.crf, agreement=np.zeros(1, np.float32))
    )
    assert [SAMPLE_TEXT[a:b] for _, a, b in linear_chain.tag(batch)[0]] == [
        "Alba Wendover"
    ]


def test_fitted_tagger_meets_held_out_precision_and_recall(spark):
    train_df = spark.createDataFrame(
        generate_synthetic_examples(600, seed=1), f"text string, spans {SPANS_TYPE}"
    )
    texts, expected = zip(*generate_synthetic_examples(300, seed=2))
    predictions = EntityTagger.fit(train_df).tag(TextBatch.of(texts))
    true_positives = sum(
        len(set(pred) & set(gold)) for pred, gold in zip(predictions, expected)
    )
    assert true_positives >= 0.93 * sum(
        map(len, predictions)
    ) and true_positives >= 0.85 * sum(map(len, expected))


def test_redact_masks_spans_and_merges_overlaps(spark):
    expected = {
        "é 🚗 jo.9@mail.example.com, 10.0.0.255 but 10.0.0.256": "é 🚗 [EMAIL], [IP] but 10.0.0.256",
        "4242 4242 4242 4242 but 4242-4242-4242-4243": "[CARD] but 4242-4242-4242-4243",
        "call +1 (555) 555-0100 or +424242424242.": "call [PHONE] or [PHONE].",
        "use password=ab12cd34ef at 12 Quill Street": "use password=[SECRET] at [ADDRESS]",
    }
    assert (
        dict(documents(spark, list(expected)).select("text", redact("text")).collect())
        == expected
    )


def test_no_pii_is_detected_in_edge_case_rows(spark):
    columns = {"spans": detect_pii_spans("text"), "masked": redact("text")}
    rows = make_edge_case_documents(spark, "spans").withColumns(columns).collect()
    assert len(rows) == 12 and all(
        row.spans == [] and row.masked == row.text for row in rows
    )
    assert documents(spark, []).withColumns(columns).collect() == []


def test_pii_query_keeps_all_pattern_spans_and_adds_only_secrets(spark, sample):
    results = index_by_doc_id(queries.pii_spans(spark, sample))
    for row in queries.read(spark, sample, "documents").collect():
        spans, result = (
            sorted(find_pii_by_regex(row.text), key=lambda span: span[1]),
            results[row.doc_id],
        )
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert sum(result[1:5]) == len(spans)
        assert [
            span for span in result.spans.split(",") if span and "secret" not in span
        ] == serialized
