import random

import pytest

from lotwatch.llm.urls import ALLOW, BLOCK, Rule, UrlClassifier, classify_urls
from tests.llm.corpora import words

RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "com", "/de/"),
]


def generate_random_urls(spark, seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        name, page, spam_word = *words(rng, 2), rng.choice(["casino", "pills"]) * (
            i % 2
        )
        url = rng.choice(
            [
                f"http://{name}{spam_word}.test/{page}",
                f"http://{name}.test/{spam_word}-{page}",
            ]
        )
        rows.append((url, bool(spam_word)))
    return spark.createDataFrame(
        [*rows, (None, True), ("x", None)], "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return UrlClassifier.fit(generate_random_urls(spark, seed=1, count=200))


def test_classifies_unseen_urls_by_host_and_path(spark, classifier):
    rows = classify_urls(
        generate_random_urls(spark, seed=2, count=200).dropna(), classifier
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 196


def test_longest_matching_rule_overrides_model(spark, classifier):
    expected = {
        "https://Casino.Example.ORG/pills?x#y": (
            "casino.example.org",
            "/pills",
            "org/",
            ALLOW,
        ),
        "http://m.example.org/es/1": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://casino.org?to=/de/": ("casino.org", "", None, BLOCK),
        "a://É.com/de/\nb://c.org/": ("É.com", "/de/\nb://c.org/", "com/de/", BLOCK),
        "http://x.com:80/de/"
        + "a" * 99_999: ("x.com:80", "/de/" + "a" * 99_999, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in expected] * 2, ["url", "host", "x"]
    )
    rows = classify_urls(pages_df, classifier, RULES).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_handles_empty_input(spark, classifier):
    urls_df = generate_random_urls(spark, seed=3, count=4)
    assert classify_urls(urls_df.limit(0), classifier, RULES).collect() == []
    untrained = UrlClassifier.fit(urls_df.limit(0))
    assert {row.verdict for row in classify_urls(urls_df, untrained).collect()} == {
        ALLOW
    }
