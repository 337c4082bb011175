"""Allow or block URLs by the longest matching rule, falling back to a trained model.

The model is a logistic regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName, to_column
from lotwatch.llm.arrays import RaggedArray, mix64, sizes_to_offsets, sigmoid
from lotwatch.llm.frames import make_text_udf
from lotwatch.llm.linear import SparseRows, minimize
from lotwatch.llm.texts import TextBatch, shingle_hashes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_FEATURE_HASH_BITS = 18


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        host_matches = F.concat(F.lit("."), host).endswith(f".{self.host.lower()}")
        return host_matches & path.startswith(self.path)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return _part(url, 2)


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression URL classifier with one weight per hash bucket.

    ``bias`` is the log odds of blocking a URL that has no known n-grams.
    """

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_examples: int = 100_000, penalty: float = 0.01
    ) -> UrlClassifier:
        """Fit on at most ``max_examples`` rows of ``url`` and ``blocked``, sampled by hash.

        Duplicates and rows with nulls are dropped. With no rows, the model allows every URL.
        """
        valid_df = labelled.select("url", F.col("blocked").cast("int")).dropna()
        parsed_df = valid_df.select(
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            "blocked",
        )
        sample = (
            parsed_df.distinct()
            .orderBy(F.xxhash64(*parsed_df.columns))
            .limit(max_examples)
            .toArrow()
        )
        features = _features(
            *(TextBatch(sample[name].combine_chunks()) for name in ("host", "path"))
        )
        used_buckets, columns = np.unique(features.columns, return_inverse=True)
        features, blocked = (
            replace(features, columns=columns),
            sample["blocked"].to_numpy(),
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features.times(params[:-1]) + params[-1]
            loss = np.logaddexp(0, log_odds).sum() - log_odds @ blocked
            errors = sigmoid(log_odds) - blocked
            gradient = np.append(
                features.transposed_times(errors, len(used_buckets)), errors.sum()
            )
            return loss + penalty * params @ params / 2, gradient + penalty * params

        *coefficients, bias = minimize(objective, np.zeros(len(used_buckets) + 1))
        weights = np.zeros(1 << _FEATURE_HASH_BITS, np.float32)
        weights[used_buckets] = coefficients
        return cls(weights, float(bias))

    def block_chance(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""

        def predict_proba(paths: TextBatch, hosts: pa.Array) -> np.ndarray:
            return sigmoid(
                _features(TextBatch(hosts), paths).times(self.weights) + self.bias
            )

        return make_text_udf(predict_proba, "double", portion_bytes=1 << 17)(path, host)


def classify_urls(
    pages: DataFrame, classifier: UrlClassifier, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` for each ``url``.

    The matching rule with the longest combined host and path applies; ties go to the first. If no
    rule matches, ``rule`` is null and the URL is blocked if ``block_chance`` exceeds 0.5. A URL
    that is null or lacks ``://`` has an empty host and path. Rows are classified independently,
    without a shuffle.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        F.when(rule.fits(host, path), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    ]
    block_prob = classifier.block_chance(host, path)
    model_verdict = F.when(block_prob > 0.5, BLOCK).otherwise(ALLOW)
    return pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(*rule_verdicts, model_verdict),
            "block_chance": block_prob,
        }
    )


def _part(url: ColumnOrName, group: int) -> Column:
    text = F.coalesce(to_column(url).cast("string"), F.lit(""))
    return F.regexp_extract(text, _HOST_AND_PATH, group)


def _features(hosts: TextBatch, paths: TextBatch) -> SparseRows:
    """Build hashed character n-gram features.

    Host and path are each scaled to unit norm so that a long path cannot outweigh the host.
    """
    rows, buckets, values = [], [], []
    for salt, texts in enumerate([hosts, paths]):
        anchored = [
            f"^{texts[row].decode(errors='replace').lower()}$"
            for row in range(len(texts))
        ]
        code_points = np.frombuffer("".join(anchored).encode("utf-32-le"), "<u4")
        char_hashes = RaggedArray(
            mix64(2 * code_points + salt), sizes_to_offsets(list(map(len, anchored)))
        )
        for length in _NGRAM_LENGTHS:
            ngrams = shingle_hashes(char_hashes, length)
            rows.append(ngrams.rows)
            buckets.append((ngrams.values >> 64 - _FEATURE_HASH_BITS).view(np.int64))
            values.append(
                (len(_NGRAM_LENGTHS) * ngrams.sizes).repeat(ngrams.sizes) ** -0.5
            )
    return SparseRows(len(hosts), *map(np.concatenate, (rows, buckets, values)))
