"""Allow or block URLs by rule, falling back to gradient-boosted trees on URL features.

A quarter of the labelled hosts are held out of training and used to choose the block threshold. If no threshold
reaches the required precision on the holdout set, the model blocks nothing.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerlens.functions.expressions import exprs, literal
from ledgerlens.llm.common.batches import Batches, Columns, map_batches, split_batches
from ledgerlens.llm.common.groups import bounded_sample, workspace
from ledgerlens.llm.filters.text_features import byte_counts, entropy
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import TempWorkspace, materialize

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_QUERY_STRING_EXPR = r"regexp_extract(url, '^[^?#]*\\?([^#]*)')"
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "length(host) - length(replace(host, '.'))",
    "path_depth": "regexp_count(path, '/[^/]')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_hyphens": "length(host) - length(replace(host, '-'))",
    "parameters": f"regexp_count({_QUERY_STRING_EXPR}, '[^&]+')",
    "tracking_parameters": f"regexp_count({_QUERY_STRING_EXPR}, '(^|&)utm_')",
    "top_domain_length": "length(substring_index(host, '.', -1))",
}
# Host and path suffixes, plus the first path segment. Each is frequency-encoded over all URLs.
_SUFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "section": "regexp_extract(path, '^/([^/]*+)/')",
    "extension": r"regexp_extract(path, '\\.([^./]*+)\\z')",
}
FEATURES = (*_LEXICAL_FEATURES, "entropy", *(f"{suffix}_share" for suffix in _SUFFIXES))
# Features that are constant within a domain. With fewer than _MIN_DOMAINS labelled domains, the model would use them
# to memorize those domains, then block or allow entire unseen domains based on coincidental similarity.
_DOMAIN_FEATURES = {
    "top_domain": ("top_domain_length", "top_domain_share"),
    "domain": ("domain_share",),
}
_MIN_DOMAINS = 20
_HOLDOUT_CONDITION = "crc32(host) % 4 = 0"


class UrlRule(NamedTuple):
    """An 'allow' or 'block' rule matching ``host`` and its subdomains when the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    labelled: DataFrame | None = None,
    max_labelled: int = 50_000,
    trees: int = 20,
    depth: int = 4,
    min_precision: float = 0.95,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row.

    ``pages`` must have ``page_id`` and ``url``. The longest matching rule applies, and 'block' wins ties. Unmatched
    URLs are blocked if their score exceeds the ``block_threshold`` output column: the lowest threshold of at least
    0.5 that reaches ``min_precision`` on held-out hosts. The model is trained on at most ``max_labelled`` URLs, drawn
    from rule matches and from ``labelled`` (columns ``url`` and ``verdict``). The ``held_out`` output column flags
    hosts excluded from training. Suffix frequencies are computed over all URLs.

    URLs that are null or lack '://' get an empty host and path. Long URLs are not truncated. With no training
    data, the score is 0. Duplicate rows and null ids are classified like any other row.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("the verdict of a rule must be 'allow' or 'block'")
    page_urls = pages.selectExpr("bigint(page_id) AS page_id", "url", "true AS is_page")
    urls = apply_rules(parse_urls(page_urls), rules)
    if labelled is not None:
        labelled_urls = parse_urls(
            labelled.selectExpr("url", "verdict", "false AS is_page")
        )
        urls = urls.unionByName(labelled_urls, allowMissingColumns=True)
    with workspace(pages.sparkSession) as ws:
        features_df = ws.store(with_url_features(urls, ws))
        sample_df = bounded_sample(
            features_df.where("verdict IN ('allow', 'block')"),
            "page_id, url",
            max_labelled,
        )
        examples = ws.store(
            sample_df.withColumn("label", F.expr("double(verdict = 'block')"))
        )
        assembler = VectorAssembler(
            inputCols=_learnable_features(examples), outputCol="features"
        )
        scored_df, threshold = features_df.withColumn("block_score", lit(0.0)), 1.0
        if model := _fit(
            assembler.transform(examples.where(f"NOT ({_HOLDOUT_CONDITION})")),
            trees,
            depth,
        ):
            scored_df, holdout_df = (
                model.transform(assembler.transform(df)).withColumn(
                    "block_score", vector_to_array("probability")[1]
                )
                for df in (features_df, examples.where(_HOLDOUT_CONDITION))
            )
            scores, labels = (
                column.to_numpy()
                for column in holdout_df.select("block_score", "label").toArrow()
            )
            threshold = block_threshold(scores, labels, min_precision)
        return materialize(
            scored_df.where("is_page").selectExpr(
                *("page_id", "host", "path", "rule"),
                f"coalesce(verdict, IF(block_score > {threshold}D, 'block', 'allow')) AS verdict",
                "block_score",
                f"{threshold}D AS block_threshold",
                f"{_HOLDOUT_CONDITION} AS held_out",
            )
        )


def block_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest midpoint between scores that reaches ``min_precision``, floored at 0.5, or 1 if none does.

    Precision includes one extra false positive, so a handful of true positives is not enough to qualify.
    """
    negated_scores, score_idx = np.unique(-scores, return_inverse=True)
    precision = np.cumsum(np.bincount(score_idx, labels)) / (
        np.cumsum(np.bincount(score_idx)) + 1
    )
    candidates = np.flatnonzero((precision >= min_precision) & (negated_scores < -0.5))
    return (
        max(-float(np.append(negated_scores, 0)[candidates[-1] :][:2].mean()), 0.5)
        if len(candidates)
        else 1.0
    )


def parse_urls(urls: DataFrame) -> DataFrame:
    """Add ``host`` (from the first '://' to '/', '?' or '#', with A-Z lower-cased) and the ``path`` after it."""
    host_expr = f"regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 1)"
    return urls.fillna("", "url").withColumns(
        {
            "host": F.expr(
                f"translate({host_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
            ),
            "path": F.expr(f"regexp_extract(url, {_HOST_AND_PATH_PATTERN}, 2)"),
        }
    )


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest ``rule`` matching each ``host`` and ``path``, and its ``verdict``; null if none matches."""
    cases = [
        f"WHEN endswith(concat('.', host), {literal('.' + host)}) AND startswith(path, {literal(path)})"
        f" THEN array({literal(host + path)}, {literal(verdict)})"
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule)
        )[::-1]
    ]
    rule_match = F.expr(
        f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS array<string>)"
    )
    return urls.withColumns({"rule": rule_match[0], "verdict": rule_match[1]})


def with_url_features(urls: DataFrame, ws: TempWorkspace) -> DataFrame:
    """Add a column for each of ``FEATURES`` to rows with ``url``, ``host`` and ``path``."""

    def with_entropy(batches: Batches) -> Columns:
        for batch in split_batches(batches, "url"):
            yield *batch.columns, entropy(byte_counts(batch["url"]))

    entropy_df = map_batches(
        urls, with_entropy, f"{urls.schema.toDDL()}, entropy double"
    )
    columns = {
        name: F.expr(expr) for name, expr in (_LEXICAL_FEATURES | _SUFFIXES).items()
    }
    features_df = base_df = ws.store(entropy_df.withColumns(columns))
    row_count = max(base_df.count(), 1)
    for suffix in _SUFFIXES:
        frequencies = ws.store(
            base_df.groupBy(suffix).agg(
                *exprs(f"count(*) / {row_count} AS {suffix}_share")
            )
        )
        features_df = lookup_join(features_df, frequencies, [suffix], spread_by=["url"])
    return features_df.drop(*_SUFFIXES)


def _learnable_features(examples: DataFrame) -> list[str]:
    counts = examples.selectExpr(
        *(f"count(DISTINCT {_SUFFIXES[name]}) AS {name}" for name in _DOMAIN_FEATURES)
    ).first()
    excluded = {
        feature
        for name, cols in _DOMAIN_FEATURES.items()
        if counts[name] < _MIN_DOMAINS
        for feature in cols
    }
    return [feature for feature in FEATURES if feature not in excluded]


def _fit(examples: DataFrame, trees: int, depth: int) -> GBTClassificationModel | None:
    if examples.isEmpty():
        return None
    # The training set is small and materialized, so recovering from executor loss is cheaper than MLlib checkpointing.
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=64,
        checkpointInterval=-1,
        seed=0,
    )
    return gbt.fit(examples)
