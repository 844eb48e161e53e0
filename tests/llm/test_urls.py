import math
import random
import re
from collections import Counter
from itertools import product
from pathlib import PurePosixPath
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.filters import urls
from ledgerlens.llm.filters.urls import (
    FEATURES,
    UrlRule,
    block_threshold,
    classify_urls,
    parse_urls,
    with_url_features,
)
from ledgerlens.sources.storage import TempWorkspace
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import collect_by_id, with_conflicting_columns


def make_pages_df(spark, rows):
    """Build a pages DataFrame from (page_id, url) rows. All URLs in these tests are synthetic."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def predict_from_tree_string(tree_lines: list[str], features: list[float]) -> float:
    """Evaluate a tree from its MLlib debug string, where each branch is indented below its condition."""
    if leaf := re.search(r"Predict: (\S+)", tree_lines[0]):
        return float(leaf[1])
    feature_idx, threshold = re.search(
        r"feature (\d+) <= (\S+)\)", tree_lines[0]
    ).groups()
    else_idx = next(
        i
        for i, line in enumerate(tree_lines)
        if line.startswith(tree_lines[0].partition("If")[0] + "Else")
    )
    return predict_from_tree_string(
        (
            tree_lines[1:else_idx]
            if features[int(feature_idx)] <= float(threshold)
            else tree_lines[else_idx + 1 :]
        ),
        features,
    )


def extract_non_domain_features(page_urls: list[str]) -> list[list[float]]:
    """Compute the URL features that do not identify a domain, using only the standard library."""
    parsed_urls = [urlsplit(url) for url in page_urls]
    section_extension_pairs = [
        (parts.path.split("/")[1], parts.path.rpartition("/")[2].partition(".")[2])
        for parts in parsed_urls
    ]
    section_counts, extension_counts = map(Counter, zip(*section_extension_pairs))
    return [
        [
            *(len(url), len(parts.netloc), len(parts.path), parts.netloc.count(".")),
            *(
                len(PurePosixPath(parts.path).parts) - 1,
                sum(map(str.isdigit, url)) / len(url),
            ),
            *(
                parts.netloc.count("-"),
                len(parse_qsl(parts.query)),
                parts.query.count("utm_"),
            ),
            -sum(math.log2(url.count(char) / len(url)) for char in url) / len(url),
            *(
                section_counts[section] / len(parsed_urls),
                extension_counts[extension] / len(parsed_urls),
            ),
        ]
        for url, parts, (section, extension) in zip(
            page_urls, parsed_urls, section_extension_pairs
        )
    ]


def test_report_matches_sql_rules_and_python_tree_predictions(
    spark, largest_sample_dir, monkeypatch
):
    models, original_fit = [], urls._fit
    monkeypatch.setattr(
        urls, "_fit", lambda *args: models.append(original_fit(*args)) or models[0]
    )
    report_df = queries.url_verdicts(spark, largest_sample_dir)
    assert_matches_sql(
        report_df.select(*report_df.columns[:4]),
        queries.load_report_sql("url_rules"),
        largest_sample_dir,
    )

    pages = pq.read_table(f"{largest_sample_dir}/pages.parquet").to_pydict()
    results_by_id = collect_by_id(report_df)
    weighted_trees = list(
        zip(
            (tree.toDebugString.splitlines()[1:] for tree in models[0].trees),
            models[0].treeWeights,
        )
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for page_id, features in zip(
        pages["page_id"], extract_non_domain_features(pages["url"])
    ):
        _, _, rule, verdict, score, threshold, _ = results_by_id[page_id]
        margin = sum(
            weight * predict_from_tree_string(tree, features)
            for tree, weight in weighted_trees
        )
        assert score == pytest.approx(1 / (1 + math.exp(-2 * margin)))
        assert verdict == verdict_by_rule.get(
            rule, "block" if score > threshold else "allow"
        )

    # A constant classifier would fail precision or recall. The other blocked URLs differ from allowed ones only by domain.
    precision_expr = (
        "avg(int(verdict = 'block')) FILTER (WHERE block_score > block_threshold)"
    )
    recall_expr = "avg(int(block_score > block_threshold)) FILTER (WHERE rule = 'example.com/en/')"
    precision, recall = (
        report_df.where("held_out AND rule IS NOT NULL")
        .selectExpr(precision_expr, recall_expr)
        .first()
    )
    assert precision >= 0.95 and recall >= 0.95
    unmatched_df = (
        report_df.where("rule IS NULL")
        .selectExpr("substring_index(host, '.', -1)", "verdict")
        .distinct()
    )
    assert_same_rows(unmatched_df, list(product(["net", "org"], ["allow", "block"])))


def test_blocks_nothing_when_trained_on_random_labels(spark):
    rng = random.Random(1)
    examples = [
        (f"a://site{n}.test/{'x' * (n % 9)}", rng.choice(["allow", *["block"] * 3]))
        for n in range(800)
    ]
    labelled_df = spark.createDataFrame(examples, "url string, verdict string")
    unseen_df = make_pages_df(
        spark, [(n, f"a://page{n}.test/{'x' * (n % 9)}") for n in range(100)]
    )
    predictions = classify_urls(unseen_df, labelled=labelled_df, trees=2).collect()
    assert {row.verdict for row in predictions} == {"allow"} and max(
        row.block_score for row in predictions
    ) > 0.5


def test_threshold_is_below_lowest_score_meeting_target_precision():
    scores = np.repeat([0.9, 0.8, 0.6, 0.2], 10)
    labels = np.array([1] * 25 + [0] * 15)
    assert [
        block_threshold(scores, labels, p) for p in (0.99, 0.9, 0.5)
    ] == pytest.approx([1, 0.7, 0.5])
    assert block_threshold(scores[:0], labels[:0], 0.5) == 1


def test_url_parsing_and_rule_matching_edge_cases(spark):
    long_path = "/en/" + "x" * 500_000
    expected = {
        "http://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com"
        + long_path: ("m.example.com", long_path, "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://a.org/b/": ("a.org", "/b/", "org/b/", "block"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://Ü.com:80/": ("Ü.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rules = [
        *queries.URL_RULES,
        UrlRule("block", "org", "/b/"),
        UrlRule("allow", "a.org"),
    ]
    predictions_df = classify_urls(
        make_pages_df(spark, [*enumerate(expected), (9, ""), (None, "")]),
        rules,
        trees=2,
    )
    results_by_id = collect_by_id(predictions_df)
    assert predictions_df.count() == len(expected) + 2
    assert [
        results_by_id[n][: len(expected_row)]
        for n, expected_row in enumerate(expected.values())
    ] == list(expected.values())


def test_trees_generalise_from_labelled_urls(spark):
    rng = random.Random(0)

    def generate_url(is_spam: bool) -> str:
        domain = "".join(
            rng.choices(
                "abcdefgh0123456789-" if is_spam else "aeilnrst", k=rng.randint(6, 14)
            )
        )
        query = "&".join(
            f"p{n}={n}"
            for n in range(rng.randint(1, 4) if is_spam else rng.randint(0, 1))
        )
        return f"https://{domain}.test/{'page/' * rng.randint(0, 3)}?{query}"

    examples = [
        (generate_url(n % 2), "block" if n % 2 else "allow") for n in range(600)
    ] + [(None, None)]
    labelled_df = spark.createDataFrame(examples, "url string, verdict string")
    unseen_df = make_pages_df(spark, [(n, generate_url(n % 2)) for n in range(200)])
    predictions = classify_urls(
        unseen_df, labelled=labelled_df, max_labelled=400, trees=5
    ).collect()
    assert (
        len(predictions) == 200
        and sum((row.verdict == "block") == row.page_id % 2 for row in predictions)
        >= 194
    )


def test_features_match_hand_computed_values(spark):
    url = "a://b-1.c.de/f/g.pdf?utm_x=2&y#z"
    parsed_df = parse_urls(
        spark.createDataFrame([(url,), ("a://d.de/",)], "url string")
    )
    with TempWorkspace(spark) as workspace:
        row = (
            with_url_features(parsed_df, workspace)
            .where("parameters > 0")
            .select(*FEATURES)
            .first()
        )
    entropy = -sum(math.log2(url.count(char) / 32) for char in url) / 32
    assert list(row) == pytest.approx(
        [32, 8, 8, 2, 2, 2 / 32, 1, 2, 1, 2, entropy, 1, 0.5, 0.5, 0.5]
    )


def test_handles_missing_training_data_and_empty_input(spark):
    assert collect_by_id(classify_urls(make_pages_df(spark, [(1, "a://b/c")]))) == {
        1: ("b", "/c", None, "allow", 0, 1, False)
    }
    assert classify_urls(make_pages_df(spark, []), queries.URL_RULES).collect() == []
