from collections import Counter, defaultdict
from math import log
from random import Random

import pytest

from fleetmart.llm import queries, url_filter
from fleetmart.llm.url_filter import Rule, apply_rules, classify_urls, score_urls
from tests.comparing import index_by_key, to_records
from tests.llm.building import make_df, generate_words

# All URLs in this module are synthetic.
PAGES_SCHEMA = "page_id bigint, url string"


def mean_log_probability(url: str, training_urls: list[str], order: int) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[start : start + order], padded[start + order])
            for start in range(len(text) + 1)
        ]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1

    def estimate_probability(context: str, symbol: str) -> float:
        backoff_prob = (
            estimate_probability(context[1:], symbol)
            if context
            else 1 / url_filter.ALPHABET_SIZE
        )
        counts = counts_by_context[context]
        return (
            (counts[symbol] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    return sum(log(estimate_probability(*ngram)) for ngram in extract_ngrams(url)) / (
        len(url) + 1
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/1?x=/y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/a#b": ("notexample.com", "/en/a", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, None),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "x://É.net/fr/a\nb://c": ("É.net", "/fr/a\nb://c", "net/fr/", "block"),
        "x://net?/es/": ("net", "", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_df(spark, enumerate(expected), PAGES_SCHEMA), queries.URL_RULES
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in result_df.collect()
    } == expected


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("block", "test", "/ab"), Rule("allow", "a.test", "/")]
    assert (
        apply_rules(make_df(spark, [(1, "x://a.test/ab")], PAGES_SCHEMA), rules)
        .first()
        .verdict
        == "block"
    )


def test_scores_match_reference_implementation(spark):
    rng = Random(0)
    urls = [
        f"x://{word}.test/😀{n % 3}" for n, word in enumerate(generate_words(rng, 50))
    ]
    verdict_by_url = {url: rng.choice(["allow", "block", None]) for url in urls}
    examples_df = make_df(spark, verdict_by_url.items(), "url string, verdict string")
    training_rows = examples_df.filter(
        f"pmod(xxhash64(url), {url_filter.CALIBRATION_FOLDS}) > 0"
    ).collect()
    training_urls = [
        [row.url for row in training_rows if row.verdict == verdict]
        for verdict in ("allow", "block")
    ]
    expected = {
        url: mean_log_probability(url, training_urls[0], 3)
        - mean_log_probability(url, training_urls[1], 3)
        for url in verdict_by_url
    }
    assert dict(score_urls(examples_df, order=3)[0].collect()) == pytest.approx(
        expected
    )


def test_classifies_unmatched_urls_by_similarity_and_handles_dirty_rows(cluster_like):
    rng = Random(1)
    urls = [f"x://good.test/library/{word}/chapter" for word in generate_words(rng, 60)]
    urls += [f"x://bad.test/WIN-{rng.randrange(10**6)}-PRIZE" for _ in range(60)]
    unmatched = {
        "x://new.test/library/mi/chapter": "allow",
        "x://new.test/WIN-123-PRIZE": "block",
        None: "allow",
    }
    unmatched["x://new.test/" + "WIN-7-PRIZE" * 10_000] = "block"
    rows = [*enumerate([*urls, *unmatched, ""]), (0, urls[0]), (None, urls[-1])]
    pages_df = make_df(cluster_like, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS score", "3 AS verdict", "4 AS gram"
    )
    actual = to_records(
        classify_urls(
            pages_df, [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")]
        )
    )
    assert len(actual) == len(rows) and all(
        row["verdict"] in ("allow", "block") and row["gram"] == 4 for row in actual
    )
    assert {
        row["url"]: row["verdict"] for row in actual if row["url"] in unmatched
    } == unmatched


def test_falls_back_to_rules_without_examples_of_both_classes(spark):
    pages_df = make_df(
        spark, enumerate(["x://a.net/es/1", "x://a.org/es/1"]), PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES).select(
        "page_id", "score", "verdict"
    )
    assert sorted(classified_df.collect()) == [(0, None, "block"), (1, None, "allow")]
    assert classify_urls(make_df(spark, [], PAGES_SCHEMA), []).collect() == []


def test_allowed_urls_score_above_blocked_urls_on_sample(spark, sample_dir):
    matched_rows = [
        row
        for row in index_by_key(
            queries.url_verdicts(spark, sample_dir), "page_id"
        ).values()
        if row["rule"]
    ]
    assert sum(
        (row["score"] > 0) == (row["verdict"] == "allow") for row in matched_rows
    ) > 0.85 * len(matched_rows)
