"""Tests for URL parsing, rule matching and the regression model on held-out URLs. All hosts are synthetic."""

import math
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, uses_python_udf
from tillproof.llm.urls import Rule, UrlModel, train_url_model, with_url_verdict

NEUTRAL_MODEL = UrlModel((0.0, 0.0))
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "a.example.org", "/en/1"),
    Rule("allow", "example.net", "/ab"),
    Rule("block", "m.example.net", "/"),
)


def collect_url_verdicts(spark, urls, model, rules=()):
    pages_df = spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))
    verdicts_df = with_url_verdict(pages_df, model, rules)
    assert not uses_python_udf(verdicts_df)
    return verdicts_df.collect()


def generate_labelled_urls(seed, count):
    """Yield ``(url, blocked)`` pairs, where a keyword in the host or the path determines the label."""
    rng = Random(seed)
    for _ in range(count):
        host_blocked = rng.random() < 0.1
        path_blocked = rng.random() < 0.1
        topic = rng.choice(
            ["casino", "pills"]
            if host_blocked
            else ["news", "garden", "wiki", "download"]
        )
        section = rng.choice(
            ["download", "prize"]
            if path_blocked
            else ["about", "2024", "articles", "casino"]
        )
        name = generate_text(rng, 1).strip(".,")
        yield f"https://{name}{topic}{rng.randint(0, 99)}.example/{section}/{rng.random()}", host_blocked or path_blocked


def test_parses_host_and_path_literally(spark):
    expected = {
        "HTTP://WWW.Éxample.ORG/A/b?c=/d#e": ("www.Éxample.org", "/A/b"),
        "x://user@host:80?q/p": ("user@host:80", ""),
        "a#b://h/p\n://q#r?s": ("h", "/p\n://q"),
        "file:///etc": ("", "/etc"),
        "example.org/en": ("", ""),
        "": ("", ""),
        None: ("", ""),
        "https://h/" + "\U0001f600x" * 100_000: ("h", "/" + "\U0001f600x" * 100_000),
    }
    rows = collect_url_verdicts(spark, list(expected), NEUTRAL_MODEL)
    assert {row.url: (row.host, row.path) for row in rows} == expected
    assert {(row.rule, row.block_score, row.verdict) for row in rows} == {
        (None, 0.5, "allow")
    }


def test_longest_matching_rule_overrides_shorter_rules_and_model(spark):
    expected = {
        "http://org/": ("org/", "allow"),
        "http://b.example.org/en/2": ("org/", "allow"),
        "http://b.example.org/en/12": ("example.org/en/1", "block"),
        "http://x.A.example.org/en/1": ("a.example.org/en/1", "allow"),
        "http://anexample.org/en/1": ("org/", "allow"),
        "http://m.example.net/abc": ("m.example.net/", "block"),
        "http://example.org": (None, "block"),
        "http://cyborg/": (None, "block"),
    }
    rows = collect_url_verdicts(spark, list(expected), UrlModel((3.0, 0.0)), RULES)
    assert {row.url: (row.rule, row.verdict) for row in rows} == expected


def test_block_score_is_sigmoid_of_scaled_weights(spark):
    ngram_count = len("^^ab$$") * 3 - 9 + len("^^/$$") * 3 - 9
    (row,) = collect_url_verdicts(spark, ["http://ab/"], UrlModel((-1.0, 0.5)))
    assert row.block_score == pytest.approx(
        1 / (1 + math.exp(1 - 0.5 * math.sqrt(ngram_count)))
    )


def test_model_classifies_held_out_urls_with_separate_host_and_path_features(spark):
    training_rows = [
        *generate_labelled_urls(1, 800),
        (None, False),
        ("http://unlabelled.example/", None),
    ]
    model = train_url_model(
        spark.createDataFrame(training_rows, "url STRING, blocked BOOLEAN")
    )
    held_out = dict(generate_labelled_urls(2, 400))
    misclassified = [
        row
        for row in collect_url_verdicts(spark, list(held_out), model)
        if (row.verdict == "block") != held_out[row.url]
    ]
    assert sum(held_out.values()) > 50 and len(misclassified) <= 8


def test_empty_training_set_yields_zero_weights(spark):
    assert set(
        train_url_model(spark.createDataFrame([], "url STRING, blocked INT")).weights
    ) == {0.0}
