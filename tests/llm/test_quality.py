import random
import re
from collections import Counter
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.support import assert_same_rows
from tickertone.llm import quality, queries

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text):
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "a", "#", "🙂|", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    threshold_text = f"a b c d e {corpora.random_text(rng, 40)} a b c d e"
    texts += [
        threshold_text,
        "x " * 6,
        "x " * 5,
        corpora.random_text(rng, 100_000, vocabulary=20),
    ]
    documents = [*enumerate(texts), *corpora.edge_case_documents(rng)]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, documents)
    ).withColumn("n_words", F.lit("old"))
    rows = quality.measure_documents(docs_df).collect()
    assert len(rows) == len(documents) and corpora.conflicting_columns_preserved(rows)
    assert all(
        tuple(row[name] for name in COUNTS) == expected_counts(row.text) for row in rows
    )
    assert expected_counts(threshold_text)[-2:] == (10, False)


def test_rejects_all_pages_from_low_quality_host_unless_sample_is_small(spark):
    good_text = corpora.random_text(random.Random(2), 30)
    bad_text = "too short"
    sources = {f"site{i}.example": (18, 2) for i in range(30)}
    sources |= {"https://www.Junk.example/page": (2, 30), "junk.example:80": (2, 30)}
    sources |= {"new.example": (1, 2), None: (1, 9)}
    rows = [
        (1, text, source)
        for source, (n_good, n_bad) in sources.items()
        for text in [good_text] * n_good + [bad_text] * n_bad
    ]
    docs_df = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    results = quality.evaluate_quality(docs_df).collect()
    assert len(results) == len(rows)
    assert {row.host for row in results if row.host_rejected} == {"junk.example"}
    assert all(
        row.kept == (not row.base_failed and row.host != "junk.example")
        for row in results
    )


def expected_posterior_rates(host_counts):
    """Return each host's posterior failure rate as an exact fraction, given its failure and document counts."""
    rates = [Fraction(*counts) for counts in host_counts.values()]
    prior_mean = mean(rates)
    mean_inverse_size = mean(Fraction(1, total) for _, total in host_counts.values())
    bernoulli_variance = prior_mean * (1 - prior_mean)
    strength = (
        bernoulli_variance
        * (1 - mean_inverse_size)
        / (pvariance(rates) - bernoulli_variance * mean_inverse_size)
        - 1
    )
    assert strength > 2
    return {
        host: (failed + prior_mean * strength) / (total + strength)
        for host, (failed, total) in host_counts.items()
    }


def test_query_rates_and_flags_match_exact_arithmetic_with_bad_hosts_and_threshold_tie(
    spark, tmp_path
):
    rng = random.Random(4)
    good_text = corpora.random_text(rng, 30)
    bad_texts = ["too short", f"{good_text} # # $ $", f"{good_text}\nmenu\nmenu\nmenu"]
    # Hosts are paired with complementary failure rates, so the prior mean and middle.example's rate are both 1/2.
    host_counts = {"middle.example": (6, 12)}
    for i in range(12):
        total = rng.randint(1, 40)
        failed = rng.randint(total // 6, total // 2)
        host_counts |= {
            f"good{i}.example": (failed, total),
            f"bad{i}.example": (total - failed, total),
        }
    pages = [
        (host, bad_texts[n % 3] if n < n_bad else good_text)
        for host, (n_bad, size) in host_counts.items()
        for n in range(size)
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rates = expected_posterior_rates(host_counts)
    assert (
        rates["middle.example"] == Fraction(1, 2)
        and sum(rate > 0.5 for rate in rates.values()) > 5
    )
    expected = [
        (
            doc_id,
            float(rates[host]),
            text != good_text,
            text != "too short" and rates[host] <= 0.5,
        )
        for doc_id, (host, text) in enumerate(pages)
    ]
    quality_df = queries.document_quality(spark, str(tmp_path))
    assert_same_rows(
        quality_df.select("doc_id", "host_failure_rate", "rule_failed", "kept"),
        expected,
    )


def test_fit_prior_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 200, 3000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), "documents long, failures long"
    )
    prior = quality.fit_prior(hosts_df)
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(10, rel=0.15),
    )


def test_physical_plan_has_no_python_udfs(spark):
    plan = (
        quality.measure_documents(corpora.create_documents_df(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|InArrow", plan)
