"""Document quality rules with failures aggregated by host, implemented with DataFrame functions only.

If a host mostly serves low-quality pages, all its pages are rejected. Raw failure rates would reject a host based
on a single page, so each rate is shrunk towards the mean host rate using a beta prior fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.staging import broadcast_if_small, keep
from tickertone.llm.texts import WHITE_SPACE, let, text_or_empty, unique_name, words


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for documents, in words and percentages, and for a host's smoothed failure rate."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, defined by its mean and its strength as a pseudo-count of documents."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return a host's posterior mean failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def _count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the tokens covered by an n-gram of length ``width`` that occurs at least twice.

    Most texts have no duplicate n-grams, which distinct hashes prove without sorting. For the rest,
    sorting makes duplicates adjacent, and their words are compared directly.
    """
    starts = F.sequence(F.lit(0), F.size(tokens) - width)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(width)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.words == F.get(ngrams, i - 1).words) | (
                entry.words == F.get(ngrams, i + 1).words
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_tokens(positions: Column) -> Column:
        newly_covered = F.transform(
            positions,
            lambda start, i: F.least(start - F.get(positions, i - 1), F.lit(width)),
        )
        return F.aggregate(newly_covered, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    entries = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(tokens) <= width, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(tokens) - width + 1, 0)
        .otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_tokens)
        )
    )


def measure_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and rule results to each document. Null or empty text has all-zero metrics and fails.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters and characters in ``#*$%&|<>``.
    - ``n_lines``, ``n_dup_lines``: counts of non-blank lines and of those that duplicate an earlier line.
    - ``n_repeat_words``: count of words covered by an n-gram that occurs at least twice in the text.
    - ``base_failed``: too short or too repetitive. This alone rejects the document.
    - ``rule_failed``: ``base_failed``, or too many symbols or duplicate lines. This counts against the host.
    """
    text = text_or_empty()
    metrics_col = unique_name("counts")

    def build_metrics(tokens: Column, lines: Column) -> Column:
        return F.struct(
            F.size(tokens).alias("n_words"),
            F.char_length(F.concat_ws("", tokens)).alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _count_repeated_words(tokens, rules.window_words).alias("n_repeat_words"),
        )

    def exceeds(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    metrics_df = docs.withColumn(
        metrics_col,
        let(
            words(text),
            lambda tokens: let(
                non_blank_lines, lambda lines: build_metrics(tokens, lines)
            ),
        ),
    )
    metric_names = metrics_df.schema[metrics_col].dataType.names
    base_failed = (F.col("n_words") < rules.min_words) | exceeds(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | exceeds("n_symbols", rules.max_symbol_percent, "n_words")
        | exceeds("n_dup_lines", rules.max_duplicate_line_percent, "n_lines")
    )
    return (
        metrics_df.withColumns(
            {name: F.col(metrics_col)[name].cast("long") for name in metric_names}
        )
        .drop(metrics_col)
        .withColumns({"base_failed": base_failed, "rule_failed": rule_failed})
    )


def extract_host(source: Column) -> Column:
    """Extract the lower-case host, without ``www.``, from a URL or bare source name. Return null if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.nullif(
        F.trim(F.regexp_extract(F.lower(source.cast("string")), pattern, 1)), F.lit("")
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host ``failures`` and ``documents`` counts by the method of moments.

    Hosts are weighted equally, so a very large one cannot dominate the prior. Only variance in excess
    of sampling noise counts as between-host variance. The strength is at least 2, as for
    a uniform prior, and otherwise capped at the number of documents used in the fit.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise_factor, n_docs = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents")), F.sum("documents")
    ).first()
    if not n_docs:
        return BetaPrior(0.0, 2.0)
    bernoulli_var = mean * (1 - mean)
    between_host_var = variance - bernoulli_var * noise_factor
    strength = (
        bernoulli_var * (1 - noise_factor) / between_host_var - 1
        if between_host_var > 1e-12
        else n_docs
    )
    return BetaPrior(mean, max(2.0, min(strength, n_docs)))


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, smoothed ``host_failure_rate`` and ``host_rejected`` for each ``host``."""
    aggregations = [
        F.count("*").alias("documents"),
        F.count_if("rule_failed").alias("failures"),
    ]
    hosts = keep(
        metrics_df.filter("host IS NOT NULL").groupBy("host").agg(*aggregations),
        "hosts",
    )
    # Round so that floating-point summation order in the prior cannot decide a tie at the threshold.
    rate = F.round(fit_prior(hosts).shrink(F.col("failures"), F.col("documents")), 9)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``host``, the :func:`measure_documents` metrics and quality flags.

    ``kept`` is false if the document is ``base_failed`` or its ``host_failure_rate`` is strictly above the
    threshold. A document without a host has a null rate and is evaluated on its own metrics. Texts are read
    once and never shuffled, and partial aggregation reduces a large host to two counts per partition.
    Duplicate rows each count, empty input gives empty output, and a very long text costs a sort of its n-grams.
    """
    docs_with_host = docs.select(
        "doc_id", "text", extract_host(docs[source]).alias("host")
    )
    metrics_df = keep(measure_documents(docs_with_host, rules).drop("text"), "quality")
    host_results = broadcast_if_small(
        evaluate_hosts(metrics_df, rules).drop("documents", "failures")
    )
    joined_df = metrics_df.join(host_results, "host", "left").fillna(
        False, "host_rejected"
    )
    return joined_df.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
