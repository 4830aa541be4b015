import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import corpora
from tickertone.llm import frequency_filter, hashing, lm_scoring, routing

BOUNDARY = " "
ESCAPE_WEIGHT = lm_scoring.Smoothing().escape_weight


def padded(text):
    return [BOUNDARY, *corpora.split_words(corpora.lower_ascii(text)), BOUNDARY]


def quantize_count(count, base):
    """Return the rounded power of `base` nearest to `count` on a log scale."""
    exponent = int(math.log(count, base))
    levels = (round(base**power) for power in range(max(exponent - 1, 0), exponent + 3))
    return min(levels, key=lambda level: abs(math.log(level / count)))


class ExactModel:
    """Reference language model that stores n-gram counts in dictionaries instead of Bloom filters."""

    def __init__(self, texts):
        self.following = defaultdict(Counter)
        for tokens in map(padded, texts):
            for position in range(1, len(tokens)):
                for length in range(min(position, 2) + 1):
                    self.following[tuple(tokens[position - length : position])][
                        tokens[position]
                    ] += 1
        self.words = self.following[()]
        self.total = self.words.total() + 0.1 * (len(self.words) + 1)
        self.mass = {
            context: sum(quantize_count(count, 1.5) for count in counts.values())
            for context, counts in self.following.items()
        }

    def probabilities(self, context, token):
        """Return the token's unigram probability and its probability given the context."""
        probability = unigram_probability = (self.words[token] + 0.1) / self.total
        n_candidates = len(self.words)
        for suffix in (
            context[-length:]
            for length in range(1, len(context) + 1)
            if context[-length:] in self.mass
        ):
            counts = self.following[suffix]
            n_successors = quantize_count(len(counts), 1.05)
            false_positives = frequency_filter.FALSE_POSITIVE_RATE * max(
                n_candidates - n_successors, 0
            )
            n_candidates = n_successors + false_positives
            count = counts[token] and quantize_count(counts[token], 1.5)
            escape = ESCAPE_WEIGHT * n_candidates
            probability = (count + escape * probability) / (
                quantize_count(self.mass[suffix], 1.05) + false_positives + escape
            )
        return unigram_probability, probability

    def score(self, text):
        tokens = padded(text)
        pairs = [
            self.probabilities(tuple(tokens[max(i - 2, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        return (
            len(pairs),
            sum(token in self.words for token in tokens[1:]),
            *map(float, np.log10(pairs).sum(axis=0)),
        )


def markov_text(rng, length):
    """Generate text from a Markov chain in which each word has three possible successors."""
    word_id, words = rng.randrange(60), []
    for _ in range(length):
        word_id = (7 * word_id + rng.randrange(3)) % 60
        words.append(f"Word{word_id}")
    return " ".join(words)


def test_scores_match_exact_model_with_broadcast_and_shuffle_lookups(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_TEXT_BYTES_PER_SHARD", 50_000)
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 3)
    rng = random.Random(1)
    edge_cases = [text for _, text in corpora.edge_case_documents(rng)]
    train_texts = [
        *(markov_text(rng, 100) for _ in range(100)),
        markov_text(rng, 40_000),
        *edge_cases,
    ]
    texts = [*train_texts, "unseen words only", "x" * 100_000]
    train_df = corpora.create_documents_df(
        spark, [(None, text) for text in train_texts]
    )
    model = lm_scoring.train_language_model(corpora.with_conflicting_columns(train_df))
    exact_model = ExactModel(train_texts)
    assert model.tables[0].shards > 3
    assert (model.tokens, model.distinct_tokens) == (
        exact_model.words.total(),
        len(exact_model.words),
    )
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(
            spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
        )
    )
    rows = lm_scoring.score_texts(docs_df, model).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        n_tokens, n_known, base_score, score = exact_model.score(texts[row.doc_id or 0])
        assert (row.n_tokens, row.n_known, row.base_score) == (
            n_tokens,
            n_known,
            pytest.approx(base_score),
        )
        assert row.score == pytest.approx(score, rel=0.02)
    assert Counter(
        lm_scoring.score_texts(
            docs_df.repartition(5), model, max_broadcast_bytes=0
        ).collect()
    ) == Counter(rows)


def test_next_token_probabilities_sum_to_one_after_common_rare_and_unseen_contexts(
    spark,
):
    words = [f"w{rank}" for rank in np.random.default_rng(4).zipf(1.4, 20_000)]
    model = lm_scoring.train_language_model(
        corpora.create_documents_df(spark, [(0, " ".join(words))])
    )
    bigrams = [
        " ".join(pair)
        for pair, _ in Counter(zip(words, words[1:], strict=False)).most_common()
    ]
    common = bigrams[:5]
    rare = bigrams[-40:]
    unseen = ["never seen", "w1 unseen"]
    # The empty string makes the end-of-text boundary the next token.
    next_words = [*set(words), "", "unknown"]
    contexts = [*common, *rare, *unseen]
    docs_df = corpora.create_documents_df(
        spark,
        [
            (i, f"{context} {word}")
            for i, context in enumerate(contexts)
            for word in next_words
        ],
    )
    scored_df = lm_scoring.score_texts(docs_df, model, per_token=True).selectExpr(
        "doc_id", "pow(10, token_scores[2]) AS p"
    )
    errors = {
        contexts[doc_id]: total - 1
        for doc_id, total in scored_df.groupBy("doc_id").sum("p").collect()
    }
    assert all(abs(errors[context]) < 1e-9 for context in unseen)
    assert all(abs(errors[context]) < 0.03 for context in common)
    rare_errors = np.array([errors[context] for context in rare])
    assert abs(rare_errors.mean()) < 0.03 and rare_errors.std() < 0.5 / (
        1 + ESCAPE_WEIGHT
    )


def test_stores_singleton_ngrams(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    model = lm_scoring.train_language_model(
        corpora.create_documents_df(spark, [(0, " ".join(words))])
    )
    docs_df = corpora.create_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    original, shuffled = (
        lm_scoring.score_texts(docs_df, model, per_token=True).sort("doc_id").collect()
    )
    assert min(original.token_scores) > original.base_score / original.n_tokens + 0.5
    assert shuffled.score < shuffled.base_score


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(2)
    model = lm_scoring.train_language_model(
        corpora.create_documents_df(spark, [(0, markov_text(rng, 20_000))])
    )
    held_out_text = markov_text(rng, 200)
    shuffled_text = " ".join(rng.sample(held_out_text.split(), 200))
    docs_df = corpora.create_documents_df(
        spark, [(1, held_out_text), (2, shuffled_text)]
    )
    held_out, shuffled = lm_scoring.score_texts(docs_df, model).sort("doc_id").collect()
    assert held_out.base_score == pytest.approx(shuffled.base_score)
    assert (
        held_out.score > 0.5 * held_out.base_score
        and shuffled.score < shuffled.base_score
    )


def test_filter_never_underestimates_codes_and_matches_false_positive_rate():
    keys, absent_keys = np.split(hashing.mix(np.arange(1_040_000)), [40_000])
    scale = frequency_filter.LogScale(1.05)
    counts = np.random.default_rng(3).zipf(2.0, len(keys))
    assert np.abs(scale.levels[scale.codes(counts)] / counts - 1).max() < 0.04
    bloom = frequency_filter.build_filter(keys, scale.codes(counts))
    code_errors = frequency_filter.read_codes(bloom, keys) - scale.codes(counts)
    assert (code_errors >= 0).all() and (code_errors > 0).mean() < 0.01
    false_positive_rate = (frequency_filter.read_codes(bloom, absent_keys) > 0).mean()
    assert false_positive_rate == pytest.approx(
        frequency_filter.FALSE_POSITIVE_RATE, rel=0.05
    )


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        lm_scoring.Smoothing(order=0)
