import math
import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import corpora
from tickertone.llm import packing, training_tokens

END_OF_TEXT = 50256
needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def create_tokens_df(spark, documents):
    ids, tokens = zip(*documents, strict=True)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "token_ids": pa.array(tokens, pa.list_(pa.int32())),
    }
    return spark.createDataFrame(pa.table(columns))


def expected_documents(texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return Counter(
        (i, (*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT))
        for i, text in texts
    )


def unpack_sequences(sequences):
    """Reconstruct each document's ID and tokens, asserting that pieces and padding exactly fill each sequence."""
    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        position = 0
        for piece in row.pieces:
            assert (
                piece.sequence_offset == position
                and piece.token_start not in pieces_by_doc[piece[:2]]
            )
            pieces_by_doc[piece[:2]][piece.token_start] = row.token_ids[
                position : position + piece.n_tokens
            ]
            position += piece.n_tokens
        assert position == row.n_tokens and len(row.token_ids) == row.capacity
        assert set(row.token_ids[position:]) <= {END_OF_TEXT}
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    return Counter(
        (key[0], tuple(token for start in sorted(pieces) for token in pieces[start]))
        for key, pieces in pieces_by_doc.items()
    )


def get_packing_layout(sequences):
    return [
        (row.capacity, [piece.n_tokens for piece in row.pieces])
        for row in sorted(sequences)
    ]


def cheapest_capacity(n_tokens, costs):
    return min((capacity for capacity in costs if capacity >= n_tokens), key=costs.get)


def naive_best_fit(sizes, costs):
    """Pack pieces with best-fit decreasing, scanning every open sequence for each piece."""
    sizes, bins = sorted(sizes, reverse=True), []
    for i, size in enumerate(sizes):
        free_space = [capacity - sum(piece_sizes) for capacity, piece_sizes in bins]
        if candidates := [
            (free, bin_index)
            for bin_index, free in enumerate(free_space)
            if free >= size
        ]:
            bins[min(candidates)[1]][1].append(size)
            continue
        overflow = max(
            0,
            sum(sizes[i + 1 :]) - sum(free for free in free_space if free >= sizes[-1]),
        )
        expected_load = {
            n: min(n, size + overflow) if n - size >= sizes[-1] else size
            for n in costs
            if n >= size
        }
        bins.append(
            (
                min(
                    expected_load,
                    key=lambda capacity: costs[capacity] / expected_load[capacity],
                ),
                [size],
            )
        )
    return [
        (cheapest_capacity(sum(piece_sizes), costs), piece_sizes)
        for _, piece_sizes in bins
    ]


def brute_force_min_cost(sizes, costs):
    """Return the minimum cost over all assignments of pieces to sequences."""

    @cache
    def min_cost(piece_index, loads):
        if piece_index == len(sizes):
            return sum(costs[cheapest_capacity(load, costs)] for load in loads)
        options = [
            (*loads[:i], load + sizes[piece_index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            (
                min_cost(piece_index + 1, tuple(sorted(option)))
                if max(option) <= max(costs)
                else math.inf
            )
            for option in options
        )

    return min_cost(0, ())


def test_documents_pack_densely_and_round_trip_with_duplicate_and_null_ids(spark):
    rng = random.Random(1)
    lengths = [(doc_id, int(rng.lognormvariate(5.5, 1)) + 1) for doc_id in range(3000)]
    lengths += [(-1, 8192), (-2, 8193), (-3, 1_000_000)]
    unique_docs = [
        (doc_id, tuple(range(doc_id, doc_id + length))) for doc_id, length in lengths
    ]
    edge_cases = [
        (None, (1, 2)),
        (None, (3,) * 9000),
        (-7, (4,) * 9000),
        (-7, (5,) * 9000),
        *[(-6, (6,) * 100)] * 700,
    ]
    docs_df = corpora.with_conflicting_columns(
        create_tokens_df(
            spark, [*unique_docs, *edge_cases, (-4, ()), (-5, None), (-8, (None, 1))]
        )
    )
    sequences = packing.pack_sequences(
        docs_df, END_OF_TEXT, tokens_per_shard=600_000
    ).collect()
    assert unpack_sequences(sequences) == Counter(
        [*unique_docs, *edge_cases, (-8, (END_OF_TEXT, 1))]
    )
    assert all(
        row.capacity == min(n for n in packing.SEQUENCE_LENGTHS if n >= row.n_tokens)
        for row in sequences
    )
    assert all(
        piece.token_start % 8192 == 0 for row in sequences for piece in row.pieces
    )
    assert sum(row.n_tokens for row in sequences) > 0.99 * sum(
        row.capacity for row in sequences
    )


def test_result_is_independent_of_row_order_and_partitioning(spark):
    documents = [(doc_id, [doc_id] * (doc_id % 23)) for doc_id in range(500)]
    baseline_rows, repartitioned_rows = (
        sorted(
            packing.pack_sequences(docs_df, 0, [8, 16], tokens_per_shard=1000).collect()
        )
        for docs_df in (
            create_tokens_df(spark, documents),
            create_tokens_df(spark, documents[::-1]).repartition(5),
        )
    )
    assert baseline_rows == repartitioned_rows


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        ({4: 5, 10: 10}, [(10, [7, 3]), (10, [6, 3]), (4, [3])]),
        ({4: 2, 10: 10}, [(10, [7, 3]), (10, [6, 3]), (4, [3])]),
        ({7: 7, 22: 11}, [(22, [7, 6, 3, 3, 3])]),
        ({7: 7, 22: 30}, [(7, [7]), (7, [6]), (7, [3, 3]), (7, [3])]),
    ],
)
def test_selects_sequence_lengths_by_cost(spark, costs, expected):
    docs_df = create_tokens_df(
        spark, [(doc_id, [1] * size) for doc_id, size in enumerate([3, 6, 3, 7, 3])]
    )
    assert (
        get_packing_layout(
            packing.pack_sequences(docs_df, 0, list(costs), costs.get).collect()
        )
        == expected
    )


def test_small_input_packing_matches_naive_best_fit_and_is_near_optimal():
    rng = random.Random(2)
    costs = {length: length + 3 for length in (8, 16, 32)}
    ratios = []
    for _ in range(300):
        sizes = sorted(
            (rng.randint(1, 32) for _ in range(rng.randint(1, 8))), reverse=True
        )
        sequences = {}
        for size, sequence_id, capacity, _ in zip(
            sizes, *packing._pack_best_fit(sizes, costs), strict=True
        ):
            sequences.setdefault(sequence_id, (capacity, []))[1].append(size)
        assert list(sequences.values()) == naive_best_fit(sizes, costs)
        ratios.append(
            sum(costs[capacity] for capacity, _ in sequences.values())
            / brute_force_min_cost(sizes, costs)
        )
    # Best-fit decreasing has a known worst-case approximation ratio of 3/2.
    assert min(ratios) == 1 and max(ratios) <= 1.5 and sum(ratios) / len(ratios) < 1.02


@needs_vocabulary
def test_pack_texts_tokenizes_and_appends_end_of_text_token(spark):
    rng = random.Random(3)
    documents = [
        *corpora.edge_case_documents(rng),
        (1, "<|endoftext|>"),
        (2, corpora.random_text(rng, 30_000)),
    ]
    sequences_df = packing.pack_texts(
        corpora.with_conflicting_columns(corpora.create_documents_df(spark, documents)),
        capacities=[64, 128],
    )
    assert unpack_sequences(sequences_df.collect()) == expected_documents(documents)


@needs_vocabulary
@pytest.mark.parametrize("unit", ["a", " ", "\n", "日"])
def test_encodes_long_character_runs_losslessly(unit):
    ranks = Path(
        os.environ["TOKENIZER_DIR"], training_tokens.DEFAULT_VOCABULARY
    ).read_text()
    encoding = training_tokens._load_encoding(ranks)
    text = f"before {unit * 1_200_000} after"
    assert (
        encoding.decode(
            memoryview(training_tokens._encode(encoding, text)).cast("I").tolist()
        )
        == text
    )
