import base64
import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from tickertone.llm import bpe, vocabularies


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def codec(vocabulary) -> vocabularies.Codec:
    return vocabularies.WordEndCodec(json.loads(vocabulary.read_bytes()))


@pytest.fixture(scope="module")
def byte_level(vocabulary) -> tuple[vocabularies.Codec, Tokenizer]:
    path = vocabulary.with_name("byte_bpe_50k.json")
    return vocabularies.ByteLevelCodec(
        json.loads(path.read_bytes())
    ), Tokenizer.from_file(str(path))


def assert_same_ids(codec, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


FRAGMENTS = [
    *("<|endoftext|>", "<|startoftext|>", "<|", "</w>", "'s", "'LL"),
    *(
        "İ",
        "ΑΣ",
        "e\u0301",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "  ",
        "\n",
        "\t",
        "\x0b",
        " word",
    ),
]
TEXTS = st.lists(
    st.lists(st.text(max_size=8) | st.sampled_from(FRAGMENTS)).map("".join),
    min_size=1,
    max_size=4,
)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_token_ids_match_reference_for_arbitrary_text(codec, library, texts):
    assert_same_ids(codec, library, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_byte_level_encoding_matches_reference_and_round_trips(byte_level, texts):
    codec, reference = byte_level
    assert_same_ids(codec, reference, texts)
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == texts


def test_byte_level_decoding_matches_reference_for_incomplete_utf8(byte_level):
    codec, reference = byte_level
    rng = random.Random(3)
    id_lists = [rng.choices(range(300), k=6) for _ in range(2000)]
    assert codec.decode(pa.array(id_lists)).to_pylist() == reference.decode_batch(
        id_lists, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_token_ids_match_tiktoken(vocabulary, name):
    ranks_text = vocabulary.with_name(name).read_text()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks_text.splitlines())
    }
    pattern = vocabularies.BYTE_LEVEL_PATTERN.pattern
    reference = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(4)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [*tokens, *("".join(rng.choices(tokens, k=4)) for _ in range(10_000))]
    codec = vocabularies.ByteLevelCodec(vocabularies.definition_from_ranks(ranks_text))
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_token_ids_match_reference_for_repeats_concatenated_tokens_and_latin_characters(
    codec, library
):
    rng = random.Random(1)
    tokens = sorted(
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    )
    concatenated = ["".join(rng.choices(tokens, k=3)) for _ in range(20_000)]
    repeats = [
        unit * count
        for unit in ("a", "o", "ha", "!", ".", "-_", "😂")
        for count in range(1, 70)
    ]
    assert_same_ids(
        codec,
        library,
        [
            *tokens,
            *concatenated,
            *repeats,
            *(f"a{chr(code)}B{chr(code)}" for code in range(0x300)),
        ],
    )


def test_encodes_and_decodes_edge_case_rows_on_spark(spark, library):
    rng = random.Random(2)
    documents = [
        *corpora.edge_case_documents(rng),
        (1, corpora.random_text(rng, 50_000)),
        (2, "ab" * 50_000),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, documents)
    )
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(documents) and corpora.conflicting_columns_preserved(rows)
    for row, round_trip_row in zip(rows, bpe.round_trip(docs).collect(), strict=True):
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, bytes(round_trip_row.token_bytes)) == (
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert (
            row.decoded
            == round_trip_row.decoded
            == library.decode(ids, skip_special_tokens=False)
        )


def test_decoding_skips_null_and_unknown_ids(spark, library):
    ids_df = spark.createDataFrame(
        [([5, None, -1, 10**6, 49407],), (None,)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(ids_df).collect()] == [
        library.decode([5, 49407], False),
        "",
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"])
def test_byte_level_vocabularies_round_trip_edge_case_rows_on_spark(
    spark, vocabulary, name
):
    documents = corpora.edge_case_documents(random.Random(5))
    path = str(vocabulary.with_name(name))
    rows = bpe.decode(
        bpe.encode(corpora.create_documents_df(spark, documents), path), path
    ).collect()
    assert len(rows) == len(documents) and all(
        row.decoded == (row.text or "") for row in rows
    )


@pytest.mark.parametrize("name", [bpe.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_rejects_unsupported_vocabulary(spark, vocabulary, tmp_path, name):
    definition = json.loads(vocabulary.with_name(name).read_bytes()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / name).write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word-end"):
        bpe.encode(corpora.create_documents_df(spark, []), str(tmp_path / name))
