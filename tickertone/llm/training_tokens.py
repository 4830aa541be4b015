"""Tokenize training text with byte-level BPE, which preserves case and whitespace, and append an EOS token.

Only token ids are needed, so this uses ``tiktoken``. :mod:`~tickertone.llm.bpe` gives the same ids at twice the cost.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tickertone.llm import batches, bpe
from tickertone.llm.prefix_encoder import pack_id
from tickertone.llm.texts import readable_text
from tickertone.llm.vocabularies import BYTE_LEVEL_PATTERN
from tickertone.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenizer regex overflows its stack on very long runs, so encode long texts in chunks, split before a space.
_CHUNK_CHARACTERS = 1 << 16
_CHUNK_PATTERN = re.compile(
    rf".{{1,{_CHUNK_CHARACTERS}}}(?:\Z|(?<=\S)(?= ))|.{{{_CHUNK_CHARACTERS}}}",
    re.DOTALL,
)


def _parse_ranks(content: str) -> dict[bytes, int]:
    rows = (line.split(" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in rows}


@lru_cache(1)
def _load_encoding(content: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "",
        pat_str=BYTE_LEVEL_PATTERN.pattern,
        mergeable_ranks=_parse_ranks(content),
        special_tokens={},
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    chunks = _CHUNK_PATTERN.findall(text) if len(text) > _CHUNK_CHARACTERS else [text]
    return b"".join(
        encoding.encode_to_numpy(chunk, disallowed_special=()).tobytes()
        for chunk in chunks
    )


def with_token_bytes(
    docs: DataFrame, vocabulary: str | None = None
) -> tuple[DataFrame, int]:
    """Return the documents with ``token_bytes`` (token ids as little-endian 32-bit integers), and the EOS token id.

    ``vocabulary`` is the path to a ``.tiktoken`` ranks file. It defaults to ``DEFAULT_VOCABULARY`` in the directory
    set by the ``TOKENIZER_DIR`` environment variable. The EOS id is one above the highest rank, so no input text can
    produce it. It is appended to every text and is the only token of a null or empty one. A run of 65,536 characters
    without a space forces a token boundary.
    """
    spark = docs.sparkSession
    path = str(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    content = (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="ascii")
    )
    if not content or len(content) > bpe.MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is missing, empty or too large to broadcast")
    eos_id = max(_parse_ranks(content).values()) + 1
    broadcast_vocab = spark.sparkContext.broadcast(content)

    def encode(texts: pa.Array) -> batches.Columns:
        encoding = _load_encoding(broadcast_vocab.value)
        return [
            [_encode(encoding, text) + pack_id(eos_id) for text in texts.to_pylist()]
        ]

    return (
        batches.with_computed_columns(
            docs, readable_text(), encode, "token_bytes binary"
        ),
        eos_id,
    )
