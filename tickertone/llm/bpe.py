"""Exact byte-pair encoding and decoding of whole texts.

The vocabulary is broadcast, so no shuffle is needed. Each Python worker uses it to build one
:class:`~tickertone.llm.vocabularies.Codec`, which encodes words with the dynamic programming algorithm
in :mod:`~tickertone.llm.prefix_encoder`.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import batches, ragged
from tickertone.llm.prefix_encoder import ID_TYPE
from tickertone.llm.texts import readable_text
from tickertone.llm.vocabularies import Codec, detect_codec_class, definition_from_ranks
from tickertone.sources import files

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_VOCABULARY_BYTES = 64 << 20

_SLICE_BYTES = 4 << 20


@lru_cache(1)
def _get_worker_codec(definition: str) -> Codec:
    """Return this Python worker's cached codec, whose tables and word cache are reused across tasks."""
    parsed = json.loads(definition)
    return detect_codec_class(parsed)(parsed)


def _read_vocabulary(spark: SparkSession, path: str | None) -> str:
    """Read and validate a vocabulary, and return it in the ``tokenizers`` JSON format."""
    path = str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    content = (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    if content is None:
        raise FileNotFoundError(path)
    definition = (
        json.dumps(definition_from_ranks(content))
        if path.endswith(".tiktoken")
        else content
    )
    if len(definition) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    detect_codec_class(json.loads(definition))
    return definition


def _with_codec(
    docs: DataFrame,
    path: str | None,
    source: Column,
    function: Callable[[Codec, pa.Array], batches.Columns],
    schema: str,
) -> DataFrame:
    definition = docs.sparkSession.sparkContext.broadcast(
        _read_vocabulary(docs.sparkSession, path)
    )
    return batches.with_computed_columns(
        docs,
        source,
        lambda values: function(_get_worker_codec(definition.value), values),
        schema,
        _SLICE_BYTES,
    )


def _encode_and_decode(codec: Codec, texts: pa.Array) -> batches.Columns:
    token_ids = codec.encode(texts)
    data = token_ids.flatten().to_numpy().astype(ID_TYPE).view(np.uint8)
    offsets = token_ids.offsets.to_numpy().astype(np.int64) * ID_TYPE.itemsize
    return ragged.to_binary_array(data, offsets), codec.decode(token_ids)


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``token_ids`` for each text, without truncating it or adding special tokens that it does not contain.

    Null text yields no tokens, duplicate rows are each encoded, and an empty table stays empty.
    Runtime is linear in the length of a text or word.
    ``vocabulary`` is a ``tokenizers`` file or a ``.tiktoken`` rank file, at a local path or a URL that Spark
    can read. It defaults to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    return _with_codec(
        docs,
        vocabulary,
        readable_text(),
        lambda codec, texts: [codec.encode(texts)],
        "token_ids array<int>",
    )


def decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. A null list yields an empty string; null or unknown ids are skipped.

    A byte-level vocabulary restores the text exactly. An end-of-word vocabulary yields its entries joined by spaces.
    """
    return _with_codec(
        docs,
        vocabulary,
        F.col("token_ids"),
        lambda codec, ids: [codec.decode(ids)],
        "decoded string",
    )


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode in one pass, adding ``decoded`` and ``token_bytes``.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit integers, matching the training shard format.
    """
    return _with_codec(
        docs,
        vocabulary,
        readable_text(),
        _encode_and_decode,
        "token_bytes binary, decoded string",
    )
