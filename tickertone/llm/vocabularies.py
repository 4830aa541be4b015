"""Batch pre-tokenization, encoding and decoding for the two supported types of BPE vocabulary.

A byte-level vocabulary is lossless, so decoding restores the original text. A word-end vocabulary lowercases,
drops whitespace and adds an end-of-word suffix to the last symbol of each word. Both use Arrow to split a batch
into chunks at word boundaries and deduplicate them, so Python only processes the distinct chunks.
"""

from __future__ import annotations

import base64
import json
import re
from abc import ABC, abstractmethod
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tickertone.llm import ragged
from tickertone.llm.prefix_encoder import ID_TYPE, PrefixEncoder, pack_id

# The normalizers and pre-tokenizer patterns expected for the two vocabulary types.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
BYTE_LEVEL_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files store these bytes unchanged and map all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {
    byte: 256 + i
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

_WORD_CACHE_SIZE = 300_000


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


class Codec(ABC):
    """Encodes and decodes Arrow arrays with the vocabulary of a parsed ``tokenizers`` file."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        added_vocab = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._added = {
            token: pack_id(token_id) for token, token_id in added_vocab.items()
        }
        entries = {
            token_id: self._entry(token)
            for token, token_id in (model["vocab"] | added_vocab).items()
        }
        self._entries = pa.array(
            [entries.get(token_id) for token_id in range(max(entries) + 1)]
        )
        added_pattern = (
            "|".join(map(re.escape, sorted(added_vocab, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_at_added = re.compile(f"({added_pattern})").split
        # The Latin blocks are stable across Unicode versions. Preprocess other text with the ``tokenizers`` tables.
        self._needs_library = re.compile(
            rf"[^\t-\r\x20-\x7E\xA1-ɏ]|{added_pattern}"
        ).search
        self._library = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._encode_word = lru_cache(_WORD_CACHE_SIZE)(PrefixEncoder(model).encode)

    @staticmethod
    @abstractmethod
    def handles(definition: dict) -> bool:
        """Return whether the tokenizer definition declares exactly the steps this codec implements."""

    @abstractmethod
    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable chunks, and return them with each text's offset into them."""

    @abstractmethod
    def _latin_words(self, chunk: str) -> list[str]:
        """Pre-tokenize a Latin-script chunk into words in the byte-level alphabet."""

    @abstractmethod
    def _entry(self, name: str) -> str | bytes:
        """Return the decoded value of a token."""

    @abstractmethod
    def _joined(self, entries: pa.LargeListArray) -> pa.Array:
        """Join each list of decoded tokens into a string."""

    def _encode_chunk(self, chunk: str) -> bytes:
        if not self._needs_library(chunk):
            return b"".join(map(self._encode_word, self._latin_words(chunk)))
        normalizer, ids = self._library.normalizer, []
        for part in self._split_at_added(chunk):
            if part in self._added:
                ids.append(self._added[part])
            else:
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                ids += [
                    self._encode_word(word)
                    for word, _ in self._library.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return b"".join(ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_offsets = self._chunks(texts)
        distinct = chunks.dictionary_encode()
        packed = pa.array(
            map(self._encode_chunk, distinct.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        data, offsets = ragged.flatten_bytes(packed.take(distinct.indices))
        token_offsets = offsets[chunk_offsets] // ID_TYPE.itemsize
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), data.view(ID_TYPE).astype(np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        entries = self._entries.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._entries)))
        )
        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        if entries.null_count:
            offsets = ragged.lengths_to_offsets(
                entries.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return self._joined(pa.LargeListArray.from_arrays(offsets, entries.drop_null()))


class WordEndCodec(Codec):
    """Decodes to space-separated token strings, including their end-of-word suffixes."""

    @staticmethod
    def handles(definition: dict) -> bool:
        steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (
            bool(definition["model"].get("end_of_word_suffix"))
            and (definition["normalizer"] or {}).get("normalizers")
            == _WORD_END_NORMALIZERS
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and steps[0]["pattern"] == {"Regex": _WORD_END_PATTERN.pattern}
            and not (
                steps[1]["add_prefix_space"]
                or steps[1]["use_regex"]
                or definition["decoder"]
            )
            and not any(token["normalized"] for token in definition["added_tokens"])
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        chunks = pc.ascii_split_whitespace(texts)
        return chunks.flatten(), chunks.offsets.to_numpy()

    def _latin_words(self, chunk: str) -> list[str]:
        words = _WORD_END_PATTERN.findall(chunk.lower())
        return (
            words
            if chunk.isascii()
            else [_bytes_to_unicode(word.encode()) for word in words]
        )

    def _entry(self, name: str) -> str:
        return name

    def _joined(self, entries: pa.LargeListArray) -> pa.Array:
        return pc.binary_join(entries, " ")


class ByteLevelCodec(Codec):
    """Decodes to the original text, with a replacement character for incomplete UTF-8 sequences."""

    @staticmethod
    def handles(definition: dict) -> bool:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        return (
            pre_tokenizer.get("type")
            == (definition["decoder"] or {}).get("type")
            == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not (
                definition["normalizer"]
                or definition["model"].get("end_of_word_suffix")
            )
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = ragged.flatten_bytes(texts)
        # A space after a visible ASCII character always starts a new word.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return ragged.to_binary_array(data, boundaries).cast(
            pa.large_string()
        ), np.searchsorted(boundaries, offsets)

    def _latin_words(self, chunk: str) -> list[str]:
        return [
            _bytes_to_unicode(word.encode())
            for word in BYTE_LEVEL_PATTERN.findall(chunk)
        ]

    def _entry(self, name: str) -> bytes:
        return (
            name.encode()
            if name in self._added
            else name.translate(_CHAR_TO_BYTE).encode("latin-1")
        )

    def _joined(self, entries: pa.LargeListArray) -> pa.Array:
        texts = pc.binary_join(entries, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def detect_codec_class(definition: dict) -> type[Codec]:
    """Return the codec class for a parsed ``tokenizers`` file. Raise on unsupported steps to avoid incorrect ids."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(re.search(r"\s", token["content"]) for token in added_tokens)
    )
    for codec_class in (WordEndCodec, ByteLevelCodec):
        if is_plain_bpe and codec_class.handles(definition):
            return codec_class
    raise ValueError(
        "Only plain byte-level and lower-casing word-end vocabularies are supported"
    )


def definition_from_ranks(content: str) -> dict:
    """Build a byte-level tokenizer definition from a ``tiktoken`` file with one Base64 token and rank per line.

    The format does not list merges, so every split of a token into two vocabulary tokens is a candidate merge. The
    encoder keeps the only split that can apply. Pre-tokenization uses ``BYTE_LEVEL_PATTERN``.
    """
    rows = (line.split(" ") for line in content.splitlines() if line)
    ranks = {
        _bytes_to_unicode(base64.b64decode(token)): int(rank) for token, rank in rows
    }
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    template = Tokenizer(models.BPE())
    template.pre_tokenizer, template.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    definition = json.loads(template.to_str())
    definition["model"] |= {
        "vocab": ranks,
        "merges": [split for split in splits if ranks.keys() >= set(split)],
    }
    return definition
