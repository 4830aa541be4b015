"""Exact byte-pair encoding of a single word by dynamic programming over its prefixes.

Dropping the last token of a word's encoding leaves the encoding of the remaining prefix, and a token
sequence is a valid encoding if and only if every adjacent pair is. So of all the tokens that end at a
position, found with an Aho-Corasick automaton, exactly one is compatible with the last token
of the preceding prefix. Storing that token for every prefix and backtracking gives
the ids in linear time (van Antwerpen and Neubeck, *So many tokens, so little time*, 2024).
"""

from __future__ import annotations

import math

import numpy as np
from ahocorasick import Automaton

ID_TYPE = np.dtype("<u4")

# Code point offset for end-of-word symbols, so that the automaton treats them as distinct characters.
_WORD_END_SHIFT = 512


def pack_id(token_id: int) -> bytes:
    """Serialise a token id in the ``ID_TYPE`` layout."""
    return token_id.to_bytes(ID_TYPE.itemsize, "little")


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)


class PrefixEncoder:
    """Encodes words using a BPE model's ``vocab`` and ``merges``.

    Tokens are indexed in creation order: single symbols first, then merges by rank.
    """

    def __init__(self, model: dict) -> None:
        suffix = self._suffix = model.get("end_of_word_suffix")
        patterns = {
            name: (
                _mark_word_end(name.removesuffix(suffix))
                if suffix and name.endswith(suffix)
                else name
            )
            for name in model["vocab"]
        }
        names = [name for name in patterns if len(patterns[name]) == 1]
        if len(names) != (512 if suffix else 256):
            raise ValueError(
                "The vocabulary must hold every byte, also with the word-end mark if it has one"
            )
        self._parts: list[tuple[int, int] | None] = [None] * len(names)
        self._merges_after: list[dict[int, int]] = [{} for _ in names]
        token_by_name = {name: token for token, name in enumerate(names)}
        for merge in model["merges"]:
            left_name, right_name = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = token_by_name.get(left_name)
            right = token_by_name.get(right_name)
            # A merge is unreachable if an earlier merge always consumes the symbols at its boundary first.
            if left is not None and right is not None and self._compatible(left, right):
                token_by_name[left_name + right_name] = self._merges_after[left][
                    right
                ] = len(names)
                names.append(left_name + right_name)
                self._parts.append((left, right))
                self._merges_after.append({})
        self._lengths = [len(patterns[name]) for name in names]
        self._ids = [pack_id(model["vocab"][name]) for name in names]
        self._suffixes = Automaton()
        for token, name in enumerate(names):
            self._suffixes.add_word(patterns[name], token)
        self._suffixes.make_automaton()

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens.

        Their merges are undone in reverse rank order. At no step may the two parts adjacent to
        the token boundary have a merge that takes priority over the one just undone.
        """
        merges_after = self._merges_after
        parts = self._parts
        rank_limit = math.inf
        while merges_after[left].get(right, rank_limit) >= rank_limit:
            if left > right:
                if not parts[left]:
                    return True
                rank_limit, left = left, parts[left][1]
            elif not parts[right]:
                return True
            else:
                # Equal-rank merges apply left to right, and the boundary is to the left of this one.
                rank_limit, right = right + 1, parts[right][0]
        return False

    def encode(self, symbols: str) -> bytes:
        """Encode a word of byte-level characters into packed token ids."""
        lengths = self._lengths
        compatible = self._compatible
        last_tokens, prefix_end = [], -1
        for end, token in self._suffixes.iter(
            _mark_word_end(symbols) if self._suffix else symbols
        ):
            if end > prefix_end and (
                (prev := end - lengths[token]) < 0
                or compatible(last_tokens[prev], token)
            ):
                last_tokens.append(token)
                prefix_end = end
        ids = []
        while prefix_end >= 0:
            token = last_tokens[prefix_end]
            ids.append(self._ids[token])
            prefix_end -= lengths[token]
        ids.reverse()
        return b"".join(ids)
