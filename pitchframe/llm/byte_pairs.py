"""Vectorised byte-level BPE using rank-synchronous merging of ragged arrays.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges
the lowest-ranked pair of every pre-token simultaneously, and pre-tokens with no mergeable pair
leave the active set. The remaining symbols are the tokens.

A token cannot span two adjacent bytes that no merge rule joins. Pre-tokens are first split into
fragments at those positions, to avoid rescanning a very long pre-token for every rank it contains.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from pitchframe.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    ragged_arange,
    run_start_mask,
)
from pitchframe.llm.words import classify_characters

_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Ranks are unsigned, so the -1 from a failed lookup wraps and sorts after every valid rank.
_NO_PAIR = np.iinfo(np.uint32).max
_STALE_PAIR = _NO_PAIR - 1


@dataclass(frozen=True)
class BytePairModel:
    """Byte-level BPE model that produces the same token ids as the ``tokenizers`` library."""

    size: int
    byte_ids: np.ndarray
    pairs_by_rank: pd.Index
    merged_ids: np.ndarray
    joinable: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> BytePairModel:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if not plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        size = max([*vocab.values(), *special_ids.values()]) + 1
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        symbol_to_byte = {
            symbol: byte for byte, symbol in enumerate(_byte_to_unicode_table())
        }
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable[symbol_to_byte[left[-1]], symbol_to_byte[right[0]]] = True
        return cls(
            size,
            np.array([vocab[symbol] for symbol in symbol_to_byte], np.int32),
            pd.Index(
                [vocab[left] * (size + 1) + vocab[right] for left, right in merges]
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            joinable,
            special_ids,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, tokens = self._tokenize(texts)
        return pre_tokens.with_values(tokens.lengths[pre_tokens.values]).sums()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        pre_tokens, tokens = self._tokenize(texts)
        return pre_tokens.expand(tokens)

    def _tokenize(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's pre-token ids and a lookup table from pre-token id to token ids."""
        utf8 = RaggedArray.of_bytes(texts)
        boundaries = _find_pre_token_boundaries(utf8, self._special_spans(utf8))
        dict_encoded = pc.dictionary_encode(
            RaggedArray(utf8.values, boundaries).to_binary()
        )
        special_tokens = pa.array(list(self.special_ids), pa.binary())
        special_indices = (
            pc.index_in(dict_encoded.dictionary, special_tokens)
            .fill_null(-1)
            .to_numpy()
        )
        special_ids = np.array(list(self.special_ids.values()), np.int32)
        merged = self._merge_in_fragments(RaggedArray.of_bytes(dict_encoded.dictionary))
        tokens = RaggedArray.stack(
            [RaggedArray(special_ids, np.arange(len(special_tokens) + 1)), merged]
        )
        pre_token_ids = np.arange(len(merged)) + len(special_tokens)
        pre_token_ids = np.where(special_indices < 0, pre_token_ids, special_indices)[
            dict_encoded.indices.to_numpy()
        ]
        return (
            RaggedArray(pre_token_ids, np.searchsorted(boundaries, utf8.offsets)),
            tokens,
        )

    def _merge_in_fragments(self, pre_tokens: RaggedArray) -> RaggedArray:
        """Tokenise each pre-token by merging its fragments separately and concatenating them."""
        data = pre_tokens.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[pre_tokens.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        tokens = self._merge(RaggedArray(data, boundaries))
        return RaggedArray(
            tokens.values,
            tokens.offsets[np.searchsorted(boundaries, pre_tokens.offsets)],
        )

    def _merge(self, fragments: RaggedArray) -> RaggedArray:
        """Apply BPE merges until none remain and return each fragment's token ids."""
        # End each fragment with an out-of-vocabulary sentinel so that no pair spans two fragments.
        sentinel = self.size
        symbols = np.insert(
            self.byte_ids[fragments.values], fragments.offsets[1:], sentinel
        )
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active = np.arange(len(fragments))
        finished = [RaggedArray(symbols[:0], lengths_to_offsets(active[:0]))]
        order = [active[:0]]
        while len(active):
            ends = np.flatnonzero(symbols == sentinel) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            is_done = min_ranks == _NO_PAIR
            min_ranks = np.repeat(min_ranks, lengths)
            keep_mask = min_ranks != _NO_PAIR

            done_symbols = symbols[~keep_mask]
            finished.append(
                RaggedArray(
                    done_symbols[done_symbols != sentinel],
                    lengths_to_offsets(lengths[is_done] - 1),
                )
            )
            order.append(active[is_done])
            active = active[~is_done]

            merge_sites = _drop_overlapping_sites(
                np.flatnonzero((ranks == min_ranks) & keep_mask)
            )
            symbols[merge_sites] = self.merged_ids[ranks[merge_sites]]
            ranks[merge_sites] = _STALE_PAIR
            keep_mask[merge_sites + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            merge_sites = np.flatnonzero(ranks == _STALE_PAIR)
            for pair_starts in (merge_sites - 1, merge_sites):
                ranks[pair_starts] = self._ranks(
                    symbols[pair_starts], symbols[pair_starts + 1]
                )
        return RaggedArray.stack(finished).take(np.argsort(np.concatenate(order)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * (self.size + 1) + right
        return self.pairs_by_rank.get_indexer(pair_keys).astype(np.uint32)

    def _special_spans(self, utf8: RaggedArray) -> np.ndarray:
        """Return the (start, end) offsets of special tokens, using leftmost-longest matching."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        data = utf8.values.tobytes()
        spans = []
        if any(token in data for token in longest_first):
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(utf8.offsets.tolist()):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and not any(model.get(name) for name in unsupported_model_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_options
        )
    )


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to its vocabulary symbol: itself if printable, else one from U+0100 onwards."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 0xFF))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _drop_overlapping_sites(merge_sites: np.ndarray) -> np.ndarray:
    """Keep every other merge site in a run of adjacent ones (as in "aaaa"), from the left."""
    indices = np.arange(len(merge_sites))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(merge_sites - indices), indices, 0)
    )
    return merge_sites[(indices - run_start) & 1 == 0]


def _classify_character(character: str) -> int:
    """Classify a character via ``tokenizers``, whose Unicode tables may be newer than Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_pre_token_boundaries(
    utf8: RaggedArray, special_spans: np.ndarray
) -> np.ndarray:
    """Return the start offset of each pre-token, followed by the end offset of the last one.

    A pre-token is a special token, a contraction or a run of one character class. The last
    whitespace character before a word joins the word if it is a space, and is otherwise its own
    pre-token.
    """
    data = utf8.values
    char_classes = classify_characters(data, _classify_character)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[utf8.offsets] = is_hard_boundary[special_spans] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    whitespace_ends = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
    )
    is_space = data[whitespace_ends] == ord(" ")
    is_boundary[whitespace_ends[is_space] + 1] = False
    while (is_continuation_byte := data[whitespace_ends] & 0xC0 == 0x80).any():
        whitespace_ends -= is_continuation_byte
    is_boundary[whitespace_ends] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    starts, ends = special_spans.T
    is_boundary[ragged_arange(starts + 1, ends - starts - 1).values] = False
    return np.flatnonzero(is_boundary)
