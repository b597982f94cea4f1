"""Byte-level BPE tokenization: pre-tokenize texts into words and apply the merge rules."""

import heapq
import json
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm import texts
from spokehouse.llm.arrays import RaggedArray

# Contraction suffixes, each split off as a separate word together with its leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to themselves in tokenizer files. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Words up to this length use the vectorized path, which applies one merge per word per iteration.
_SHORT_WORD_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the byte sequences of ``tokens`` and the merge rules, ordered by rank.

    Each rule maps an id pair in ``pairs``, packed as left * 2**32 + right, to the id in ``merged``.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    special_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a ``tokenizers`` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        vocab = spec["model"]["vocab"]
        special = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if i not in special
        }
        id_to_bytes |= special
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        return cls(
            RaggedArray.from_binary(
                pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)])
            ),
            np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int64,
            ),
            np.array(list(special), np.int64),
            np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            np.array([vocab[left + right] for left, right in merges], np.int64),
        )

    @cached_property
    def special_tokens(self) -> dict[bytes, int]:
        return {
            self.tokens[token_id].tobytes(): token_id
            for token_id in self.special_ids.tolist()
        }

    def parts(self, block: RaggedArray) -> Iterable[RaggedArray]:
        """Split the block into chunks without changing how it is pre-tokenized."""
        if any(re.search(rb"\s", token) for token in self.special_tokens):
            return [block]
        return texts.parts(block, texts.LARGE_BLOCK_BYTES)

    def split(self, block: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        """Return all words and each text's offset into them. A special token counts as one word."""
        data = block.values
        special_spans = self._special_spans(block)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        boundaries = np.searchsorted(
            char_offsets, np.union1d(block.offsets, special_spans)
        )
        is_word_start = _mark_word_starts(
            texts.decode_code_points(block).values, boundaries
        )
        for start, end in np.searchsorted(char_offsets, special_spans):
            is_word_start[start + 1 : end] = False
        words = RaggedArray(data, char_offsets[is_word_start])
        return words.to_binary(), np.searchsorted(words.starts, block.offsets)

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode each word as token ids, merging the lowest rank first and the leftmost on ties."""
        is_short = words.lengths <= _SHORT_WORD_BYTES
        short_ids = self._merge_side_by_side(words.take(np.flatnonzero(is_short)))
        long_ids = [
            self._merge_by_heap(words[row]) for row in np.flatnonzero(~is_short)
        ]
        return short_ids.interleave(
            is_short, RaggedArray.from_lists(pa.array(long_ids, pa.list_(pa.int32())))
        )

    def spell(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes, skipping unknown ids."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        tokens = self.tokens.to_binary().take(ids.values.astype(np.int32))
        return RaggedArray.from_binary(tokens).joined(ids.offsets)

    def _special_spans(self, block: RaggedArray) -> np.ndarray:
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        data = block.values.tobytes()
        text_bounds = zip(block.starts.tolist(), block.ends.tolist())
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    @cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_side_by_side(self, words: RaggedArray) -> RaggedArray:
        no_merge_rank = len(self.pairs)
        position_mask = (1 << 32) - 1

        def get_ranks(pos: np.ndarray) -> np.ndarray:
            return self._rank_index.get_indexer(ids[pos] << 32 | ids[next_pos[pos]]) % (
                no_merge_rank + 1
            )

        # Each word is a linked list of ids terminated by the sentinel -1, which never merges.
        ids = np.insert(self.byte_ids[words.values], words.ends, -1)
        result = RaggedArray.of_lengths(ids, words.lengths + 1)
        active = np.arange(len(ids))
        lengths = result.lengths
        prev_pos = active - 1
        next_pos = np.minimum(active + 1, len(ids) - 1)
        priorities = get_ranks(active) << 32 | active
        while len(active):
            best = np.minimum.reduceat(priorities[active], np.cumsum(lengths) - lengths)
            can_merge = best >> 32 < no_merge_rank
            left = best[can_merge] & position_mask
            right = next_pos[left]
            ids[left], ids[right] = self.merged[best[can_merge] >> 32], -2
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (left, prev_pos[left][left > 0]):
                priorities[changed] = get_ranks(changed) << 32 | changed
            active = active[np.repeat(can_merge, lengths) & (ids[active] != -2)]
            lengths = lengths[can_merge] - 1
        return RaggedArray(ids.astype(np.int32), result.offsets).where(ids >= 0)

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        ids = [-1, *self.byte_ids[word].tolist(), -1]
        heap = []
        prev_pos = array("i", range(-1, len(ids)))
        next_pos = array("i", range(1, len(ids) + 1))
        for pos in range(1, len(ids) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == get_rank(pos):
                right = next_pos[pos]
                ids[pos], ids[right] = int(self.merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in ids if token_id >= 0]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )


@cache
def _build_char_class_table() -> np.ndarray:
    characters = texts.all_characters()
    char_classes = np.full(texts.N_CODE_POINTS, _OTHER, np.uint8)
    char_classes[texts.to_numpy_mask(pc.utf8_is_alpha(characters))] = _LETTER
    char_classes[texts.to_numpy_mask(pc.utf8_is_numeric(characters))] = _NUMBER
    char_classes[texts.to_numpy_mask(pc.utf8_is_space(characters))] = _SPACE
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    char_classes[0x1C:0x20] = _OTHER
    return char_classes


def _mark_word_starts(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    r"""Return a mask of word starts, plus the end of the input. Words never cross ``boundaries``.

    This is a vectorized equivalent of matching the following regex:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
    """
    char_classes = _build_char_class_table()[code_points]
    is_start = np.zeros(len(code_points) + 1, bool)
    is_space = char_classes == _SPACE
    is_start[boundaries] = True
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_start[1:-1]
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    chars_to_boundary = (
        boundaries[np.searchsorted(boundaries, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[chars_to_boundary > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
