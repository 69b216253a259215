"""Batch tokenization using a ``tokenizers`` definition file."""

import json
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from instep.llm.arrays import (
    byte_lengths,
    join_utf8,
    lengths_to_offsets,
    ranges,
    split_words,
    text_batch_slices,
)

# A tokenizer pipeline that drops whitespace, lowercases, and never merges letters with punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A simple word is Latin-1 letters followed by punctuation. The pipeline above only lowercases it
# and splits it into those two parts.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")

_PORTION_BYTES = 1 << 18
_PARTS_PER_CALL = 256

# The concatenated token ids of several texts, and each text's offset into them.
_Encoded = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Batch encoder that matches the tokenizer's ``encode`` with ``add_special_tokens=False``.

    If the tokenizer processes words independently, each distinct word is encoded once per call
    rather than once per occurrence, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        word_suffix = config["model"].get("end_of_word_suffix")
        self._reads_words = (
            bool(word_suffix)
            and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(
                _is_safe_special_token(token["content"])
                for token in config["added_tokens"]
            )
        )
        if self._reads_words:
            self._merger = Tokenizer(self._tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._merger.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), byte_level]
            )
            vocab = config["model"]["vocab"]
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocab.items() if token.endswith(word_suffix)]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each non-null text, in order."""
        if not self._reads_words:
            ids, offsets = self._encode_each(texts)
            yield from np.split(ids, offsets[1:-1])
            return
        words, word_counts = split_words(texts)
        words = words.dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        starts, lengths = offsets[:-1], np.diff(offsets)
        for codes in np.split(
            words.indices.to_numpy(), lengths_to_offsets(word_counts)[1:-1]
        ):
            yield ids[ranges(starts[codes], lengths[codes])]

    def _encode_each(self, texts: pa.Array) -> _Encoded:
        ids, lengths = [np.empty(0, np.uint32)], []
        for batch_slice in text_batch_slices(texts, _PORTION_BYTES):
            batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), np.uint32
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _merge_each(self, pre_tokens: pa.Array) -> _Encoded:
        """Encode pre-tokens with BPE merges only. Each non-empty one has one end-of-word token."""
        ids = [np.empty(0, np.uint32)]
        for offset in range(0, len(pre_tokens), _PARTS_PER_CALL):
            joined = join_utf8(
                pre_tokens[offset : offset + _PARTS_PER_CALL], " "
            ).decode()
            ids.append(
                np.array(self._merger.encode_batch_fast([joined])[0].ids, np.uint32)
            )
        ids = np.concatenate(ids)
        ends = np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1])
        return ids, ends[lengths_to_offsets(byte_lengths(pre_tokens) > 0)]

    def _encode_words(self, words: pa.Array) -> _Encoded:
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        is_simple = byte_lengths(letters) + byte_lengths(punctuation) == byte_lengths(
            words
        )
        part_arrays = [
            pc.utf8_lower(letters.filter(is_simple)),
            punctuation.filter(is_simple),
        ]
        parts = pa.concat_arrays(part_arrays).dictionary_encode()
        part_ids, part_offsets = self._merge_each(parts.dictionary)
        fallback_ids, fallback_offsets = self._encode_each(words.filter(~is_simple))

        starts, lengths = np.zeros((2, len(words), 2), np.int64)
        codes = parts.indices.to_numpy().reshape(2, -1).T
        starts[is_simple], lengths[is_simple] = (
            part_offsets[codes],
            np.diff(part_offsets)[codes],
        )
        starts[~is_simple, 0] = fallback_offsets[:-1] + len(part_ids)
        lengths[~is_simple, 0] = np.diff(fallback_offsets)
        ids = np.concatenate([part_ids, fallback_ids])[
            ranges(starts.ravel(), lengths.ravel())
        ]
        return ids, lengths_to_offsets(lengths.sum(axis=1))


def _is_safe_special_token(token: str) -> bool:
    return len(token.split()) == 1 and bool(token.lstrip(_LETTERS).rstrip(_PUNCTUATION))
