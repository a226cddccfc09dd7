"""Encode text as token ids using a ``tokenizers`` definition."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from payglass.llm.frames import iter_text_batches

# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points with the same category in all recent Unicode versions: Latin, Greek, Cyrillic, punctuation, kana, Han
# and Hangul.
STABLE_RANGES = (
    (0x0, 0x52F),
    (0x1E00, 0x20BF),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)

# Lookup table of the bytes that never start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)

# Delimiter for words encoded in one call. It is outside the stable ranges, so fast-path text never contains it.
_WORD_END, _WORD_END_ID = "\uffff", 2**32 - 1
_BYTES_PER_BATCH = 2 << 20


class Encoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    For a plain byte-level BPE, tiktoken computes the same ids from the same vocabulary many times faster, so it is
    used as the fast path. Text containing an added token, a very long run of characters, or a code point outside
    ``STABLE_RANGES`` always falls back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._ranks = _extract_mergeable_ranks(config)
        stable_char_class = "".join(
            rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in STABLE_RANGES
        )
        added_token_patterns = [
            rf"\Q{token['content']}\E" for token in config["added_tokens"]
        ]
        self._unusual = "|".join(
            [
                f"[^{stable_char_class}]",
                r"[!-~]{200}",
                r"\s{200}",
                *added_token_patterns,
            ]
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        for batch in iter_text_batches(texts.cast(pa.string()), _BYTES_PER_BATCH):
            fallback_mask = pc.or_(
                pc.match_substring_regex(batch, self._unusual), self._ranks is None
            )
            fast_path_ids = self._word_by_word(batch.filter(pc.invert(fallback_mask)))
            for text, needs_fallback in zip(batch, fallback_mask.to_pylist()):
                if needs_fallback:
                    yield np.array(
                        self._general.encode(
                            text.as_py(), add_special_tokens=False
                        ).ids,
                        np.uint32,
                    )
                else:
                    yield next(fast_path_ids)

    def _word_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, encoding each distinct word only once.

        This is safe because a space followed by a non-whitespace character always starts a new token.
        """
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
        is_word_start[text_offsets - 1] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        dictionary_text = _WORD_END.join(
            [*words.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        dictionary_ids = self._fast.encode_to_numpy(
            dictionary_text, allowed_special="all"
        )
        word_ends = np.flatnonzero(dictionary_ids == _WORD_END_ID)
        word_indices = words.indices.to_numpy()
        token_counts = (np.diff(word_ends, prepend=-1) - 1)[word_indices]
        token_offsets = np.append(0, np.cumsum(token_counts))
        ids = dictionary_ids[
            np.arange(token_offsets[-1])
            + np.repeat(word_ends[word_indices] - token_offsets[1:], token_counts)
        ]
        yield from np.split(
            ids, token_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_tokens = {_WORD_END: _WORD_END_ID}
        return tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )


def _extract_mergeable_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is a plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    # In the vocabulary, printable bytes map to themselves and all other bytes map to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256)) | {
        byte: byte for byte in printable
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocabulary = model["vocab"]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if not vocabulary.keys() >= set(tokens) or np.any(
        np.diff([vocabulary[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
