"""Encodes texts with a `tokenizers` file and packs the token IDs as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import string
import struct
import unicodedata
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feeworth.llm.batches import TokenBatch, get_bytes_and_offsets

ID_BYTES = 4
MAX_CACHED_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 32

_PUNCTUATION = string.punctuation.encode()
_PROBE_TEXT = " The  first line,\tits 12 wörds.\r\n\nIt's\x0bthe\x0c(second) LINE!! camelCase ΟΔΟΣ: aб日本語 "


class TextEncoder:
    """Encodes texts without special tokens. Embeds the tokenizer definition, so executors do not need the file.

    Some tokenizers ignore whitespace and tokenize each run of letters independently. If a probe confirms this,
    texts are encoded word by word through a cache, which produces the same IDs several times faster.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._encode: Callable[[pa.Array], list[bytes]] | None = None

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if self._encode is None:
            cache = _WordCache(Tokenizer.from_str(self._definition))
            self._encode = (
                cache.word_by_word if cache.is_faithful() else cache.text_by_text
            )
        return self._encode(texts)


class _WordCache(dict):
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spellings = _NormalizedCharMap(tokenizer)

    def is_faithful(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *added_tokens])
        has_preprocessing = (
            self._tokenizer.normalizer is not None
            and self._tokenizer.pre_tokenizer is not None
        )
        return has_preprocessing and self.word_by_word(probes) == self.text_by_text(
            probes
        )

    def text_by_text(self, texts: pa.Array) -> list[bytes]:
        return [self._whole(text) for text in texts.cast(pa.binary()).to_pylist()]

    def word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenBatch.words(texts)
        vocab_bytes, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise(words.vocabulary, "", " ")
        )
        ids = pa.array(
            list(map(self.__getitem__, vocab_bytes.tobytes().split())), pa.binary()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(words.codes)), b""
        ).to_pylist()

    def _whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        chars = stripped.decode()
        if not (chars.isalpha() and unicodedata.is_normalized("NFKC", chars)):
            ids = self._whole(word)
        elif stripped != word and "\0" not in self._spellings[ord(chars[-1])]:
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            normalized = chars.translate(self._spellings)
            ids = (
                self._whole(word)
                if "\0" in normalized
                else _pack_ids([token.id for token in self._tokenize(normalized)])
            )
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


class _NormalizedCharMap(dict):
    """Maps each code point to the form the tokenizer's model receives, or to NUL if it splits a word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return self.setdefault(
            code_point, pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else "\0"
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
