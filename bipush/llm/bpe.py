"""Encode and decode text with a byte-level BPE tokenizer file from the ``tokenizers`` library.

Each task collects the distinct uncached words in a batch and encodes them together using a trie.
Nothing is shuffled: sending every word of a corpus over the network would cost far more than
encoding the frequent ones once per worker.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from bipush.llm.arrays import sizes_to_offsets
from bipush.llm.frames import (
    Columns,
    map_batches,
    map_texts,
    pack_row,
    build_schema,
    unpack_row,
)
from bipush.llm.merges import Merges, TrieEncoder

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 300_000
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# The ByteLevel pre-tokenizer's split pattern, which is not stored in the tokenizer file.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Encode each ``text`` as ``tokenizers`` does, without truncating or adding special tokens.

    Returns one row per input row, including duplicates, with the ``keep`` columns, ``n_tokens`` and
    ``token_ids``, packed as ``TOKEN_DTYPE`` for training data loaders. Output columns replace
    ``keep`` columns of the same name. Null text is treated as empty, and empty input gives empty
    output. With ``decode``, the same pass also adds the ``decoded`` column of ``decode_tokens``.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(tokenizer_file)
    )

    def encode(texts: list[str]) -> Columns:
        encoded = broadcast_vocab.value.encode(texts)
        return {
            "n_tokens": [len(ids) // TOKEN_DTYPE.itemsize for ids in encoded],
            "token_ids": encoded,
            "decoded": broadcast_vocab.value.decode(encoded) if decode else None,
        }

    output_schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if decode else ""
    )
    return map_texts(docs, encode, output_schema, keep)


def decode_tokens(
    encoded: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed ``token_ids`` as ``tokenizers`` does, without skipping special tokens.

    Returns the ``keep`` columns and ``decoded``, which replaces any column of that name, for every
    input row. Null decodes to an empty string, and out-of-vocabulary ids are skipped.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary(tokenizer_file)
    )
    source = encoded.select(
        pack_row(keep), coalesce("token_ids", lit(b"")).alias("ids")
    )

    def decode(batch: pa.RecordBatch) -> Columns:
        return {
            "row": batch["row"],
            "decoded": broadcast_vocab.value.decode(batch["ids"].to_pylist()),
        }

    schema = build_schema(source.schema["row"], "decoded string")
    return unpack_row(map_batches(source, decode, schema, "ids"), "decoded")


class Vocabulary:
    """A BPE tokenizer that is broadcast as JSON text. Workers build their lookup tables lazily."""

    def __init__(self, path: str):
        self._source = Path(path).read_text("utf-8")
        self._known: dict[str | int, bytes] = {}
        config = json.loads(self._source)
        model = config["model"]
        added_tokens = config["added_tokens"]
        options = [model.get(name) for name in _UNSUPPORTED_OPTIONS]
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
        if model["type"] != "BPE" or any(options) or not is_byte_level:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._special = {token["content"]: token["id"] for token in added_tokens}
        self._steps = config["normalizer"], config["pre_tokenizer"]
        self._decodes_bytes = config["decoder"] is not None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words cached first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 3 // 4))
        word_cache, (encoder, inner_ids, final_ids) = self._known, self._model
        word_cache.update(
            {token: array("I", [token]).tobytes() for token in self._special.values()}
        )
        word_lists = list(map(self._words, texts))
        uncached = (
            (word, word.encode())
            for word in set(chain(*word_lists))
            if word not in word_cache
        )
        symbols = (
            (word, [*map(inner_ids.__getitem__, data[:-1]), final_ids[data[-1]]])
            for word, data in uncached
        )
        word_cache.update(
            (word, array("I", ids).tobytes()) for word, ids in encoder.encode(symbols)
        )
        return [b"".join(map(word_cache.__getitem__, words)) for words in word_lists]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """Decode packed ids to texts, joining tokens with spaces if the file defines no decoder."""
        ids = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)
        in_vocab = ids < len(self._pieces)
        offsets = sizes_to_offsets(in_vocab)[
            sizes_to_offsets(list(map(len, encoded))) // TOKEN_DTYPE.itemsize
        ]
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._pieces.take(ids[in_vocab])
        )
        joined = pc.binary_join(tokens, b"" if self._decodes_bytes else b" ")
        return [data.decode(errors="replace") for data in joined.to_pylist()]

    def _words(self, text: str) -> list[str | int]:
        """Split text into normalized words, replacing special tokens with their ids."""
        parts = self._special_pattern.split(text)
        words = self._split(parts[0])
        for special_token, segment in zip(parts[1::2], parts[2::2]):
            words += [self._special[special_token], *self._split(segment)]
        return words

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text, using the Python fast path when it is safe.

        Python is much faster, but may use a different Unicode version than ``tokenizers``.
        """
        if self._python_split and (
            text.isascii() or not _compile_recent_unicode_pattern().search(text)
        ):
            return self._python_split(text)
        normalizer, pre_tokenizer = self._library_steps
        words = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [_token_to_bytes(word).decode() for word, _ in words]

    @cached_property
    def _python_split(self) -> Callable[[str], list[str]] | None:
        """A Python equivalent of the normalizer and pre-tokenizer, or None if unsupported."""
        match self._steps:
            case None, {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                return _compile_findall(_BYTE_LEVEL_WORD)
            case {"normalizers": normalizers}, {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if (
                normalizers == _LOWERCASE_NORMALIZERS
            ):
                findall = _compile_findall(pattern)
                # Collapsing whitespace can be skipped if no word can contain any.
                if " " not in "".join(findall(" a  1  .  ")):
                    return lambda text: findall(_lowercase_per_char(text))
        return None

    @cached_property
    def _library_steps(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._source)
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _model(self) -> tuple[TrieEncoder, list[int], list[int]]:
        """The encoder, and each byte's token id in word-internal and word-final position."""
        model = json.loads(self._source)["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (vocab[left], vocab[right]): vocab[left + right] for left, right in pairs
        }
        inner_ids, final_ids = (
            [vocab[char + end] for char in _build_char_to_byte_map()]
            for end in ("", suffix)
        )
        return TrieEncoder(Merges(inner_ids + final_ids, merges)), inner_ids, final_ids

    @cached_property
    def _pieces(self) -> pa.Array:
        vocab = json.loads(self._source)["model"]["vocab"]
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        tokens = {
            idx: to_bytes(text)
            for text, idx in vocab.items()
            if text not in self._special
        }
        tokens |= {idx: text.encode() for text, idx in self._special.items()}
        return pa.array([tokens[idx] for idx in range(len(tokens))], pa.binary())


def _compile_findall(pattern: str) -> Callable[[str], list[str]]:
    return partial(regex.compile(pattern).findall, concurrent=False)


def _lowercase_per_char(text: str) -> str:
    """Apply NFC and lowercase per character like ``tokenizers``, with no final-sigma rule."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@cache
def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to byte values.

    Printable non-space bytes represent themselves. The rest use code points from U+0100 onward.
    """
    placeholders = map(chr, range(0x100, 0x200))
    is_visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return {
        chr(byte) if visible else next(placeholders): byte
        for byte, visible in enumerate(is_visible)
    }


def _token_to_bytes(piece: str) -> bytes:
    return bytes(map(_build_char_to_byte_map().__getitem__, piece))


@cache
def _compile_recent_unicode_pattern() -> re.Pattern:
    """Compile a pattern for characters not assigned in Unicode 3.2's Basic Multilingual Plane.

    All other characters are stable across current Unicode versions.
    """
    category = unicodedata.ucd_3_2_0.category
    stable_chars = (char for char in map(chr, range(0x10000)) if category(char) != "Cn")
    return re.compile(f"[^{re.escape(''.join(stable_chars))}]")
