"""Byte-level BPE encoding and decoding that match the output of the tokenizers library.

Encoding uses the backtracking encoder, and decoding gathers tokens from one buffer by offset.
The library is used only for normalisation and pre-tokenization, where its Unicode tables could
affect the result.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlytics.errors import ConfigurationError
from reviewlytics.llm.backtracking import BacktrackingEncoder
from reviewlytics.llm.batches import MemoCache, map_slices, cache_per_worker
from reviewlytics.llm.documents import Documents
from reviewlytics.llm.tokenizer_files import read_tokenizer

# Offset added to a word's last byte to give it a distinct end-of-word symbol.
_WORD_END = 0x100

# Normaliser and pre-tokenizer configs that identify a word-level vocabulary.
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

# ASCII, Latin and Cyrillic letters and common punctuation. Text limited to these is always in NFC,
# and their case mappings and categories are the same in all current Unicode tables.
_PLAIN_RANGES = (
    (0x09, 0x0D),
    (0x20, 0x7E),
    (0xA1, 0x17F),
    (0x400, 0x45F),
    (0x2010, 0x2027),
)
_PLAIN = [chr(code) for first, last in _PLAIN_RANGES for code in range(first, last + 1)]
_LETTERS, _NUMBERS = (
    "".join(filter(pred, _PLAIN)) for pred in (str.isalpha, str.isnumeric)
)
_NOT_PLAIN = re.compile(f"[^{re.escape(''.join(_PLAIN))}]")
_PLAIN_WORD = re.compile(
    rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^\t-\r {_LETTERS}{_NUMBERS}]+"
)

_CHUNK_CACHE_BYTES = 32 * 2**20


class Codec:
    """Encoder and decoder built from the contents of a ``tokenizer.json`` file."""

    def __init__(self, description: bytes) -> None:
        config = json.loads(description)
        _validate_tokenizer_config(config)
        tokenizer = Tokenizer.from_buffer(description)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._is_word_level = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS and config["pre_tokenizer"].get(
            "pretokenizers"
        ) == _WORD_SPLITTERS

        model = config["model"]
        self._suffix = model.get("end_of_word_suffix")
        self._bytes = str.maketrans(_byte_alphabet())
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {
                self._symbols(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(self._symbols(left), self._symbols(right)) for left, right in merges],
        )
        self._chunk_ids = MemoCache(self._encode_chunk, _CHUNK_CACHE_BYTES)
        self._word_ids = MemoCache(self._encode_word)

        self._added = {
            t["content"].encode(): _pack_ids([t["id"]]) for t in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(
            b"(%b)" % (b"|".join(longest_first) or b"(?!)")
        )

        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        to_bytes = self._spell if config["decoder"] else str.encode
        token_bytes = (
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, given as UTF-8 bytes, to a list of token ids."""
        packed = [b"".join(self._encode_text(text)) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        valid_cumsum = np.cumulative_sum(
            np.asarray(tokens.is_valid()), include_initial=True
        )
        input_offsets = id_lists.offsets.to_numpy()
        offsets = pa.array(valid_cumsum[input_offsets - input_offsets[0]], pa.int32())
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(token_lists, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and decode each text, returning a struct of ``token_ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_text(self, text: bytes) -> Iterator[bytes]:
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                yield self._added[part]
            elif self._is_word_level and _NOT_PLAIN.search(
                part.decode(errors="replace")
            ):
                # Whitespace is dropped and always ends a word, so chunks encode independently.
                yield b"".join(map(self._chunk_ids.__getitem__, part.split()))
            elif part:
                yield self._encode_chunk(part)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._is_word_level and not _NOT_PLAIN.search(text):
            words = _PLAIN_WORD.findall(text.lower())
        else:
            if self._normalizer is not None:
                text = self._normalizer.normalize_str(text)
            pre_tokens = self._pre_tokenizer.pre_tokenize_str(text)
            words = [self._spell(word).decode() for word, _ in pre_tokens]
        return b"".join(map(self._word_ids.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        return _pack_ids(
            self._encoder.encode(_mark_word_end(symbols) if self._suffix else symbols)
        )

    def _symbols(self, token: str) -> str:
        """Convert a vocabulary token to encoder symbols, one character per byte."""
        if self._suffix and token.endswith(self._suffix) and token != self._suffix:
            return _mark_word_end(
                token.removesuffix(self._suffix).translate(self._bytes)
            )
        return token.translate(self._bytes)

    def _spell(self, token: str) -> bytes:
        """Convert a token to raw bytes, falling back to UTF-8 outside the byte alphabet."""
        if self._bytes.keys() >= set(map(ord, token)):
            return token.translate(self._bytes).encode("latin-1")
        return token.encode()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle.

    No special tokens are inserted, and there is no truncation or padding. A special token that
    appears in the text is encoded as that token. Null or empty text yields an empty list. Rows are
    encoded independently, including duplicates. Other columns pass through unless an output column
    has the same name.
    """
    documents = Documents(docs)
    ids = map_slices(
        _bind_codec_method(Codec.encode, docs, tokenizer_path),
        documents.utf8,
        "array<int>",
    )
    return documents.extend(F.struct(ids.alias("token_ids")))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text for ``token_ids``, including special tokens.

    A null list decodes to an empty string; null and unknown ids are skipped. If the tokenizer has
    no decoder, tokens are joined with spaces, as in the tokenizers library.
    """
    documents = Documents(encoded)
    ids = F.coalesce(
        documents["token_ids"].cast("array<long>"), F.array().cast("array<long>")
    )
    texts = map_slices(
        _bind_codec_method(Codec.decode, encoded, tokenizer_path), ids, "string"
    )
    return documents.extend(F.struct(texts.alias("decoded")))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``decode(encode(docs))`` in one pass to check what text a tokenizer preserves."""
    documents = Documents(docs)
    round_trip = _bind_codec_method(Codec.round_trip, docs, tokenizer_path)
    return documents.extend(
        map_slices(round_trip, documents.utf8, "token_ids array<int>, decoded string")
    )


def _bind_codec_method(method: Callable, df: DataFrame, path: str) -> Callable:
    """Bind ``method`` to the codec loaded from ``path``, cached per worker."""
    try:
        codec = Codec(read_tokenizer(df.sparkSession, path))
    except ValueError as error:
        raise ConfigurationError(
            f"Cannot use the tokenizer at {path}: {error}"
        ) from error
    return cache_per_worker(df.sparkSession, partial(method, codec))


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model.get("type") != "BPE" or last_pre_tokenizer.get("type") != "ByteLevel":
        raise ValueError("it is not byte-level BPE")
    if any(map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))):
        raise ValueError(
            "dropout, subword prefixes and ignored merges are not supported"
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level decoder is supported")
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in config["added_tokens"] for option in options):
        raise ValueError("added tokens have to match as they stand")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if not all(
        char + suffix in model["vocab"]
        for char in _byte_alphabet()
        for suffix in suffixes
    ):
        raise ValueError("every byte has to be a token")


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {
        chr(0x100 + i): b for i, b in enumerate(remapped)
    }


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
