"""Exact token counts for a SentencePiece BPE model, using as few merges as possible.

Tokens never cross word boundaries, so a text's count is the sum over its pre-tokens. Before the
job starts, BPE runs once on every vocabulary entry to find those that encode to a single token
(``TokenCounter.whole``). These pre-tokens are counted by lookup, and the rest are deduplicated
before BPE is applied.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewlytics.errors import ConfigurationError
from reviewlytics.llm.batches import map_slices
from reviewlytics.llm.documents import Documents
from reviewlytics.llm.tokenizer_files import read_tokenizer

_SPACE_MARKER = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_MAX_VECTORIZED_SYMBOLS = 48
_SLICE_BYTES = 4 * 2**20


class TokenCounter:
    """Counts tokens using the model's normalizer and a custom BPE merge implementation."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        regular_ids = [
            i for i in range(len(processor)) if not any(fn(i) for fn in special_checks)
        ]
        self.pieces: list[str] = processor.id_to_piece(regular_ids)
        _, ranks = np.unique(
            -np.array(processor.get_score(regular_ids)), return_inverse=True
        )

        # A character's symbol ID is its code point; longer pieces get IDs above the Unicode range.
        ids = {
            p: ord(p) if len(p) == 1 else 0x110000 + n
            for n, p in enumerate(self.pieces)
        }
        self._characters = np.array(
            [ord(piece) for piece in self.pieces if len(piece) == 1]
        )
        ids |= {character: ord(character) for character in "".join(self.pieces)}
        merges = [
            (ids[piece[:split]] << 32 | ids[piece[split:]], rank, ids[piece])
            for piece, rank in zip(self.pieces, ranks.tolist())
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        # The last entry is a sentinel for unknown pairs, which get_indexer maps to -1.
        pairs, self._ranks, self._merged = np.array(
            [*merges, (-1, _NO_MERGE, 0)]
        ).T.copy()
        self._pairs = pd.Index(pairs)

        vocabulary = pa.array(self.pieces, pa.large_string())
        self.whole = vocabulary.filter(self.merge(vocabulary) == 1)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each UTF-8 encoded text."""
        normalized = [self.library.normalize(text) for text in texts.to_pylist()]
        pre_tokens, bounds = _pre_tokenize(normalized)
        encoded = pre_tokens.dictionary_encode()
        needs_merge = pc.invert(pc.is_in(encoded.dictionary, self.whole))
        counts = np.ones(len(encoded.dictionary), np.int64)
        counts[np.asarray(needs_merge)] = self.merge(
            encoded.dictionary.filter(needs_merge)
        )
        prefix_sums = np.cumulative_sum(
            counts[encoded.indices.to_numpy()], include_initial=True
        )
        return pa.array(np.diff(prefix_sums[bounds]))

    def merge(self, words: pa.Array) -> np.ndarray:
        """Apply BPE merges and return the token count of each word.

        Short words are vectorized as rows of a matrix. Each merge step removes one column, and
        words whose initial length equals the new width are then added to the matrix.
        """
        symbols = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words).to_numpy()
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(words), np.int64)
        for word_id in np.flatnonzero(lengths > _MAX_VECTORIZED_SYMBOLS):
            merged_symbols = self._merge_long(
                symbols[starts[word_id] :][: lengths[word_id]].tolist()
            )
            counts[word_id] = self._cost(np.array(merged_symbols)).sum()

        max_width = min(lengths.max(initial=0), _MAX_VECTORIZED_SYMBOLS)
        word_ids = np.empty(0, np.int64)
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_ids = np.flatnonzero(lengths == width)
            word_ids = np.concatenate([word_ids, new_ids])
            matrix = np.concatenate(
                [matrix, symbols[starts[new_ids, None] + np.arange(width)]]
            )
            has_merge, merged = self._merge_best_pairs(matrix)
            counts[word_ids[~has_merge]] = self._cost(matrix[~has_merge]).sum(axis=1)
            word_ids, matrix = word_ids[has_merge], merged
        return counts

    def _merge_best_pairs(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best-ranked pair in each row, choosing the leftmost on ties.

        Returns a mask of the rows that had a mergeable pair, and those rows after merging.
        """
        keys = matrix[:, :-1] << 32 | matrix[:, 1:]
        if not keys.size:
            return np.zeros(len(matrix), bool), keys[:0]
        merge_ids = self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)
        positions = self._ranks[merge_ids].argmin(axis=1)
        best_ids = merge_ids[np.arange(len(matrix)), positions]
        has_merge = best_ids >= 0
        matrix = matrix[has_merge]
        positions = positions[has_merge]
        is_before = np.arange(keys.shape[1]) < positions[:, None]
        merged = np.where(is_before, matrix[:, :-1], matrix[:, 1:])
        merged[np.arange(len(matrix)), positions] = self._merged[best_ids[has_merge]]
        return has_merge, merged

    def _merge_long(self, symbols: list) -> list[int]:
        """Apply BPE merges to one long word in O(n log n) using a heap and a linked list."""
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple] = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                pair = symbols[left], symbols[right]
                if (key := pair[0] << 32 | pair[1]) in self._pairs:
                    merge_id = self._pairs.get_loc(key)
                    heapq.heappush(
                        heap, (self._ranks.item(merge_id), left, right, pair, merge_id)
                    )

        for pos in range(len(symbols)):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, pair, merge_id = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = self._merged.item(merge_id), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return [symbol for symbol in symbols if symbol is not None]

    def _cost(self, symbols: np.ndarray) -> np.ndarray:
        """Return tokens per symbol: 1 if in the vocabulary, otherwise one per UTF-8 byte."""
        is_piece = (symbols >= 0x110000) | np.isin(
            symbols, self._characters, kind="table"
        )
        return np.where(is_piece, 1, np.digitize(symbols, [0, 0x80, 0x800, 0x10000]))


def load_counter(model: bytes) -> TokenCounter:
    """Build a counter, validating that the model is BPE with byte fallback and splits on spaces."""
    counter = TokenCounter(model)
    if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in counter.pieces):
        raise ConfigurationError(
            "The model has pieces that reach across the start of a word"
        )
    samples = [f"{a}{b}\U0010fffd".encode() for a, b in pairwise(counter.pieces[::16])]
    expected = [len(ids) for ids in counter.library.encode(samples, num_threads=1)]
    if counter.count(pa.array(samples, pa.binary())).to_pylist() != expected:
        raise ConfigurationError("Only BPE models with byte fallback can be counted")
    return counter


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) without a shuffle.

    Counts match the sentencepiece library without BOS and EOS tokens; strings such as ``<s>`` are
    treated as plain text. Null or empty text has 0 bytes and 0 tokens. Each row is counted
    independently, including duplicates. Other columns pass through unless an output column has the
    same name.
    """
    counter = load_counter(read_tokenizer(docs.sparkSession, model_path))
    documents = Documents(docs)
    token_count = map_slices(counter.count, documents.utf8, "long", _SLICE_BYTES)
    return documents.extend(
        F.struct(
            F.octet_length(documents.text).cast("long").alias("n_bytes"),
            token_count.alias("n_tokens"),
            (token_count > limit).alias("over_limit"),
        )
    )


def _pre_tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, each a run of space markers followed by a word.

    Returns a flat array of pre-tokens and the boundaries of each text within that array.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    marker = _SPACE_MARKER.encode()
    spaces = np.flatnonzero(data[:-2] == marker[0])
    spaces = spaces[(data[spaces + 1] == marker[1]) & (data[spaces + 2] == marker[2])]
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    is_boundary[spaces + len(marker)] = False
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = map(pa.py_buffer, (offsets, joined))
    pre_tokens = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return pre_tokens, np.searchsorted(offsets, text_bounds)
