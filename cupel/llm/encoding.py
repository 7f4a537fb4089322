"""Encode text into packed token IDs with a trained tokenizer."""

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from cupel.llm.batches import encode_utf8

# Limits each worker's word cache to about 180 MB.
_MAX_KNOWN_WORDS = 1_300_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "\n"

# Mixes words, punctuation and every whitespace type to detect whitespace-sensitive tokenizers.
_PROBE_TEXT = " It's  a test,\tof 12 gaps:\n\n\x0bÉcole (naïve)\r\n\x0cend. "


class Encoder:
    """Tokenize texts, appending ``end_id`` to each and adding no other special tokens.

    The tokenizer file is loaded once and broadcast; its size scales with the vocabulary.
    ``by_word`` requires a tokenizer that splits on whitespace and discards it. Each worker then
    caches token IDs per word, which produces the same output several times faster.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
    ) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        full_text, *words = tokenizer.encode_batch(
            [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
        )
        if by_word and full_text.ids != [token for word in words for token in word.ids]:
            raise ValueError(
                f"{tokenizer_file} keeps white space, so it cannot encode by word."
            )
        self.width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
        self._end = end_id.to_bytes(self.width, "little")
        self._by_word = by_word
        if by_word:
            # Words never contain the separator, so its token can delimit many words in one call.
            tokenizer.add_special_tokens(
                [AddedToken(_WORD_SEPARATOR, normalized=False)]
            )
        # Workers reuse broadcast values across tasks, so the word cache persists as well.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs, packed as little-endian integers of ``width`` bytes."""
        if not self._by_word:
            return [
                self._pack(self._ids(text)) + self._end for text in texts.to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        ids = pa.array(self._look_up(encode_utf8(words.dictionary)), pa.binary()).take(
            words.indices
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
        return [text_ids + self._end for text_ids in joined.to_pylist()]

    def _look_up(self, words: Sequence[bytes]) -> list[bytes]:
        """Return token IDs for distinct words. Frequent words appear before the cache fills up."""
        _, cache = self._shared.value
        word_ids = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(word_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._encode_words([words[i] for i in indices])
            ):
                word_ids[index] = ids
                if (
                    len(cache) < _MAX_KNOWN_WORDS
                    and len(words[index]) <= _MAX_CACHED_WORD_BYTES
                ):
                    cache[words[index]] = ids
        return word_ids

    def _encode_words(self, words: Sequence[bytes]) -> Iterator[bytes]:
        tokenizer, _ = self._shared.value
        ids = self._ids(_WORD_SEPARATOR.encode().join(words).decode())
        separator_offsets = (
            np.flatnonzero(ids == tokenizer.token_to_id(_WORD_SEPARATOR)) * self.width
        )
        packed = self._pack(ids)
        word_spans = pairwise([-self.width, *separator_offsets.tolist(), len(packed)])
        return (packed[start + self.width : end] for start, end in word_spans)

    def _ids(self, text: str) -> np.ndarray:
        # Each task has one core, so tokenizer threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, _ = self._shared.value
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _pack(self, ids: np.ndarray) -> bytes:
        return ids.astype(f"<u{self.width}").tobytes()
