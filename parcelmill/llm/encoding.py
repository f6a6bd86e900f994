"""Encode batches of text as packed token ids within a Spark task."""

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBERED_BYTES = 1 << 26
_WORDS_PER_CALL = 500
# Words are encoded in batches, with this separator marking the end of each word.
_WORD_SEPARATOR = b" ~ "


@dataclass(frozen=True)
class Vocabulary:
    """The path to a `tokenizers` file available on every executor, and the end-of-text token id.

    Set `by_word` if the tokenizer discards ASCII whitespace and tokenizes each word independently.
    Each distinct word is then encoded only once, producing the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def load_word_bpe(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the lowercase BPE vocabulary with end-of-word markers, by default in `TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=1, by_word=True
    )


class Encoder:
    """Packs token ids as little-endian unsigned integers of `width` bytes: 2 if all fit, else 4."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        max_token_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self.width = 2 if max_token_id < 1 << 16 else 4
        self._end = vocabulary.end_id.to_bytes(self.width, "little")
        self._divider = self._ids(_WORD_SEPARATOR)
        self._forget()

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Encode each text and append the end-of-text id. Malformed UTF-8 is decoded as U+FFFD."""
        if not self._by_word:
            return [self._ids(text.as_py()).tobytes() + self._end for text in texts]
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        packed_words = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        packed_texts = pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, packed_words), b""
        )
        return [ids + self._end for ids in packed_texts.to_pylist()]

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids for distinct words, tokenizing only cache misses."""
        if self._words.nbytes + self._packed.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words, packed = words.take(cache_misses), []
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            packed += self._pack_each(
                new_words.slice(start, _WORDS_PER_CALL).to_pylist()
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._packed = pa.concat_arrays([self._packed, pa.array(packed, pa.binary())])
        return self._packed.take(cache_indices)

    def _pack_each(self, words: list[bytes]) -> list[bytes]:
        ids = self._ids(_WORD_SEPARATOR.join(words) + _WORD_SEPARATOR)
        end_offsets = (
            np.flatnonzero(np.isin(ids, self._divider)) * self.width
        ).tolist()
        if len(self._divider) != 1 or len(end_offsets) != len(words):
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        start_offsets = [0, *(end + self.width for end in end_offsets)]
        return [packed[start:end] for start, end in zip(start_offsets, end_offsets)]

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, f"<u{self.width}")

    def _forget(self) -> None:
        self._words = self._packed = pa.array([], pa.binary())


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the worker's cached encoder so that its word cache is reused across tasks."""
    return Encoder(vocabulary)
