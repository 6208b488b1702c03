"""Encode text as token ids inside a Spark task, using a `tokenizers` definition file."""

import os
from collections.abc import Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.arrays import sizes_to_offsets
from skyledger.llm.frames import iter_text_slices
from skyledger.llm.tokens import to_binary_array, split_words, utf8_bytes

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 128

# Detects tokenizers that preserve whitespace, or use context across whitespace or a trailing comma.
_PROBE_TEXT = "It's  a\ttest,\n\n1 2 of NEW york 's (words) é ́. etc. the, a.\r\n"


class Encoder:
    """Produces the tokenizer's exact ids, without special tokens, as `ID_TYPE` bytes.

    If the tokenizer discards whitespace and encodes words independently, each distinct word is
    encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self.known_words = self.known_ids = pa.array([], pa.large_binary())
        self.by_word = self._encode_by_word(pa.array([_PROBE_TEXT])) == [
            self._encode(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return token ids for each text in a binary column. Larger batches are more efficient."""
        if self.by_word:
            return self._encode_by_word(texts)
        return list(map(self._encode, _decode_texts(texts)))

    def _encode(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        words, counts = zip(
            *(_pretokenize(batch["text"]) for batch in slices), strict=True
        )
        dict_encoded = pa.concat_arrays([self.known_words, *words]).dictionary_encode()
        n_cached = len(self.known_words)
        new_words = _decode_texts(dict_encoded.dictionary[n_cached:])
        alpha_batches = batched(filter(str.isalpha, new_words), _WORDS_PER_CALL)
        alpha_ids = chain.from_iterable(map(self._encode_together, alpha_batches))
        new_ids = [
            next(alpha_ids) if word.isalpha() else self._encode(word)
            for word in new_words
        ]
        all_ids = pa.concat_arrays(
            [self.known_ids, pa.array(new_ids, pa.large_binary())]
        )
        # Frequent words tend to appear first, so keep the earliest cache entries.
        self.known_words = dict_encoded.dictionary[:_MAX_CACHED_WORDS]
        self.known_ids = all_ids[:_MAX_CACHED_WORDS]

        ids = utf8_bytes(all_ids.take(dict_encoded.indices[n_cached:]))
        text_offsets = ids.offsets[sizes_to_offsets(np.concatenate(counts))].tolist()
        return [
            ids.values[start:end].tobytes() for start, end in pairwise(text_offsets)
        ]

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode alphabetic words in one call, or separately if word boundaries are unmarked."""
        id_bytes = self._encode(" ".join(words))
        ends = np.flatnonzero(self.ends_word[np.frombuffer(id_bytes, ID_TYPE)]) + 1
        if len(ends) != len(words):
            return list(map(self._encode, words))
        return [
            id_bytes[start:end]
            for start, end in pairwise([0, *(ends * ID_TYPE.itemsize).tolist()])
        ]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the word count per text.

    A trailing comma or period after an ASCII letter is split off as a separate word.
    """
    words = split_words(texts)
    data = words.text.values
    sizes = words.ends - words.starts
    last_byte = data[words.ends - 1]
    prev_lower = data[words.ends - 2] | ord(" ")
    needs_split = (
        (sizes > 1)
        & np.isin(last_byte, list(b",."))
        & (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
    )
    sizes = np.insert(sizes - needs_split, np.flatnonzero(needs_split) + 1, 1)
    counts = np.diff(words.offsets + sizes_to_offsets(needs_split)[words.offsets])
    return to_binary_array(data[words.inside], sizes), counts
