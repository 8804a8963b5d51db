"""Text tokenization with a word-level cache, so that repeated words are not tokenized again."""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from airledger.llm.arrays import lengths_to_offsets
from airledger.llm.blocks import to_binary_array, to_list_array, flatten_binary_column

_REMEMBERED_BYTES = 16 * 2**20
_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 64


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges a word with the following whitespace or period, so text can
    be split there and each word looked up in a cache. Other tokenizers receive the unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._by_word = _supports_word_splitting(self._tokenizer)
        # A byte-level token string has one character per byte.
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return self._tokenize(texts)
        data, text_offsets = flatten_binary_column(texts, np.uint8)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Keep the hash table small: build it on the input words and probe it with the larger cache.
        word_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        ).to_numpy()
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = words.filter(is_miss)
        ids = pa.concat_arrays([self._ids, self._tokenize_words(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words, concatenating adjacent ones at safe split points to halve tokenizer time."""
        data, offsets = flatten_binary_column(words, np.uint8)
        is_string_start = ~_find_safe_split_points(data)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        ids, _ = self._tokenize(to_binary_array(data, offsets[is_string_start]))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenize(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, lengths = [np.empty(0, self.dtype)], []
        for batch in batched(strings.cast(pa.string()).to_pylist(), _STRINGS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            parts.append(np.fromiter(chain.from_iterable(ids), self.dtype))
            lengths.extend(map(len, ids))
        return np.concatenate(parts), lengths_to_offsets(lengths)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = self._tokenize_words(self._words)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.content.isascii()
            and not (token.rstrip or token.single_word)
            and not _find_safe_split_points(
                np.frombuffer(token.content.encode(), np.uint8)
            ).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed token boundaries; false at both ends.

    These are a space or line feed after a visible character, and a period or comma after a letter.
    Characters that cannot be classified without decoding count as neither visible nor letters.
    """
    ends_visible = (data > ord(" ")) & (data <= ord("~"))
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        ends_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_split_point
