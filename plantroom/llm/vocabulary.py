"""Word-level BPE tokenization: each word is encoded independently and the token ids are concatenated."""

import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantroom.llm.arrays import to_list_array, lengths_to_offsets, text_slices

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Split on ASCII whitespace, and also between a letter and a period or comma to reduce the number of distinct words.
_WORD = r"[A-Za-z]++(?=[.,])|[^\x20\t-\r]++"
_PROBE_TEXT = " It's  a\ttest.\nÉté, (x2)... e.g.,don't\r\n"


def load_tokenizer_json(path: str | None = None) -> str:
    """Load and validate a ``tokenizers`` JSON file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``.

    Raises ``ValueError`` if the tokenizer encodes whitespace or merges across word boundaries.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    if (
        encoder.encode_texts(pa.array([_PROBE_TEXT]))[0].as_py()
        != encoder.tokenizer.encode(_PROBE_TEXT, None, False, False).ids
    ):
        raise ValueError(
            "the tokenizer must drop white space and encode each word on its own"
        )
    return tokenizer_json


def split_words(text: Column) -> Column:
    """Pre-tokenize text into an ordered array of words that can be encoded independently."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


class WordEncoder:
    """A ``tokenizers`` wrapper that encodes distinct words without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, memory_bytes: int = 40 << 20):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    @cached_property
    def largest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self.tokenizer.get_vocab().values())

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for chunk in text_slices(words, 1 << 14):
            encoding = self.tokenizer.encode(
                words[chunk].to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64),
                    minlength=chunk.stop - chunk.start,
                )
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text without a shuffle. Recently used words are cached across calls."""
        words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, "([A-Za-z])([.,])", r"\1 \2")
        )
        dict_encoded = pc.dictionary_encode(words.flatten())
        ids_by_word = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        ids = pa.concat_arrays(
            [
                self._known["ids"].filter(indices.is_valid()),
                self.encode_words(words.take(misses)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))
        cache = pa.concat_batches(
            [
                pa.record_batch({"word": words, "ids": ids}),
                self._known.filter(indices.is_null()),
            ]
        )
        self._known = cache[
            : len(cache) * self._memory_bytes // max(cache.nbytes, self._memory_bytes)
        ]
        return ids


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """Return this worker process's cached encoder, which is reused across tasks."""
    return WordEncoder(tokenizer_json)
