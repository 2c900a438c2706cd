"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once per batch."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from desklens.llm.merge_table import PIECE_BYTES, MergeTable

# A plain word is Latin-1 letters followed by punctuation that cannot start a contraction or a
# special token.
_LETTERS, _SIGNS = (
    "".join(re.findall(pattern, bytes(range(256)).decode("latin-1")))
    for pattern in ("[A-Za-zÀ-ÖØ-öø-ÿ]", "[!-&(-/:;=?@]")
)
_PROBE_TEXT = "\t \n".join(
    f"The{chr(code)} {chr(code)}ing, {chr(code) * 3}." for code in range(256)
)


class WordTokenizer:
    """Produces the same ids as ``tokenizers``, without added special tokens, packed as ``dtype``.

    A tokenizer that lowercases and drops whitespace encodes each word independently of context,
    and plain words need only the merge table. This is checked on a probe text; other tokenizers
    fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype(np.uint16 if self.size <= 2**16 else np.uint32)
        model = json.loads(self._tokenizer.to_str())["model"]
        self._merges = (
            MergeTable(model, self.dtype) if MergeTable.suits(model) else None
        )
        self.by_word = self._merges is not None and (
            self._word_by_word(pa.array([_PROBE_TEXT]))[0].as_py()
            == self._whole(_PROBE_TEXT)
        )

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        if self.by_word:
            return self._word_by_word(texts)
        return pa.array((self._whole(text.as_py()) for text in texts), pa.binary())

    def _word_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = self._words(dict_encoded.dictionary)
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids_by_word.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def _words(self, words: pa.StringArray) -> pa.BinaryArray:
        letters, punctuation = pc.ascii_rtrim(words, _SIGNS), pc.utf8_ltrim(
            words, _LETTERS
        )
        word_len, letters_len, punct_len = (
            pc.binary_length(part).to_numpy() for part in (words, letters, punctuation)
        )
        is_plain = (letters_len + punct_len == word_len) & (word_len <= PIECE_BYTES)
        letters, punctuation = pc.utf8_lower(
            letters.filter(is_plain)
        ), punctuation.filter(is_plain)
        plain_ids = pc.binary_join_element_wise(
            self._pieces(letters), self._pieces(punctuation), b""
        )
        fallback_ids = pa.array(
            map(self._whole, words.filter(~is_plain).to_pylist()), pa.binary()
        )
        positions = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(positions)

    def _pieces(self, pieces: pa.StringArray) -> pa.BinaryArray:
        dict_encoded = pieces.dictionary_encode()
        return self._merges.encode(dict_encoded.dictionary).take(dict_encoded.indices)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.dtype.char, ids).tobytes()


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> WordTokenizer:
    """Load a tokenizer from its JSON definition, cached per process."""
    return WordTokenizer(definition)
