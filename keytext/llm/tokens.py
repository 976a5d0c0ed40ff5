"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import array
import unicodedata

# Words kept in a worker's memory; the store starts afresh when it is full.
_STORE_WORDS = 400_000


class TextEncoder(dict):
    """Encodes texts with a tokenizer that drops white space and reads A-Z as a-z.

    Such a tokenizer treats each run between ASCII white space alone, so the ids of a
    text are those of its runs, one after the other. Texts that may spell a special
    token are encoded as they are. Plain words need no normalising or splitting and go
    straight to the tokenizer's byte-level model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in b".," and word[:-1].decode()[-1:].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._encode_word(word)
        if len(self) >= _STORE_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _encode_word(self, run: bytes) -> bytes:
        word = run.decode()
        if not word.isalpha() or max(word) > "\u00ff" or not unicodedata.is_normalized("NFC", word):
            return self._encode(run)
        word = word.lower()
        if not word.isascii():
            word = self._letters.pre_tokenize_str(word)[0][0]
        return array.array("I", [token.id for token in self._model.tokenize(word)]).tobytes()

    def _encode(self, text: bytes) -> bytes:
        return array.array("I", self._tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def ids(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if b"<|" in text:
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
