"""Token ids of whole texts, with the ids of words remembered between texts."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

#: Words after which a Python worker starts a new memory. It looks up words in the last one
#: too, so frequent words stay; both together take some 250 MB.
REMEMBERED = 500_000


class Uncuttable(ValueError):
    """White space next to the space before a word: the ids there depend on both."""


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Ids, as bytes of unsigned 32-bit integers, of " word" for each word met.

    Byte-pair merges never cross the space before a word, so a text's ids are those of its
    words one after the other. Most words of a corpus repeat, which saves most merges.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._remembered, self._before = remembered, {}
        self._marks = {mark: self.whole(mark) for mark in ".,"}

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._before.get(word)
        if ids is None:
            if not word or word[0].isspace() or word[-1].isspace():
                raise Uncuttable
            stem, mark = word[:-1], self._marks.get(word[-1])
            ids = self[stem] + mark if mark and stem.isalpha() else self.whole(" " + word)
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """The ids of ``text``, by words unless white space stands in runs or at an end."""
        if len(self) > self._remembered:
            self._before = self.copy()
            self.clear()
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except Uncuttable:
            return self.whole(text)


@lru_cache(maxsize=2)
def word_ids(path: str, remembered: int = REMEMBERED) -> WordIds:
    """The word memory of this Python worker for a tokenizer file."""
    return WordIds(path, remembered)
