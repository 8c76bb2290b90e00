"""Token ids of whole texts, encoded once per distinct word.

Byte-pair encoders never merge across the start of a word, so a text's ids are
the ids of its words in a row. A corpus repeats its words, and looking a word
up is much cheaper than encoding it again.
"""

from __future__ import annotations

import gc
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Characters of the texts that are cut into words at a time, about.
TOGETHER = 1_000_000

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_RUNS = ("  ", " \n", "\n ", "\n\n")

#: Byte-level vocabularies write a byte that has no visible character of its own
#: as one of those from U+0100 on: here the space and the upper bytes.
_BYTE_LETTERS = "".join(map(chr, range(256))).translate(
    {0x20: 0x120, **{0x80 + i: 0x122 + i for i in range(0x21)}, 0xAD: 0x143})


def _plain(text: str) -> bool:
    """Whether ``text`` is Latin-1, where letters have a single form and a
    lower case of their own, whatever stands beside them."""
    return text.isascii() or len(text.encode("latin-1", "ignore")) == len(text)


class WordEncoder(dict):
    """Ids of words by word, as little-endian unsigned 32-bit integers.

    ``path`` names a tokenizer file. ``spaces`` says whether that tokenizer
    keeps white space: one that does joins a single space to the word after
    it, and encodes longer runs of white space by what follows them. A text
    with such runs is cut only where a space follows other text.
    ``remembered`` words are kept at most, at about 200 bytes each.
    """

    def __init__(self, path: str, spaces: bool, remembered: int = 600_000):
        super().__init__()
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spaces = spaces
        #: Marks such as <|endoftext|>, which are single ids wherever they stand.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        # Marks after a letter and a line end before a word are encoded apart
        # from them, so that one entry serves a word wherever it stands.
        # (İ becomes i and a combining dot in lower case, which is no letter.)
        bare = word.rstrip(punctuation)
        if len(bare) < len(word) and bare[-1:].lower()[-1:].isalpha():
            return self[bare] + self[word[len(bare):]]
        if self.spaces and word[:1] == "\n" and word[1:2].isalpha():
            return self["\n"] + self[word[1:]]
        ids = self.older.get(word)
        if ids is None:
            ids = array("I", self._encoded(word)).tobytes()
        if len(self) >= self.remembered // 2:
            # Words that are still in use come back from the older half.
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, word: str) -> list[int]:
        letters = word[1:] if self.spaces and word[:1] == " " else word
        if letters.isalpha() and (self.spaces or _plain(letters)):
            # One word for the model: nothing to split, nor to normalise but the case.
            whole = word if self.spaces else word.lower()
            if not whole.isascii() or self.spaces:
                whole = charmap_decode(whole.encode(), "strict", _BYTE_LETTERS)[0]
            return [token.id for token in self.model.tokenize(whole)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _marked(self, text: str) -> str | None:
        """``text`` with NUL where one word ends and the next begins; None if
        it has white space, a NUL or a special mark that needs a closer look."""
        if any(map(text.__contains__, self.special)):
            return None
        if not self.spaces:
            return None if "\0" in text else text.replace("\n", "\0").replace(" ", "\0")
        if any(run in text for run in _RUNS) or not text.replace("\n", "").isprintable():
            return None
        return text.replace(" ", "\0 ").replace("\n", "\0\n")

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, word by word unless it holds a special mark."""
        if any(map(text.__contains__, self.special)):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        words = _BEFORE_SPACE.split(text) if self.spaces else text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text, in order; none for null."""
        group, held = [], 0
        for text in texts:
            group.append(text or "")
            held += len(group[-1])
            if held >= TOGETHER:
                yield from self._encode_group(group)
                group, held = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        """Looks up each distinct word of ``texts`` once."""
        lists = pc.split_pattern(pa.array(map(self._marked, texts), pa.large_string()), "\0")
        words = lists.flatten().dictionary_encode()
        ids = pa.array(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary()).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids, mask=lists.is_null()),
                                pa.scalar(b"", pa.large_binary()))
        for text, found in zip(texts, joined.to_numpy(zero_copy_only=False)):
            yield self.encode(text) if found is None else found


@lru_cache(maxsize=2)
def word_encoder(path: str, spaces: bool, remembered: int = 600_000) -> WordEncoder:
    """The encoder of this process, which remembers words from task to task."""
    encoder = WordEncoder(path, spaces, remembered)
    # Searching so many words for reference cycles takes long and finds none.
    gc.freeze()
    return encoder
