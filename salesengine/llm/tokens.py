"""Token ids of texts from a ready vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids a worker remembers, in each of two generations: about 100 MB.
CACHED_WORDS = 1 << 19
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch
_STOPS = (".", ",")
_PROBES = ("The  Größe, of\nit's a b.c 1234 idiot. x", "plain", "words,", "élan.", "überall")


def default_tokenizer() -> str:
    """The word vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _WordIds(dict):
    """Ids of words, as little-endian unsigned 32-bit integers.

    When too many are held, those not met since the last such time are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.plain = True
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if (known := self.older.get(word)) is not None:
            self[word] = known
            return known
        if not self.plain:
            ids = self.full(word)
        elif word.isascii() and word.isalpha() and word.islower():
            ids = b"".join([self.packed[t.id] for t in self.model.tokenize(word)])
        elif word[-1:] in _STOPS and _PLAIN_WORD(word, 0, len(word) - 1):
            ids = self[word[:-1]] + self[word[-1]]
        elif _PLAIN_WORD(word):
            ids = b"".join([self.packed[t.id] for t in self.model.tokenize(word.translate(self.letters))])
        else:
            ids = self.full(word)
        self[word] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.older = {}

    def full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


class Encoder:
    """Encodes texts; for vocabularies that drop white space, word by word with a cache.

    The short ways are taken only if they give the tokenizer's own ids on a few probes.
    """

    def __init__(self, path: str) -> None:
        self.words = _WordIds(Tokenizer.from_file(path))
        self.by_word = True
        whole = [self.words.full(x) for x in _PROBES]
        if [self.encode(x) for x in _PROBES] != whole:
            self.words.forget()
            self.words.plain = False
            self.by_word = [self.encode(x) for x in _PROBES] == whole

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        if not self.by_word:
            return self.words.full(text)
        if "<|" not in text:  # special tokens are told apart by case; for all else it makes no difference
            text = text.encode().lower().decode()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
