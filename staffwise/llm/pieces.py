"""Byte-level BPE of whole texts at the cost of their distinct words.

A byte-level BPE vocabulary encodes each match of its split pattern by itself, and
a match never runs across a space or line feed that stands between two other
characters. So a text falls apart at single spaces and line feeds, and a word
that a worker has met before costs one look-up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import islice

import regex

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Below this character all are Latin letters, digits and signs, which every library classes alike.
OTHER_SCRIPTS = "\u0250"

#: Words and matches longer than this are encoded each time and not remembered.
LONGEST_KEPT = 64


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PieceEncoder:
    """Encodes texts to joined byte strings, one byte string for each match.

    ``encode_match`` turns one match of the split pattern into bytes (its ids in
    whatever form the caller joins), ``split`` cuts a text into matches. About
    ``most`` words are remembered; beyond that the later half is forgotten, as the
    words met first are the frequent ones.
    """

    def __init__(self, encode_match: Callable[[str], bytes], split: Callable[[str], Iterable[str]],
                 most: int = 600_000):
        self.encode_match = encode_match
        self.split = split
        self.most = most
        self.words: dict[str, bytes] = {}
        self.matches: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        first, *words = text.replace("\n", " \n").split(" ")  # a line feed is a match, and stays with the word behind it
        found = list(map(self.words.get, words))
        for k in [k for k, ids in enumerate(found) if ids is None]:
            word = words[k]
            if len(word) <= LONGEST_KEPT and word.isalpha() and word.isascii():  # the usual case, ahead of the others
                found[k] = self.words[word] = self.encode_match(" " + word)
                continue
            if not word or word[0].isspace() and (word[0] != "\n" or word[1:2].isspace() or not word[1:]):
                return b"".join(map(self._match, self.split(text)))  # a run of white space: no clean cut here
            found[k] = self._word(word)
        if first:
            found.insert(0, b"".join(map(self._match, self.split(first))))
        for kept in (self.words, self.matches):
            if len(kept) > self.most:
                for late in list(islice(kept, self.most // 2, None)):
                    del kept[late]
        return b"".join(found)

    def _word(self, word: str) -> bytes:
        """``word`` after a space, or after its own line feed. Letters are one match; one more character behind them is another."""
        latin = word.isascii() or max(word) < OTHER_SCRIPTS
        if word[0] == "\n":
            ids = self._match("\n") + b"".join(map(self._match, [word[1:]] if latin and word[1:].isalpha() else self.split(word[1:])))
        elif latin and word.isalpha():
            ids = self.encode_match(" " + word)
        elif latin and word[:-1].isalpha():
            ids = (self.words.get(word[:-1]) or self._word(word[:-1])) + self._match(word[-1])
        else:
            ids = b"".join(map(self._match, self.split(" " + word)))
        if len(word) <= LONGEST_KEPT:
            self.words[word] = ids
        return ids

    def _match(self, match: str) -> bytes:
        ids = self.matches.get(match)
        if ids is None:
            ids = self.encode_match(match)
            if len(match) <= LONGEST_KEPT:
                self.matches[match] = ids
        return ids


@lru_cache(maxsize=2)
def vocabulary_encoder(path: str) -> PieceEncoder:
    """Encoder of a byte-level vocabulary file of the tokenizers library; ids come
    as little-endian unsigned 32-bit integers. One per worker and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their spelling inside a text is ordinary text
    model, characters = tokenizer.model, dict(enumerate(byte_characters()))
    space = characters[ord(" ")]
    written_ids = [k.to_bytes(4, "little") for k in range(tokenizer.get_vocab_size())]
    find = regex.compile(SPLIT_PATTERN).findall
    cut = tokenizer.pre_tokenizer.pre_tokenize_str

    def split(text: str) -> list[str]:
        if text.isascii() or max(text) < OTHER_SCRIPTS:
            return find(text)
        return [text[a:b] for _, (a, b) in cut(text)]  # by the library's own tables

    def encode(match: str) -> bytes:
        if match.isascii():  # white space and signs below the letters aside, ASCII is written as it is
            written = match.replace(" ", space) if match.isprintable() else match.translate(characters)
        else:
            written = match.encode().decode("latin-1").translate(characters)
        return b"".join([written_ids[token.id] for token in model.tokenize(written)])

    return PieceEncoder(encode, split)
