"""Fast exact use of a tokenizer file: each distinct piece of text is encoded once."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: White space as the tokenizers' patterns know it.
WHITE = r"\t-\r \x85\xa0  -     　"
#: Latin letters; each is one character in every normal form and in lower case. Without İ, which has two there.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_WORD = re.compile(rf" ?[{_LETTERS}]+")
#: A word, a run of other characters, each with the space before it, or the white space left over.
#: Both kinds of tokenizer split texts at these places at least, so pieces can be encoded one by one.
_PIECE = re.compile(rf" ?[{_LETTERS}]+(?=[!-&(-/:-@\[-`{{-~{WHITE}]|$)| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Distinct pieces a task remembers before it starts anew.
CACHE_PIECES = 1_500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of tokenizer ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def byte_alphabet() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable characters of Latin-1 stand for themselves, the other bytes for those from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts as the tokenizers library does with ``add_special_tokens=False``.

    The file's truncation and padding are not used. Results equal ``Tokenizer.encode`` of whole
    texts: a text that names a special token, which the library looks for first, is encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            self.special = [t["content"] for t in json.load(file)["added_tokens"]]
        self._drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self._alphabet = byte_alphabet()
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(CACHE_PIECES, dtype=np.int64)
        self._count = 0

    def _written(self, word: str) -> str:
        return word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(self._alphabet)

    def _learn(self, new: list[str]) -> None:
        # A word passes the steps before the model as it is, but for case, space and the way bytes are written.
        model, rest = self.tokenizer.model, []
        shown = {p: p.lstrip(" ").lower() if self._drops_space else p for p in new if _WORD.fullmatch(p)}
        plain = [p for p, word in shown.items() if word.lstrip(" ").isalpha()]
        found = [[t.id for t in model.tokenize(self._written(shown[p]))] for p in plain]
        if len(plain) < len(new):
            rest = list(set(new).difference(plain))
            found += [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        new = plain + rest
        start, count = int(self._ends[self._count - 1]) if self._count else 0, self._count + len(new)
        ends = start + np.cumsum([len(ids) for ids in found])
        while count > len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        while ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ends[self._count : count] = ends
        self._ids[start : ends[-1]] = np.fromiter(chain.from_iterable(found), dtype=np.uint32)
        self._number.update(zip(new, range(self._count, count)))
        self._count = count

    def whole(self, text: str) -> bool:
        """Whether ``text`` must be encoded in one call."""
        return any(s in text for s in self.special)

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one after the other, and the number of ids of each."""
        if self._count > CACHE_PIECES:
            self._forget()
        new = list(set(pieces).difference(self._number))
        if new:
            self._learn(new)
        at = np.fromiter(map(self._number.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        starts = np.where(at > 0, self._ends[at - 1], 0)
        lengths = self._ends[at] - starts
        return self._ids[gather(starts, lengths)], lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one after the other, and the number of ids of each."""
        whole = {i: np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, dtype=np.uint32) for i, t in enumerate(texts) if self.whole(t)}
        split = [[] if i in whole else _PIECE.findall(t) for i, t in enumerate(texts)]
        ids, lengths = self.pieces([p for ps in split for p in ps])
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, split)])]
        if not whole:
            return ids, np.diff(ends)
        each = [whole.get(i, ids[ends[i] : ends[i + 1]]) for i in range(len(texts))]
        return np.concatenate(each), np.array([len(x) for x in each])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's own encoder of a tokenizer file."""
    return Encoder(path)
