"""Token ids of whole texts by a word-level tokenizer file, with every word looked up once."""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterable
from itertools import chain, islice
from types import SimpleNamespace

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words remembered before half of them are forgotten, which bounds a worker's store to about 80 MB.
REMEMBERED = 400_000
#: Visible ASCII and Latin letters without combining marks: their case folding and classes are the same everywhere.
PLAIN = regex.compile("[!-~¡-įı-ɏ]+")


def byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as a letter: visible Latin-1 as itself, the others from code point 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokens:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, for tokenizers that drop white space.

    Such a tokenizer treats the parts between blanks independently, so each distinct part is encoded once and its ids
    are copied from then on. Parts with characters outside PLAIN go through the tokenizer itself; all others are put
    together from the ids of their words.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        split = self.tokenizer.pre_tokenizer.__getstate__().decode()
        self.pattern = regex.compile(split_pattern(split) + r"|\n")
        # The first entry, a line break, has no ids; it parts the words of different parts.
        self.known: dict[str, int] = {"\n": 0, "": 1}
        self.ids, self.ends = array("i"), array("q", [0, 0, 0])

    def forget(self) -> None:
        """Keep the earlier half of the store: common words are met first."""
        kept = len(self.known) // 2
        self.known = dict(islice(self.known.items(), kept))
        del self.ends[kept + 1 :]
        del self.ids[self.ends[-1] :]

    def remember(self, part: str, ids: list[int]) -> None:
        self.known[part] = len(self.known)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def learn_words(self, words: Iterable[str]) -> None:
        """Lower-case words that the tokenizer does not split before it looks for known pieces."""
        for word in words:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            self.remember(word, [token.id for token in self.model.tokenize(written)])

    def learn(self, parts: set[str]) -> None:
        mixed = []
        for part in parts:
            if not (part.isascii() and part.isprintable() or PLAIN.fullmatch(part)) or "<|" in part:
                self.remember(part, self.tokenizer.encode(part, add_special_tokens=False).ids)
            elif not (part.isalpha() and part == part.lower()):
                mixed.append(part)
        self.learn_words(part for part in parts.difference(self.known) if part.isalpha() and part == part.lower())
        if not mixed:
            return
        words = self.pattern.findall("\n".join(mixed).lower())
        self.learn_words(set(words).difference(self.known))
        own = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ids, sizes = self.copied(own)
        stops = np.append(np.cumsum(sizes)[own == 0], len(ids)) + len(self.ids)
        fresh = [part not in self.known for part in mixed]
        if not all(fresh):
            starts = np.append(len(self.ids), stops[:-1])
            lengths = (stops - starts)[fresh]
            ids = ids[np.repeat(fresh, stops - starts)]
            stops, mixed = np.cumsum(lengths) + len(self.ids), [part for part, new in zip(mixed, fresh, strict=True) if new]
        self.known.update(zip(mixed, range(len(self.known), len(self.known) + len(mixed)), strict=True))
        self.ids.frombytes(ids.tobytes())
        self.ends.frombytes(stops.astype(np.int64).tobytes())

    def copied(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known parts, end to end, and how many each has."""
        ends = np.array(self.ends, np.int64)
        starts, sizes = ends[parts], ends[parts + 1] - ends[parts]
        stops = np.cumsum(sizes)
        return np.array(self.ids, np.int32)[np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + sizes, sizes)], sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        if len(self.known) > REMEMBERED:
            self.forget()
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*parts).difference(self.known))
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64)
        ids, sizes = self.copied(found)
        ends = np.cumsum(sizes)[np.cumsum([len(own) for own in parts]) - 1]
        return np.split(ids, ends[:-1])


def process_words(definition: str) -> WordTokens:
    """The word store of this worker process, which later tasks and jobs find filled.

    Functions that travel with a job have globals of their own in each task, so the store lies among the process's
    modules. There is only one: another tokenizer file replaces it.
    """
    held = sys.modules.setdefault("fleetscope_word_store", SimpleNamespace(definition=None, words=None))
    if held.definition != definition:
        held.words = None
        held.definition, held.words = definition, WordTokens(definition)
    return held.words


def split_pattern(definition: str) -> str:
    """The regular expression by which the tokenizer file splits text into words."""
    return next(step["pattern"]["Regex"] for step in json.loads(definition)["pretokenizers"] if step["type"] == "Split")
