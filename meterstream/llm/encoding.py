"""Encode whole texts with a tokenizer file, each distinct word once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from meterstream.llm.shingles import word_hashes

#: Distinct words in each of the two generations that a Python worker remembers.
REMEMBERED = 250_000

#: Signs that are encoded on their own where they close a word after a letter or digit.
_ENDINGS = ".,;:!?*%#$&"

#: Byte-level vocabularies write the bytes that do not print as the letters from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}

#: A word of composed Latin letters that keep their number in lower case, and the signs that close it.
_LATIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[{_ENDINGS}]*$"


class WordEncoder:
    """Token ids of texts for tokenizers that drop white space and case and never join across spaces.

    Cutting a text at spaces and line ends, and words before their closing
    punctuation, then gives the ids of the whole text, and the words that come
    again are looked up. No result depends on what is remembered.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known, self.older = {"": self._ids("")}, {}
        for whole, parts in [("a b\na", ("a", "b", "a")), ("Ab", ("ab",)), *((f"a{c}{c}", ("a", c + c)) for c in _ENDINGS)]:
            if self._encoded(whole) != [i for part in parts for i in self._encoded(part)]:
                raise ValueError("this tokenizer keeps case or joins white space or punctuation to words; it cannot encode word by word")
        self.plain = all(self._ids(w) == self._plain_ids(w) for w in ("a", "the", "zebra", "é", "größe"))

    def _encoded(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids(self, text: str) -> bytes:
        return np.array(self._encoded(text), "<u4").tobytes()

    def _pieces(self, word: str) -> list:
        """A word of lower-case Latin letters needs no normalising or cutting before a byte-level model."""
        return self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS))

    def _plain_ids(self, word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self._pieces(word)])

    def _closed(self, stem: str) -> bool:
        """Whether the stem still ends in a letter or digit once normalised; a mark would join the sign that follows."""
        last = stem[-1:]
        return last.isalnum() and (last.isascii() or self.tokenizer.normalizer.normalize_str(stem)[-1:].isalnum())

    def _learn(self, word: str) -> bytes:
        known = self.known
        stem = word.rstrip(_ENDINGS)
        if len(stem) < len(word) and not self._closed(stem):
            stem = word
        latin = max(stem) < "\u0250"  # composed letters only
        low = stem.lower() if latin else stem
        ids = known.get(low)
        if ids is None:
            ids = self.older.get(low)
            if ids is None:
                ids = self._plain_ids(low) if self.plain and latin and low.isalpha() else self._ids(stem)
            known[low] = ids
        if len(stem) < len(word):
            ending = word[len(stem) :]
            if ending not in known:
                known[ending] = self._ids(ending)
            ids += known[ending]
        known[word] = ids
        return ids

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Where each text's words begin, each word's place among the distinct ones, and those words."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        first = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        return first[:-1], words.indices.to_numpy(), words.dictionary

    def _found(self, words: pa.Array) -> list:
        """What each word encodes to."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {"": self._ids("")}
        known, learn = self.known.get, self._learn
        return [ids if (ids := known(w)) is not None else learn(w) for w in words.to_pylist()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids in order."""
        if not len(texts):
            return np.empty(0, np.int64), np.empty(0, np.int32)
        first, word, distinct = self._words(texts)
        found = self._found(distinct)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        each = sizes[word]
        place = np.repeat(starts[word] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        return np.add.reduceat(each, first), np.frombuffer(b"".join(found), "<i4")[place]


def _joined(words: pa.Array, separator: str) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), separator)[0].as_py()


def latin_merges(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The tokenizer's merges for many words at once, each closed by a space; None if it marks no word ends.

    The space stands for the mark of a word's end. It joins the last byte before
    anything else merges, as the mark does. A line feed is an id of its own.
    """
    model = json.loads(tokenizer.to_str())["model"]
    mark = model.get("end_of_word_suffix")
    if model["type"] != "BPE" or not mark:
        return None
    letters = {chr(_BYTE_LETTERS.get(b, b)): b for b in range(256)}

    def data(part: str) -> bytes:
        return bytes(letters[c] for c in part.removesuffix(mark)) + b" " * part.endswith(mark)

    single = [bytes([b]) for b in range(256)]
    tokens = dict.fromkeys([*single, *(b + b" " for b in single), *(data(a) + data(b) for a, b in model["merges"])])
    return tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


class WordCounter(WordEncoder):
    """Counts of ids in place of the ids, and the hashes of the words that n-grams are made of.

    Latin words are counted together, which costs less than remembering them; other words one by one.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.merges = latin_merges(self.tokenizer) if self.plain else None

    def _ids(self, text: str) -> int:
        return len(self._encoded(text))

    def _plain_ids(self, word: str) -> int:
        return len(self._pieces(word))

    def _sizes(self, words: pa.Array) -> np.ndarray:
        """Each word's number of ids."""
        if self.merges is None:
            return np.array(self._found(words), np.int64)
        latin = pc.match_substring_regex(words, _LATIN_WORD)
        parted = pc.replace_substring_regex(words.filter(latin), f"[{_ENDINGS}]+$", r" \0")
        ids = self.merges.encode_to_numpy(_joined(parted, " \n").lower() + " \n")
        sizes, at = np.empty(len(words), np.int64), latin.to_numpy(zero_copy_only=False)
        sizes[at] = np.diff(np.flatnonzero(ids == ord("\n")), prepend=-1)[: len(parted)] - 1
        sizes[~at] = self._found(words.filter(pc.invert(latin)))
        return sizes

    def count(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each text's number of ids, and the hashes of its words as ``shingles.word_hashes`` gives them.

        A null text has none. Both come from the distinct words of all texts.
        """
        if not len(texts):
            return np.empty(0, np.int64), []
        first, word, distinct = self._words(texts)
        hashes, line = word_hashes(_joined(distinct, "\n"), by_line=True)
        held = np.bincount(line, minlength=len(distinct))
        starts = np.cumsum(held) - held
        each = held[word]
        upto = np.cumsum(each)
        spread = hashes[np.repeat(starts[word] - (upto - each), each) + np.arange(each.sum())]
        return np.add.reduceat(self._sizes(distinct)[word], first), np.split(spread, np.append(0, upto)[first[1:]])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for the tokenizer at ``path``, kept from task to task."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def word_counter(path: str) -> WordCounter:
    """This Python worker's counter for the tokenizer at ``path``, kept from task to task."""
    return WordCounter(path)
