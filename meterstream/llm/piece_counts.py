"""Count the pieces of texts under a unigram vocabulary, without listing them.

Aho-Corasick finds every vocabulary piece in a word; dynamic programming then
carries the best score and its number of pieces to each position. Equal
scores go to the path whose last piece starts first, as the tokenizer does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Stands for a space, at the start of each word.
SPACE = "▁"
_FIRST_SPACE = re.compile("(?<! ) ")

#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0

#: Distinct words remembered by each Python worker before it starts afresh.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, by id."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]


class PieceCounter:
    """Counts pieces for a vocabulary of (piece, score).

    Where the vocabulary has a piece for every byte, an unknown character
    counts as its UTF-8 bytes; otherwise a run of them counts as one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        names = {piece for piece, _ in vocabulary}
        self.single = {p for p in names if len(p) == 1}
        self.bytes = all(f"<0x{b:02X}>" in names for b in range(256))
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        score, count, unknown = [0.0], [0], [False]
        matches = list(self.automaton.iter(word))  # by end, the longest first
        at = 0
        for end, character in enumerate(word):
            best = None
            while at < len(matches) and matches[at][0] == end:
                length, value = matches[at][1]
                start = end + 1 - length
                total = value + score[start]
                if best is None or total > best[0]:
                    best = (total, count[start] + 1, False)
                at += 1
            if character not in self.single:
                total = self.unknown + score[end]
                if best is None or total > best[0]:
                    more = len(character.encode("utf-8", "replace")) if self.bytes else int(not unknown[end])
                    best = (total, count[end] + more, True)
            score.append(best[0])
            count.append(best[1])
            unknown.append(best[2])
        return count[-1]

    def count(self, text: str | None) -> int:
        """Pieces of the whole text; words are cut before each run of spaces, and the first gets a space."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = _FIRST_SPACE.split(text) if "  " in text else text.split(" ")
        if not words[0]:
            del words[0]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.count_word(SPACE + word.replace(" ", SPACE))
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's number of pieces: doc_id, n_pieces; a null or empty text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            found = [counter.count(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_pieces long")
