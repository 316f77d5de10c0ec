"""Find benchmark items that a corpus quotes, also with a few edits.

An item of n characters may differ from its quotation by one edit for every
``chars_per_edit`` characters. Cut into one piece more than that budget, at
least one piece must survive unchanged, so exact piece hits give every place
to look at; Myers' bit-parallel edit distance then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def plain_text(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split()) if text else ""


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` cut into ``budget`` + 1 parts of nearly equal length, each with its offset."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' algorithm: one bit per pattern character holds whether the distance
    rises or falls there, and each text character updates all bits at once.
    """
    high, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    at: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        at[c] |= 1 << i
    rises, falls, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = at.get(c, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        if up & high:
            distance += 1
        elif down & high:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        vertical = equal | falls
        rises, falls = (down | ~(vertical | up)) & full, up & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemFinder:
    """Looks for benchmark items (id, plain text) in plain texts."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int):
        self.items = [(key, text, len(text) // chars_per_edit) for key, text in items if text]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                places[piece].append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """For each item within its budget: id, distance, start and end of its closest, first place."""
        if not self.items or not text:
            return []
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.automaton.iter(text):
            for i, offset in places:
                starts[i].add(end + 1 - length - offset)
        found = []
        for i, places in sorted(starts.items()):
            key, item, budget = self.items[i]
            best = None
            last = None
            for start in sorted(places):
                if best and best[0] == 0:
                    break
                if last is not None and start <= last + budget:
                    continue  # the window just read covers it
                low = max(0, start - budget)
                if start >= 0 and text.startswith(item, start):
                    hit = (0, start, start + len(item))
                else:
                    window = text[low : start + len(item) + 2 * budget]
                    distance, end = best_end(item, window)
                    if distance > budget:
                        last = start
                        continue
                    back = best_end(item[::-1], window[:end][::-1])[1]
                    hit = (distance, low + end - back, low + end)
                last = start
                best = min(best or hit, hit)
            if best:
                found.append((key, *best))
        return found


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], chars_per_edit: int) -> ItemFinder:
    return ItemFinder(list(items), chars_per_edit)


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Broadcast]:
    """The distinct items (id, plain text) in broadcast blocks of about ``block_chars`` characters."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        rows = items.where(F.col("text").isNotNull() & (block == number)).select("item_id", "text").distinct().collect()
        yield items.sparkSession.sparkContext.broadcast(tuple((r.item_id, plain_text(r.text)) for r in rows))


def find_items(docs: DataFrame, items: DataFrame, chars_per_edit: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each benchmark item found in each document: doc_id, item_id, distance, start, end.

    ``items`` has item_id and text. Positions count characters of the
    document's plain text (lower case, single spaces), end exclusive. An item
    found in several places is reported at its closest, then first one. Null
    and blank texts hold nothing and match nothing. The items are read in
    blocks of about ``block_chars`` characters, each with a pass of its own.
    """
    result = None
    for wanted in item_blocks(items, block_chars):

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            finder = _finder(wanted.value, chars_per_edit)
            for batch in batches:
                texts = batch.column("text").to_pylist()
                found = [(key, *hit) for key, text in zip(batch.column("doc_id").to_pylist(), texts) for hit in finder.find(plain_text(text))]
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "distance", "start", "end"])

        hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, distance long, start long, end long")
        result = hits if result is None else result.union(hits)
    return result


def keep_uncontaminated(docs: DataFrame, items: DataFrame, chars_per_edit: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that quote no benchmark item, columns unchanged; each row is judged by its own text."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    for wanted in item_blocks(items, block_chars):

        def clean(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            finder = _finder(wanted.value, chars_per_edit)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(plain_text(t)) for t in batch.column("text").to_pylist()], pa.bool_()))

        rows = rows.mapInArrow(clean, rows.schema)
    return rows.select("row.*")
