"""Align the tokens of two tokenizers over the bytes of the same texts.

Wherever a token of each ends at the same byte, a group of tokens closes. A
stretch of text is summed up as a fragment: the text before the first place
where both tokenizers surely part, the closed groups between, and the text
after the last such place. Fragments compose associatively, so a very long
text is cut into ranges that are encoded in many tasks and joined in a tree.

How many documents link two token ids is counted over the whole corpus. For
that, documents lie in slices of bounded size; a slice looks up each pair of
ids once, however many of its documents hold it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterstream.llm.tables import stored

#: White space as the byte-level tokenizer's split pattern knows it, and that of it which never starts a unit.
_SPACE = "\t-\r \x85\xa0  -     　"
_ODD_SPACE = _SPACE.replace("\t-\r ", "\v-\r")
_UNIT = re.compile(f"[{_SPACE}]*+[^{_SPACE}]*+(?:[{_ODD_SPACE}][{_SPACE}]*+[^{_SPACE}]*+)*+")

#: How byte-level vocabularies of this family split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class AlignSettings:
    """Texts longer than ``range_chars`` are cut into such ranges, joined ``fan_in`` at a time.

    A slice closes after ``slice_pairs`` pairs of ids; a worker remembers units of up to ``known_chars`` characters together.
    """

    range_chars: int = 1 << 16
    fan_in: int = 16
    slice_pairs: int = 500_000
    known_chars: int = 4_000_000


def units(text: str) -> list[str]:
    """Cut ``text`` before every space, tab or line feed that follows something else than white space.

    Neither tokenizer has a token across such a place, so both encode the units on their own.
    """
    return _UNIT.findall(text)[:-1]


class Aligner(dict):
    """The numbers of the units that a Python worker knows, and what each holds."""

    def __init__(self, byte_file: str, piece_file: str):
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        tokens = Tokenizer.from_file(byte_file).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(letters.get, token)): i for token, i in tokens.items() if letters.keys() >= {*token}}
        self.a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁][▁\t\n]", p) for p in pieces):
            raise ValueError("this model joins white space to the word before it; it cannot encode unit by unit")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[[*ranks.values()]] = [*map(len, ranks)]
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        #: Each id as text with the sign that follows it: inside a side of a group, and at its end.
        self.shown = [f"{i}{sign}" for size, end in ((len(self.a_sizes), "|"), (len(pieces), ";")) for i in range(size) for sign in (",", end)]
        self.lead = len(self.b.encode("a"))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.chars, self.texts = 0, []
        self.right, self.a_count, self.b_count, self.group_count, self.links = (array("q") for _ in range(5))
        self.first = array("q", [0])

    def learn(self, new: list[str]) -> None:
        """Encode units and find their groups and links, all in one go."""
        alone = [u for u in new if u[-1].isspace()]  # would run into the next unit
        new = [u for u in new if not u[-1].isspace()] + alone
        a = np.array(self.a.encode_ordinary("".join(new[: len(new) - len(alone)])) + [i for u in alone for i in self.a.encode_ordinary(u)], np.int64)
        b_lists = [ids[self.lead :] for ids in self.b.encode([f"a{u}" for u in new], num_threads=1)]
        data = [u.encode() for u in new]
        right = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == d for ids, d in zip(b_lists, data)])
        number = np.arange(len(new))
        a_unit = np.searchsorted(np.cumsum([*map(len, data)]), np.cumsum(self.a_sizes[a]))
        b_unit = np.repeat(number, [*map(len, b_lists)])
        b = np.fromiter((i for ids in b_lists for i in ids), np.int64, len(b_unit))
        a, a_unit, b, b_unit = a[right[a_unit]], a_unit[right[a_unit]], b[right[b_unit]], b_unit[right[b_unit]]

        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends, both = np.union1d(a_end, b_end), np.intersect1d(a_end, b_end, assume_unique=True)
        a_at = np.searchsorted(a_end, ends)
        links = a[a_at] * len(self.b_sizes) + b[np.searchsorted(b_end, ends)]
        a_group, b_group = np.searchsorted(both, a_end), np.searchsorted(both, b_end)
        signs = np.append(2 * a + (both[a_group] == a_end), 2 * (b + len(self.a_sizes)) + (both[b_group] == b_end))
        order = np.argsort(np.append(2 * a_group, 2 * b_group + 1), kind="stable")
        shown = [*map(self.shown.__getitem__, signs[order].tolist())]

        def per_unit(owner: np.ndarray) -> np.ndarray:
            return np.bincount(owner, minlength=len(new))

        a_count, b_count, link_count = per_unit(a_unit), per_unit(b_unit), per_unit(a_unit[a_at])
        cuts = np.append(0, np.cumsum(a_count + b_count)).tolist()
        group_count = per_unit(a_unit[np.searchsorted(a_end, both)])
        for column, values in ((self.right, right), (self.a_count, a_count), (self.b_count, b_count), (self.group_count, group_count), (self.links, links)):
            column.frombytes(values.astype(np.int64).tobytes())
        self.first.frombytes((self.first[-1] + np.cumsum(link_count)).astype(np.int64).tobytes())
        self.update(zip(new, range(len(self.texts), len(self.texts) + len(new))))
        self.texts += ["".join(shown[i:j]) for i, j in zip(cuts, cuts[1:])]
        self.chars += sum(map(len, new))


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


@dataclass
class Closed:
    """What closed units add up to; ``right`` is false once the tokens' bytes differ from the text's.

    A group's text ends in a semicolon. Pairs are a * 2^32 + b, ascending.
    """

    right: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))


def _counted(values: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, with the sum of their times."""
    if not len(values):
        return values, times
    order = np.argsort(values)
    values, times = values[order], times[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.add.reduceat(times, first)


def close(stretches: list[list[str]], aligner: Aligner, settings: AlignSettings) -> list[Closed]:
    """Sum up the units of each stretch."""
    if aligner.chars > settings.known_chars:
        aligner.forget()
    if new := {*chain.from_iterable(stretches)} - aligner.keys():
        aligner.learn([*new])
    sizes = np.array([*map(len, stretches)])
    unit = np.fromiter(map(aligner.__getitem__, chain.from_iterable(stretches)), np.int64, sizes.sum())
    owner, ends = np.repeat(np.arange(len(stretches)), sizes), np.append(0, np.cumsum(sizes))

    def totals(column: array) -> list[int]:
        upto = np.append(0, np.cumsum(np.frombuffer(column, np.int64)[unit]))
        return np.diff(upto[ends]).tolist()

    if not len(unit):
        return [Closed() for _ in stretches]
    right, n_a, n_b, n_groups = (totals(c) for c in (aligner.right, aligner.a_count, aligner.b_count, aligner.group_count))
    held, times = np.unique(owner << 32 | unit, return_counts=True)
    owner, distinct = held >> 32, held & 0xFFFFFFFF
    first = np.array(aligner.first)
    links = first[distinct + 1] - first[distinct]
    place = np.repeat(first[distinct] - (np.cumsum(links) - links), links) + np.arange(links.sum())
    second = len(aligner.b_sizes)
    span = len(aligner.a_sizes) * second
    pairs, times = _counted(np.repeat(owner * span, links) + np.array(aligner.links)[place] if len(place) else place, np.repeat(times, links))
    cuts = np.searchsorted(pairs, np.arange(len(stretches) + 1) * span)
    pairs %= span
    pairs = (pairs // second) << 32 | pairs % second
    numbers, found = unit.tolist(), []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if right[i] < sizes[i]:
            found.append(Closed(right=False))
        else:
            text = "".join(map(aligner.texts.__getitem__, numbers[ends[i] : ends[i + 1]]))
            found.append(Closed(True, n_a[i], n_b[i], n_groups[i], text, pairs[a:b], times[a:b]))
    return found


def add_up(parts: Iterable[Closed]) -> Closed:
    """Closed stretches that follow one another, as one."""
    parts = [*parts]
    if not all(p.right for p in parts):
        return Closed(right=False)
    pairs, times = _counted(np.concatenate([p.pairs for p in parts]), np.concatenate([p.times for p in parts])) if parts else (Closed().pairs, Closed().times)
    text = "".join(p.groups for p in parts)
    return Closed(True, sum(p.n_a for p in parts), sum(p.n_b for p in parts), sum(p.n_groups for p in parts), text, pairs, times)


@dataclass
class Fragment:
    """An open text, or an open prefix, closed units and an open suffix."""

    prefix: str
    closed: Closed | None = None
    suffix: str = ""


def compose(fragments: Iterable[Fragment], aligner: Aligner, settings: AlignSettings) -> Fragment:
    """The fragment of a text from the fragments of its stretches, in order."""
    prefix, closed, rest = None, [], ""
    for part in fragments:
        rest += part.prefix
        found = units(rest)
        if part.closed is None:  # the last unit goes on
            found, rest = found[:-1], found[-1] if found else ""
        if prefix is None and found:
            prefix, found = found[0], found[1:]
        elif prefix is None and part.closed is not None:
            prefix = ""
        if found:
            closed += close([found], aligner, settings)
        if part.closed is not None:
            closed.append(part.closed)
            rest = part.suffix
    return Fragment(rest) if prefix is None else Fragment(prefix, add_up(closed), rest)


def whole(fragment: Fragment, aligner: Aligner, settings: AlignSettings) -> Closed:
    """A whole text's groups: its ends close the open parts."""
    ends = close([units(fragment.prefix), units(fragment.suffix)], aligner, settings)
    return add_up([ends[0], *([fragment.closed] if fragment.closed else []), ends[1]])


_CLOSED = "right boolean, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
_ALIGNED = f"doc_id long, slice long, {_CLOSED}"
_FRAGMENTS = f"doc_id long, row long, part long, prefix string, suffix string, {_CLOSED}"
_CLOSED_TYPES = [pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
_CLOSED_NAMES = [f.split()[0] for f in _CLOSED.split(", ")]


def _closed_columns(rows: list[Closed | None]) -> list[pa.Array]:
    return [pa.array([None if r is None else getattr(r, n) for r in rows], t) for n, t in zip(_CLOSED_NAMES, _CLOSED_TYPES)]


def align(docs: DataFrame, byte_file: str, piece_file: str, settings: AlignSettings = AlignSettings()) -> DataFrame:
    """Per document its groups as text (``a1,a2|b1;a3|b2;``), counts, and linked id pairs with their number of links.

    The byte-level tokenizer of ``byte_file`` encodes a space and the text, the
    model of ``piece_file`` the text, to which it adds the space itself.
    ``right`` is false and all else empty for texts that are null, empty, or
    not given back by both tokenizers byte by byte. ``slice`` names documents
    stored together. Rows that share a doc_id are aligned each on its own.
    """
    size = F.coalesce(F.length("text"), F.lit(0))
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, held = _aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column("text").to_pylist()
                found = close([units(f" {t}") if t else [] for t in texts], aligner, settings)
                found = [c if t else Closed(right=False) for c, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([number] * len(part), pa.int64()), *_closed_columns(found)], ["doc_id", "slice", *_CLOSED_NAMES])
                held += sum(len(c.pairs) for c in found)
                if held > settings.slice_pairs:
                    number, held = number + 1, 0

    return rows.where(size <= settings.range_chars).mapInArrow(short, _ALIGNED).union(_long_texts(rows.where(size > settings.range_chars), byte_file, piece_file, settings))


def _long_texts(rows: DataFrame, byte_file: str, piece_file: str, settings: AlignSettings) -> DataFrame:
    """Align texts by ranges: each range becomes a fragment in a task of its own, and a tree of tasks joins them."""
    length, fan_in = settings.range_chars, settings.fan_in

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text, row = f" {text}", row + 1
                for part, at in enumerate(range(0, len(text), length)):
                    yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "row": row, "part": part, "text": text[at : at + length]}], ranges)

    ranges = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("part", pa.int64()), ("text", pa.string())])
    texts = stored(rows.mapInArrow(cut, "doc_id long, row long, part long, text string"), "text-ranges")
    count, last = texts.agg(F.count(F.lit(1)), F.max("part")).first()

    def table(found: list[tuple[int, int, int, Fragment]]) -> pa.Table:
        doc_ids, numbers, parts, fragments = zip(*found)
        opened = [pa.array([getattr(f, n) for f in fragments], pa.string()) for n in ("prefix", "suffix")]
        keys = [pa.array(k, pa.int64()) for k in (doc_ids, numbers, parts)]
        return pa.Table.from_arrays([*keys, *opened, *_closed_columns([f.closed for f in fragments])], ["doc_id", "row", "part", "prefix", "suffix", *_CLOSED_NAMES])

    def open_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for batch in batches:
            for r in batch.to_pylist():
                yield from table([(r["doc_id"], r["row"], r["part"], compose(map(Fragment, (r["text"][:1], r["text"][1:])), aligner, settings))]).to_batches()

    def fragment(r: dict) -> Fragment:
        if r["right"] is None:
            return Fragment(r["prefix"])
        closed = Closed(*(np.array(r[n], np.int64) if n in ("pairs", "times") else r[n] for n in _CLOSED_NAMES))
        return Fragment(r["prefix"], closed, r["suffix"])

    def join(rows: pa.Table) -> pa.Table:
        found = rows.sort_by("part").to_pylist()
        joined = compose(map(fragment, found), _aligner(byte_file, piece_file), settings)
        return table([(found[0]["doc_id"], found[0]["row"], found[0]["part"], joined)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                closed = whole(fragment(r), _aligner(byte_file, piece_file), settings)
                yield pa.RecordBatch.from_arrays([pa.array([r["doc_id"]], pa.int64()), pa.array([-1 - r["row"]]), *_closed_columns([closed])], ["doc_id", "slice", *_CLOSED_NAMES])

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, count // 64)
    fragments = texts.repartition(tasks, "row", "part").mapInArrow(open_ranges, _FRAGMENTS)
    width = 1
    while width <= (last or 0):
        width *= fan_in
        fragments = stored(fragments.groupBy("row", F.floor(F.col("part") / width)).applyInArrow(join, _FRAGMENTS), "text-fragments")
    return fragments.mapInArrow(finish, _ALIGNED)


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of each slice (slice, pair, docs), and over all documents (pair, docs, best).

    ``docs`` counts the documents that link the pair; ``best`` is true where no other pair of the same first id has more.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, lists = batch.column("slice").to_numpy(), batch.column("pairs")
            cuts = np.append(np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])), len(numbers)) if len(numbers) else [0]
            for a, b in zip(cuts, cuts[1:]):
                pairs, docs = np.unique(lists.slice(a, b - a).flatten().to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), numbers[a])), pa.array(pairs), pa.array(docs)], ["slice", "pair", "docs"])

    held = stored(aligned.where(F.size("pairs") > 0).select("slice", "pairs").mapInArrow(distinct, "slice long, pair long, docs long"), "slice-pairs")
    counted = held.groupBy("pair").agg(F.sum("docs").alias("docs"))
    first = F.shiftright("pair", 32)
    most = F.max("docs").over(Window.partitionBy(first))  # no more rows than the second vocabulary has
    return held, counted.select("pair", "docs", (F.col("docs") == most).alias("best"))


def align_report(docs: DataFrame, byte_file: str, piece_file: str, settings: AlignSettings = AlignSettings()) -> DataFrame:
    """Per document doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    A link counts as many documents as link its two ids. ``count_sum`` adds
    that up over a document's links; ``n_best`` counts the links that no other
    pair of their first id exceeds. Texts without tokens have zeros and an
    empty digest.
    """
    digest = F.when(F.col("right"), F.sha2(F.rtrim("groups", F.lit(";")), 256)).otherwise("")
    found = align(docs, byte_file, piece_file, settings).select("doc_id", "slice", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "pairs", "times")
    found = stored(found, "aligned-texts")
    held, counted = pair_counts(found)
    known = held.select("slice", "pair").join(counted, "pair")

    def tally(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pair, docs, best = (known.column(c).to_numpy() for c in ("pair", "docs", "best"))
        lists, times = (texts.column(c).combine_chunks() for c in ("pairs", "times"))
        at, times = np.searchsorted(pair, lists.flatten().to_numpy()), times.flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())

        def per_text(values: np.ndarray) -> pa.Array:
            upto = np.append(0, np.cumsum(values, dtype=np.int64))
            return pa.array(upto[ends] - upto[np.append(0, ends[:-1])])

        sums = {"n_links": per_text(times), "n_best": per_text(times * best[at]), "count_sum": per_text(times * docs[at])}
        kept = {c: texts.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
        return pa.table(kept | sums)

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    rows = found.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(tally, schema)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
