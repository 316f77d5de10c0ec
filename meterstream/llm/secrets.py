"""Find credentials in texts with regular expressions behind a trigram index.

Each rule's pattern yields a Boolean query over the trigrams that any match
must hold. An inverted index over those trigrams gives the documents that
can match; only they are searched with the pattern. Rules without mandatory
trigrams search every text. All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.llm.tables import stored
from meterstream.llm.trigrams import required_trigrams


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @property
    def regex(self) -> Column:
        return F.lit(f"(?i){self.pattern}" if self.any_case else self.pattern)


#: Rules in the order in which spans with the same start are listed.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: Characters of the blocks that a text is cut into before pieces are taken from it.
BLOCK = 1024


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index over ``trigrams``: a row (trigram, doc_id) for each document that holds one, in any case."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", F.explode(held).alias("trigram")).sortWithinPartitions("trigram")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The documents whose postings satisfy some rule's trigram query, with the kinds of those rules."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))  # at most the rules' trigrams
    passed = []
    for rule in rules:
        query = F.lit(True)
        for clause in required_trigrams(rule.pattern):
            some = F.lit(False)
            for needed in sorted(map(sorted, clause)):
                some = some | (F.size(F.array_intersect("held", F.array(*map(F.lit, needed)))) == len(needed))
            query = query & some
        passed.append(F.when(query, F.lit(rule.kind)))
    return held.select("doc_id", F.array_compact(F.array(*passed)).alias("kinds")).where(F.size("kinds") > 0)


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """All values up to each place put together by ``join``, in as many passes over the array as its length has binary digits.

    Each pass joins what a place holds with what the one 1, 2, 4, ... places before holds.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def double(held: Column, number: Column) -> Column:
        back = F.pow(F.lit(2), number).cast("int")
        return F.transform(held, lambda x, i: F.when(i >= back, join(x, F.get(held, i - back))).otherwise(x))

    return F.aggregate(passes, values, double)


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """All counting matches of ``rule`` as an array of (start, rank, kind, end), by start.

    Cutting the text at the matches gives the lengths between them, and
    their running sum gives the positions in characters.
    """
    between = F.transform(F.split(text, rule.regex, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, rule.regex, F.lit(0)), F.length)
    counted = F.transform(F.regexp_extract_all(text, rule.regex, F.lit(rule.group)), F.length)
    ends = running(F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, whole: gap + whole), lambda a, b: a + b)

    def span(found: Column) -> Column:
        return F.struct((found["end"] - found["whole"]).alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), found["end"].alias("end"))

    found = F.filter(F.arrays_zip(ends.alias("end"), matches.alias("whole"), counted.alias("counted")), lambda f: f["counted"] >= rule.least)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return F.when(F.regexp(text, rule.regex), F.transform(found, span)).otherwise(none)


def with_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``: every rule's matches in the whole text, by start and then by the order of the rules.

    A null text holds none. Rows that share a doc_id, or have none, are each searched.
    """
    indexed = tuple(r for r in rules if required_trigrams(r.pattern))
    trigrams = sorted({t for r in indexed for clause in required_trigrams(r.pattern) for needed in clause for t in needed})
    index = stored(postings(docs, trigrams), "trigram-postings")
    passed = candidates(index, indexed).select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
    rows = docs.join(passed, docs["doc_id"].eqNullSafe(passed["_id"]), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = match_spans(F.coalesce("text", F.lit("")), rule, order)
        found.append(F.when(F.array_contains("_kinds", rule.kind), spans) if rule in indexed else spans)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    spans = F.array_sort(F.concat(*[F.coalesce(f, none) for f in found]))
    return rows.select(*[rows[c] for c in docs.columns], spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of matches of each base rule, a digest of their spans, and the spans of all rules."""
    found = with_spans(docs.select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.size(F.filter(F.col("spans")["kind"], lambda k: k == r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``, columns unchanged.

    Overlapping matches are replaced as one. ``n_chars`` follows the new text.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]  # kept apart, whatever their names
    found = with_spans(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others")))
    # Blocks of the text spare every piece a search from the text's beginning.
    found = found.withColumn("blocks", F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))))
    found = found.withColumn("covered", running(F.col("spans")["end"], F.greatest))

    def piece(start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
        head = F.substring(F.get("blocks", first), start % BLOCK + 1, F.least(end - start, F.lit(BLOCK)))
        middle = F.array_join(F.slice("blocks", first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        tail = F.substring(F.coalesce(F.get("blocks", last), F.lit("")), F.lit(1), end % BLOCK)
        return F.when(first == last, head).otherwise(F.concat(head, middle, tail))

    def replaced(span: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(0)).otherwise(F.get("covered", i - 1))
        return F.when(span["start"] >= before, F.concat(piece(before, span["start"]), F.lit(mark))).otherwise("")

    covered = F.element_at("covered", -1)
    rest = F.concat(F.array_join(F.transform("spans", replaced), ""), piece(covered, F.length("text")))
    changed = F.size("spans") > 0
    columns = {c: F.col("others")[c] for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("clean")}
    if "n_chars" in others:
        columns["n_chars"] = F.when(changed, F.length("clean")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    rows = found.withColumn("clean", F.when(changed, rest).otherwise(F.col("text")))
    return rows.select(*[columns[c].alias(c) for c in docs.columns])
