"""Mixtures, token alignment and bit-plane clusters against plain Python; all texts are made up for the test."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterstream.llm import bit_planes, mixing
from meterstream.llm.alignment import AlignSettings, align_report

DOCS = "doc_id long, text string, source string, size long, taken string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Mixing


def _mix_docs(spark, rows):
    return spark.createDataFrame([(i, t, s, -1, "x") for i, t, s in rows], DOCS).repartition(3)


def _targets(totals, weights=(1, 2, 3), most=3):
    """The shares by repeated sharing out, as a plain loop."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        left = sum(totals.values()) - sum(most * totals[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * totals[s] if s in full else left * weight[s] / open_weight for s in totals}
        over = {s for s in totals if s not in full and target[s] > most * totals[s]}
        if not over:
            return target
        full |= over


def test_mixture_meets_targets_and_limits(spark):
    rng = random.Random(1)
    rows = [(i, " \n".join(rng.choice(["a", "bé", "c\xa0d", "."]) for _ in range(rng.randrange(0, 300))), rng.choice(["b", "a", None, "", "ö"])) for i in range(400)]
    rows += [(1000, "tiny source of a few words", "zz"), (1001, None, "a"), (1002, "", "only empty"), (1003, "w " * 20_000, "b"), (1003, "w " * 20_000, "b")]
    words = Counter()
    for _, text, source in rows:
        words[source] += len((text or "").replace("\n", " ").split(" ")) - (text or "").replace("\n", " ").split(" ").count("")
    settings = mixing.MixSettings(block_words=8, group_rows=50, shard_blocks=500)
    found = mixing.mix_report(_mix_docs(spark, rows), settings).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(i for i, _, _ in rows)
    source_of, target, taken = {i: s for i, _, s in rows}, _targets(words), Counter()
    for r in found:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == words[source] and math.isclose(r["target"], target[source], abs_tol=1e-6)
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert target["zz"] == 3 * words["zz"] and taken["zz"] == 3 * words["zz"]  # a source that can't give its share
    assert all(abs(taken[s] - target[s]) <= 16 for s in words)

    mixture = mixing.mix(_mix_docs(spark, rows), settings)
    parts = mixture.collect()
    assert Counter(r["source"] for r in parts for _ in range(r["words"])) == +taken
    assert all(len(r["text"].split(" ")) == r["words"] for r in parts) and len({r["shard"] for r in parts}) > 3
    assert _rows(mixing.mix_report(_mix_docs(spark, rows[::-1]), settings)) == sorted(map(tuple, found), key=str)


def test_mixture_of_nothing(spark):
    empty = _mix_docs(spark, [(1, "a", "a")]).limit(0)
    assert mixing.mix(empty).count() == mixing.mix_report(empty).count() == 0
    assert [tuple(r) for r in mixing.mix_report(_mix_docs(spark, [(1, None, None)])).collect()] == [(1, 0, 0, 0.0, 0)]


def test_permutation_visits_every_place_once(spark):
    for size in (1, 2, 7, 1000):
        places = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), [F.lit(5)]).alias("p"))
        assert sorted(r["p"] for r in places.collect()) == list(range(size))


# Token alignment


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _aligned(docs, files):
    """Every column from whole texts, with all overlaps found by comparing byte ranges."""
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def spans(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends))

    found, holders = {}, Counter()
    for key, text in docs:
        a, b = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found[key] = None
            continue
        a_at, b_at = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_at) for y, (t, f) in zip(b, b_at) if s < f and t < e]
        cuts, groups = sorted({e for _, e in a_at} & {e for _, e in b_at}), []
        for low, high in zip([0, *cuts], cuts):
            sides = [",".join(str(x) for x, (_, e) in zip(ids, at) if low < e <= high) for ids, at in ((a, a_at), (b, b_at))]
            groups.append("|".join(sides))
        found[key] = (len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        holders.update(set(links))
    best = {}
    for (x, _), n in holders.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for key, row in found.items():
        if row is None:
            out.append((key, 0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, n_groups, links, digest = row
            out.append((key, n_a, n_b, n_groups, len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links), digest))
    return sorted(out, key=str)


def test_alignment_equals_whole_texts_at_any_range_size(spark, tokenizer_files):
    rng = random.Random(3)
    bits = ["a", "b c", " ", "  ", "\n", "\t", "\r", "\r\n", "　", "\xa0", "▁", "é", "é", "1", "23", ".", ",", "'s", "中文", "<|endoftext|>"]
    bits += ["<s>", "<0x41>", "🙂", "\x1c", "​", " ", "\x85", "word", "Word", "{", "}", "ﬁ", "\x00", "   x", "Straßenbahn", "untokenisable"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(0, 30))) for _ in range(400)] + ["", "same", "same", " ", "x" * 300]
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in [*docs, (9999, None)]], "doc_id long, text string, slice string, n_a int").repartition(4)
    want = _aligned([*docs, (9999, None)], tokenizer_files)
    assert sum(r[1] > 0 for r in want) > 200
    for settings in (AlignSettings(), AlignSettings(range_chars=7, fan_in=3, slice_pairs=50, known_chars=500)):
        assert _rows(align_report(df, *tokenizer_files, settings)) == want


def test_alignment_of_repeated_ids_and_nothing(spark, tokenizer_files):
    twice = spark.createDataFrame([(1, "one text"), (1, "one text"), (1, "another")], "doc_id long, text string")
    rows = align_report(twice, *tokenizer_files).collect()
    assert len(rows) == 3 and len({r["groups_sha256"] for r in rows}) == 2
    assert align_report(twice.limit(0), *tokenizer_files).count() == 0


# Clusters


def _clustered(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[0], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[c])] if c in members else old for c, old in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in found), key=str)


def test_clusters_equal_plain_distances(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(64)]) for i in range(300)]
    rows += [(400, None), (401, [1.0] * 63), (402, [None] + [0.0] * 63), (403, [math.nan] * 64), (404, [math.inf] * 64), (405, []), (7, rows[7][1])]
    rows += [(500 + i, [0.0] * 64) for i in range(9)]  # ties between equal starting centroids
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<double>, cluster string, square int").repartition(3)
    assert _rows(bit_planes.centroid_clusters(df, k=12, rounds=3)) == _clustered(rows, 12, 3)
    few = df.where("vec_id < 4")
    assert _rows(bit_planes.centroid_clusters(few, k=12, rounds=2)) == _clustered(rows[:4], 12, 2)
    assert bit_planes.centroid_clusters(df.limit(0)).count() == 0


def test_plane_products_are_exact():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(1 << 20), 1 << 20, (50, 64)), rng.integers(-(1 << 20), 1 << 20, (7, 64))
    assert (bit_planes.products(bit_planes.pack(a, 21), bit_planes.pack(b, 21)) == a @ b.T).all()
    assert (bit_planes.plane_sums(bit_planes.pack(a, 21)) == a.sum(axis=0)).all()
