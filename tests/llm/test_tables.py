"""Operations across documents against brute force over small made-up tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from made_up import frame, prose

from billwatch.llm import exact_copies, fluency, main_text, mixture, near_copies, outliers, shards


def edited(text: str, rng: random.Random, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def similar_texts() -> list[str]:
    rng = random.Random(9)
    bases = [prose(i, 150) for i in range(12)]
    texts = [edited(rng.choice(bases), rng, rng.choice([0, 0, 1, 2, 3, 5, 8])) for _ in range(300)]
    return texts + ["", " ", "one two", "one two"]


def test_near_copies(spark, similar_texts, monkeypatch):
    # Small blocks, so that neighbourhoods are compared in several tasks.
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    sets = []
    for text in similar_texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    n = len(sets)
    near = [[j for j in range(n) if j != i and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])] for i in range(n)]
    classes = {}
    for i in range(n):
        reached, stack = {i}, [i]
        while stack:
            new = set(near[stack.pop()]) - reached
            reached |= new
            stack += new
        classes[i] = min(reached)
    found = near_copies.near_copies(frame(spark, similar_texts)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {i: (classes[i], len(near[i])) for i in range(n)}


def test_exact_copies(spark, similar_texts):
    rows = exact_copies.exact_copies(frame(spark, similar_texts)).collect()
    for row in rows:
        same = [i for i, t in enumerate(similar_texts) if t == similar_texts[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), row["doc_id"] == max(same))


def test_chunks_make_up_the_text(spark, similar_texts):
    long = [prose(1, 3000), "x" * 10_000, "a\nb " * 2000, "", "é\U0001f600 " * 900]
    docs = frame(spark, long).select("text", exact_copies.chunks("text").alias("chunks"))
    assert all("".join(r["chunks"]) == r["text"] for r in docs.collect())


@pytest.mark.parametrize("huge", [0, 1])
def test_shards(spark, similar_texts, huge):
    texts = similar_texts * 3 + ["the same"] * (3000 * huge)
    rows = shards.even_shards(frame(spark, texts), 6).collect()
    places, totals, homes = {}, [0] * 6, {}
    for r in rows:
        places.setdefault(r["shard"], []).append(r["slot"])
        totals[r["shard"]] += r["size"]
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert all(len(s) == 1 for s in homes.values())
    # All but a shard that one huge text fills are even.
    even = sorted(totals)[: 6 - huge]
    assert max(even) - min(even) <= 3 * max(len(t) * 12 for t in similar_texts)


def test_mixture(spark):
    texts = [prose(i, 20 + i % 50) for i in range(400)]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "CASE WHEN doc_id < 300 THEN 'a' WHEN doc_id < 320 THEN 'b' WHEN doc_id < 390 THEN 'c' END AS source")
    rows = mixture.mix(docs).collect()
    sizes = {s: sum(len(texts[i].split()) for i in range(*s)) for s in ((0, 300), (300, 320), (320, 390), (390, 400))}
    weights, budget = dict(zip(sizes, (3, 1, 2, 3))), 1.5 * sum(sizes.values())
    full: set = set()
    while True:  # share anew whatever a stopped source leaves
        level = (budget - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and weights[s] * level > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for s, size in sizes.items():
        own = [r for r in rows if s[0] <= r["doc_id"] < s[1]]
        target = 2 * size if s in full else weights[s] * level
        assert {r["source_size"] for r in own} == {size} and own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= 0.5
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    assert rows and sorted(rows) == sorted(mixture.mix(docs.repartition(5)).collect())


def test_outliers(spark):
    good = [prose(i, 60 + i % 200) for i in range(400)]
    junk = [" ".join(w + "###" for w in prose(i, 100).split()) for i in range(20)]
    rows = outliers.outliers(frame(spark, good + junk)).collect()
    assert all(r["kept"] == (r["doc_id"] < 400) for r in rows)


def test_small_sources_are_judged_too(spark):
    # Of 30 sources with 9 documents each, 10 share a language of their own.
    good = [prose(i, 60 + i % 200) for i in range(270)]
    junk = [" ".join(w * 8 for w in prose(i, 100).split()) for i in range(6)]
    rows = [(i, t, f"l{i % 3}" if i < 200 else "rare", f"s{i % 30}") for i, t in enumerate(good + junk)]
    found = outliers.outliers(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert all(r["kept"] == (r["doc_id"] < 270) and r["distance"] is not None for r in found)


def test_estimate_is_that_of_the_closest_core(spark):
    """One more concentration step, done directly, leaves the estimate as it is."""
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(900, 5)) * [1, 0.8, 0.5, 0.6, 0.4] + 2, rng.normal(size=(100, 5)) * 0.2 + 9])
    (model,) = outliers.fit(spark.createDataFrame([("a", v.tolist()) for v in x], "cohort string, x array<double>")).collect()
    inverse = np.array(model["inverse"]).reshape(5, 5)
    away = x - np.array(model["centre"])
    core = x[np.argsort(np.einsum("ni,ij,nj->n", away, inverse, away))[:750]]
    spread = np.cov(core.T, bias=True) * 1.6 + np.diag(np.square(outliers.FLOORS))
    assert np.abs(core.mean(axis=0) - model["centre"]).max() < 0.05
    assert np.abs(np.linalg.inv(inverse) / np.sqrt(np.outer(np.diag(spread), np.diag(spread))) - spread / np.sqrt(np.outer(np.diag(spread), np.diag(spread)))).max() < 0.1


def test_fluency_on_held_out_texts(spark):
    good = [prose(i, 60) for i in range(400)]
    junk = ["".join(random.Random(i).choices("qxzj#|%7 ", k=300)) for i in range(50)]
    docs = frame(spark, good + junk)
    rows = fluency.fluency(docs, docs.filter("doc_id < 200").select("doc_id")).collect()
    held_out = [r["kept"] for r in rows if 200 <= r["doc_id"] < 400]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert not any(r["kept"] for r in rows if r["doc_id"] >= 400)


def test_fluency_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    trusted = fluency.trusted_ids(spark, folder)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = {r["doc_id"]: r["kept"] for r in fluency.fluency(docs, trusted.filter("doc_id % 2 = 0")).collect()}
    good = [kept[r["doc_id"]] for r in trusted.filter("doc_id % 2 = 1").collect()]
    junk = [kept[r["doc_id"]] for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).filter("quality = 0").collect()]
    assert sum(good) >= 0.97 * len(good)
    assert sum(junk) <= 0.1 * len(junk)


def plain_probabilities(texts: list[str], wanted: list[str]) -> dict[str, float]:
    """Interpolated modified Kneser-Ney probabilities, worked out directly."""
    counts = [Counter(("\n\n\n" + t)[i : i + 4] for t in texts for i in range(len(t)))]
    for _ in range(3):
        counts.append(Counter(s[1:] for s in counts[-1]))
    counts = dict(zip((4, 3, 2, 1), counts))

    def discount(length: int, n: int) -> float:
        n1, n2, n3, n4 = (sum(c == i for c in counts[length].values()) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        i, some, more = ((1, n1, n2), (2, n2, n3), (3, n3, n4))[min(n, 3) - 1]
        return min(max(i - (i + 1) * y * more / some, 0.1), i - 0.1) if some and more else 0.5

    def probability(s: str) -> float:
        if not s:
            return 1 / (len(counts[1]) + 1)
        inside = [n for other, n in counts[len(s)].items() if other[:-1] == s[:-1]]
        lower = probability(s[1:])
        if not inside:
            return lower
        own = counts[len(s)][s]
        held = sum(discount(len(s), n) for n in inside)
        return ((own - discount(len(s), own) if own else 0) + held * lower) / sum(inside)

    return {s: probability(s) for s in wanted}


@pytest.mark.parametrize("common", [0, 300, 1 << 20])
def test_perplexity_is_that_of_the_direct_model(spark, monkeypatch, common):
    monkeypatch.setattr(fluency, "COMMON", common)
    monkeypatch.setattr(fluency, "PIECE", 100)
    learnt = [prose(i, 12) for i in range(8)] + ["漢字かな", "a\0b"]
    texts = [*learnt, prose(50, 40), "unmet 字漢 \U0001f600!", "x", "river river", "river river", "", None]
    model = fluency.Model(frame(spark, learnt).select("text"))
    found = {r["doc_id"]: r["perplexity"] for r in fluency.perplexities(frame(spark, texts), model).collect()}
    texts = [(t or "").replace("\0", "\1") for t in texts]
    sequences = [[("\n\n\n" + t)[i : i + 4] for i in range(len(t))] for t in texts]
    p = plain_probabilities([t.replace("\0", "\1") for t in learnt], list({s for own in sequences for s in own}))
    expected = {i: np.exp(-np.mean([np.log(p[s]) for s in own])) if own else None for i, own in enumerate(sequences)}
    assert found == {i: e if e is None else pytest.approx(e, rel=1e-9) for i, e in expected.items()}


def test_senseless_order_is_rejected(spark):
    good = ["".join(f"The {w} is here, and it stays. " for w in prose(i, 30)[:-1].split()) for i in range(300)]
    mixed = [" ".join(random.Random(i).sample(t.split(), len(t.split()))) for i, t in enumerate(good[:100])]
    docs = frame(spark, good + mixed)
    rows = fluency.fluency(docs, docs.filter("doc_id < 200").select("doc_id")).collect()
    assert sum(r["kept"] for r in rows if 200 <= r["doc_id"] < 300) >= 95
    assert not any(r["kept"] for r in rows if r["doc_id"] >= 300)


@pytest.mark.parametrize("ranges", [1, 7])
def test_pages_are_compared_with_other_texts(spark, monkeypatch, ranges):
    # Every page of the first host comes three times; the second has one page only.
    texts = [prose(i, 40) for i in range(9)]
    rows = [(3 * i + k, f"http://a.org/{i}", f"<div>Our site</div><p>{t}</p><div>Call us</div>") for i, t in enumerate(texts) for k in range(3)]
    rows.append((99, "http://b.org/", "<div>Hello</div>"))
    split = type(spark.range(0)).repartitionByRange
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", lambda self, *cols: split(self, ranges, *cols))
    found = main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: texts[i // 3] for i in range(27)} | {99: "Hello"}
    assert len(found) == len(rows)
