"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import cartwheel.llm.components
from cartwheel.llm import linking
from cartwheel.llm.components import components
from cartwheel.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id bigint, text string, n string, sketch string"


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def groups(texts, size, percent):
    sets, root = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    ids = sorted(texts)
    for i in ids:
        for j in ids:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def made_up_texts():
    """Groups of edited copies of random words, and odd texts."""
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one", "two words", "Two  WORDS", "é ü", "x " * 5000, "x " * 50]
    for length in (30, 80, 80, 300, 2000):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(12):
            copy = [w if rng.random() > 0.05 else f"v{rng.randrange(3000)}" for w in base]
            texts += [" ".join(copy)] * rng.choice((1, 1, 2))
    rng.shuffle(texts)
    return {7 * i - 100: t for i, t in enumerate(texts)}


def just_below():
    """Versions of a made-up page that are about 0.75 alike, and a few that are closer."""
    rng = random.Random(6)
    texts = {}
    for i in range(700):
        words = [f"w{j}" if rng.random() > 0.143 else f"x{i}_{j}" for j in range(300)]
        texts[i] = " ".join(words)
        if i % 100 == 0:
            texts[1000 + i] = " ".join(words[:280])
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", "clash") for i, t in texts.items()] + [(None, "two words", "", "")]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(5)
    for size, percent in ((2, 80), (5, 80)):
        got = near_duplicates(docs, size, percent).collect()
        assert len(got) == len(texts)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == groups(texts, size, percent)


def test_weaker_links_join_tight_groups(spark):
    """Two versions of a made-up page: variants of one version are far more alike than the versions."""
    rng = random.Random(5)
    page = [f"w{i}" for i in range(3000)]
    texts = {}
    for version in range(2):
        base = page[:2730] + [f"v{version}_{i}" for i in range(270)]
        for i in range(50):
            words = list(base)
            words[rng.randrange(2700)] = f"x{version}_{i}"
            texts[100 * version + i] = " ".join(words)
    want = groups(texts, 1, 80)
    assert {root for _, root, _ in want.values()} == {0}
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], SCHEMA)
    got = near_duplicates(docs, 1, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == want


def test_a_large_group_just_below_the_threshold(spark, monkeypatch):
    """The versions share bands of values but hardly any links, so parts have to be compared again."""
    texts = just_below()
    want = groups(texts, 1, 80)
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], SCHEMA)
    for part in (2000, 150):
        monkeypatch.setattr(linking, "PART_SETS", part)
        got = near_duplicates(docs, 1, 80).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a bigint, b bigint")
    for few in (0, 30, 500_000):
        monkeypatch.setattr(cartwheel.llm.components, "FEW_LINKS", few)
        assert {r["node"]: r["component"] for r in components(links).collect()} == {i: 0 for i in range(201)} | {500: 500, 501: 500}
