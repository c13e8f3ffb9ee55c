"""Fingerprints, boilerplate lines, packing and page text on small rows made for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import boilerplate_lines, fingerprints, packing


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmno") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_fingerprints(spark):
    texts = [prose(1, 300), None, "", "a", "é" * 4000, prose(2, 900), prose(1, 300), prose(3, 20_000), "ab" * 999]
    rows = [(10 * i, t, "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id bigint, text string, edge string").repartition(4)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        row = got[10 * i]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256((text[:len(text) - n] + after[:n]).encode()).hexdigest()
    assert got[0]["fingerprint"] == got[60]["fingerprint"] != got[50]["fingerprint"]
    assert got[50]["near_edited"] > 0.5 > 0.2 > got[50]["near_next"]
    # As many ranges as documents: each has its neighbours in other ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        alone = fingerprints.compare_with_next(spark.createDataFrame(rows[:8], "doc_id bigint, text string, edge string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, alone))[:7] == sorted(tuple(got[10 * i]) for i in range(7))
    one = fingerprints.compare_with_next(spark.createDataFrame([(1, "only text")], "doc_id bigint, text string")).first()
    assert one["near_next"] == 1
    assert fingerprints.compare_with_next(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_phrases_do_not_depend_on_the_offset():
    parser = fingerprints.Parser()
    passage = prose(5, 2000)
    a, b = (fingerprints.fingerprint(fingerprints.pa.array([t]), parser) for t in (passage, prose(6, 40) + passage))
    assert fingerprints.likeness(a, b)[0] > 0.85


def test_boilerplate_lines(spark):
    notice = "All rights reserved by nobody at all"
    page = prose(7, 200)
    rows = [(i, f"site{i % 7}", prose(i, 20 * (i + 1)) + f"\n  {notice}\n" + prose(-i, 9), "x") for i in range(20)]
    rows += [(100 + i, f"site{i}", page + "\nthe end of this page is here", "x") for i in range(9)]
    rows += [(200, "site1", None, "x"), (201, None, notice, "x"), (202, "site1", "", "x"), (None, "site1", notice, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, removed string")
    got = {r["doc_id"]: r for r in boilerplate_lines.remove_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    assert all(notice not in got[i]["text"] and got[i]["removed_"] == 1 and got[i]["text"].count("\n") == 1 for i in range(20))
    assert all(got[100 + i]["text"] == rows[20 + i][2] for i in range(9))
    assert (got[200]["text"], got[201]["text"], got[202]["text"], got[None]["text"]) == (None, "", "", notice)
    assert boilerplate_lines.remove_boilerplate(docs.where("false")).count() == 0


def test_short_lines_are_judged_by_their_sites_too(spark):
    """Made-up pages; the lines that go are those a plain count of sites finds."""
    rng = random.Random(4)
    short = ["All rights reserved.", "Menu", "Back", "Top", "Share this"]
    rows = [(i, f"site{rng.randrange(9)}", "\n".join([prose(i, 5 + 3 * i), "", *rng.sample(short[:4], 2), " ", *short[4:][:i < 3]])) for i in range(60)]
    sites = {}
    for _, site, text in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    gone = {line for line, found in sites.items() if line and len(found) >= 5}
    assert gone == set(short[:4])
    got = boilerplate_lines.remove_boilerplate(spark.createDataFrame(rows + rows[:3], "doc_id bigint, source string, text string")).collect()
    assert len(got) == 63
    texts = {i: "\n".join(x for x in text.split("\n") if x.strip() not in gone) for i, _, text in rows}
    assert all(r["text"] == texts[r["doc_id"]] for r in got)


def cheapest(sizes, costs):
    """The least cost of all ways to deal ``sizes`` into sequences, by trying every first sequence."""
    best = {0: 0.0}
    for mask in range(1, 1 << len(sizes)):
        low, part, best[mask] = mask & -mask, mask, math.inf
        while part:
            total = sum(s for i, s in enumerate(sizes) if part >> i & 1)
            if part & low and total <= max(costs):
                best[mask] = min(best[mask], best[mask ^ part] + min(c for x, c in costs.items() if x >= total))
            part = (part - 1) & mask
    return best[(1 << len(sizes)) - 1]


def test_packing_costs_little_more_than_the_best_way():
    rng, paid, least = random.Random(9), 0.0, 0.0
    for costs in ({10: 11, 20: 21, 40: 41}, {10: 10 + 10, 20: 20 + 4, 40: 40 + 60}):
        used = set()
        for _ in range(25):
            sizes = [rng.choice((2, 3, 5, 7, 9, 12, 19, 26)) for _ in range(8)]
            sequence, _, length = packing.best_fit(np.array(sizes), costs)
            assert all(np.sum(np.array(sizes)[sequence == i]) <= x for i, x in enumerate(length))
            paid, least = paid + sum(costs[x] for x in length), least + cheapest(sizes, costs)
            used |= set(length.tolist())
        assert len(used) > 1
    assert used == {20, 40} or 20 in used  # the middle length is the cheapest for its tokens
    assert least <= paid < 1.08 * least


def test_packing_keeps_every_token_once(spark):
    sizes = [random.Random(i).choice((1, 300, 512, 700, 8192, 8193, 30_000)) for i in range(300)] + [0, None]
    docs = spark.createDataFrame([(i // 2, n) for i, n in enumerate(sizes)], "doc_id bigint, n_tokens bigint")
    rows = packing.pack(docs).toPandas()
    assert rows["size"].sum() == sum(n or 0 for n in sizes)
    for _, sequence in rows.groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["size"]).sort_values().to_numpy()
        assert np.array_equal(np.append(0, ends[:-1]), np.sort(sequence["offset"].to_numpy()))
        assert ends[-1] <= sequence["length"].iloc[0] == min(x for x in packing.LENGTHS if x >= ends[-1])
    assert packing.pack(docs.where("false")).count() == 0


PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var a="</p><article>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
{}<!-- <p>no</p> --><h1>Title</h1><p>One &amp; two&nbsp;<b>bo<i>ld</i></b>
  text<br>next<p class="lead">Last &lt;p&gt;</p><div id="comments"><p>First!</p></div><form><button>Send</button></form>{}
<aside>More</aside><footer>&copy; us</footer></body></html>"""
