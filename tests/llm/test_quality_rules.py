"""Quality rules against a plain count of the same measures, and the hosts' influence on verdicts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import quality_rules as Q

SCHEMA = "doc_id bigint, text string, source string, n_words string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute(text):
    text = text or ""
    found = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    seen, covered = {}, set()
    for i in range(len(found) - 7):
        seen.setdefault(tuple(found[i:i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered |= {i + j for i in at for j in range(8)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


PROSE = " ".join(f"word{i} of{i % 7}" for i in range(40))
# Made-up texts: odd spacing, repeats and symbols.
TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE + "\n" + PROSE, "a b c d e f g h " * 9, "é ü ß\x0bx\x85y\n\né ü ß\x0bx\x85y\n",
         "## $$ %% && " * 12 + PROSE, "x" * 70_000, ("long text with many words " * 3 + PROSE + "\n") * 900, PROSE.upper(), PROSE, "same line\nsame line\nsame line \n"]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "host" if i % 2 else None, "clash") for i, t in enumerate(TEXTS)]
    return Q.judge(spark.createDataFrame(rows, SCHEMA).repartition(3), "verdict")


def test_measures_equal_a_plain_count(judged):
    got = {r["doc_id"]: tuple(r["verdict"][x] for x in Q.MEASURES[:5]) for r in judged.collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_columns_pass_through_and_junk_goes(judged):
    rows = {r["doc_id"]: r for r in judged.collect()}
    assert judged.columns == ["doc_id", "text", "source", "n_words", "verdict"]
    assert all(r["n_words"] == "clash" for r in rows.values())
    kept = {i for i, r in rows.items() if r["verdict"]["kept"]}
    assert {4, 12} <= kept and not kept & {0, 1, 2, 3, 5, 6, 8, 9, 10, 11}


def test_bad_hosts_lose_everything_but_small_hosts_get_the_benefit(spark):
    junk = "*** " * 30 + PROSE
    rows = [(i, junk if i < 95 else PROSE, "bad", "") for i in range(100)]
    rows += [(1000 + 100 * h + i, PROSE, f"good{h}", "") for h in range(8) for i in range(60)]
    rows += [(5000, junk, "tiny", ""), (5001, PROSE, "tiny", "")]
    kept = Q.judge(spark.createDataFrame(rows, SCHEMA), "v").where("v.kept").groupBy("source").count().collect()
    assert {r[0]: r[1] for r in kept} == {f"good{h}": 60 for h in range(8)} | {"tiny": 1}


def test_empty_table(spark):
    assert Q.judge(spark.createDataFrame([], SCHEMA), "v").where(F.col("v.kept")).count() == 0
