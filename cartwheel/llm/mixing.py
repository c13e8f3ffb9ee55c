"""Sampling rates that bring the domains of a corpus to target weights.

A document belongs to each domain with some probability, given by a naive Bayes classifier that
learns from a labelled table which words and marks tell domains apart.  Projected gradient steps
then fit a rate of at least 0 to every document, so that the expected tokens of each domain match
its target share of the corpus.  A step needs only the domains' totals from the executors; a
document's rate follows from its probabilities and the steps so far.

Everything is SQL functions.  A null text has no tokens and the domains' prior probabilities.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.session import materialize

SAMPLE_DOCUMENTS = 20_000
FEATURES = 40
STEPS = 40
STORED_STEPS = 8
TOLERANCE = 1e-3
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
_SPACES = r"[\x20\x09-\x0D]+"


class Classifier(NamedTuple):
    """Each domain's score without any feature, and what each feature adds to it."""

    domains: list[str]
    start: list[float]
    weights: dict[str, list[float]]


def n_tokens(text: str = "text") -> Column:
    """The number of words of a text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _SPACES), "")), F.lit(0)).cast("bigint")


def features(text: str = "text") -> Column:
    """The distinct lower-case words of a text and its distinct runs of ASCII marks."""
    marks = F.regexp_extract_all(text, F.lit(r"[!-/:-@\[-`{-~]+"), F.lit(0))
    return F.array_distinct(F.concat(F.split(F.lower(text), _SPACES), marks))


def learn(docs: DataFrame, labelled: DataFrame, domains: list[str], sample_documents: int = SAMPLE_DOCUMENTS) -> Classifier:
    """Learn from up to ``sample_documents`` rows of ``labelled`` (``doc_id``, ``domain``), drawn by
    a hash of the id, and keep the features that say most about the domain where they occur."""
    chosen = (labelled.where(F.col("domain").isin(domains)).join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(materialize(chosen)), "doc_id").where("text is not null")
    rows = materialize(rows.select("domain", features().alias("found")))
    size = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    n = [size.get(d, 0) for d in domains]
    seen = rows.select("domain", F.explode("found").alias("feature")).where("feature != ''").groupBy("feature").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    share = [(F.col(f"n{i}") + 0.5) / (k + 1) for i, k in enumerate(n)]
    overall = (sum((F.col(f"n{i}") for i in range(len(n))), F.lit(0)) + 0.5) / (sum(n) + 1)
    gain = sum((k * p * F.log(p / overall) for p, k in zip(share, n)), F.lit(0.0))
    start = [math.log((k + 1) / (sum(n) + len(n))) for k in n]
    weights = {}
    for r in seen.select("feature", F.array(*share).alias("share")).orderBy(F.desc(gain), "feature").limit(FEATURES).collect():
        start = [s + math.log(1 - p) for s, p in zip(start, r["share"])]
        weights[r["feature"]] = [math.log(p / (1 - p)) for p in r["share"]]
    return Classifier(domains, start, weights)


def _doubles(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def with_posteriors(docs: DataFrame, model: Classifier, name: str) -> DataFrame:
    """``docs`` with the probability of each domain, as an array called ``name``."""
    table = F.create_map(*[x for w, v in model.weights.items() for x in (F.lit(w), _doubles(v))])
    # Steps of their own, so that Spark works out what a later step uses repeatedly only once.
    docs = docs.withColumn(name, F.coalesce(F.array_intersect(features(), F.array(*map(F.lit, model.weights))), F.array().cast("array<string>")))
    docs = docs.withColumn(name, F.aggregate(name, _doubles(model.start), lambda sums, w: F.zip_with(sums, F.element_at(table, w), lambda a, b: a + b)))
    docs = docs.withColumn(name, F.transform(name, lambda s: F.exp(s - F.array_max(name))))
    return docs.withColumn(name, F.transform(name, lambda s: s / F.aggregate(name, F.lit(0.0), lambda a, b: a + b)))


def rate(p: str, steps: list[list[float]], start: Column | None = None) -> Column:
    """A document's rate after the given steps, from ``start`` or 1."""
    x = F.lit(1.0) if start is None else start
    for step in steps:
        x = F.greatest(F.lit(0.0), x - sum((F.col(p)[k] * v for k, v in enumerate(step)), F.lit(0.0)))
    return x


def fit(tokens: DataFrame, targets: list[float], never_more: tuple[int, ...] = ()) -> list[list[float]]:
    """Steps that bring the expected tokens of each domain to its share of the total.

    The domains ``never_more`` keep their tokens if their target is higher; the others share the rest.

    ``tokens`` has the columns ``n`` and ``p``.  A step is the gradient of the squared misses,
    scaled by document length and each domain's curvature, which keeps it stable.

    Documents with equal probabilities have one rate, so they are summed up first.  The rates so far
    are stored every ``STORED_STEPS`` steps, so that a step costs the same however many came before.
    """
    domains = range(len(targets))
    tokens = materialize(tokens.groupBy("p").agg(F.sum("n").alias("n")).withColumn("x", F.lit(1.0)))
    sums = lambda *terms: [v or 0.0 for v in tokens.agg(*[F.sum(F.col("n") * t) for t in terms]).first()]
    p = [F.col("p")[k] for k in domains]
    found = sums(*p, *[q * q for q in p])
    now, curvature = found[:len(targets)], found[len(targets):]
    total = sum(now)
    goal = [t / sum(targets) * total for t in targets]
    goal = [min(g, a) if k in never_more else g for k, (g, a) in enumerate(zip(goal, now))]
    free = [k for k in domains if k not in never_more]
    rest, weight = total - sum(goal[k] for k in never_more), sum(targets[k] for k in free)
    for k in free:
        goal[k] = targets[k] / weight * rest
    steps: list[list[float]] = []
    while len(steps) < STEPS and any(abs(a - g) > TOLERANCE * total for a, g in zip(now, goal)):
        steps.append([2 / len(targets) * (a - g) / max(c, 1.0) for a, g, c in zip(now, goal, curvature)])
        x = rate("p", steps[(len(steps) - 1) // STORED_STEPS * STORED_STEPS:], F.col("x"))
        if len(steps) % STORED_STEPS == 0:
            tokens, x = materialize(tokens.withColumn("x", x)), F.col("x")
        now = sums(*[q * x for q in p])
    return steps


def mix(docs: DataFrame, model: Classifier, targets: dict[str, float], never_more: tuple[str, ...] = ()) -> DataFrame:
    """Per ``doc_id``: ``n_tokens``, the ``probabilities`` of the domains, the fitted ``rate``, and
    ``copies``, the rate rounded up or down by a hash of the id so that it is met on average.

    A domain in ``never_more`` is not raised to its target.  Rows that share an id are weighed one by
    one; each gets a row.
    """
    scored = materialize(with_posteriors(docs.select("doc_id", "text"), model, "p").select("doc_id", n_tokens().alias("n"), "p"))
    steps = fit(scored, [targets[d] for d in model.domains], tuple(model.domains.index(d) for d in never_more))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return (scored.select("doc_id", F.col("n").alias("n_tokens"), F.col("p").alias("probabilities"), rate("p", steps).alias("rate"))
            .withColumn("copies", F.floor(F.col("rate") + draw).cast("int")))


def quality_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents as members of the domains good, poor and toxic."""
    return labels.where("quality is not null or toxic is not null").select(
        "doc_id", F.when(F.col("toxic") > 0, "toxic").when(F.col("quality") <= 0, "poor").otherwise("good").alias("domain"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted rate of every document for mostly good text."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, quality_domains(tables.read(spark, data_dir, "labels")), list(TARGETS))
    p = F.col("probabilities")
    return mix(docs, model, TARGETS).select("doc_id", "n_tokens", *[p[i].alias(d) for i, d in enumerate(model.domains)], "rate", "copies")
