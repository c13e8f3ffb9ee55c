"""Rules that separate running text from junk, judged together with the site it came from.

Every text is measured as a whole.  A text fails outright when it has too few words or when
much of it is repeated passages.  Softer signs of junk (symbols, capitals, stuttering) are
judged with the record of the text's host: the share of its documents that break a rule,
shrunk towards the share of all hosts by a beta prior fitted to them, so a host with few
documents is not condemned or trusted on their account alone.

* A rejected host (shrunk share above ``reject_above``) loses all its documents.
* On a trusted host (below ``trust_below``) a document may break one soft rule.
* On any other host, and without a host, a document that breaks a soft rule goes.

A null text counts as empty and fails.  Repeated rows are measured one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import tables
from cartwheel.llm.words import SPACE, Chunk, Hasher, Words, chunks, repeated, windows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_small", "n_stutters")


def _flags(members: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(members.encode())] = True
    return flags


def _within(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Keys that are equal only where both the text and the key are."""
    return key + text.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)


def _duplicate_lines(chunk: Chunk, words: Words, hasher: Hasher) -> np.ndarray:
    """Per text, the lines holding a word that equal an earlier line of the text."""
    n = len(chunk.offsets) - 1
    breaks = np.flatnonzero(chunk.data == 0x0A)
    start = np.sort(np.concatenate([chunk.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, chunk.offsets[1:]]))
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    text = np.searchsorted(chunk.offsets, start, "right") - 1
    _, once = np.unique(_within(text, hasher.spans(chunk.data, start, end)), return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[once], minlength=n)


def _repeated_words(words: Words, n: int) -> np.ndarray:
    """Per text, the words inside windows that occur twice or more in the text."""
    at, key = windows(words, REPEAT_WINDOW)
    hit = at[repeated(_within(words.text[at], key))]
    depth = np.zeros(len(words.key) + 1, np.int32)
    depth[hit] += 1
    depth[hit + REPEAT_WINDOW] -= 1
    return np.bincount(words.text[np.cumsum(depth[:-1]) > 0], minlength=n)


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the measures of the first column's texts to each batch, as one struct column."""
    hasher = Hasher()
    visible = ~SPACE & (np.arange(256) & 0xC0 != 0x80)
    symbols, capitals, small = _flags("#*$%&|<>"), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags("abcdefghijklmnopqrstuvwxyz")
    for batch in batches:
        out = np.zeros((len(MEASURES), batch.num_rows), np.int64)
        for chunk in chunks(batch.column(0)):
            words, n = hasher.words(chunk), len(chunk.offsets) - 1
            same = (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1])
            out[:, chunk.first:chunk.first + n] = (
                np.bincount(words.text, minlength=n), chunk.count(visible[chunk.data]), chunk.count(symbols[chunk.data]),
                _duplicate_lines(chunk, words, hasher), _repeated_words(words, n), chunk.count(capitals[chunk.data]),
                chunk.count(small[chunk.data]), np.bincount(words.text[1:][same], minlength=n))
        measures = pa.StructArray.from_arrays([pa.array(x) for x in out], names=list(MEASURES))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], measures], names=[*batch.schema.names[1:], "measures"])


def measured(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the measures of its ``text`` column in a struct column called ``name``."""
    kinds = ", ".join(f"{m}: bigint" for m in MEASURES)
    work = docs.select(F.col(text).alias("0"), *[F.col(c).alias(str(i + 1)) for i, c in enumerate(docs.columns)])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in work.schema.fields[1:]), f"measures struct<{kinds}>"])
    return work.mapInArrow(measure, schema).toDF(*docs.columns, name)


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def soft_failures(m: Column) -> Column:
    """How many soft rules a text breaks: a symbol for every fifth word or more, more capitals
    than small letters, a fifth of the words repeating the word before."""
    broken = (5 * m["n_symbols"] > m["n_words"], m["n_capitals"] > m["n_small"], 5 * m["n_stutters"] > m["n_words"])
    return sum((F.when(b, 1).otherwise(0) for b in broken), F.lit(0))


def host_rates(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Per host, its documents, those breaking a rule, and their share shrunk by the beta prior."""
    m = F.col("m")
    counts = tables.materialize(
        measured(docs.select(F.col(text).alias("text"), F.col(host).alias("host")), "text", "m")
        .where(F.col("host").isNotNull())
        .groupBy("host").agg(F.count("*").alias("n"), F.count_if(base_failed(m) | (soft_failures(m) > 0)).alias("failed")))
    rate = F.col("failed") / F.col("n")
    n, mean, spread, noise = counts.agg(F.sum("n"), F.sum("failed") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if not n:
        return counts.withColumn("rate", F.lit(0.0))
    mean = min(max(mean, 1 / (n + 2)), 1 - 1 / (n + 2))
    between = max(spread - mean * (1 - mean) * noise, 1e-6)  # spread of the hosts' true rates
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    return counts.withColumn("rate", (F.col("failed") + mean * strength) / (F.col("n") + strength))


def judge(docs: DataFrame, name: str, text: str = "text", host: str = "source",
          reject_above: float = 0.75, trust_below: float = 0.01) -> DataFrame:
    """``docs`` with a struct column ``name``: the measures' verdict ``kept`` and what led to it."""
    scratch, known, shrunk = (tables.unused(docs, x) for x in ("_measures", "_host", "_rate"))
    rates = tables.small(host_rates(docs, text, host).select(F.col("host").alias(known), F.col("rate").alias(shrunk)))
    rows = measured(docs, text, scratch).join(rates, F.col(host) == F.col(known), "left")
    m, rate = F.col(scratch), F.col(shrunk)
    allowed = F.when(rate > reject_above, -1).when(rate < trust_below, 1).otherwise(0)
    verdict = F.struct(*[m[x].alias(x) for x in MEASURES], base_failed(m).alias("base_failed"), soft_failures(m).alias("soft_failures"),
                       rate.alias("host_rate"), (~base_failed(m) & (soft_failures(m) <= allowed)).alias("kept"))
    return rows.withColumn(name, verdict).select(*docs.columns, name)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict for every document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    v = F.col("verdict")
    return judge(docs, "verdict").select(
        "doc_id", *[v[x].alias(x) for x in (*MEASURES[:5], "base_failed", "kept", "soft_failures", "host_rate")])
