"""Language identification by compression.

Each language gets a zstandard dictionary of raw text from documents known to be in it.  A
text belongs to the language whose dictionary compresses it best.  Words count once, so
stuttering texts don't compress well with any dictionary, and long texts are compressed in
pieces, so that they lean on the dictionary instead of on themselves.

The answer is marked as not confident when the runner-up comes close.  A text that is null or
has no letter is ``und``; so is every text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import tables

SAMPLE_DOCUMENTS = 500
PIECE_BYTES = 1024
LEVEL = 3
NARROW_MARGIN = 0.01
FOLDS, HELD_OUT_FOLD = 4, 2
_LETTERS = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_REST = bytes(c for c in range(33, 127) if not chr(c).isalpha())


def _words(text: str) -> bytes:
    """The distinct words of a text, without ASCII capitals, digits and punctuation."""
    return b" ".join(dict.fromkeys(text.encode(errors="replace").translate(_LETTERS, _REST).split()))


def dictionaries(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """Raw text for each language in ``lang``: the distinct words of each of up to
    ``sample_documents`` whole documents, drawn by a hash of ``doc_id``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_words(v.as_py() or "") for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["lang", "words"])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    chosen = (tables.low_hashes(known, sample_documents, "lang")
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample_documents).select("doc_id"))
    rows = (docs.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("lang", "text").where("lang is not null")
            .mapInArrow(words, "lang string, words binary").groupBy("lang").agg(F.sort_array(F.collect_set("words")).alias("pieces")).collect())
    return {r["lang"]: b" ".join(map(bytes, r["pieces"])) for r in rows if r["pieces"]}


def predict(docs: DataFrame, learned: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, ``score`` (0 to 1) and ``confident``."""
    names = sorted(k for k, v in learned.items() if v)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, vocabulary = [], {name: set(learned[name].split()) for name in names}
        for name in names:
            raw = zstandard.ZstdCompressionDict(learned[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False,
                                                        write_checksum=False, write_dict_id=False))

        def answer(value: str | None) -> tuple[str, float, bool]:
            if not value or not names or not any(map(str.isalpha, value)):
                return "und", 0.0, False
            words = _words(value)
            pieces = [words[i:i + PIECE_BYTES] for i in range(0, len(words), PIECE_BYTES)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for c, name in zip(compressors, names))
            if len(sizes) > 1 and sizes[0][0] == sizes[1][0]:  # a few letters; words seen before decide
                sizes.sort(key=lambda x: (x[0], -len(vocabulary[x[1]].intersection(words.split()))))
            weight = sum(2.0 ** max(sizes[0][0] - size, -1000) for size, _ in sizes)
            margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], 1 / weight, margin > NARROW_MARGIN

        for batch in batches:
            found = [answer(v.as_py()) for v in batch.column(0)]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=[*batch.schema.names[1:], "lang_pred", "score", "confident"])

    rest = docs.drop(text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields),
                        "lang_pred string", "score double", "confident boolean"])
    return docs.select(text, *rest.columns).mapInArrow(classify, schema)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = tables.read(spark, data_dir, "documents")
    held = tables.held_out("doc_id", FOLDS, HELD_OUT_FOLD)
    return predict(docs.select("doc_id", held.alias("held_out"), "text"), dictionaries(docs.where(~held)))
