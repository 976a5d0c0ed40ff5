"""Remove lines that many documents repeat: boilerplate, menus, notices.

Lines are exploded as hashed keys, documents are counted per key, and each document
is put together again from the lines that stay, in their order.

A line's key is the line without white space at either end and with A-Z in lower
case. A key of at least ``min_chars`` characters that ``min_docs`` or more documents
hold loses its lines everywhere but in the document with the largest id.

A null or empty text is one empty line. Rows without an id are left as they are and
count for nothing; rows with the same id count as one document. Other columns pass
through, and columns of the input named like an added one are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytext.llm.textarrays import WORD_GAPS, text_bytes
from keytext.sources.tables import read_table

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _long_enough(line: bytes, min_chars: int) -> bool:
    if len(line) < min_chars or len(line) >= 4 * min_chars:
        return len(line) >= min_chars
    return len(line.decode("utf-8", "replace")) >= min_chars


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests = [], [], []
            for row, text in enumerate(text_bytes(batch.column("text"))):
                for place, line in enumerate(text.tobytes().translate(_LOWER).split(b"\n")):
                    line = line.strip(WORD_GAPS)
                    if _long_enough(line, min_chars):
                        rows.append(row)
                        places.append(place)
                        digests.append(xxhash.xxh3_128_digest(line))
            key = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(at),
                    batch.column("version").take(at),
                    pa.array(places, pa.int32()),
                    pa.array(key[:, 0]),
                    pa.array(key[:, 1]),
                ],
                ["id", "version", "place", "key_a", "key_b"],
            )

    return keys


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """The places of the lines to drop, one row per document: id, version, places.

    ``version`` is the text's hash, which tells apart different texts under one id.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    lines = rows.mapInArrow(
        _line_keys(min_chars), f"id {id_type}, version long, place int, key_a long, key_b long"
    )
    repeated = (
        lines.groupBy("key_a", "key_b")
        .agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_docs)
        .drop("documents")
    )
    return (
        lines.join(repeated, ["key_a", "key_b"])
        .where(F.col("id") < F.col("keeper"))
        .groupBy("id", "version")
        .agg(F.collect_set("place").alias("places"))
    )


_KEPT = T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long")


@F.arrow_udf(_KEPT)
def _reassembled(texts: pa.Array, places: pa.Array) -> pa.Array:
    kept, totals, dropped = [], [], []
    for text, gone in zip(text_bytes(texts), places.to_pylist()):
        text = text.tobytes()
        totals.append(text.count(b"\n") + 1)
        dropped.append(len(gone or ()))
        if gone:
            gone = set(gone)
            text = b"\n".join(line for place, line in enumerate(text.split(b"\n")) if place not in gone)
        kept.append(text)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"],
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``docs`` with repeated lines cut from the text, plus ``n_lines`` (before) and ``n_dropped``."""
    gone = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    # Packed into one column, the input's columns clash with none that are added here.
    rows = docs.drop("n_lines", "n_dropped")
    packed, doc = rows.select(F.struct("*").alias("doc")), F.col("doc")
    match = (doc[id_col] == F.col("id")) & (F.xxhash64(doc[text_col]) == F.col("version"))
    kept = packed.join(gone, match, "left").select("doc", _reassembled(doc[text_col], F.col("places")).alias("kept"))
    columns = [F.col("kept.text").alias(c) if c == text_col else doc[c].alias(c) for c in rows.columns]
    return kept.select(*columns, "kept.n_lines", "kept.n_dropped")


def line_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, with the SHA-256 of what stays."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
