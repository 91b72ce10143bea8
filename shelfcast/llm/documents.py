"""What the corpus operations share: the word pattern, document packing and hash splits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.scratch import materialize

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Lower-cases ASCII letters and turns all other ASCII characters but digits into spaces.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters, in lower case, digits and all characters beyond ASCII."""
    return text.translate(_PLAIN).split()


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a table folder: (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def id_split(doc_id: Column, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that a document id falls in by the CRC-32 of its decimal text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def as_one_column(docs: DataFrame) -> DataFrame:
    """``docs`` as a single struct column ``doc``, so that added columns never clash with its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def beside_text(docs: DataFrame) -> DataFrame:
    """(doc, text): the text, and all other columns as a single struct."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")


def numbered(docs: DataFrame) -> DataFrame:
    """(doc, row): ``docs`` as a single struct column, each with a number of its own, written once so that it stays."""
    return materialize(as_one_column(docs).withColumn("row", F.monotonically_increasing_id()), "numbered")


def with_text(columns: list[str], text: Column) -> list[Column]:
    """The document columns of ``doc`` with another text and the matching ``n_chars``."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return [changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns]


def computed_once(value: Column) -> Column:
    """``value``, kept out of the filters of later steps.

    Spark moves filters below the columns they use by repeating their expressions. For
    a long chain of array functions that multiplies the work, so this marks the value
    as one that must not be repeated.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A string column of an Arrow batch as UTF-8 bytes, null as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 64 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes at most, or one row."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
