"""Document fingerprints that estimate how much of one text another contains.

Threshold-scaled sketches: of all hashes of a document's word shingles, those
below a fixed fraction of the hash range are kept.  A document's sketch thus
grows with it, and sketches of very unequal documents still compare, because
both kept the same part of the hash range.  The sketch of several documents
together is the union of theirs.  So that short texts have one too, the
``least`` smallest hashes are always kept; this survives merging as well.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST_HASHES = 64
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _threshold(fraction: float) -> int:
    return min(_HIGHEST, _LOWEST + int(fraction * (1 << 64)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _trim(hashes: Column, fraction: float, least: int) -> Column:
    """Of distinct hashes, those below the threshold and the ``least`` smallest, sorted."""
    below = F.filter(hashes, lambda h: h < F.lit(_threshold(fraction)))
    return _let(below, lambda b: F.when(F.size(b) >= least, F.array_sort(b))
                .otherwise(F.slice(F.array_sort(hashes), 1, least)))


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION,
           least: int = LEAST_HASHES) -> Column:
    """The sorted hashes kept of a text; words lie between white space.

    A text with fewer words than a shingle is one shingle.  Null, empty and blank
    texts have an empty sketch.
    """
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
        shingles = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(shingle_words))))
        return F.when(F.size(words) > 0, F.array_distinct(shingles)).otherwise(F.array().cast("array<bigint>"))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), hashes), lambda h: _trim(h, fraction, least))


def merge(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST_HASHES) -> Column:
    """The sketch of two documents together."""
    return _let(F.array_union(a, b), lambda h: _trim(h, fraction, least))


def _covered(hashes: Column, fraction: float, least: int) -> Column:
    """Up to which hash a sketch is complete."""
    return F.when(F.size(hashes) < least, F.lit(_HIGHEST)) \
        .otherwise(F.greatest(F.lit(_threshold(fraction)) - 1, F.element_at(hashes, -1)))


def _in_common_range(a: Column, b: Column, fraction: float, least: int,
                     compare: Callable[[Column, Column], Column]) -> Column:
    """``compare`` the parts of two sketches up to where both are complete."""
    limit = F.least(_covered(a, fraction, least), _covered(b, fraction, least))
    return _let(_let(limit, lambda top: F.struct(F.filter(a, lambda h: h <= top).alias("a"),
                                                 F.filter(b, lambda h: h <= top).alias("b"))),
                lambda both: compare(both["a"], both["b"]))


def similarity(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST_HASHES) -> Column:
    """Estimated shared part of two documents' shingles, 0 to 1; two empty sketches are alike."""
    def shared(x: Column, y: Column) -> Column:
        return _let(F.size(F.array_intersect(x, y)), lambda n: F.when(F.size(x) + F.size(y) == 0, F.lit(1.0))
                    .otherwise(n / (F.size(x) + F.size(y) - n)))
    return _in_common_range(a, b, fraction, least, shared)


def containment(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST_HASHES) -> Column:
    """Estimated part of the first document's shingles that the second has; an empty one is contained."""
    return _in_common_range(a, b, fraction, least, lambda x, y: F.when(F.size(x) == 0, F.lit(1.0))
                            .otherwise(F.size(F.array_intersect(x, y)) / F.size(x)))


def as_text(hashes: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Window]:
    """(doc_id, text, next_text, last) in ranges of ids, and the window that orders a range.

    ``next_text`` belongs to the next id; the last document is followed by the
    first.  A first pass over the ids alone cuts them into as many ranges as
    there are shuffle partitions.  Texts then move once: the first row of a range
    also goes to the end of the range before, where ``last`` marks it.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.select(key.alias("id")).repartitionByRange(parts, "id") \
        .groupBy(F.spark_partition_id()).agg(F.min("id").alias("id")).orderBy("id").collect()
    starts = [row["id"] for row in ranges] or [0]  # one for each partition
    known = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in range(len(starts).bit_length() - 1, -1, -1)))
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(starts)) & (F.get(known, at + step - 1) <= F.col("_key")), at + step).otherwise(at)) - 1
    before = F.when(F.get(known, F.col("_range")) == F.col("_key"),
                    F.array(F.col("_range"), F.pmod(F.col("_range") - 1, F.lit(len(starts))))) \
        .otherwise(F.array(F.col("_range")))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       key.alias("_key")) \
        .withColumn("_range", place) \
        .select("doc_id", "text", "_key", F.posexplode(before).alias("_copy", "_in"))
    window = Window.partitionBy("_in").orderBy("_copy", "_key", "text")
    return rows.withColumn("next_text", F.lead("text").over(window)).withColumn("last", F.col("_copy") == 1), window


def fingerprint_documents(docs: DataFrame, edited: Column | None = None, shingle_words: int = SHINGLE_WORDS,
                          fraction: float = FRACTION, least: int = LEAST_HASHES, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Sketches of all documents, compared to an edited text and to the next document.

    ``edited`` is a text built from the columns ``text`` and ``next_text``; by
    default the text itself.  Columns: doc_id, text, edited, hashes,
    edited_hashes, next_hashes.  A null text counts as empty and a null id as the
    smallest.  Rows with equal ids follow each other by text.
    """
    rows, window = with_next_text(docs, id_col, text_col)
    edited = F.col("text") if edited is None else edited
    return rows.withColumn("edited", edited) \
        .withColumn("hashes", sketch(F.col("text"), shingle_words, fraction, least)) \
        .withColumn("next_hashes", F.lead("hashes").over(window)).where(~F.col("last")) \
        .withColumn("edited_hashes", sketch(F.col("edited"), shingle_words, fraction, least)) \
        .select("doc_id", "text", "edited", "hashes", "edited_hashes", "next_hashes")
