"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words
padded with a space) of a language in order.  A document's own list is compared
to every profile: each n-gram adds the number of places it is out of place, or
the profile's length if the profile lacks it.  The language with the smallest
sum wins.  Letter case, digits and punctuation play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.workers import batch, map_batches, share_library

PROFILE_SIZE = 400
UNKNOWN = "und"
_SPACE = 0x20

_COUNTS = "lang string, ngram bigint, n bigint"
_ARROW_COUNTS = pa.schema([("lang", pa.string()), ("ngram", pa.int64()), ("n", pa.int64())])


def _letter_table() -> np.ndarray:
    """Code point -> itself for letters, a space for all else."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.uint32)


_LETTERS = _letter_table()


def ngrams(text: str) -> np.ndarray:
    """All one- to three-letter n-grams of a text, each packed into 63 bits; empty if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _LETTERS[codes].astype(np.int64)
    space = codes == _SPACE
    codes = codes[~(space & np.r_[False, space[:-1]])]  # one space between words
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    one = codes[codes != _SPACE]
    two = codes[:-1] << 21 | codes[1:]
    three = two[:-1] << 21 | codes[2:]
    return np.concatenate([one, two, three[codes[1:-1] != _SPACE]])


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go to the smaller code."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """All profiles by n-gram: entries ``starts[i]`` to ``starts[i + 1]`` are the languages that list ``grams[i]``,
    and its place in each."""

    languages: list[str]
    grams: np.ndarray
    starts: np.ndarray
    listed_in: np.ndarray
    places: np.ndarray
    size: int

    @staticmethod
    def of(lists: dict[str, np.ndarray], size: int) -> Profiles:
        languages = sorted(lists)
        none = np.zeros(0, np.int64)
        listed = np.concatenate([*(lists[language] for language in languages), none])
        places = np.concatenate([*(np.arange(len(lists[language])) for language in languages), none])
        listed_in = np.repeat(np.arange(len(languages)), [len(lists[language]) for language in languages])
        order = np.argsort(listed, kind="stable")
        grams, starts = np.unique(listed[order], return_index=True)
        return Profiles(languages, grams, np.append(starts, len(listed)), listed_in[order], places[order], size)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """(language, lead, fit).

        ``fit`` is 1 if the text lists its n-grams in the profile's order, and 0 if it shares none with any profile.
        ``lead`` is how far the best fit leads the second: 0 for a tie, 1 for a second language without common n-gram.
        """
        own = ranked(ngrams(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        place = np.flatnonzero(self.grams[at] == own)
        first, times = self.starts[at[place]], self.starts[at[place] + 1] - self.starts[at[place]]
        entry = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        # an n-gram that a profile lacks is out of place by the profile's length
        near = self.size - np.abs(self.places[entry] - np.repeat(place, times))
        fit = np.bincount(self.listed_in[entry], near, len(self.languages)) / (self.size * len(own))
        order = np.argsort(-fit, kind="stable")
        best = float(fit[order[0]])
        second = float(fit[order[1]]) if len(order) > 1 else 0.0
        return self.languages[order[0]], (best - second) / best if best else 0.0, best


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE, lang_col: str = "lang",
                   text_col: str = "text") -> Profiles:
    """Profiles from every text of ``docs`` that has a language.

    n-grams are counted in the tasks and summed by Spark; only the profiles
    themselves, ``size`` n-grams for each language, reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            languages = rows.column(0).to_numpy(zero_copy_only=False)
            for language in np.unique(languages):
                texts = rows.column(1).filter(pa.array(languages == language))
                values, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for start in range(0, len(texts), 500):
                    grams = ngrams(" ".join(texts[start:start + 500].to_pylist()))
                    more, n = np.unique(grams, return_counts=True)
                    merged, where = np.unique(np.r_[values, more], return_inverse=True)
                    counts = np.bincount(where, np.r_[counts, n], len(merged)).astype(np.int64)
                    values = merged
                yield batch(_ARROW_COUNTS, lang=[language] * len(values), ngram=pa.array(values), n=pa.array(counts))

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("lang is not null and text is not null")
    counts = map_batches(known, count, _COUNTS).groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    lists: dict[str, list] = {}
    for row in top.orderBy("lang", "place").collect():
        lists.setdefault(row["lang"], []).append(row["ngram"])
    return Profiles.of({k: np.array(v, np.int64) for k, v in lists.items()}, size)


def predict_language(docs: DataFrame, profiles: Profiles, text_col: str = "text",
                     keep: list[Column | str] | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` (by default all) and ``lang_pred``, ``score``, ``fit``.

    ``lang_pred`` is the learned language that comes nearest, or ``und`` for a text that is null or has no letter.
    ``score`` (0 to 1) says how far it leads the second language, and ``fit`` (0 to 1) how near it comes; both are 0
    for ``und``.  Repeated rows get equal results.  If ``docs`` has columns of these names, leave them out of ``keep``.
    """
    share_library(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, fit double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score", "fit"])

    columns = [F.col(f"`{c}`") for c in docs.columns] if keep is None else keep
    return docs.select(*columns, predict(F.col(text_col)).alias("_found")).select("*", "_found.*").drop("_found")
