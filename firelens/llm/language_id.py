"""Language identification by rank-order profiles.

A profile is the list of a language's most frequent letter n-grams (one to three letters, word edges
included), most frequent first. A document's own most frequent n-grams are compared with every profile: each
n-gram adds the distance between its two ranks, or a fixed penalty where the profile lacks it. The language
with the smallest sum is the prediction.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firelens.llm.texts import add_counts, column, id_share, map_batches, small_batches
from firelens.session import ship_package, table_path

UNKNOWN = "und"
#: N-grams in a language's profile, and those of a document that are compared.
PROFILE_SIZE = 1000
DOCUMENT_SIZE = 300
#: Documents less close than this to every language are taken to be in none.
LEAST_SCORE = 0.2
#: Letters that are counted at a time; longer texts are counted part by part, and a part's edge is a word edge.
STEP_CHARS = 1 << 20
#: Profiles reach every executor, so their number must be small.
MAX_LANGUAGES = 2000

_EDGE = 1
_BITS = np.uint64(21)
PREDICTION = "doc_id long, lang_pred string, score double"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter or a mark on one, else the word edge."""
    return np.array([c if unicodedata.category(chr(c))[0] in "LM" else _EDGE for c in range(sys.maxunicode + 1)], np.uint64)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters in a text and how often each occurs.

    Letters are lower-cased, and all else separates words. An n-gram is one number made of 21-bit code points.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for at in range(0, len(text), STEP_CHARS):
        part = f" {text[at : at + STEP_CHARS].lower()} ".encode("utf-32-le", "replace")
        codes = _letters()[np.frombuffer(part, np.uint32)]
        codes = codes[np.concatenate([[True], (codes[1:] != _EDGE) | (codes[:-1] != _EDGE)])]
        pairs = codes[:-1] << _BITS | codes[1:]
        triples = (pairs[:-1] << _BITS | codes[2:])[codes[1:-1] != _EDGE]
        if len(triples):
            found.append(np.unique(np.concatenate([codes[codes != _EDGE], pairs, triples]), return_counts=True))
    return found[-1] if len(found) < 3 else add_counts(*map(np.concatenate, zip(*found)))


def _has_letter(ngrams: np.ndarray) -> bool:
    return any(chr(g).isalpha() for g in ngrams[ngrams < 1 << 21].tolist())


class Profiles(NamedTuple):
    """Languages, the n-grams of all profiles in ascending order, and their rank in each language (rows)."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray


def learn_profiles(documents: DataFrame) -> Profiles:
    """Profiles of every value of ``lang``, from the whole texts of all documents that have one.

    Tasks count n-grams, Spark adds the counts up, and the driver gets ``PROFILE_SIZE`` n-grams per language.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (part for whole in batches for part in small_batches(whole)):
            new: dict[str, list] = {lang: [known] for lang, known in totals.items()}
            for text, lang in zip(column(batch, "text"), column(batch, "lang")):
                new.setdefault(lang.as_py(), []).append(count_ngrams(text.as_py()))
            totals = {lang: add_counts(*map(np.concatenate, zip(*parts))) for lang, parts in new.items()}
        for lang, (keys, counts) in totals.items():
            names = pa.array([lang] * len(keys), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "ngram", "n"])

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    rows = (
        documents.select("lang", "text")
        .where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(best) - 1)
        .where(F.col("rank") < PROFILE_SIZE)
        .select("lang", "ngram", "rank")
        .toArrow().to_pandas()
    )
    languages = sorted(set(rows.lang))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} different values of lang; at most {MAX_LANGUAGES} profiles can be used")
    ngrams = np.unique(rows.ngram.to_numpy(np.int64)).view(np.uint64)
    ranks = np.full((len(languages), len(ngrams)), PROFILE_SIZE, np.int32)
    places = np.searchsorted(ngrams, rows.ngram.to_numpy(np.int64).view(np.uint64))
    ranks[np.searchsorted(languages, rows.lang), places] = rows["rank"]
    return Profiles(languages, ngrams, ranks)


def closest_language(text: str, profiles: Profiles) -> tuple[str, float]:
    """The language whose profile is closest to the text, and how close it is: 1 for equal ranks, 0 for no common n-gram.

    N-grams that are equally frequent in the text share one rank. Equal sums go to the first language by name.
    """
    ngrams, counts = count_ngrams(text)
    if not profiles.languages or not _has_letter(ngrams):
        return UNKNOWN, 0.0
    top = np.argsort(-counts, kind="stable")[:DOCUMENT_SIZE]
    ngrams, counts = ngrams[top], counts[top]
    own = np.searchsorted(-counts, -counts)
    at = np.minimum(np.searchsorted(profiles.ngrams, ngrams), len(profiles.ngrams) - 1)
    known = profiles.ngrams[at] == ngrams
    ranks = np.where(known, profiles.ranks[:, at], PROFILE_SIZE)
    distances = np.where(ranks < PROFILE_SIZE, np.abs(ranks - own), PROFILE_SIZE).sum(axis=1)
    best = int(np.argmin(distances))
    return profiles.languages[best], 1 - float(distances[best]) / (PROFILE_SIZE * len(ngrams))


def predict_languages(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document; null text and text without letters give ``und`` and 0."""
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [closest_language(text.as_py() or "", shared.value) for text in column(batch, "text")]
        languages, scores = zip(*found)
        return pa.RecordBatch.from_arrays(
            [column(batch, "doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), predict, PREDICTION)


def keep_languages(documents: DataFrame, profiles: Profiles, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents, with all their columns, whose text is close enough to some profile.

    Null text, text without letters and text that shares hardly any n-gram with the closest language are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = (closest_language(text.as_py() or "", shared.value) for text in column(batch, "text"))
        return batch.filter(pa.array([lang != UNKNOWN and score >= least_score for lang, score in found], pa.bool_()))

    return map_batches(documents, keep, documents.schema)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the table ``documents``, learned from three quarters of them.

    ``held_out`` marks the last quarter, which is never learned from, so accuracy can be measured there.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    profiles = learn_profiles(documents.where(id_share("doc_id", 4) != 2))
    return predict_languages(documents, profiles).select(
        "doc_id", (id_share("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )
