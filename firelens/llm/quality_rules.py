"""Quality rules whose cutoffs are set so that they rarely reject good documents.

Each rule measures one kind of junk (symbols, capitals, repetition and so on) and rejects documents above a
cutoff. Cutoffs are learned from labelled documents. For every stratum (by default the document's length
class) and every rule, candidate cutoffs are tried from the loosest to the strictest, and each is
proven safe whose false-rejection rate on good labelled documents is below a limit with high confidence: the
exact (Clopper-Pearson) upper bound of the binomial rate stays under the limit. Trying in a fixed order needs no
correction within a rule; across rules and strata the error probability is divided by their number
(Bonferroni). So with probability ``1 - error`` every rule in every stratum wrongly rejects at most ``limit``
of the good documents. A stratum with too few good labels to prove that gets no cutoff and keeps its documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import IS_WORD, column, find_words, hash_shingles, hash_words, map_batches, mix, store, text_bytes
from firelens.session import run_folder, table_path

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Rules, each a share from 0 up that is high in junk.
RULES = {
    "symbols": "n_symbols / n_words",
    "marks": "n_marks / n_words",
    "capitals": "n_capitals / word_chars",
    "repeats": "n_repeat_words / n_words",
    "same_lines": "n_dup_lines / n_words",
    "long_words": "word_chars / n_words / 100",
}
#: Candidate cutoffs, from the loosest to the strictest.
CUTOFFS = [round(4.0 * 0.9**i, 6) for i in range(60)]
#: Bad documents that a cutoff must reject for each good one it costs.
GOOD_WEIGHT = 10
MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_capitals long, n_marks long"
)

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?;=_~^@{}[]\\", np.uint8))
_BEGINS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: words inside any window of five words that its text holds more than once."""
    windows, at = hash_shingles(hashes, first, WINDOW, short=False)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    keys = mix(windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice) + (first[:-1] - at[:-1])[text[twice]]
    cover = np.zeros(len(hashes) + WINDOW + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return _per_text(np.cumsum(cover)[: len(hashes)] > 0, first)


def _repeated_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line of the text."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = column(batch, "text")
    raw, offsets = text_bytes(texts)
    words = find_words(raw, offsets)
    counts = [
        np.diff(words.first),
        _per_text(_BEGINS_CHAR[raw] & IS_WORD[raw], offsets),
        _per_text(_SYMBOL[raw], offsets),
        np.array([_repeated_lines(text.as_py()) for text in texts]),
        _repeated_words(hash_words(raw, words), words.first),
        _per_text(_CAPITAL[raw], offsets),
        _per_text(_MARK[raw], offsets),
    ]
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pa.RecordBatch.from_arrays([column(batch, "doc_id"), *(pa.array(c, pa.int64()) for c in counts)], names=names)


def measure_documents(documents: DataFrame) -> DataFrame:
    """One row of counts per document, taken over its whole text. Null and empty texts count nothing."""
    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), _measure, MEASURES)


def length_class() -> Column:
    """The default stratum: the number of decimal digits of the word count, at most four."""
    return F.least(F.length(F.col("n_words").cast("string")), F.lit(4)).cast("string")


def chance_of_at_most(rejected: int, total: int, rate: float) -> float:
    """The binomial probability of at most ``rejected`` rejections among ``total`` documents at the given rate.

    It is at most ``e`` exactly when the one-sided Clopper-Pearson upper bound with error ``e`` is at most ``rate``.
    """
    k = np.arange(1, rejected + 1)
    steps = np.log(total - k + 1) - np.log(k) + math.log(rate) - math.log1p(-rate)
    return float(np.exp(total * math.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


class Cutoff(NamedTuple):
    """The cutoff of one rule in one stratum, with the labelled documents it rejects."""

    stratum: str
    rule: str
    cutoff: float
    good: int
    good_rejected: int
    bad_rejected: int


def learn_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.01, error: float = 0.05) -> list[Cutoff]:
    """Cutoffs that together reject at most ``limit`` of the good documents of each stratum, with probability 1 - ``error``.

    Each rule may use an equal part of the limit, so the bound holds for all rules together, however they overlap.
    ``measured`` has the columns of :func:`measure_documents` and ``stratum``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; other values and nulls are left out). Of the cutoffs proven safe, the one is taken
    that rejects the most bad documents, less ``GOOD_WEIGHT`` for each good one; the looser one when equal. Spark
    counts all labelled documents between neighbouring cutoffs; only these counts come to the driver.
    """
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("good"))
    cutoffs = f"array({', '.join(f'{c}D' for c in CUTOFFS)})"
    tried = [
        F.expr(f"struct('{rule}' as rule, size(filter({cutoffs}, c -> {share} <= c)) as passed)") for rule, share in RULES.items()
    ]
    counts = (
        measured.where("n_words > 0")
        .join(known, "doc_id")
        .select("stratum", "good", F.inline(F.array(*tried)))
        .groupBy("stratum", "rule", "good", "passed")
        .count()
        .collect()
    )
    by_rule: dict[tuple[str, str], np.ndarray] = {}
    for stratum, rule, good, passed, count in counts:
        by_rule.setdefault((stratum, rule), np.zeros((2, len(CUTOFFS) + 1), np.int64))[good, passed] = count
    found = []
    for (stratum, rule), passed in sorted(by_rule.items()):
        total, best, most = int(passed[1].sum()), None, 0
        bad_rejected, good_rejected = np.cumsum(passed, axis=1).tolist()
        for cutoff, bad, good in zip(CUTOFFS, bad_rejected, good_rejected):
            if total == 0 or chance_of_at_most(good, total, limit / len(RULES)) > error / len(by_rule):
                break
            if bad - GOOD_WEIGHT * good > most:
                best, most = Cutoff(stratum, rule, cutoff, total, good, bad), bad - GOOD_WEIGHT * good
        if best:
            found.append(best)
    return found


def apply_cutoffs(measured: DataFrame, cutoffs: list[Cutoff]) -> DataFrame:
    """Add ``failed_rules``, the names of the rules whose cutoff a document exceeds in its stratum."""
    failed = [
        F.when((F.col("stratum") == c.stratum) & (F.expr(RULES[c.rule]) > c.cutoff), F.lit(c.rule)) for c in cutoffs
    ]
    names = F.array_compact(F.array(*failed)) if failed else F.array()
    return measured.withColumn("failed_rules", F.when(F.col("n_words") > 0, names.cast("array<string>")).otherwise(F.array()))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of the table ``documents``, with cutoffs learned from ``labels``.

    A document fails the base rule with fewer than ten words or with over a fifth of its words in repeated
    windows. ``kept`` is false for those and for documents that exceed a learned cutoff.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    counts = run_folder(spark, "document-counts")
    measured = store(measure_documents(documents).withColumn("stratum", length_class()), counts)
    cutoffs = learn_cutoffs(measured, labels)
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (
        apply_cutoffs(measured, cutoffs)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (F.size("failed_rules") == 0))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    )
