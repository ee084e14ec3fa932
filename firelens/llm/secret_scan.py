"""Secret scans: patterns for well-known forms, and a linear-chain conditional random field for the rest.

The field tags every word of a text as the beginning, inside or outside of a secret. A word's score for each tag
comes from its own shape, from the shapes of the words beside it and from the text as a whole; scores for
neighbouring tags join them into a chain, and the Viterbi algorithm finds the best tags. It learns from texts in
which the patterns found something, but only sees shapes, so it also finds secrets written in other ways.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import Remembered, column, cut_words, map_batches, release_memory
from firelens.session import table_path

#: Kinds of spans, in their order where they start together.
ASSIGN, ACCESS, HEX, TAGGED = KINDS = ("assign", "access", "hex", "tagged")
SPANS = "array<struct<kind: string, start: long, end: long>>"
#: Texts with and without a pattern's match that the field learns from, at most so many of each.
SAMPLE_TEXTS = 1000
#: Words on each side of a word worth learning from.
CONTEXT = 8
REMEMBERED = 500_000

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE_MARKS = "\"'`.,;:!?()[]{}<>"
_KEYWORD = re.compile(r"passw|secret|token|api_?key|credential|private|auth", re.IGNORECASE)

BEGIN, INSIDE, OUTSIDE = range(3)


def find_patterns(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the patterns; matches of one kind never overlap."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), ACCESS) for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), HEX) for m in _HEX.finditer(text)]


SHAPES = {
    "any": lambda w, core: True,
    "digit": lambda w, core: any(map(str.isdigit, core)),
    "digits_and_letters": lambda w, core: core.isalnum() and not core.isalpha() and not core.isdigit(),
    "only_digits_and_marks": lambda w, core: bool(core) and not any(map(str.isalpha, core)),
    "hex": lambda w, core: len(core) >= 12 and not core.strip("0123456789abcdefABCDEF"),
    "capitals_and_digits": lambda w, core: len(core) >= 12 and core.isupper() and core.isalnum(),
    "mixed_case": lambda w, core: core != core.lower() and core[1:] != core[1:].lower() and core != core.upper(),
    "12_letters": lambda w, core: len(core) >= 12,
    "20_letters": lambda w, core: len(core) >= 20,
    "many_different_letters": lambda w, core: len(set(core)) >= 10,
    "keyword": lambda w, core: _KEYWORD.search(w) is not None,
    "assigns": lambda w, core: "=" in w[1:] or w[-1:] == ":",
    "only_assigns": lambda w, core: w in ("=", ":", ":=", "=>", "->"),
    "quoted": lambda w, core: len(w) > 2 and w[0] in "\"'`",
    "address": lambda w, core: "@" in w or "://" in w or "www." in w,
}
#: What the whole text is like: the share of its words of these shapes.
TEXT_SHAPES = ("digit", "assigns", "address")
_PLAIN = (True, *[False] * (len(SHAPES) - 1))


def word_shape(word: str) -> tuple[bool, ...]:
    """Which shapes a word has."""
    if word.isalpha() and len(word) < 12 and word[1:].islower() and not _KEYWORD.search(word):
        return _PLAIN[:9] + (len(set(word)) >= 10,) + _PLAIN[10:]
    core = word.strip(_EDGE_MARKS)
    return tuple(map(bool, (shape(word, core) for shape in SHAPES.values())))


def features(shapes: np.ndarray) -> np.ndarray:
    """For each word of one text: its own shapes, those of the words before and after it, and those of the text."""
    beside = np.zeros((1, shapes.shape[1]), shapes.dtype)
    text = shapes[:, [*map([*SHAPES].index, TEXT_SHAPES)]].mean(axis=0, keepdims=True)
    return np.hstack([shapes, np.vstack([beside, shapes[:-1]]), np.vstack([shapes[1:], beside]), np.repeat(text, len(shapes), axis=0)])


class Field(NamedTuple):
    """Weights of a word's features for each tag, and scores of a tag (column) after another (row)."""

    weights: np.ndarray
    steps: np.ndarray

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The tags with the highest total score (Viterbi); of equal ones the first in the order of the tags."""
        total, back = scores[0] + self.steps[OUTSIDE], []
        for own in scores[1:]:
            options = total[:, None] + self.steps
            back.append(options.argmax(axis=0))
            total = options.max(axis=0) + own
        tags = [int(total.argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return np.array(tags[::-1])

    def always_outside(self, scores: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Texts (numbered per word) for which no other tags can win: no word gains enough to pay for its steps."""
        most = 2 * max(0.0, (self.steps - self.steps[OUTSIDE, OUTSIDE]).max())
        gains = scores[:, [BEGIN, INSIDE]].max(axis=1) - scores[:, OUTSIDE] + most
        return np.bincount(texts, gains >= 0, minlength=int(texts[-1]) + 1 if len(texts) else 0) == 0


def fit_field(rows: list[np.ndarray], tags: list[np.ndarray], rounds: int = 150) -> Field:
    """Maximise the likelihood of the tags of short word rows of one length, by gradient steps with Adam."""
    x, y = np.stack(rows).astype(np.float32), np.stack(tags)
    size, length, width = x.shape
    onehot = np.eye(3, dtype=np.float32)[y]
    weights, steps = np.zeros((width, 3)), np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = -30.0  # a secret starts with its beginning
    seen_steps = np.einsum("nti,ntj->ij", onehot[:, :-1], onehot[:, 1:])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, steps)]

    def log_sum(a: np.ndarray, axis: int) -> np.ndarray:
        top = a.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))

    for turn in range(1, rounds + 1):
        scores = x @ weights
        forward, backward = np.zeros((2, length, size, 3))
        forward[0] = scores[:, 0]
        for t in range(1, length):
            forward[t] = scores[:, t] + log_sum(forward[t - 1][:, :, None] + steps, 1)
        for t in range(length - 2, -1, -1):
            backward[t] = log_sum(steps + (scores[:, t + 1] + backward[t + 1])[:, None, :], 2)
        norm = log_sum(forward[-1], 1)
        chance = np.exp(forward + backward - norm[None, :, None]).transpose(1, 0, 2)
        pairs = sum(
            np.exp(forward[t][:, :, None] + steps + (scores[:, t + 1] + backward[t + 1])[:, None, :] - norm[:, None, None]).sum(axis=0)
            for t in range(length - 1)
        )
        slopes = [
            np.einsum("ntf,ntk->fk", x, onehot - chance) / size - 1e-3 * weights,
            (seen_steps - pairs) / size - 1e-3 * steps,
        ]
        slopes[1][OUTSIDE, INSIDE] = 0
        for p, slope, m in zip((weights, steps), slopes, moments):
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.99 * m[1] + 0.01 * slope**2
            p += 0.1 * (m[0] / (1 - 0.9**turn)) / (np.sqrt(m[1] / (1 - 0.99**turn)) + 1e-8)
    return Field(weights, steps)


def learn_field(documents: DataFrame) -> Field | None:
    """A field learned from the patterns' matches in at most ``SAMPLE_TEXTS`` texts with a match and as many without.

    The documents whose ids have the lowest hashes are taken. Without any match there is nothing to learn, and the result is None.
    """
    hit = F.col("text").rlike("|".join(pattern.pattern for pattern in (_ASSIGN, _ACCESS, _HEX)))
    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("string"))
    rows, tags = [], []
    for some in (texts.where(hit), texts.where(~hit)):
        chosen = some.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)  # ids first, then their texts
        for (text,) in texts.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("text").collect():
            words, spans = [*_WORD.finditer(text)], sorted(find_patterns(text))
            if len(words) < 2 * CONTEXT + 1:
                continue
            shapes = np.array([word_shape(word[0]) for word in words], np.float32)
            own = np.full(len(words), OUTSIDE)
            starts, ends = np.array([word.span() for word in words]).T
            for start, end, _ in spans:
                inside = np.flatnonzero((starts < end) & (ends > start) & (own == OUTSIDE))
                own[inside], own[inside[:1]] = INSIDE, BEGIN
            x = features(shapes)
            # Around the first secrets, around the first other word that is not plain, and in the middle of the text.
            unusual = np.flatnonzero(shapes[:, [*SHAPES].index("digit")].astype(bool) & (own == OUTSIDE))
            for at in {*np.flatnonzero(own == BEGIN)[:3].tolist(), *unusual[:1].tolist(), len(words) // 2}:
                at = min(max(at, CONTEXT), len(words) - CONTEXT - 1)
                # Copies, as a part of an array would keep the features of the whole text in memory.
                rows.append(x[at - CONTEXT : at + CONTEXT + 1].copy())
                tags.append(own[at - CONTEXT : at + CONTEXT + 1].copy())
        release_memory()
    return fit_field(rows, tags) if any((own != OUTSIDE).any() for own in tags) else None


class SecretFinder:
    """Finds the spans of secrets in texts, with the patterns and, if there is one, a field."""

    def __init__(self, field: Field | None):
        self.field = field
        self._shapes = Remembered(REMEMBERED)

    def __getstate__(self) -> tuple[Field | None]:
        return (self.field,)

    def __setstate__(self, state: tuple[Field | None]) -> None:
        self.__init__(*state)

    def _tagged(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """The tags of every text that has some inside a secret."""
        cut = cut_words(texts)
        if self.field is None or not len(cut.codes):
            return {}
        count = len(SHAPES)
        shapes = np.array(self._shapes.look_up(cut.distinct.to_pylist(), lambda words: map(word_shape, words)), np.float32)
        own, before, after = (shapes @ self.field.weights[i * count : (i + 1) * count] for i in range(3))
        text = np.repeat(np.arange(len(texts)), np.diff(cut.first))
        filled = np.flatnonzero(np.diff(cut.first))
        scores = own[cut.codes]
        joined = text[1:] == text[:-1]
        scores[1:][joined] += before[cut.codes[:-1][joined]]
        scores[:-1][joined] += after[cut.codes[1:][joined]]
        shares = np.zeros((len(texts), len(TEXT_SHAPES)))
        for i, shape in enumerate(TEXT_SHAPES):
            has = shapes[:, [*SHAPES].index(shape)][cut.codes]
            shares[:, i] = np.bincount(text, has, minlength=len(texts)) / np.maximum(np.diff(cut.first), 1)
        scores += (shares @ self.field.weights[3 * count :])[text]
        maybe = ~self.field.always_outside(scores, text)
        tags = {int(i): self.field.best_tags(scores[cut.first[i] : cut.first[i + 1]]) for i in filled if maybe[i]}
        return {i: own for i, own in tags.items() if (own != OUTSIDE).any()}

    def find(self, texts: pa.Array) -> list[list[tuple[int, int, str]]]:
        """For each text, start, end and kind of its spans in code points, sorted by start and kind.

        All matches of the patterns stay; tagged words count where they touch none of them.
        """
        found = [find_patterns(text or "") for text in texts.to_pylist()]
        for i, tags in self._tagged(texts).items():
            words = [word.span() for word in _WORD.finditer(texts[i].as_py())]
            text, spans = texts[i].as_py(), []
            for (start, end), tag in zip(words, tags):
                core = text[start:end].strip(_EDGE_MARKS)
                if tag == OUTSIDE or not core:
                    continue
                start += text[start:end].index(core)
                if tag == INSIDE and spans:
                    spans[-1][1] = start + len(core)
                else:
                    spans.append([start, start + len(core)])
            known = list(found[i])
            found[i] += [(a, b, TAGGED) for a, b in spans if all(b <= start or a >= end for start, end, _ in known)]
        return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def find_secrets(documents: DataFrame, field: Field | None) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text; null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(SecretFinder(field))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [
            [{"kind": kind, "start": start, "end": end} for start, end, kind in found] for found in shared.value.find(column(batch, "text"))
        ]
        return pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), find, f"doc_id long, spans {SPANS}")


def mask_secrets(documents: DataFrame, field: Field | None, mask: str = "[secret]") -> DataFrame:
    """The documents, with all their columns, and every secret in ``text`` replaced; other text stays as it is."""
    shared = documents.sparkSession.sparkContext.broadcast(SecretFinder(field))

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = column(batch, "text").to_pylist()
        for i, spans in enumerate(shared.value.find(column(batch, "text"))):
            for start, end in reversed(merged([(start, end) for start, end, _ in spans])):
                texts[i] = texts[i][:start] + mask + texts[i][end:]
        place = batch.schema.get_field_index("text")
        return batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return map_batches(documents, replace, documents.schema)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the table ``documents``: counts of each pattern's matches, a digest of these, and all spans."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return find_secrets(documents, learn_field(documents)).select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
