"""URL filter lists as a memory-mapped array of sorted digests.

A list entry is a host and the start of a path, such as ``example.org/en/``; it fits that host, all its subdomains
and every path that starts so. The file holds the 64-bit xxHash digests of all entries in ascending order, and
after them their verdicts and full texts. Every executor gets the file once, and its Python workers map it into memory
together. A URL is looked up by all hosts and path starts that an entry could have: one binary search for a whole
batch, and equal digests count only if the full texts are equal too. The longest fitting entry decides.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.texts import column, write_file
from firelens.session import checkpoint_root, ship_package, table_path


class Entry(NamedTuple):
    """A host with the start of a path, the verdict for URLs that it fits, and whether it is named in the result."""

    key: str
    verdict: str
    named: bool = True


#: Site rules, which are named in the result.
RULES = [
    Entry("org/", "allow"),
    Entry("example.org/es/", "block"),
    Entry("example.org/en/1", "block"),
    Entry("com/fr/", "allow"),
    Entry("com/de/", "block"),
]
#: Hosts to block where no site rule fits: advertising, gambling, adult and fraud sites.
BLOCKED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
BLOCKED = [Entry(f"{site}.example.{end}", "block", named=False) for site in BLOCKED_SITES for end in ("com", "net", "org")]

VERDICTS = ["allow", "block"]
_HEADER = np.dtype([("entries", "<i8"), ("text_bytes", "<i8")])


def digest_file(entries: Iterable[Entry]) -> bytes:
    """The content of a digest file. Of entries with equal keys a named one stays, then one that blocks."""
    kept = {entry.key: entry for entry in sorted(entries, key=lambda e: (e.named, e.verdict == "block"))}
    rows = sorted((xxhash.xxh64_intdigest(key), key.encode(), entry) for key, entry in kept.items())
    texts = b"".join(key for _, key, _ in rows)
    parts = [
        np.array([(len(rows), len(texts))], _HEADER),
        np.array([digest for digest, _, _ in rows], "<u8"),
        np.cumsum([0, *(len(key) for _, key, _ in rows)]).astype("<i8"),
        np.array([VERDICTS.index(entry.verdict) + 2 * entry.named for _, _, entry in rows], np.uint8),
    ]
    return b"".join(part.tobytes() for part in parts) + texts


class DigestArray:
    """A memory-mapped digest file."""

    def __init__(self, path: str):
        entries, text_bytes = np.fromfile(path, _HEADER, 1)[0].tolist()
        data = np.memmap(path, np.uint8, "r", _HEADER.itemsize)
        at = 8 * entries
        self.digests = data[:at].view("<u8")
        self.offsets = data[at : at + 8 * (entries + 1)].view("<i8")
        self.verdicts = data[at + 8 * (entries + 1) :][:entries]
        self.texts = data[len(data) - text_bytes :]

    def text(self, entry: int) -> str:
        """An entry's full text."""
        return self.texts[self.offsets[entry] : self.offsets[entry + 1]].tobytes().decode()

    def find(self, keys: list[str]) -> np.ndarray:
        """The index of each key's entry, or -1."""
        digests = np.array([*map(xxhash.xxh64_intdigest, keys)], np.uint64)
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(keys), -1)
        for i in np.flatnonzero(at < len(self.digests)):
            place, key = at[i], keys[i].encode("utf-8", "replace")
            while place < len(self.digests) and self.digests[place] == digests[i]:  # texts with one digest stand together
                if self.text(place).encode() == key:
                    found[i] = place
                    break
                place += 1
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, entries: Iterable[Entry], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rule`` is the longest fitting named entry. It decides; else the longest other entry does; else the verdict is
    ``default``, as it is for null URLs and text that is no URL.
    """
    entries = [*entries]
    spark = pages.sparkSession
    starts = sorted({len(entry.key) - len(entry.key.partition("/")[0]) for entry in entries})
    name = f"url-digests-{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/{name}"
    write_file(spark, path, digest_file(entries))
    spark.sparkContext.addFile(path)
    ship_package(spark)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = column(batch, "host").to_pylist(), column(batch, "path").to_pylist()
            keys, owners = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                labels = host.split(".")
                ends = [".".join(labels[j:]) for j in range(len(labels))]
                keys += (mine := [end + path[:start] for end in ends for start in starts if start <= len(path)])
                owners += [i] * len(mine)
            best: list[tuple[bool, int, int]] = [(False, 0, -1)] * len(hosts)  # named, length, entry
            for i, key, at in zip(owners, keys, array.find(keys).tolist()):
                if at >= 0:
                    best[i] = max(best[i], (bool(array.verdicts[at] & 2), len(key), at), key=lambda x: x[:2])
            rules = [array.text(at) if named else None for named, _, at in best]
            verdicts = [default if at < 0 else VERDICTS[array.verdicts[at] & 1] for _, _, at in best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    url = F.col("url").cast("string")
    parts = pages.select(F.col("page_id").cast("long"), url_host(url).alias("host"), url_path(url).alias("path"))
    return parts.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the site rules and of the blocked sites on every URL of the table ``pages``."""
    return filter_urls(spark.read.parquet(table_path(tables_dir, "pages")), RULES + BLOCKED)
