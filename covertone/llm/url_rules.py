"""Judging URLs by many wildcard rules at once with a bit-parallel automaton.

All rules lie side by side in one row of 64-bit words, one bit per state. Each
character of a URL moves every state of every rule with a shift and two masks,
for a whole batch of URLs at a time.

In a rule ``*`` stands for any characters but ``/``, ``**`` for any characters and
``?`` for one character but ``/``. Rules are matched against the canonical URL:
``.``, the host, and the path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.llm.words import text_bytes
from covertone.sources.tables import read_table

# Verdict, host and path: a rule holds for the host and its subdomains, and for
# paths that begin with its own. The longest that fits decides.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Blocked where no site rule fits: downloads that aren't pages.
FILE_RULES = ("**/**.exe", "**/**.zip", "**/**.iso", "**/**.apk", "**/**.torrent")

SLASH = ord("/")


class Automaton:
    """Shift-And masks of all rules. A rule of n characters has n + 1 states."""

    def __init__(self, rules: Sequence[str]):
        bits, moves, loops, begins, self.ends = 0, {}, {}, [], []
        for rule in rules:
            begins.append(bits)
            data, at = rule.encode(), 0
            while at < len(data):
                if data[at:at + 1] == b"*":
                    run = 2 if data[at:at + 2] == b"**" else 1
                    loops[bits] = max(run, loops.get(bits, 0))
                    at += run
                else:
                    bits += 1
                    moves[bits] = data[at]
                    at += 1
            self.ends.append(bits)
            bits += 1
        self.width = max(1, -(-bits // 64))
        self.start = self._mask(begins)
        self.move = np.zeros((256, self.width), np.uint64)
        self.loop = np.zeros((256, self.width), np.uint64)
        for c in range(256):
            self.move[c] = self._mask(b for b, m in moves.items() if m == c or m == ord("?") and c != SLASH)
            self.loop[c] = self._mask(b for b, run in loops.items() if run == 2 or c != SLASH)

    def _mask(self, bits) -> np.ndarray:
        mask = np.zeros(self.width, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def matches(self, urls: pa.Array) -> np.ndarray:
        """For each URL and rule, whether the rule matches the whole URL."""
        data, at = text_bytes(urls)
        sizes = np.diff(at)
        order = np.argsort(-sizes, kind="stable")
        starts, longest = at[:-1][order], -sizes[order]
        states = np.tile(self.start, (len(urls), 1))
        for step in range(int(-longest[0]) if len(urls) else 0):
            live = int(np.searchsorted(longest, -step, "left"))
            chars, now = data[starts[:live] + step], states[:live]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:live] = shifted & self.move[chars] | now & self.loop[chars]
        ends = np.array(self.ends, np.int64)
        found = np.zeros((len(urls), len(ends)), bool)
        found[order] = states[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1) > 0
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with ASCII letters lower-cased, and path of a URL; both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, lower), path


def judge_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str]] = SITE_RULES,
               blocked: Sequence[str] = FILE_RULES) -> DataFrame:
    """Add ``host``, ``path``, the deciding site ``rule`` (or null) and ``verdict`` to rows with a ``url``.

    Without a site rule that fits, a URL is blocked if any rule of ``blocked``
    matches and allowed otherwise, null and malformed ones included. Of equally
    long rules the first decides. Columns of these names are replaced.
    """
    ranked = sorted(site_rules, key=lambda r: -len(r[1]))
    automaton = Automaton([f"*.{text}**" for _, text in ranked] + list(blocked))
    host, path = url_parts(F.col("url"))
    keep = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    given = pages.select(*keep, host.alias("host"), path.alias("path"))
    schema = given.withColumns({"rule": F.lit("x"), "verdict": F.lit("x")}).schema
    for field in schema.fields[-2:]:
        field.nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [f".{h}{p}" for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            found = automaton.matches(pa.array(urls, pa.string()))
            sites, other = found[:, :len(ranked)], found[:, len(ranked):].any(axis=1)
            first = np.where(sites.any(axis=1), sites.argmax(axis=1), -1)
            rules = [ranked[i][1] if i >= 0 else None for i in first]
            verdicts = [ranked[i][0] if i >= 0 else "block" if o else "allow" for i, o in zip(first, other)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], schema.names)

    return given.mapInArrow(run, schema)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
