"""URL filtering against long lists of hosts and paths.

A list is a sorted array of 64-bit hashes with the full strings beside it, kept in files that every
Python worker of a machine maps into memory.  The possible entries of a batch of URLs (each parent
domain with each path beginning) are looked up by one vectorised binary search, and a hit counts only
if the stored string is equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType
from xxhash import xxh64_intdigest

from sentimill.llm.batches import map_texts, open_arrays, ship_arrays


def url_parts(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters in lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    return host, path[: min((i for i in map(path.find, "?#") if i >= 0), default=len(path))]


def digest_arrays(entries: Iterable[str]) -> dict[str, np.ndarray]:
    """Sorted hashes of distinct entries and, in the same order, the entries themselves."""
    hashed = sorted((xxh64_intdigest(raw), raw) for raw in {entry.encode() for entry in entries})
    return {
        "keys": np.array([key for key, _ in hashed], np.uint64),
        "text": np.frombuffer(b"".join(raw for _, raw in hashed), np.uint8),
        "ends": np.cumsum([0, *(len(raw) for _, raw in hashed)]),
    }


def members(arrays: dict[str, np.ndarray], candidates: Sequence[str]) -> np.ndarray:
    """Which candidates are entries: binary search by hash, confirmed by the stored string."""
    raw = [candidate.encode("utf-8", "surrogatepass") for candidate in candidates]
    probes = np.array([xxh64_intdigest(r) for r in raw], np.uint64)
    first = np.searchsorted(arrays["keys"], probes, "left")
    last = np.searchsorted(arrays["keys"], probes, "right")
    found = np.zeros(len(raw), bool)
    for i in np.flatnonzero(last > first):
        found[i] = any(
            arrays["text"][arrays["ends"][k] : arrays["ends"][k + 1]].tobytes() == raw[i] for k in range(first[i], last[i])
        )
    return found


def judge_urls(
    pages: DataFrame,
    keep: Sequence[str],
    rules: Sequence[tuple[str, str, str]],
    blocked: Iterable[str] = (),
    url_col: str = "url",
) -> DataFrame:
    """The columns ``keep`` plus ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    ``rules`` are (verdict, host, path).  A rule or list entry (``host`` or ``host/path``) covers its
    host, all subdomains and every path that begins with its own.  The longest rule decides, of equally long
    ones that with the longer host; ``rule`` is its host and path, null if none fits.  Then the URL is
    blocked if an entry of ``blocked`` covers it (``listed`` is the longest such entry) and allowed
    otherwise.  Null URLs and those without ``://`` have an empty host and path and are allowed.
    """
    blocked = list(blocked)
    verdicts = {host + path: verdict for verdict, host, path in rules}
    path_sizes = sorted({len(path) for _, _, path in rules} | {len(entry) - len(entry.partition("/")[0]) for entry in blocked})
    longest_host = max((len(entry.partition("/")[0]) for entry in (*verdicts, *blocked)), default=0)
    spark = pages.sparkSession
    shipped = [ship_arrays(spark, digest_arrays(entries)) for entries in (verdicts, blocked)]

    def make() -> Callable[[list[str | None]], list[list]]:
        lists = [open_arrays(names) for names in shipped]

        def judge(urls: list[str | None]) -> list[list]:
            parts = [url_parts(url) for url in urls]
            candidates, owner = [], []
            for row, (host, path) in enumerate(parts):
                # No entry covers a parent domain that is longer than every entry's host.
                end = host if len(host) <= longest_host else host[-longest_host - 1 :].partition(".")[2]
                labels = end.split(".") if end else []
                # The longest candidate comes last, so that it overwrites shorter ones below.
                own = [
                    (size, ".".join(labels[i:]))
                    for i in reversed(range(len(labels)))
                    for size in path_sizes
                    if size <= len(path)
                ]
                own.sort(key=lambda x: (x[0] + len(x[1]), len(x[1])))
                candidates += [domain + path[:size] for size, domain in own]
                owner += [row] * len(own)
            longest: list[list[str | None]] = []
            for arrays in lists:
                best: list[str | None] = [None] * len(urls)
                for i in np.flatnonzero(members(arrays, candidates)):
                    best[owner[i]] = candidates[i]
                longest.append(best)
            verdict = [
                verdicts[rule] if rule is not None else "allow" if entry is None else "block"
                for rule, entry in zip(*longest, strict=True)
            ]
            return [[host for host, _ in parts], [path for _, path in parts], *longest, verdict]

        return judge

    added = StructType()
    for name in ("host", "path", "rule", "listed", "verdict"):
        added = added.add(name, StringType())
    return map_texts(pages, url_col, keep, added, make)
