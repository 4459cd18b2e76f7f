"""Document fingerprints from closed syncmers.

A closed syncmer is a run of K characters whose smallest inner run of S
characters, by hash, comes first or last in it. Whether a run is one depends
on its own characters alone, so equal passages have the same syncmers wherever
they stand. A fingerprint lists a text's syncmers with their positions, and two
fingerprints are compared by the syncmers they share at a steady distance.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.llm.wordhash import mix

K = 32
S = 8
_BASE = 0x9E3779B97F4A7C15
# Characters hashed at a time, which bounds the arrays of a very long text.
STRETCH = 1 << 18


def _run_hashes(chars: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of size characters, a power of two, joined from halves."""
    hashes, done = mix(chars.astype(np.uint64) + np.uint64(1)), 1
    while done < size:
        hashes = hashes[: len(hashes) - done] * np.uint64(pow(_BASE, done, 1 << 64)) + hashes[done:]
        done *= 2
    return hashes


def _one_run(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position) of a text of fewer than 2 K characters taken as one run."""
    size = K if len(chars) < K else 2 * K
    padded = np.concatenate((chars, np.zeros(size - len(chars), dtype="<u4")))
    return (mix(_run_hashes(padded, size)) >> np.uint64(32)).astype("<u4"), np.zeros(1, dtype="<u4")


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(32-bit hashes, positions) of the closed syncmers of a whole text. A text
    that has none, as all shorter than K and some shorter than 2 K - S, is taken as
    one run; an empty one has none."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    hashes, places = [np.zeros(0, dtype="<u4")], [np.zeros(0, dtype="<u4")]
    for at in range(0, len(chars) - K + 1, STRETCH):
        some = chars[at : at + STRETCH + K - 1]
        inner = mix(_run_hashes(some, S))
        span, lowest, done = K - S + 1, inner, 1
        while done < span:
            step = min(done, span - done)
            lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
            done += step
        found = np.flatnonzero((inner[: len(lowest)] == lowest) | (inner[span - 1 :] == lowest))
        hashes.append((mix(_run_hashes(some, K)[found]) >> np.uint64(32)).astype("<u4"))
        places.append((found + at).astype("<u4"))
    if len(chars) and not any(map(len, places)):
        return _one_run(chars)
    return np.concatenate(hashes), np.concatenate(places)


def fingerprint(text: str | None) -> str:
    """The text's syncmers as text: Base64 of all hashes and then all positions.
    Equal texts have equal fingerprints; a null or empty text has an empty one.
    """
    hashes, places = syncmers(text or "")
    return base64.b64encode(hashes.tobytes() + places.tobytes()).decode()


def likeness(a: str, b: str) -> float:
    """Share of the longer fingerprint's syncmers that the other has too, at the
    same distance as a neighbouring shared one; 1 for equal fingerprints.

    Where a syncmer occurs several times, the first is matched with the first,
    the second with the second and so on.
    """
    if a == b:
        return 1.0
    (first, at), (second, to) = (np.frombuffer(base64.b64decode(x), dtype="<u4").reshape(2, -1) for x in (a, b))
    if not len(first) or not len(second):
        return 0.0
    _, i, j = np.intersect1d(_numbered(first), _numbered(second), assume_unique=True, return_indices=True)
    order = np.argsort(i)
    shift = at[i[order]].astype(np.int64) - to[j[order]]
    steady = np.append(shift[1:] == shift[:-1], False)
    steady[1:] |= steady[:-1].copy()
    matched = int(steady.sum()) if len(shift) > 1 else len(shift)
    return matched / max(len(first), len(second))


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Hashes made unique by the number of equal ones before each."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    before = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.append(starts, len(ranked))))
    out = np.empty(len(hashes), dtype=np.uint64)
    out[order] = (ranked.astype(np.uint64) << np.uint64(32)) | before.astype(np.uint64)
    return out


def compared_column(text: Column, *others: Column) -> Column:
    """(fingerprint, fingerprint_1, likeness_1, fingerprint_2, ...): the text's
    fingerprint, and that of each of the others with its likeness to it. A null
    text counts as empty."""
    numbers = range(1, len(others) + 1)

    @F.pandas_udf(", ".join(["fingerprint string", *(f"fingerprint_{i} string, likeness_{i} double" for i in numbers)]))
    def compare(*columns: pd.Series) -> pd.DataFrame:
        rows, prints = [], {}
        for texts in zip(*columns):
            # A text may also stand in the row before.
            prints = {t: prints[t] if t in prints else fingerprint(t) for t in texts}
            own, *rest = (prints[t] for t in texts)
            rows.append((own, *(x for other in rest for x in (other, likeness(own, other)))))
        return pd.DataFrame(rows, columns=["fingerprint", *(f"{name}_{i}" for i in numbers for name in ("fingerprint", "likeness"))])

    return compare(text, *others)
