"""Periodic runs: stretches of words that repeat with a fixed period.

A run is a longest stretch in which words ``q`` apart are equal, ``q`` being
the smallest such number, and which holds at least two periods.  Runs of every
length are found without trying all periods:

1. Runs of up to DIRECT words a period show when the words are compared with
   themselves, shifted.
2. For longer ones, at each scale t (a power of two), a *string synchronising
   set* selects the places where the hash of the next t words is the smallest
   nearby.  Whether a place is selected depends only on the 2t words after it, so
   a run's places repeat with its period: pairs of selected places with the same
   2t words, 3t to 6t apart, propose their distance as a period.
3. Where text repeats with a period of t/3 or less, hashes tell no place from
   another, and none is selected.  Those regions are known from smaller scales;
   a run that is made of them has its period before one's end.

Each proposal is extended to both sides as far as the words allow, by comparing
hashes of stretches.  The texts of a batch are gone through together, with a
mark between them that equals nothing.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickwork.llm.arrow_text import CASED, hash_words, map_text, mix, slices

#: Longest period that is looked for directly.
DIRECT = 5
_NONE = np.uint64(2**64 - 1)


class Stretches:
    """Compares stretches of a sequence by two polynomial hashes with prime
    moduli."""

    PRIMES = (2147483647, 2147483629)

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        self.sums, self.powers = [], []
        for prime in map(np.uint64, self.PRIMES):
            powers = np.ones(1, np.uint64)
            step = np.uint64(1_103_515_245)
            while len(powers) <= self.size:
                powers = np.concatenate([powers, powers * step % prime])
                step = step * step % prime
            self.powers.append(powers)
            self.sums.append(np.append(np.uint64(0), np.cumsum(words % prime * powers[:self.size] % prime) % prime))

    def equal(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` words from ``a`` equal those from ``b`` (a < b)."""
        same = np.ones(len(a), bool)
        for prime, sums, powers in zip(map(np.uint64, self.PRIMES), self.sums, self.powers):
            at_a = (sums[a + size] + prime - sums[a]) % prime
            same &= at_a * powers[b - a] % prime == (sums[b + size] + prime - sums[b]) % prime
        return same

    def extend(self, a: np.ndarray, b: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """How many words before ``a`` and ``b``, and from them on, are equal."""
        before, after = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for k in range(longest.bit_length(), -1, -1):
            step = 1 << k
            fits = np.flatnonzero(b + after + step <= self.size)
            after[fits[self.equal(a[fits] + after[fits], b[fits] + after[fits], step)]] += step
            fits = np.flatnonzero(a - before - step >= 0)
            before[fits[self.equal(a[fits] - before[fits] - step, b[fits] - before[fits] - step, step)]] += step
        return before, after


def _smallest(runs: list[np.ndarray]) -> np.ndarray:
    """One row per stretch, with its smallest period.  Rows: start, end, period."""
    rows = np.concatenate(runs)
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))[:len(rows)]]


def _direct(words: np.ndarray) -> np.ndarray:
    """Runs of at most DIRECT words a period."""
    out = [np.zeros((0, 3), np.int64)]
    for p in range(1, min(DIRECT, len(words) - 1) + 1):
        same = np.concatenate([[False], words[p:] == words[:-p], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= p]
        out.append(np.column_stack([edges[:, 0], edges[:, 1] + p, np.full(len(edges), p)]))
    return _smallest(out)


def _synchronising(ids: np.ndarray, t: int) -> np.ndarray:
    """The selected places, from the hash of the ``t`` words after each place
    (the largest one where they repeat with a short period)."""
    if len(ids) <= t:
        return np.zeros(0, np.int64)
    least, width = ids, 1
    while width < t:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(ids) - t], ids[t:])
    return np.flatnonzero((least != _NONE) & ((ids[:-t] == least) | (ids[t:] == least)))


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of ``words`` (64-bit hashes) as rows start, end, period.

    ``longest`` bounds the length of a run, as when words are those of several
    texts with marks between them.
    """
    longest = len(words) if longest is None else longest
    found = _direct(words)
    t, hashes, compare = 2, words, None
    hashes = mix(words[:-1] * np.uint64(3) + mix(words[1:])) if len(words) > 1 else words[:0]
    while 6 * t <= longest:
        compare = compare or Stretches(words)
        wider = mix(hashes[:-t] * np.uint64(3) + mix(hashes[t:])) if len(hashes) > t else hashes[:0]
        regions = found[(found[:, 2] <= t // 3) & (found[:, 1] - found[:, 0] >= t)]
        inside = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(inside, regions[:, 0], 1)
        np.add.at(inside, regions[:, 1] - t + 1, -1)
        places = _synchronising(np.where(np.cumsum(inside[:-1]) > 0, _NONE, np.minimum(hashes, _NONE - np.uint64(1))), t)
        places = places[np.argsort(wider[places], kind="stable")]
        context = wider[places]
        pairs, lag = [np.zeros((0, 2), np.int64)], 1
        while lag < len(places):
            apart = places[lag:] - places[:-lag]
            near = (context[lag:] == context[:-lag]) & (apart < 6 * t)
            if not near.any():
                break
            near &= apart >= 3 * t
            pairs.append(np.column_stack([places[:-lag][near], places[lag:][near]]))
            lag += 1
        for start, end, _ in regions[regions[:, 1] - regions[:, 0] >= 3 * t].tolist():
            # The word at the region's end breaks its period, and so does its copy.
            if end + t <= len(words):
                copies = np.arange(max(start, end - 6 * t + 1), end - 3 * t + 1)
                copies = copies[hashes[copies] == hashes[end]]
                pairs.append(np.column_stack([copies, np.full(len(copies), end)]))
        a, b = np.concatenate(pairs).T
        before, after = compare.extend(a, b, longest)
        runs = np.column_stack([a - before, b + after, b - a])
        found = _smallest([found, runs[before + after >= b - a]])
        t, hashes = 2 * t, wider
    return found


def collapse(text: pa.Array, least: int = 12) -> tuple[list[np.ndarray], list[bytes]]:
    """Each text's runs of at least ``least`` words (start, length and period,
    in order of start and period), and its words without those that repeat a
    run's first period, joined by one space."""
    # A space after each text ends its last word.
    joined = pa.array([t + " " for t in text.to_pylist()], pa.string())
    hashes, first = hash_words(joined, CASED)
    data = np.frombuffer("".join(joined.to_pylist()).encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], CASED[data] != 0, [False]])
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    # Marks between texts: small odd numbers, each used once.
    n = np.diff(first)
    marked = np.insert(hashes, first[1:], np.arange(len(n), dtype=np.uint64))
    runs = find_runs(marked, int(n.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    base = first[:-1] + np.arange(len(n))
    owner = np.searchsorted(base, runs[:, 0], "right") - 1
    # Words in any run after its first period go.
    change = np.zeros(len(marked) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.delete(np.cumsum(change[:-1]) == 0, first[1:] + np.arange(len(n)))
    # Each kept word with one separator after it.
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[kept]] += 1
    edge[ends[kept] + 1] -= 1
    bytes_kept = np.cumsum(edge[:-1], dtype=np.int8) > 0
    out = np.where(CASED[data] == 0, np.uint8(32), data)[bytes_kept].tobytes()
    size = np.append(0, np.cumsum((ends - starts + 1) * kept))[first].tolist()
    rows = np.column_stack([runs[:, 0] - base[owner], runs[:, 1] - runs[:, 0], runs[:, 2]])
    cuts = np.searchsorted(owner, np.arange(1, len(n)))
    return np.split(rows, cuts) if len(n) else [], [out[a:max(a, b - 1)] for a, b in zip(size[:-1], size[1:])]


def longest_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per document its periodic runs of at least ``least`` words.

    ``n_runs``; ``start`` (words from 0), ``length``, ``period`` and
    ``exponent_milli`` (a thousandth of a period) of the longest run, null
    without one; ``runs_sha256`` over all runs as ``start,length,period`` lines;
    ``collapsed`` (the text without repeated periods) and its
    ``collapsed_sha256``.  Words are parted by ASCII white space; a null text
    has none.
    """

    def work(batches):
        for batch in slices(batches):
            runs, texts = collapse(batch["text"], least)
            best = [r[np.lexsort((r[:, 2], r[:, 0], -r[:, 1]))[0]].tolist() if len(r) else [None] * 3 for r in runs]
            lines = ["".join(f"{s},{n},{p}\n" for s, n, p in r.tolist()) for r in runs]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(map(len, runs), pa.int64()), *[pa.array([b[k] for b in best], pa.int64()) for k in range(3)],
                pa.array([1000 * n // p if n else None for _, n, p in best], pa.int64()), pa.array([sha256(x.encode()).hexdigest() for x in lines], pa.string()),
                pa.array([t.decode("utf-8", "surrogatepass") for t in texts], pa.string()), pa.array([sha256(t).hexdigest() for t in texts], pa.string())], names)

    names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed", "collapsed_sha256"]
    return map_text(docs.select("doc_id", "text"), work, "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
                    "runs_sha256 string, collapsed string, collapsed_sha256 string")
