"""Hashes of runs of words, worked out over whole Arrow batches.

A run is ``RUN`` words in a row, whatever blanks stand between them. Its lead is
the smallest hash of ``GROUP`` words in it. Equal runs have equal leads, and
neighbouring runs mostly share theirs. Up to ``RUN`` neighbours of one lead make up
a span; inside a repeated passage whole spans repeat, so single runs matter only
at its edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Words in a run, and in the groups that leads are chosen from.
RUN, GROUP = 50, 16
#: Bytes of text worked on at once; a longer text is taken whole.
SLICE_BYTES = 1 << 20
BLANK_BYTES = np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8)
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def byte_values() -> np.ndarray:
    """A fixed random number per byte; 0 for blanks."""
    values = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)
    values[BLANK_BYTES] = 0
    return values


BYTE_VALUES = byte_values()


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIXER
    return hashes ^ (hashes >> np.uint64(29))


def joined_hashes(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash for the hashes at ``places`` after every position."""
    count = max(len(hashes) - places[-1], 0)
    total = np.zeros(count, dtype=np.uint64)
    for place in places:
        total = total * FACTOR + hashes[place:place + count]
    return mixed(total)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word of the texts that end before ``ends`` in ``data``: its hash, and
    the number of its text."""
    seen = BYTE_VALUES[data] != 0
    before = np.concatenate([[False], seen[:-1]])
    firsts = np.concatenate([[0], ends[:-1]])
    before[firsts[firsts < len(data)]] = False
    starts = np.flatnonzero(seen & ~before)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(data)))
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), FACTOR))
    values = BYTE_VALUES[data[starts[0]:]] * powers[inside]
    return (mixed(np.add.reduceat(values, starts - starts[0])),
            np.searchsorted(ends, starts, side="right"))


def least_around(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` hashes in a row, from windows that double."""
    if len(hashes) < width:
        return hashes[:0]
    covered = 1
    while 2 * covered <= width:
        hashes = np.minimum(hashes[:-covered], hashes[covered:])
        covered *= 2
    return np.minimum(hashes[:-(width - covered)], hashes[width - covered:]) if covered < width else hashes


def runs_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For every run in the column ``_text``: the row, the word it starts at, its
    lead's hash, its own, and whether it is the first of its span."""
    texts = batch.column("_text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        low, high = int(offsets[row]), int(offsets[stop])
        if high > low:
            data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=high - low, offset=low)
            words, text = word_hashes(data, offsets[row + 1:stop + 1] - low)
            at = np.flatnonzero(text[:max(len(words) - RUN + 1, 0)] == text[RUN - 1:])
            if len(at):
                groups = joined_hashes(joined_hashes(words, (0, 1, 2, 3)), (0, 4, 8, 12))
                runs = joined_hashes(groups, (0, GROUP, 2 * GROUP, RUN - GROUP))
                lead = least_around(groups, RUN - GROUP + 1)[at]
                new = np.append(True, (lead[1:] != lead[:-1]) | (np.diff(text[at]) != 0))
                # A text that repeats itself has long spans; cut, they are found to repeat.
                first = np.flatnonzero(new)
                new |= (np.arange(len(new)) - first[np.cumsum(new) - 1]) % RUN == 0
                yield (row + text[at], at - np.searchsorted(text, text[at]),
                       lead.view(np.int64), runs[at].view(np.int64), new)
        row = stop


def found_rows(batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """The keys of ``rows`` with new columns."""
    take = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [batch.column("_id").take(take), batch.column("_key").take(take), *map(pa.array, columns.values())],
        names=["_id", "_key", *columns])


def spans_of_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every span in ``_text``: ``_id``, ``_key``, ``_lead``, the hash ``_span``,
    its first word ``_at`` and its number of runs ``_n``."""
    for batch in batches:
        for row, at, lead, run, new in runs_of(batch):
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(new)))
            # The first and the last run both hold the lead, so they cover the span.
            ends = np.stack([run[first], run[first + n - 1], n]).astype(np.int64).view(np.uint64)
            span = mixed((ends[0] * FACTOR + ends[1]) * FACTOR + ends[2]).view(np.int64)
            yield found_rows(batch, row[first], _lead=lead[first], _span=span, _at=at[first], _n=n)


def runs_in_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_id``, ``_key``, ``_lead``, ``_run`` and ``_at`` of every run in those
    spans of ``_text`` that start at one of the words in ``_spans``."""
    for batch in batches:
        wanted = batch.column("_spans")
        rows = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        # Row and word in one number, as texts have fewer than 2^32 words.
        places = (rows << 32) + wanted.flatten().to_numpy(zero_copy_only=False)
        for row, at, lead, run, new in runs_of(batch):
            first = np.flatnonzero(new)
            hit = np.isin((row[first] << 32) + at[first], places)[np.cumsum(new) - 1]
            yield found_rows(batch, row[hit], _lead=lead[hit], _run=run[hit], _at=at[hit])
