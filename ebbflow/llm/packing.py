"""Packing token sequences: documents of many lengths fill training sequences
of one fixed length.

Lengths are small whole numbers, so the number of pieces of each length
describes the whole packing problem, whatever the size of the corpus. The
combinations that fill sequences best are worked out on those counts, and every
piece then finds its place from its length and its number among the pieces of
that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import numbered, read_table, stored_in_slices
from ebbflow.session import ship_with_tasks

#: How byte-level BPE cuts text into the units it merges within.
UNIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Markers that are one token each wherever they stand in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Encoded chunks remembered per task before the memory is cleared.
REMEMBERED = 300_000


def chunk_encoder(ranks_path: str):
    """A function from a text to its token ids as little-endian 32-bit numbers.

    A token never reaches across a space that stands before a visible
    character, so texts are cut there and each distinct chunk is encoded once.
    """
    import base64

    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("corpus", pat_str=UNIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=SPECIAL_TOKENS)

    def ids(text: str) -> bytes:
        return np.asarray(encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    class Chunks(dict):
        def __missing__(self, chunk: str) -> bytes:
            if not chunk or chunk[0].isspace():
                raise ValueError("white space around this space belongs together")
            if len(self) >= REMEMBERED:
                self.clear()
            found = self[chunk] = ids(" " + chunk)
            return found

    chunks = Chunks()

    def encode(text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return ids(first) + b"".join(map(chunks.__getitem__, rest))
        except ValueError:
            return ids(text)

    return encode


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024,
                  end_id: int = 2) -> DataFrame:
    """Token pieces of at most ``capacity`` tokens.

    Each text is followed by ``end_id``; a null text counts as empty. Only
    documents longer than ``capacity`` are cut: all their pieces are full but
    the first, which takes what is left over. Returns ``doc_id``, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length`` and
    ``token_ids`` (unsigned 32-bit little-endian numbers). Repeated rows give
    repeated pieces; other columns are left out.
    """
    ship_with_tasks()

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = chunk_encoder(ranks_path)
        end = int(end_id).to_bytes(4, "little")
        for frame in frames:
            for low in range(0, len(frame), 1000):
                rows = []
                part = frame.iloc[low:low + 1000]
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = encode(text or "") + end
                    start, stop = 0, (len(ids) // 4 - 1) % capacity + 1
                    for piece in range(-(-len(ids) // (4 * capacity))):
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                        start, stop = stop, stop + capacity
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length",
                                                  "token_ids"])
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, token_ids binary")


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Minimum bin slack on counted lengths: [(times, {length: pieces per sequence})].

    Each sequence starts with the longest piece left. A subset-sum table, kept
    as bits of one whole number per length, shows every total that the other
    lengths can add up to; the largest that fits is taken out, as often as the
    counts allow.
    """
    left = {length: n for length, n in counts.items() if n}
    order = sorted(left, reverse=True)
    filled = []
    while order:
        longest = order[0]
        room = capacity - longest
        reach, tables = 1, []
        for length in order:
            if reach >> room & 1:
                break
            spare = min(left[length] - (length == longest), room // length)
            if spare <= 0:
                continue
            tables.append((length, reach))
            step = 1
            while spare:
                step = min(step, spare)
                reach |= reach << length * step
                spare -= step
                step *= 2
            reach &= (2 << room) - 1
        total = reach.bit_length() - 1
        content = {longest: 1}
        for length, before in reversed(tables):
            while not before >> total & 1:
                content[length] = content.get(length, 0) + 1
                total -= length
        times = min(left[length] // n for length, n in content.items())
        filled.append((times, content))
        for length, n in content.items():
            left[length] -= times * n
        order = [length for length in order if left[length]]
    return filled


def place_table(filled: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first number, pieces per sequence, first sequence, offset),
    ordered, for looking up where the n-th piece of a length belongs."""
    rows, used, sequence = [], {}, 0
    for times, content in filled:
        offset = 0
        for length, n in content.items():
            rows.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += length * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``; every other column stays.

    Offsets within a sequence start at 0 and leave no gap. Only the number of
    pieces per length, at most ``capacity`` rows, reaches the driver. An empty
    table gives an empty table.
    """
    ship_with_tasks()
    kept = stored_in_slices(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}
    places = place_table(fill_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, nth = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(places[:, 0] * 2 ** 44 + places[:, 1], size * 2 ** 44 + nth,
                             side="right") - 1
        _, first, each, sequence, offset = places[at].T
        return pd.DataFrame({"sequence_id": sequence + (nth - first) // each,
                             "offset": offset + (nth - first) % each * size})

    order = [F.col(c) for c in ("doc_id", "piece") if c in pieces.columns] or [F.lit(0)]
    return (numbered(kept, "length", order, "_number")
            .withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All stored documents in sequences of 1,024 tokens, with a checksum of
    each piece's ids in place of the ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = cut_documents(docs, ranks_path or default_ranks())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                     F.crc32("token_ids").alias("ids_crc32")))
