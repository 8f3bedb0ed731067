"""Fill-in-the-middle training texts, assembled from sorted pieces.

Each text is cut into prefix, middle and suffix between units (runs of Latin
letters, or single other characters) and written in another order with a mark
before each part, so that a model learns to write the middle last.

No task ever builds a whole text. Texts leave the readers as pieces of some
hundred units, keyed by document and by their position in the output. Spark
deals them out by document and sorts them within each partition, and the output
streams past in order. Its marks alone tell where each piece belongs, so a
second sort within the same partition puts the original text back together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

UNITS = 1024  # most units in a piece
PLAIN_FROM = 90  # draws of 0..99 from here on keep the text as it is
SUFFIX_FIRST = 20  # draws below put the suffix before the prefix

MARKS = [b"<P>", b"<M>", b"<S>"]  # of prefix, middle and suffix, in the order of the text

KEY = "doc_id long, text_key long"
FACTS = "n long, form string, prefix_chars long, middle_chars long"
PIECES = f"{KEY}, position long, {FACTS}, piece binary"
PARTS = f"{KEY}, place long, {FACTS}, output_sha256 string, copies long, piece binary"
RESULT = f"doc_id long, {FACTS}, output_sha256 string, restored_sha256 string"


def names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend only on the seed and the document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def cut(raw: bytes, doc_id: int | None, seed: int) -> tuple[tuple, list[bytes]]:
    """The facts of one text and its pieces in output order."""
    data = np.frombuffer(raw, np.uint8)
    letter = (data | 32) - np.uint8(97) < 26
    first = data & 0xC0 != 0x80  # of a character
    start = first.copy()
    start[1:] &= ~(letter[1:] & letter[:-1])
    starts = np.append(np.flatnonzero(start), len(raw))
    n = len(starts) - 1
    h = draws(doc_id, seed)
    ends = [0, *sorted((h[0] % (n + 1), h[1] % (n + 1))), n]

    def pieces(part: int) -> list[bytes]:
        at = starts[[*range(ends[part], ends[part + 1], UNITS), ends[part + 1]]].tolist()
        return [raw[a:b] for a, b in zip(at[:-1], at[1:])]

    if not raw or h[2] % 100 >= PLAIN_FROM or any(mark in raw for mark in MARKS):
        return (n, "plain", None, None), [p for part in range(3) for p in pieces(part)] or [b""]
    form, order = ("spm", [2, 0, 1]) if h[3] % 100 < SUFFIX_FIRST else ("psm", [0, 2, 1])
    sizes = [int(first[starts[a]:starts[b]].sum()) for a, b in zip(ends[:2], ends[1:3])]
    return (n, form, *sizes), [p for part in order for p in [MARKS[part], *pieces(part)]]


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(names(schema))
    return pa.record_batch([pa.array(c, kinds[f.split()[1]]) for c, f in zip(columns, schema.split(", "))], names(schema))


def infilled_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The transformed texts as pieces, each document's together and in order.

    Columns: ``doc_id`` and ``text_key`` (a hash of the text), which name a
    document; ``position`` in the output; ``n`` (units of the whole text),
    ``form`` (``psm``, ``spm`` or ``plain`` for texts kept as they are),
    ``prefix_chars`` and ``middle_chars`` (null if plain); and ``piece``. Empty
    texts and texts that hold a mark stay plain; null counts as empty. The cuts
    depend on ``seed`` and ``doc_id`` only. Repeated rows repeat every piece.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id, raw = doc_id.as_py(), text.as_py() or b""
                facts, pieces = cut(raw, doc_id, seed)
                key = xxh3_64_intdigest(raw) - 2**63
                for position, piece in enumerate(pieces):
                    rows.append((doc_id, key, position, *facts, piece))
                    size += len(piece)
                    if size > 1 << 22:
                        yield table(rows, PIECES)
                        rows, size = [], 0
            yield table(rows, PIECES)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(emit, PIECES)
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "position")


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))


def in_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 500:
            yield table(held, schema)
            held = []
    yield table(held, schema)


def write(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Stream the output past its digest and say where each piece belongs in the original text.

    Yields ``PARTS``: for each document the pieces without marks, ``place``
    ordering them as before, and one row of facts with place -1.
    """
    key = digest = None
    for doc_id, text_key, position, *facts, piece in rows:
        if (doc_id, text_key) != key:
            if key:
                yield *key, -1, *held, digest.hexdigest(), copies, None
            key, held, digest, last, copies, part = (doc_id, text_key), facts, hashlib.sha256(), -1, 0, 0
        copies += position == 0
        if position == last:
            continue  # of a repeated row
        last = position
        digest.update(piece)
        if held[1] != "plain" and piece in MARKS:
            part = MARKS.index(piece)
        else:
            yield doc_id, text_key, (part << 40) + position, *[None] * 6, piece
    if key:
        yield *key, -1, *held, digest.hexdigest(), copies, None


def restore(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Stream the pieces, now in the order of the original text, past a second digest; yields ``RESULT``."""
    held = None
    for doc_id, _, place, *facts, output, copies, piece in rows:
        if place < 0:
            if held:
                yield from [(*held, digest.hexdigest())] * many
            held, digest, many = (doc_id, *facts, output), hashlib.sha256(), copies
        else:
            digest.update(piece)
    if held:
        yield from [(*held, digest.hexdigest())] * many


def infill_round_trip(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Transform every text, restore it from the output, and return digests of both.

    One row per input row: ``doc_id``, the facts of ``infilled_pieces``,
    ``output_sha256`` of the transformed text and ``restored_sha256`` of the
    text rebuilt from it.
    """
    parts = infilled_pieces(docs, seed).mapInArrow(lambda b: in_batches(write(rows_of(b)), PARTS), PARTS)
    # Already dealt out by document: this only sorts.
    ordered = parts.sortWithinPartitions("doc_id", "text_key", "place")
    return ordered.mapInArrow(lambda b: in_batches(restore(rows_of(b)), RESULT), RESULT)


def infilled_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The transformed texts as whole strings: ``doc_id``, ``form`` and ``text``, one row per input row."""
    def join(rows: Iterable[tuple]) -> Iterator[tuple]:
        key = None
        for doc_id, text_key, position, _, form, _, _, piece in rows:
            if (doc_id, text_key) != key:
                if key:
                    yield from [(key[0], kind, b"".join(pieces).decode())] * copies
                key, kind, pieces, copies, last = (doc_id, text_key), form, [], 0, -1
            copies += position == 0
            if position != last:
                pieces.append(piece)
                last = position
        if key:
            yield from [(key[0], kind, b"".join(pieces).decode())] * copies

    schema = "doc_id long, form string, text string"
    return infilled_pieces(docs, seed).mapInArrow(lambda b: in_batches(join(rows_of(b)), schema), schema)
