"""Packing tokenized documents into sequences of fixed length by harmonic classes.

A piece of a document belongs to class k when k pieces of its length, but not k + 1, fit a sequence; class k's sequences
take exactly k pieces. Every worker fills its own sequences, so nothing is shuffled. A document's rest that would leave
room in its class is cut, at a length that fills the next class exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.batches import lean, pieces
from fleetscope.llm.tokens import process_words

CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Tokens a slot may stay short of its class's length: this many, and one in SLACK_SHARE.
SLACK, SLACK_SHARE = 3, 128


def cuts(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths into which a document of so many tokens is cut."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fits = capacity // rest
        slot = capacity // fits
        take = rest if slot - rest <= SLACK + slot // SLACK_SHARE else capacity // (fits + 1)
        lengths.append(take)
        rest -= take
    return lengths


class Packer:
    """Open sequences of one worker, one for each class; a piece is (document, start, ids, document's tokens)."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY) -> None:
        self.capacity, self.sequence, self.open = capacity, first_sequence, {}

    def close(self, members: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, ids, total in members:
            yield document, start, ids, total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def add(self, document: object, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cuts(len(ids), self.capacity):
            fits = self.capacity // length
            members = self.open.setdefault(fits, [])
            members.append((document, start, ids[start : start + length].copy(), len(ids)))
            start += length
            if len(members) == fits:
                yield from self.close(self.open.pop(fits))

    def finish(self) -> Iterator[tuple]:
        """Pieces of sequences that did not fill are laid end to end and cut anew, so one sequence at most is short."""
        members, room = [], self.capacity
        for document, start, ids, total in (piece for own in self.open.values() for piece in own):
            while len(ids):
                take = ids[:room]
                members.append((document, start, take, total))
                start, ids, room = start + len(take), ids[room:], room - len(take)
                if not room:
                    yield from self.close(members)
                    members, room = [], self.capacity
        if members:
            yield from self.close(members)


def pack(docs: DataFrame, id_column: str, text_column: str, tokenizer_file: str, with_tokens: bool = True) -> DataFrame:
    """One row a piece: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset) and its ``tokens`` if wanted.

    Every document ends with END_OF_DOCUMENT, so a null or empty text is that one token. ``start`` counts the document's
    tokens before the piece, ``offset`` those before it in its sequence. Sequences hold up to CAPACITY tokens; short ones
    are to be padded at the end. Rows that repeat are packed as often; other columns are ignored. The tokenizer file
    is read on the driver and travels with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["tokens"] * with_tokens]

    def batch_of(found: list[tuple], type_of_id: pa.DataType) -> pa.RecordBatch:
        ids = [piece[2] for piece in found]
        columns = [pa.array([piece[0] for piece in found], type_of_id)]
        for values in (
            [piece[1] for piece in found],
            [len(own) for own in ids],
            [zlib.crc32(own.astype("<u4").tobytes()) for own in ids],
            *([piece[k] for piece in found] for k in (3, 4, 5)),
        ):
            columns.append(pa.array(values, pa.int64()))
        if with_tokens:
            columns.append(pa.array(ids, pa.list_(pa.int32())))
        return pa.record_batch(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, type_of_id, words = Packer(TaskContext.get().partitionId() << 40), None, None
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                words = words or process_words(shared.value)
                type_of_id = piece.schema.field("id").type
                found = []
                texts = [text or "" for text in piece.column("text").to_pylist()]
                for document, ids in zip(piece.column("id").to_pylist(), words.encode(texts), strict=True):
                    found += packer.add(document, np.append(ids, np.int32(END_OF_DOCUMENT)))
                if found:
                    yield batch_of(found, type_of_id)
        rest = list(packer.finish())
        if rest:
            yield batch_of(rest, type_of_id)

    schema = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(lean(run), schema + ", tokens array<int>" * with_tokens)
