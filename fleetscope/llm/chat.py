"""Formatting conversations for training: one text each, with the spans that a model is to learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.templates import compile_template

TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | line | escape }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str | None) -> str:
    """One more backslash in every ``<|``, ``<\\|``, ..., so that no control string can stand in a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def line(text: str | None) -> str:
    """A role on one line."""
    return (text or "").replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text)


FILTERS = {"escape": escape, "line": line}


def format_chats(
    turns: DataFrame, chat_column: str, turn_column: str, role_column: str, text_column: str, template: str = TEMPLATE
) -> DataFrame:
    """Columns (id, formatted, learned): each conversation's text and its spans (start, stop) to learn, in characters.

    Turns follow ``turn_column``, null first; turns that tie follow role and text. A null role or text is empty. Turns
    without a conversation id form one conversation. Repeated rows are repeated turns, other columns are ignored. A
    worker holds one conversation at a time.
    """
    rows = turns.select(
        F.col(chat_column).alias("id"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        kind = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        id_kind: list[pa.DataType] = []

        def messages() -> Iterator[tuple]:
            for batch in batches:
                id_kind[:] = [batch.schema.field("id").type]
                columns = (batch.column(name).to_pylist() for name in ("id", "role", "text"))
                yield from zip(*columns, strict=True)

        found, size = [], 0

        def batch_of() -> pa.RecordBatch:
            ids, texts, spans = zip(*found, strict=True)
            spans = [[{"start": a, "stop": b} for a, b in own] for own in spans]
            return pa.record_batch([pa.array(ids, id_kind[0]), pa.array(texts, pa.string()), pa.array(spans, pa.list_(kind))], ["id", "formatted", "learned"])

        for chat, own in groupby(messages(), key=lambda row: row[0]):
            text, spans = render({"role": role, "text": text} for _, role, text in own)
            found.append((chat, text, spans))
            size += len(text)
            if size > 4_000_000:
                yield batch_of()
                found, size = [], 0
        if found:
            yield batch_of()

    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"id {id_type}, formatted string, learned array<struct<start:bigint,stop:bigint>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that TEMPLATE wrote."""
    return [(unline(unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


DIGESTS = (
    T.StructType()
    .add("n_turns", T.LongType())
    .add("turns_sha256", T.StringType())
    .add("loss_chars", T.LongType())
    .add("loss_sha256", T.StringType())
)


@F.arrow_udf(DIGESTS)
def digests(formatted: pa.Array, learned: pa.Array) -> pa.Array:
    """Digests of the turns and of the learned texts, both read back from the formatted conversation."""
    out = []
    for text, spans in zip(formatted.to_pylist(), learned.to_pylist(), strict=True):
        turns = read_turns(text)
        every = "".join(f"{role}\n{own}\n" for role, own in turns)
        loss = "".join(unescape(text[span["start"] : span["stop"]]) for span in spans)
        out.append(
            {
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256(every.encode()).hexdigest(),
                "loss_chars": len(loss),
                "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
            }
        )
    return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))
