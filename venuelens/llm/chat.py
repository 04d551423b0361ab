"""Chat formatting of turns made of typed content parts.

A turn's content is a list of parts: text, image, audio or document.  A visitor
flattens them in order: text is escaped, every other part becomes a placeholder
such as ``<|image|>``, with its reference and the tokens it will expand to noted
beside the turn.  A turn reads ``<|im_start|>role`` newline, content,
``<|im_end|>`` newline.  The loss mask covers the content of assistant turns.

Control strings inside texts are escaped reversibly: a backslash goes between
``<`` and ``|`` (one more where some stand already), so formatted text holds
``<|`` only where the template or a placeholder put it.

Defined results: a null part list, null text and a null role count as empty;
turns are ordered by number, null first, then by role and content; repeated
turns all stay; unknown kinds of part raise an error.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.common import work_path

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<kind:string,text:string,ref:string,units:bigint>"
TURN = ("formatted string, loss_start int, loss_end int, "
        "attachments array<struct<kind:string,ref:string,at:int,tokens:bigint>>")
# Tokens that one unit of an attachment expands to: an image patch of 28 by 28
# pixels, a second of audio, a page of a document.
TOKENS = {"image": 1, "audio": 25, "document": 600}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Flattener:
    """Visits parts in order and gathers text and attachments."""

    def __init__(self, start: int = 0):
        self.pieces: list[str] = []
        self.length = start
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}")(part)

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit_text(self, part: dict) -> None:
        self.add(escape(part["text"] or ""))

    def attach(self, part: dict) -> None:
        kind = part["kind"]
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": self.length,
                                 "tokens": TOKENS[kind] * (part["units"] or 0)})
        self.add(f"<|{kind}|>")

    visit_image = visit_audio = visit_document = attach


def _joined(parts: Iterable[dict]) -> Iterator[dict]:
    """Neighbouring texts as one, since a control string may lie across them."""
    for is_text, group in groupby(parts, lambda p: p["kind"] == "text"):
        if is_text:
            yield {"kind": "text", "text": "".join(p["text"] or "" for p in group)}
        else:
            yield from group


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """Formatted turn, the span under the loss mask and the attachments."""
    name = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
    head = f"{START}{escape(name)}\n"
    flat = Flattener(len(head))
    for part in _joined(parts if parts is not None else []):
        flat.visit(part)
    end = flat.length if role == "assistant" else len(head)
    return head + "".join(flat.pieces) + END, len(head), end, flat.attachments


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, unescaped."""
    head, content = formatted[len(START):-len(END)].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(content)


def formatted_turn(role: Column, parts: Column) -> Column:
    @F.pandas_udf(TURN)
    def run(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turn(r, p) for r, p in zip(roles, contents)],
                            columns=["formatted", "loss_start", "loss_end", "attachments"])

    return run(role, parts)


def text_part(text: Column) -> Column:
    """The part list of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units")))


def write_chats(turns: DataFrame, path: str) -> None:
    """Write turns ``(conv_id, turn, role, parts)`` formatted."""
    turns.select("conv_id", "turn", formatted_turn(F.col("role"), F.col("parts")).alias("t")).select(
        "conv_id", "turn", "t.*").write.option("compression", "zstd").parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns arrive in order; a conversation is never held as a whole."""
    rows, now, state = [], None, None

    def close() -> dict:
        turns, loss, n, chars, length = state
        return {"conv_id": now[0], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": length}

    for batch in batches:
        for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "formatted", "loss_start", "loss_end"))):
            if now != (conv,):
                if now:
                    rows.append(close())
                now, state = (conv,), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
            role, content = parse_turn(text)
            state[0].update(f"{role}\n{content}\n".encode())
            learned = unescape(text[start:end])
            state[1].update(learned.encode())
            state[2] += 1
            state[3] += len(learned)
            state[4] += len(text)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SUMMARY)
            rows = []
    if now:
        yield pa.RecordBatch.from_pylist([close()], schema=_SUMMARY)


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    """Per conversation, parsed back from the files: its turns, the text under
    the loss mask (counts and SHA-256) and its formatted length."""
    turns = spark.read.parquet(path).select("conv_id", "turn", "formatted", "loss_start", "loss_end")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format text conversations ``(conv_id, turn, role, text)``, write them and
    report what the files hold."""
    path = work_path(conversations.sparkSession, "chats")
    write_chats(conversations.withColumn("parts", text_part(F.col("text"))), path)
    return read_chats(conversations.sparkSession, path)
