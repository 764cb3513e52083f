"""Formats multi-part chat messages as training text with a loss mask.

A message is a list of typed parts. A visitor writes text with its control
characters escaped, and puts an ordered placeholder where an image, a recording
or a document belongs; the n-th placeholder of a conversation stands for its
n-th attachment. Only the assistant's own words count towards the loss.

The template is ``<turn:ROLE>``, a line feed, the body, ``</turn>`` and a line
feed. Inside roles and texts a backslash stands before every backslash and angle
bracket, so no text can open or close a turn, and everything can be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
_ATTACHMENT = "struct<kind:string,ref:string,tokens:long>"
_ATTACHMENT_ARROW = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
_TURN = re.compile(r"<turn:((?:[^\\<>]+|\\.)*)>\n((?:[^\\<]+|\\.|<(?:image|audio|document)>)*)</turn>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"(\\.)|<(?:image|audio|document)>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class PartVisitor:
    """Flattens the parts of one message, in order, into ``pieces`` and ``attachments``.

    An attachment is counted with the tokens that its placeholder becomes in the
    model: one per image patch, ``audio_rate`` a second, ``page_tokens`` a page.
    Parts of unknown kind, or without one, are refused; missing sizes count as 0.
    """

    patch: int = 28
    audio_rate: int = 25
    page_tokens: int = 1024
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        kind = part["kind"]
        if kind not in ("text", "image", "audio", "document"):
            raise ValueError(f"unknown kind of message part: {kind!r}")
        getattr(self, f"visit_{kind}")(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[k] or 0) / self.patch) for k in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> None:
        self.pieces.append(f"<{part['kind']}>")
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": tokens})


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from messages with ``turn``, ``role`` and ``parts``.

    Returns ``formatted``, ``loss`` (start and end of each assistant body, in
    characters of ``formatted``) and ``attachments``. Messages follow ``turn``;
    equal turns follow role and body. Missing roles and parts are empty, and
    messages without ``conv_id`` form one conversation. Every row counts.
    """
    turn_type = f"conv_id long, turn long, role string, body string, attachments array<{_ATTACHMENT}>"

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = []
            for parts in batch.column("parts").to_pylist():
                visitor = PartVisitor()
                for part in parts or ():
                    visitor.visit(part)
                visited.append(visitor)
            roles = [escape(r or "") for r in batch.column("role").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("turn"), pa.array(roles, pa.string()),
                pa.array(["".join(v.pieces) for v in visited], pa.string()),
                pa.array([v.attachments for v in visited], pa.list_(_ATTACHMENT_ARROW)),
            ], names=["conv_id", "turn", "role", "body", "attachments"])

    flat = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(flatten, turn_type)
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attachments")))
    return flat.groupBy("conv_id").agg(turns.alias("turns")).mapInArrow(
        _join_turns, f"conv_id long, formatted string, loss array<struct<start:long,end:long>>, attachments array<{_ATTACHMENT}>")


def _join_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        texts, losses, attachments = [], [], []
        for turns in batch.column("turns").to_pylist():
            pieces, loss, at = [], [], 0
            for turn in turns:
                head = f"<turn:{turn['role']}>\n"
                start = at + len(head)
                end = start + len(turn["body"])
                if turn["role"] == "assistant":
                    loss.append({"start": start, "end": end})
                pieces += [head, turn["body"], "</turn>\n"]
                at = end + len(pieces[-1])
            texts.append("".join(pieces))
            losses.append(loss)
            attachments.append([a for t in turns for a in t["attachments"]])
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(losses, pa.list_(span)),
            pa.array(attachments, pa.list_(_ATTACHMENT_ARROW))], names=["conv_id", "formatted", "loss", "attachments"])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn; placeholders of attachments are left out of the text."""
    found, at = [], 0
    for m in _TURN.finditer(formatted):
        if m.start() != at:
            break
        at = m.end()
        found.append((unescape(m[1]), unescape(_PLACEHOLDER.sub(lambda x: x[1] or "", m[2]))))
    if at != len(formatted):
        raise ValueError(f"no turn at character {at}")
    return found


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives: turns and learned text, as counts and hashes."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss")]):
                turns = read_turns(text)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                learned = "".join(unescape(_PLACEHOLDER.sub(lambda x: x[1] or "", text[s["start"]:s["end"]])) for s in spans)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in schema.split(", ")])

    return conversations.select("conv_id", "formatted", "loss").mapInArrow(digest, schema)


def text_messages(rows: DataFrame) -> DataFrame:
    """Messages with a single text part from rows with ``conv_id``, ``turn``, ``role`` and ``text``."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), *[F.lit(None).alias(x) for x in ("ref", "width", "height", "seconds", "pages")])
    return rows.select("conv_id", "turn", "role", F.array(part).cast(f"array<{PART}>").alias("parts"))
