"""Chat conversations as training text, with shared beginnings written once.

Conversations that share their first turns form a prefix tree.  Sorted by
their turns they pass the tree depth-first, so each turn is written when the
first conversation needs it.  A written turn is a segment with its position in
the conversation and the intervals of the text that it may attend to: its
ancestors.  A sequence holds a limited length of text; where a tree outgrows
it, the next sequence writes the shared turns again.  That also spreads a
beginning shared by many conversations over many tasks.

Offsets and positions count characters.  Segments end between turns, so a
tokenizer can be run on each segment and keep the structure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SEQUENCE_CHARS = 1 << 16
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_SPAN = "array<struct<start:int,end:int>>"
_SCHEMA = (f"text string, segments array<struct<start:int,end:int,position:int,attends:{_SPAN},loss_start:int,loss_end:int>>, "
           "members array<struct<conversation:bigint,path:array<int>>>")


def escape(text: str) -> str:
    r"""``text`` without ``<|``: any ``<``, backslashes and ``|`` in a row get one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class _Sequence:
    """One training text under construction, and the turns leading to its end."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.segments: list[dict] = []
        self.members: list[dict] = []
        self.path: list[tuple[tuple, int]] = []

    def add(self, conversation: int, turns: list[tuple[str, str]], trained: str) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            head, body = f"{START}{escape_role(role)}\n", escape(text)
            attends, position = [], 0
            if self.path:
                last = self.segments[self.path[-1][1]]
                position = last["position"] + last["end"] - last["start"]
                attends = [dict(span) for span in last["attends"]]
                if attends and attends[-1]["end"] == last["start"]:
                    attends[-1]["end"] = last["end"]
                else:
                    attends.append({"start": last["start"], "end": last["end"]})
            start = self.length
            loss = start + len(head)
            self.parts.append(f"{head}{body}{END}\n")
            self.length += len(self.parts[-1])
            self.path.append(((role, text), len(self.segments)))
            self.segments.append({"start": start, "end": self.length, "position": position, "attends": attends,
                                  "loss_start": loss, "loss_end": loss + len(body) if role == trained else loss})
        self.members.append({"conversation": conversation, "path": [index for _, index in self.path]})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "segments": self.segments, "members": self.members}


def pack_conversations(turns: DataFrame, trained_role: str = "assistant", id_col: str = "conv_id",
                       sequence_chars: int = SEQUENCE_CHARS) -> DataFrame:
    """Training texts with ``segments`` and ``members`` from rows of (conversation, turn, role, text).

    Turns are ordered by number, then role and text; repeated rows are turns of
    their own.  Null texts and roles are empty, rows without a conversation id
    form one conversation, and other columns are ignored.  Only the text of
    ``trained_role`` lies between ``loss_start`` and ``loss_end``.  An empty
    table gives an empty result.
    """
    said = turns.select(turns[id_col].cast("bigint").alias("conversation"), F.struct(
        turns["turn"].alias("turn"), F.coalesce(turns["role"], F.lit("")).alias("role"), F.coalesce(turns["text"], F.lit("")).alias("text")).alias("said"))
    whole = said.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text", pa.string()), ("segments", _SEGMENTS), ("members", _MEMBERS)])
        sequence = _Sequence()
        for batch in batches:
            for row in batch.to_pylist():
                sequence.add(row["conversation"], [(t["role"], t["text"]) for t in row["turns"]], trained_role)
                if sequence.length >= sequence_chars:
                    yield pa.RecordBatch.from_pylist([sequence.row()], schema)
                    sequence = _Sequence()
        if sequence.members:
            yield pa.RecordBatch.from_pylist([sequence.row()], schema)

    return ordered.select("conversation", "turns").mapInArrow(write, _SCHEMA)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SEGMENTS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", _SPANS),
                                ("loss_start", pa.int32()), ("loss_end", pa.int32())]))
_MEMBERS = pa.list_(pa.struct([("conversation", pa.int64()), ("path", pa.list_(pa.int32()))]))
_READ = pa.schema([("conversation", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                   ("loss_text", pa.string()), ("formatted_chars", pa.int64())])


def read_conversation(text: str, segments: list[dict], path: list[int]) -> dict:
    """The turns, trained text and length that the end of ``path`` sees through its attention intervals."""
    last = segments[path[-1]]
    seen = "".join(text[span["start"]:span["end"]] for span in [*last["attends"], last])
    return {"turns": [{"role": unescape_role(role), "text": unescape(said)} for role, said in _TURN.findall(seen)],
            "loss_text": "".join(unescape(text[segments[i]["loss_start"]:segments[i]["loss_end"]]) for i in path),
            "formatted_chars": len(seen)}


def unpack_conversations(sequences: DataFrame) -> DataFrame:
    """``(conversation, turns, loss_text, formatted_chars)``, read back from packed sequences."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for start in range(0, len(row["members"]), 256):
                    yield pa.RecordBatch.from_pylist(
                        [{"conversation": m["conversation"], **read_conversation(row["text"], row["segments"], m["path"])}
                         for m in row["members"][start:start + 256]], _READ)

    return sequences.mapInArrow(read, "conversation bigint, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars bigint")
