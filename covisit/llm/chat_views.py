"""Render dialogues from each participant's point of view, with training masks.

For every speaker of a conversation there is one rendering, in which this
speaker's messages stand as the assistant's and all others' as those of users
with their names. ``spans`` marks what a model should learn to write: the speaker's own
messages with their end marks.

System messages are instructions; they stay so in every view and have no view
of their own. A message without a speaker is a user's with the name
``unknown``, and has no view either. Null texts are empty messages. Messages
are ordered by turn (null first), then speaker and text; rows that repeat all four values are one
message. Marks that a text happens to contain are broken up by a space, so a
message can't pose as another speaker's.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
SYSTEM, UNKNOWN = "system", "unknown"


def render(messages: list[dict], speaker: str) -> tuple[str, list[dict[str, int]]]:
    """The dialogue as ``speaker`` sees it, and where (in code points) that speaker's messages stand."""
    parts, spans, at = [], [], 0
    for message in messages:
        name = message["speaker"] or UNKNOWN
        if name in (speaker, SYSTEM):
            head = "<|assistant|>\n" if name == speaker else "<|system|>\n"
        else:
            head = f"<|user|>{name.replace('<|', '< |')}\n"
        body = (message["text"] or "").replace("<|", "< |") + END
        if name == speaker:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts), spans


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part, rows = batch.slice(at, 200), []
            for conversation, messages in zip(part["conv_id"].to_pylist(), part["messages"].to_pylist()):
                for speaker in sorted({m["speaker"] for m in messages} - {None, SYSTEM}):
                    rows.append((conversation, speaker, len(messages), *render(messages, speaker)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], part["conv_id"].type), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.string()), pa.array(columns[4], span)],
                ["conv_id", "speaker", "n_messages", "text", "spans"])


def perspective_views(messages: DataFrame, speaker: Column | None = None) -> DataFrame:
    """``conv_id``, ``speaker``, ``n_messages``, ``text`` and ``spans``: a row per conversation and participant.

    ``speaker`` names who speaks, by default the column ``role``.
    """
    rows = messages.select("conv_id", F.struct(
        "turn", (F.col("role") if speaker is None else speaker).alias("speaker"), "text").alias("message"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_set("message")).alias("messages"))
    return whole.mapInArrow(_views, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, speaker string, "
                            "n_messages int, text string, spans array<struct<start int, end int>>")
