"""Conversations as one training text each, with a mask of what the model should learn to say.

A turn reads ``<s>role[INST]text[/INST]</s>``.  Where a role or text itself
contains one of these four marks, a backslash is put before the mark's last
character (one more where there are some already), so turns can't be forged
and the text can be restored exactly.

Texts are assembled per batch, not per turn: the lengths of all pieces give
their offsets in the output, and one gather copies marks, roles and texts
from their buffers into the buffer of the resulting Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.words import text_buffer

OPEN, MIDDLE, CLOSE = "<s>", "[INST]", "[/INST]</s>"
_MARK = r"(</?s|\[/?INST)(\\*)([>\]])"
_ESCAPED = r"(</?s|\[/?INST)\\(\\*)([>\]])"
TURN = re.compile(r"(?s)<s>(.*?)\[INST\](.*?)\[/INST\]</s>")
LEARNED_ROLE = "assistant"
_RESULT = pa.schema([("conv_id", pa.int64()), ("text", pa.string()),
                     ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), _MARK, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, r"\1\2\3", text)


def assemble(ids: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Format whole conversations whose rows stand together and in order."""
    keys = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    learned = roles.fill_null("").to_numpy(zero_copy_only=False) == LEARNED_ROLE
    marks = np.frombuffer((OPEN + MIDDLE + CLOSE).encode(), np.uint8)
    (role_bytes, role_at), (text_bytes, text_at) = text_buffer(escape(roles)), text_buffer(escape(texts))
    source = np.concatenate([marks, role_bytes, text_bytes])
    n, m = len(keys), len(marks)
    # Five pieces per turn: where each starts in the source, and how long it is.
    starts, lengths = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    starts[:, 0], lengths[:, 0] = 0, len(OPEN)
    starts[:, 1], lengths[:, 1] = m + role_at[:-1], np.diff(role_at)
    starts[:, 2], lengths[:, 2] = len(OPEN), len(MIDDLE)
    starts[:, 3], lengths[:, 3] = m + len(role_bytes) + text_at[:-1], np.diff(text_at)
    starts[:, 4], lengths[:, 4] = len(OPEN) + len(MIDDLE), len(CLOSE)
    ends = np.cumsum(lengths.ravel())
    begins = ends - lengths.ravel()
    out = np.empty(ends[-1], np.uint8)
    np.take(source, np.repeat(starts.ravel() - begins, lengths.ravel()) + np.arange(len(out)), out=out)

    offsets = np.append(begins[first * 5], len(out))
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    spoken = np.flatnonzero(learned)
    base = np.repeat(characters[offsets[:-1]], np.diff(np.append(first, n)))[spoken]
    spans = pa.StructArray.from_arrays([pa.array((characters[at[spoken * 5 + 3]] - base).astype(np.int32)) for at in (begins, ends)],
                                       ["start", "end"])
    per = np.concatenate([[0], np.cumsum(learned)])[np.append(first, n)].astype(np.int32)
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), text, pa.ListArray.from_arrays(pa.array(per), spans)], schema=_RESULT)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``loss``, the spans of the assistant's texts in it.

    ``turns`` has ``conv_id, turn, role, text``; rows are ordered by turn, a
    null one first, equal ones by role and text, and repeated rows stay.  Null
    roles and texts are empty; rows without ``conv_id`` form one conversation.
    Spans count code points, the end exclusive.  A conversation's result is a
    single value, so each has to fit into memory; many share a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            # The last conversation of a batch may go on in the next one.
            last = int(np.searchsorted(keys, keys[-1]))
            if waiting and waiting[-1].column(0)[-1].as_py() != batch.column(0)[0].as_py():
                yield formatted(waiting)
                waiting = []
            if last:
                yield formatted([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield formatted(waiting)

    def formatted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(parts).combine_chunks()
        return assemble(*(whole.column(i).combine_chunks() if whole.column(i).num_chunks != 1 else whole.column(i).chunk(0) for i in range(3)))
    rows = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text", "turn")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return rows.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, text string, loss array<struct<start: int, end: int>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Restore from formatted texts: ``conv_id``, ``turns`` (``role``, ``text``), ``learned`` (the texts under the mask) and ``n_chars``."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)] for text in texts]
            learned = [[unescape(text[s["start"]:s["end"]]) for s in mask] for text, mask in zip(texts, masks)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string())),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["conv_id", "turns", "learned", "n_chars"])
    return formatted.select("conv_id", "text", "loss").mapInArrow(
        run, "conv_id long, turns array<struct<role: string, text: string>>, learned array<string>, n_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give counts and digests of what was read."""
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.col("n_chars").alias("formatted_chars"))
