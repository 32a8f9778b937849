"""Speaker turns: splitting chats, numbering turns and selecting them for annotation.

A transcript's ``chat`` holds a whole conversation as
``[Agent (name)]# text [User (name)]# text ...``.  Splitting is a narrow,
shuffle-free projection: one ``regexp_extract_all`` call with a look-ahead
pattern gives the span of every turn in text order, ``posexplode`` turns the
spans into rows numbered from 1, and each row cuts its own role, name and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import TURN_PARTS_PATTERN, TURN_PATTERN, TURN_SPAN_PATTERN, TURN_UP_TO_BRACKET, WHOLE_TURN_SPAN_PATTERN, encode_field

#: The banner that opens web-chat transcripts; turns containing it are not annotated.
CHAT_ORIGIN_BANNER = '<p align="center">Chat Origin:'

TURN_COLUMNS = ["trans_id", "agent_or_user", "name", "chat", "turn_id", "reply_to"]


def turn_arrays(df: DataFrame, chat_col: str = "chat", keep_brackets: bool = False) -> DataFrame:
    """Add ``_roles``, ``_names`` and ``_texts``: the parts of every turn marker, in text order.

    One scan of the chat captures every turn's whole span; role, name and text
    are then cut from each short span with an anchored pattern.
    Per-conversation metrics read these arrays directly, which keeps them
    narrow (no explode, no shuffle).
    """
    spans = F.regexp_extract_all(F.col(chat_col), F.lit(WHOLE_TURN_SPAN_PATTERN if keep_brackets else TURN_SPAN_PATTERN), 1)
    parts = TURN_PARTS_PATTERN
    d = df.withColumn("_spans", spans)
    return (d.withColumn("_roles", F.transform("_spans", lambda x: F.regexp_extract(x, parts, 1)))
             .withColumn("_names", F.transform("_spans", lambda x: F.regexp_extract(x, parts, 2)))
             .withColumn("_texts", F.transform("_spans", lambda x: F.regexp_extract(x, parts, 3)))
             .drop("_spans"))


def turn_count(chat_col: str = "chat"):
    """Number of turn markers in a chat (0 for NULL)."""
    return F.coalesce(F.size(F.regexp_extract_all(F.col(chat_col), F.lit(TURN_PATTERN), 1)), F.lit(0))


def split_turns(transcripts: DataFrame, id_col: str = "id", chat_col: str = "chat", keep_brackets: bool = False) -> DataFrame:
    """One row per turn marker of every transcript row, repeats included.

    ``turn_id`` counts a row's matches from 1 in text order and ``reply_to`` is
    ``turn_id - 1`` (0 for the first turn).  NULL, empty or marker-free chats
    give no rows.  Text before the first marker is ignored, a turn's text ends
    at the next ``[`` of any kind, and characters are kept as they are.  With
    ``keep_brackets`` it ends only at a ``[`` that starts a turn.
    """
    spans = F.regexp_extract_all(F.col(chat_col), F.lit(WHOLE_TURN_SPAN_PATTERN if keep_brackets else TURN_UP_TO_BRACKET), 1)
    exploded = transcripts.select(F.col(id_col).alias("trans_id"), F.posexplode(spans).alias("_pos", "_turn"))
    return exploded.select(
        "trans_id",
        F.when(F.startswith("_turn", F.lit("[Agent")), "Agent").otherwise("User").alias("agent_or_user"),
        F.regexp_extract("_turn", TURN_PARTS_PATTERN, 2).alias("name"),
        F.rtrim(F.regexp_extract("_turn", TURN_PARTS_PATTERN, 3), F.lit(" \t\n\x0b\f\r")).alias("chat"),
        (F.col("_pos") + 1).cast("int").alias("turn_id"),
        F.col("_pos").cast("int").alias("reply_to"),
    )


def turn_doc_id(trans_id="trans_id", turn_id="turn_id"):
    """Document id of a turn: the transcript id, ``_`` and the turn number."""
    return F.concat(F.col(trans_id).cast("string"), F.lit("_"), F.col(turn_id).cast("string"))


def annotatable_turns(turns: DataFrame) -> DataFrame:
    """Turns to annotate, with their document id.

    Keeps turns whose text is not NULL and does not contain the chat-origin
    banner (case-sensitive).  Empty texts are kept.
    """
    keep = F.col("chat").isNotNull() & ~F.col("chat").contains(CHAT_ORIGIN_BANNER)
    return turns.where(keep).select(turn_doc_id().alias("doc_id"), "chat")


def annotation_requests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "chat") -> DataFrame:
    """One JSON object ``{"id": ..., "chat": ...}`` per document, for an external annotator."""
    return docs.select(F.to_json(F.struct(
        F.col(id_col).alias("id"), F.col(text_col).alias("chat"))).alias("json"))


def turns_tsv_lines(turns: DataFrame) -> DataFrame:
    """Headerless TSV lines of the turns relation that decode back to the same rows."""
    fields = [encode_field(F.col(c).cast("string")) for c in TURN_COLUMNS]
    return turns.select(F.concat_ws("\t", *fields).alias("line"))
