"""Column expressions for text: export escapes, ids, dates, words, markup.

All of them are built from Spark SQL functions, so they run inside the JVM
under whole-stage code generation.  Regular expressions are Java syntax and
avoid look-around except where a rule needs overlapping matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "JAVA_WS", "UNICODE_WS", "WS_CHARACTERS", "TURN_PATTERN", "TURN_SPAN_PATTERN", "TURN_UP_TO_BRACKET", "WHOLE_TURN_SPAN_PATTERN", "TURN_PARTS_PATTERN", "UUID_PATTERN", "EXPORT_DATE_PATTERN",
    "TAG_PATTERN", "col_of", "strip_trailing_tabs", "tsv_fields", "field",
    "decode_escapes", "decode_field", "encode_field", "is_uuid", "parse_export_date",
    "strip_tags", "letter_words", "long_words", "count_ws_runs", "is_blank",
    "utc_day", "norm_key", "speaker_role", "clean_utf8",
]

#: Whitespace as the turn pattern sees it: the six ASCII characters of Java's \s.
JAVA_WS = r"[ \t\n\x0B\f\r]"
#: Whitespace in the Unicode sense (White_Space property), for word and token rules.
UNICODE_WS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]")
#: The characters of ``UNICODE_WS``.
WS_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

#: A speaker turn: ``[Agent (name)]# text`` or ``[User (name)]# text``.  The
#: pattern is a look-ahead so that every ``[`` is tried on its own and
#: matches may overlap; group 1 is the role, 2 the name, 3 the text, which ends
#: before optional whitespace and the next ``[`` or the end of the chat.
TURN_PATTERN = (r"(?s)(?=\[(Agent|User)" + JAVA_WS + r"*\(" + JAVA_WS + r"*(.*?)\)"
                + JAVA_WS + r"*\]#" + JAVA_WS + r"*(.*?)" + JAVA_WS + r"*(?:\[|\z))")

#: The same rule in one capture: group 1 is a whole turn, from its ``[`` to the end
#: of its text, so one scan of the chat finds every turn.
TURN_SPAN_PATTERN = (r"(?s)(?=(\[(?:Agent|User)" + JAVA_WS + r"*\(" + JAVA_WS + r"*.*?\)"
                     + JAVA_WS + r"*\]#" + JAVA_WS + r"*.*?)" + JAVA_WS + r"*(?:\[|\z))")
#: The same turns, found faster: a text runs up to the next ``[`` here, whitespace before it included.
TURN_UP_TO_BRACKET = r"(?s)(?=(\[(?:Agent|User)" + JAVA_WS + r"*\(" + JAVA_WS + r"*.*?\)" + JAVA_WS + r"*\]#[^\[]*))"
#: As ``TURN_SPAN_PATTERN``, but a turn's text ends only where the next turn starts; other bracketed text is part of it.
WHOLE_TURN_SPAN_PATTERN = TURN_SPAN_PATTERN.removesuffix(r"(?:\[|\z))") + (
    r"(?:\[(?:Agent|User)" + JAVA_WS + r"*\(" + JAVA_WS + r"*.*?\)" + JAVA_WS + r"*\]#|\z))")
#: Splits one turn span into role (1), name (2) and text (3).
TURN_PARTS_PATTERN = (r"(?s)^\[(Agent|User)" + JAVA_WS + r"*\(" + JAVA_WS + r"*(.*?)\)"
                      + JAVA_WS + r"*\]#" + JAVA_WS + r"*(.*)\z")

#: A lower-case hyphenated 8-4-4-4-12 hexadecimal UUID.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

#: Export timestamps: date, space or T, time, optional fraction, optional Z/+HH/+HH:MM.
EXPORT_DATE_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
                       r"(\.[0-9]+)?(Z|\+[0-9]{2}(:[0-9]{2})?)?\z")

#: An XML or HTML tag: ``<`` then a letter, ``/``, ``!`` or ``?``, through the next ``>``.
TAG_PATTERN = r"<[\p{L}/!?][^>]*>"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_tabs(line) -> Column:
    return F.regexp_replace(col_of(line), r"\t+\z", "")


def tsv_fields(line) -> Column:
    """Split an export line on tabs after removing trailing tabs; empty fields are kept."""
    return F.split(strip_trailing_tabs(line), "\t", -1)


def field(fields, i: int) -> Column:
    """The i-th (0-based) field, NULL when the line is shorter."""
    return F.get(col_of(fields), i)


def decode_escapes(c) -> Column:
    """Decode ``\\\\``, ``\\t``, ``\\n`` and ``\\r`` in one left-to-right pass.

    Splitting on escaped backslashes first leaves pieces in which every
    backslash starts a genuine escape, so ``\\\\n`` stays a backslash and an n.
    """
    pieces = F.split(col_of(c), r"\\\\", -1)
    decoded = F.transform(pieces, lambda p: F.replace(F.replace(F.replace(
        p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(decoded, "\\")


def decode_field(c) -> Column:
    """An export field: exactly ``\\N`` is NULL, anything else is escape-decoded."""
    c = col_of(c)
    return F.when(c == F.lit("\\N"), F.lit(None).cast("string")).otherwise(decode_escapes(c))


def encode_field(c) -> Column:
    """Inverse of :func:`decode_field` for text sinks: NULL becomes ``\\N``."""
    c = col_of(c)
    enc = F.replace(F.replace(F.replace(F.replace(
        c, F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t")),
        F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.coalesce(enc, F.lit("\\N"))


def is_uuid(c) -> Column:
    return F.coalesce(col_of(c).rlike(UUID_PATTERN), F.lit(False))


def parse_export_date(c) -> Column:
    """Parse an export timestamp; NULL for anything outside the accepted forms.

    A value without a zone is read as UTC whatever the session time zone.
    """
    c = col_of(c)
    has_zone = c.rlike(r"(Z|\+[0-9]{2}(:[0-9]{2})?)\z")
    text = F.when(has_zone, c).otherwise(F.concat(c, F.lit("+00:00")))
    return F.when(c.rlike(EXPORT_DATE_PATTERN), F.try_to_timestamp(text))


def strip_tags(c) -> Column:
    """Replace every tag with one space; other text, entities included, stays."""
    return F.regexp_replace(col_of(c), TAG_PATTERN, " ")


def letter_words(c) -> Column:
    """Maximal runs of Unicode letters, in order."""
    return F.regexp_extract_all(col_of(c), F.lit(r"\p{L}+"), 0)


def long_words(c, min_length: int = 4) -> Column:
    """Maximal runs of at least ``min_length`` letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(r"\p{L}{%d,}" % min_length), 0)


def count_ws_runs(c) -> Column:
    """Number of maximal non-whitespace runs (words in the loose sense)."""
    return F.size(F.regexp_extract_all(col_of(c), F.lit(r"[^" + UNICODE_WS[1:-1] + r"]+"), 0))


def is_blank(c) -> Column:
    return col_of(c).rlike(r"^" + UNICODE_WS + r"*\z")


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def norm_key(c) -> Column:
    """Grouping key for department and agent labels: trimmed and lower-cased."""
    return F.lower(F.trim(col_of(c)))


def speaker_role(c) -> Column:
    """``agent`` in any case is ``Agent``, any other value ``User``; NULL stays NULL."""
    c = col_of(c)
    return F.when(F.lower(c) == "agent", F.lit("Agent")).when(c.isNotNull(), F.lit("User"))


def clean_utf8(c) -> Column:
    """Drop malformed UTF-8 byte sequences instead of failing; every valid character stays, U+FFFD included."""
    mark, own, other = F.lit("\x01"), F.lit("\x01a"), F.lit("\x01b")
    bad = F.lit("\ufffd")
    # Replacing malformed bytes gives U+FFFD too, so those of the text are set aside meanwhile.
    kept = F.replace(F.replace(col_of(c), mark, other), bad, own)
    return F.replace(F.replace(F.replace(F.make_valid_utf8(kept), bad, F.lit("")), own, bad), other, mark)
