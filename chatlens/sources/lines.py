"""Readers for raw export files kept line by line.

Every reader takes a DataFrame of ``(path, line_no, line)`` - what
``read_lines`` makes of text files, or a table already holding the lines -
and returns a typed relation.  Fields are split with ``split`` on tab, so a
line's trailing empty fields are kept, and read with ``get`` so a short line
gives NULL instead of an error.  Rejected lines go to a quarantine relation
``(path, line_no, reason)`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.text import decode_field, field, is_uuid, parse_export_date, tsv_fields

SPACES_ONLY = r"^ *\z"


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of text files (plain or compressed) as ``(path, line_no, line)``.

    Only a newline ends a line.  ``line_no`` is 1-based within each file.  A
    large file is read in several splits: the lines of each split are counted
    first, and a running sum over a file's splits gives the number its lines
    start from, so no task needs a whole file.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    rows = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    splits = rows.groupBy("path", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(splits, ["path", "_start"]).select(
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or only U+0020 spaces; other whitespace is content."""
    return lines.where(~F.col("line").rlike(SPACES_ONLY))


def to_corpus(df: DataFrame, id_col: str, text_col: str, keys=()) -> DataFrame:
    """Any relation as an ``(id, text)`` corpus (plus optional key columns)."""
    return df.select(*keys, F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def drop_empty(corpus: DataFrame) -> DataFrame:
    """Drop rows whose id or text is the empty string; whitespace-only values pass."""
    return corpus.where((F.col("id") != "") & (F.col("text") != ""))


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", tsv_fields("line").alias("_f"))


def transcript_corpus(lines: DataFrame) -> DataFrame:
    """``(path, line_no, id, text)`` from transcript export lines: fields 1 and 5, verbatim.

    Lines with fewer than five fields are dropped, extra fields ignored, and
    rows with an empty id or text dropped.
    """
    f = _fields(lines).where(F.size("_f") >= 5)
    out = f.select("path", "line_no", field("_f", 0).alias("id"), field("_f", 4).alias("text"))
    return out.where((F.col("id") != "") & (F.col("text") != ""))


def faq_corpus(lines: DataFrame) -> DataFrame:
    """FAQ rows ``(path, line_no, id, question, answer, text)`` from lines of exactly three fields.

    Rows with an empty answer are dropped; ``text`` is ``question >>> answer``.
    """
    f = _fields(lines).where(F.size("_f") == 3)
    out = f.select("path", "line_no", field("_f", 0).alias("id"),
                   field("_f", 1).alias("question"), field("_f", 2).alias("answer"))
    return (out.where(F.col("answer") != "")
            .withColumn("text", F.concat("question", F.lit(" >>> "), "answer")))


def adhoc_corpus(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(path, line_no, id, text)`` from free-text document lines.

    Fields after the second are ignored, or - with ``strict`` - such lines are
    dropped.  Rows with an empty id or text are dropped.
    """
    f = _fields(lines)
    f = f.where(F.size("_f") == 2) if strict else f.where(F.size("_f") >= 2)
    out = f.select("path", "line_no", field("_f", 0).alias("id"), field("_f", 1).alias("text"))
    return out.where((F.col("id") != "") & (F.col("text") != ""))


def stopword_set(stopword_lines: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stop words, verbatim: no trimming, no case folding; a blank line is ''."""
    return stopword_lines.select(F.col(col).alias("word")).distinct()


def parse_transcript_lines(lines: DataFrame) -> DataFrame:
    """Parse transcript export lines; ``reason`` is NULL for an accepted line.

    Blank lines (empty or spaces) are skipped.  A record has exactly five
    fields after trailing tabs are removed; fields are decoded (``\\N`` is
    NULL); the id is lower-cased and must be a UUID; the date must be in an
    accepted export form or NULL.
    """
    f = drop_blank_lines(lines).select("path", "line_no", tsv_fields("line").alias("_f"))
    d = f.select("path", "line_no", F.size("_f").alias("_n"),
                 *[decode_field(field("_f", i)).alias(c)
                   for i, c in enumerate(["_id", "_date", "department", "agent", "chat"])])
    d = d.withColumn("id", F.lower("_id")).withColumn("date", parse_export_date("_date"))
    reason = (F.when(F.col("_n") != 5, F.lit("field_count"))
              .when(~is_uuid("id"), F.lit("bad_id"))
              .when(F.col("_date").isNotNull() & F.col("date").isNull(), F.lit("bad_date")))
    return d.withColumn("reason", reason)


def load_transcripts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed transcripts and the quarantine of lines that could not be read."""
    parsed = parse_transcript_lines(lines)
    accepted = parsed.where(F.col("reason").isNull()).select(
        "id", "date", "department", "agent", "chat")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")
    return accepted, quarantine


# --- externally annotated sentences -------------------------------------------------

SENTENCE_ARRAYS = ["tokens", "lemmas", "pos_tags", "ner_tags", "doc_offsets", "dep_types", "dep_tokens"]
INT_ARRAYS = {"doc_offsets", "dep_tokens"}

#: One element of a brace literal after its comma: a double-quoted string with backslash escapes, or bare text.
_ELEMENT = r',("(?:[^"\\]++|\\.)*+"|[^,]*)'


def parse_brace_array(c):
    """Parse a ``{a,b,"c d"}`` literal into an array of strings.

    Quoted elements lose their quotes and backslash escapes; a bare ``NULL``
    is NULL.  Anything that is not wrapped in braces gives NULL.
    """
    inner = F.regexp_extract(c, r"(?s)^\{(.*)\}\z", 1)
    wrapped = c.rlike(r"(?s)^\{.*\}\z")
    elems = F.regexp_extract_all(F.concat(F.lit(","), inner), F.lit("(?s)" + _ELEMENT), 1)

    def unquote(e):
        quoted = e.startswith('"') & e.endswith('"') & (F.length(e) >= 2)
        body = F.regexp_replace(F.substring(e, 2, F.length(e) - 2), r"(?s)\\(.)", "$1")
        return F.when(quoted, body).when(e == "NULL", F.lit(None)).otherwise(e)

    return (F.when(c.isNull(), F.lit(None))
            .when(~wrapped, F.lit(None))
            .when(inner == "", F.array().cast("array<string>"))
            .otherwise(F.transform(elems, unquote)))


def parse_sentence_lines(lines: DataFrame) -> DataFrame:
    """Parse annotated sentence lines; ``reason`` is NULL for an accepted line.

    Each field is parsed once into its own column and every check reads that
    column, so no parse is repeated.
    """
    f = lines.where(~F.col("line").rlike(SPACES_ONLY)).select(
        "path", "line_no", "line", F.split("line", "\t", -1).alias("_f"))
    names = ["doc_id", "_index", "sentence_text"] + SENTENCE_ARRAYS
    raw = f.select("path", "line_no", "line", F.size("_f").alias("_n"),
                   *[field("_f", i).alias("_raw_" + c) for i, c in enumerate(names)])
    present = {c: F.when(F.col("_raw_" + c) != "\\N", F.col("_raw_" + c)) for c in names}
    parsed = raw.select(
        "path", "line_no", "line", "_n",
        present["doc_id"].alias("doc_id"),
        present["_index"].alias("_index"),
        decode_field("_raw_sentence_text").alias("sentence_text"),
        *[present[c].isNotNull().alias("_has_" + c) for c in SENTENCE_ARRAYS],
        *[parse_brace_array(present[c]).alias("_s_" + c) for c in SENTENCE_ARRAYS])

    def as_ints(c):
        return F.transform("_s_" + c, lambda e: F.when(e.rlike(r"^[+-]?[0-9]+\z"), e.try_cast("int")))

    typed = parsed.select(
        "path", "line_no", "line", "_n", "doc_id", "sentence_text",
        F.when(F.col("_index").rlike(r"^[+-]?[0-9]+\z"), F.col("_index").try_cast("int")).alias("sentence_index"),
        *[(as_ints(c) if c in INT_ARRAYS else F.col("_s_" + c)).alias(c) for c in SENTENCE_ARRAYS],
        *[(F.col("_has_" + c) & F.col("_s_" + c).isNull()).alias("_bad_" + c) for c in SENTENCE_ARRAYS],
        *[F.exists("_s_" + c, lambda e: e.isNotNull() & ~e.rlike(r"^[+-]?[0-9]+\z")).alias("_badint_" + c)
          for c in INT_ARRAYS])
    n = F.size("tokens")
    same = F.lit(True)
    for c in ["lemmas", "pos_tags", "ner_tags", "doc_offsets"]:
        same = same & F.col(c).isNotNull() & (F.size(c) == n)
    deps = ((F.col("dep_types").isNull() & F.col("dep_tokens").isNull())
            | ((F.size("dep_types") == n) & (F.size("dep_tokens") == n)))
    any_bad = F.lit(False)
    for c in SENTENCE_ARRAYS:
        any_bad = any_bad | F.col("_bad_" + c)
    for c in INT_ARRAYS:
        any_bad = any_bad | F.coalesce(F.col("_badint_" + c), F.lit(False))
    reason = (F.when(F.col("_n") != 10, F.lit("field_count"))
              .when(F.col("sentence_index").isNull(), F.lit("bad_index"))
              .when(any_bad, F.lit("bad_array"))
              .when(F.col("tokens").isNull() | ~F.coalesce(same, F.lit(False)), F.lit("array_length"))
              .when(~F.coalesce(deps, F.lit(False)), F.lit("dependency_length")))
    return typed.withColumn("reason", reason)


SENTENCE_COLUMNS = ["doc_id", "sentence_index", "sentence_text"] + SENTENCE_ARRAYS


def split_parsed_sentences(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted sentences (identical lines imported once) and the quarantine of parsed lines."""
    accepted = (parsed.where(F.col("reason").isNull())
                .dropDuplicates(["line"]).select(*SENTENCE_COLUMNS))
    quarantine = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")
    return accepted, quarantine


def import_sentences(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sentences (identical lines imported once) and the quarantine."""
    return split_parsed_sentences(parse_sentence_lines(lines))
