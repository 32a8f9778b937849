"""Secrets in texts, found by fixed patterns and by reading assignments.

Three patterns catch the usual forms.  Beyond them, source and configuration
syntax is read into pairs of a name and a literal: ``name = "..."``,
``name: ...``, ``"name": "..."``, ``x["name"] = ...``, typed declarations,
strings joined by ``+``, ``setName("...")``, ``put("name", "...")``,
``<name>...</name>`` and PEM blocks.  A name given another name's value takes
over its literal, wherever that one is defined, so a constant that reaches a
sensitive name is found where it is written.  A literal is reported if the
names it reaches are sensitive and it looks like a secret rather than a word,
a sentence or a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.words import slices

#: The kinds of findings, in order of report.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

NAME = r"[A-Za-z_$][\w$.-]*+"
STRING = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
TERM = rf"(?:{STRING}|[^\s\"',;#(){{}}\[\]+]++)"
PAIR = re.compile(rf"""(?<![\w$.-])["']?({NAME})(?:["']\]?)?[ \t]*+(?::[ \t]*+{NAME}[ \t]*+(?==))?(?::=|=>|=(?!=)|:(?!:))[ \t]*+({TERM}(?:[ \t]*+\+[ \t]*+{TERM})*+)""", re.A)
PART = re.compile(TERM, re.A)
#: A setter named for what it sets, or a call with a quoted name and a value.
CALL = re.compile(rf"""(?<![\w$])(?:set_?+([A-Za-z_$][\w$]*+)\(|[A-Za-z_$][\w$]*+\([ \t]*+["']({NAME})["'][ \t]*+,)[ \t]*+({STRING})[ \t]*+\)""", re.A)
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+([^<>]++)</\1\s*+>", re.A)
PEM = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----((?:[^-]|-(?!----))*+)-----END [A-Z0-9 ]++-----")
#: Parts of names that tell of secrets, and what each adds to a literal's score.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "accesskey": 1.0, "privatekey": 1.0, "secretkey": 1.0, "signingkey": 1.0, "encryptionkey": 1.0, "credential": 0.9,
             "credentials": 0.9, "auth": 0.7, "authorization": 0.8, "bearer": 0.9, "key": 0.5, "salt": 0.6}
#: A variable's name, told from a random value by being made of words.
VARIABLE = r"(?-i:[A-Z]+(?:_[A-Z]+)*+\d{0,2}|[a-z]+(?:_[a-z]+|[A-Z][a-z]+)*+\d{0,2})(?![A-Za-z0-9_])"
REFERENCE = (rf"\$?\{{\{{[^{{}}]*+\}}\}}|[$%#]?\{{[^{{}}]*+\}}|[$%]\([^()]*+\)s?|<[a-z][^<>]*+>|<%[^%]*+%>|%{VARIABLE}%"
             rf"|\${VARIABLE}(?:(?:->|::|\.)\$?{VARIABLE})*+")
#: Words that make up placeholders, longer ones before their beginnings.
FILLERS = "|".join(sorted("""your my me it this that the a change changeme example sample dummy test testing todo none null true false here insert enter
    replace fake default value string text placeholder password passwd pwd passphrase pass secret token api key access private public
    signing encryption auth authorization bearer credential credentials salt user username name id db database client server app
    application service account admin account login email com org net only not real""".split(), key=lambda w: (-len(w), w)))
#: Whole values that stand for a secret: references to variables, one repeated character, filler words and a short number, URLs.
PLACEHOLDER = re.compile(rf"""(?:(?:(?>{REFERENCE})[-_.:/@]*+)+|(.)\1*|(?:your|my|change|example|sample|dummy|test|todo|none|null|true|false|xxx+)
    (?:[-_.:/@]*+(?>{FILLERS}|xxx+))*+[-_.:/@]*+\d{{0,4}}[-_.!]*|https?://.*)""", re.I | re.A | re.X)
LEAST_SCORE = 0.5
#: Words of messages and labels, which no passphrase of random words holds.
PROSE = {*FILLERS.split("|"), *"""and are but can cannot could does expired for forgot from has have incorrect invalid its least long match missing must
    new not old please required reset should show that too two use was were will with wrong you""".split()}


def name_weight(name: str) -> float:
    """How sensitive a name is, by its words and pairs of neighbouring words."""
    words = [w.lower() for w in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    return max((SENSITIVE.get(w, 0.0) for w in words + [a + b for a, b in zip(words, words[1:])]), default=0.0)


def literal_strength(value: str) -> float:
    """0 for short, plain or placeholder values, up to 1 for long random ones."""
    if len(value) < 8 or PLACEHOLDER.fullmatch(value) or " " in value:
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit)) + any(not c.isalnum() for c in value)
    return min(1.0, entropy / 4) * (0.4 if kinds < 2 else 1.0)


def passphrase(value: str) -> bool:
    """Four or more words that make no sentence."""
    words = value.lower().split()
    return len(words) >= 4 and all(len(w) > 2 and w.replace("-", "").isalnum() and w not in PROSE for w in words)


def is_secret(name: str, value: str) -> bool:
    weight = name_weight(name)
    if weight == 1 and " " in value:
        return passphrase(value)
    return weight > 0 and weight * literal_strength(value) >= LEAST_SCORE


def assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    known: dict[str, tuple[str, int, int]] = {}
    open_names: list[tuple[str, str]] = []
    for match in PAIR.finditer(text):
        value, at, end, parts = "", None, None, 0
        for part in PART.finditer(text, *match.span(2)):
            raw, parts = part.group(), parts + 1
            if raw[0] in "\"'":
                piece = (raw[1:-1], part.start() + 1, part.end() - 1)
            else:
                piece = known.get(raw, (raw, part.start(), part.end()))
            value += piece[0]
            at, end = (piece[1:] if at is None else (min(at, piece[1]), max(end, piece[2])))
        known[match[1]] = (value, at, end)
        if is_secret(match[1], value):
            yield at, end
        elif parts == 1 and text[at - 1:at] not in ("'", '"') and name_weight(match[1]):
            open_names.append((match[1], value))
    # Names whose value is defined further down.
    ends: dict[str, str] = {}
    for name, value in open_names:
        path = []
        while value in known and value not in ends:
            ends[value] = value  # ends circles
            path.append(value)
            value = known[value][0]
        last = ends.get(value, path[-1] if path else None)
        ends.update(dict.fromkeys(path, last))
        if last is not None and is_secret(name, known[last][0]):
            yield known[last][1:]


def called_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals handed to setters, or written between the tags of an element or the marks of a private key."""
    for match in CALL.finditer(text) if "(" in text else ():
        if is_secret(match[1] or match[2], match[3][1:-1]):
            yield match.start(3) + 1, match.end(3) - 1
    for match in ELEMENT.finditer(text) if "</" in text else ():
        if is_secret(match[1], value := match[2].rstrip()):
            yield match.start(2), match.start(2) + len(value)
    for match in PEM.finditer(text) if "PRIVATE KEY" in text else ():
        if literal_strength("".join(match[1].split())) >= LEAST_SCORE:
            yield match.span()


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points, the end exclusive, in order; literals inside other findings are left out."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    literals = set(called_literals(text))
    if "=" in text or ":" in text:
        literals.update(assigned_literals(text))
    reach = 0
    base = iter(sorted(found))
    following = next(base, None)
    for start, end in sorted(literals, key=lambda s: (s[0], -s[1])):
        while following and following[0] <= start:
            reach, following = max(reach, following[2]), next(base, None)
        if end > reach:
            found.append((start, 3, end))
            reach = end
    return sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind, start, end`` for each secret, per row of ``docs``.

    Null and empty texts have none.  Positions count code points from 0, the
    end exclusive; spans are ordered by start, then by kind as in ``KINDS``.
    """
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t)] for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(kinds))], names=["doc_id", "spans"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def secret_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the pattern findings, and all spans as text."""
    found = secret_spans(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(text(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
