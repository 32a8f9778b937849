"""Licences in texts: winnowed fingerprints pick candidates, banded alignment measures the match.

The templates' word runs are winnowed (of each few neighbouring runs the one
with the least hash is kept) into an inverted index.  Documents are winnowed
alike; where a fingerprint is in the index, the template is laid over the
document at that place and aligned within a narrow band, which allows for
inserted, missing and changed words.  Long templates get a wider band, and
are only aligned where a hundredth of their words or more are shared
fingerprints: common phrases of theirs stand in many texts.

Licences of one family share most of their words.  So the few words that tell
them apart, names and version numbers, have to agree besides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.license_texts import TEMPLATES
from chatlens.llm.words import Words, sequence_hashes, slices

#: Every ASCII character but letters and digits stands between words.
APART = bytes(c for c in range(128) if not chr(c).isalnum())
RUN_WORDS, NEIGHBOURS = 3, 3
BAND = 12
LEAST_COVERAGE = 0.8
#: Templates of fewer words have to match whole.
SHORT_WORDS = 20
#: Templates of fewer words are notices, which name their licence and its version.
NOTICE_WORDS = 250
#: Words that name licences, or restrict them.
NAMING = """affero apache artistic attribution bsd cc commons creative eclipse epl european gnu isc lesser mit mozilla mpl nc nd noderivatives
    noderivs noncommercial sa sharealike""".split()
#: Version numbers as words.
NUMBERS = [f"{v}{n}" for v in ("", "v") for n in range(100)]


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Positions of the winnowed word runs: the last least one of each ``NEIGHBOURS`` runs, all if there are fewer."""
    runs = sequence_hashes(hashes, RUN_WORDS)
    if len(runs) <= NEIGHBOURS:
        return np.flatnonzero(runs == runs.min()) if len(runs) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, NEIGHBOURS)[:, ::-1]
    return np.unique(np.arange(len(views)) + NEIGHBOURS - 1 - views.argmin(axis=1))


def align(template: np.ndarray, words: np.ndarray, at: int, band: int = BAND) -> tuple[int, int, int]:
    """Match ``template`` in order against ``words`` near the diagonal that starts at ``at``.

    Returns how many words match, and the span of words from the first to the
    last match.  Among equally good alignments the shortest wins.
    """
    low = at - band
    # A cell holds the matches so far, then the start (late is better), then the end (early is better).
    best = np.zeros(2 * band + 1, np.int64)
    field = 1 << 20
    for i, word in enumerate(template):
        place = np.arange(i, i + len(best))
        inside = (low + place >= 0) & (low + place < len(words))
        same = np.zeros(len(best), bool)
        same[inside] = words[low + place[inside]] == word
        started = best >= field * field
        begin = np.where(started, best // field % field, place)
        matched = (best // (field * field) + 1) * field * field + begin * field + (field - 1 - place)
        skipped = np.append(best[1:], 0)
        best = np.maximum.accumulate(np.maximum(np.where(same, matched, best), skipped))
    found = int(best.max())
    return found // (field * field), low + found // field % field, low + field - found % field


def _hashes_of(words: list[str]) -> np.ndarray:
    return Words(pa.array(words, pa.string()), APART, fold=True).hashes()


class Index:
    """Fingerprints of all templates: where each stands in which of them."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        words = Words(pa.array([text for _, text in templates], pa.string()), APART, fold=True)
        hashes = words.hashes()
        self.templates = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.counts = [np.unique(template, return_counts=True) for template in self.templates]
        self.naming, self.numbers, self.gnu = _hashes_of(NAMING), _hashes_of(NUMBERS), _hashes_of(["gnu"])[0]
        self.telling = [self.telling_words(template) for template in self.templates]
        self.places = defaultdict(list)
        for number, template in enumerate(self.templates):
            runs = sequence_hashes(template, RUN_WORDS)
            for at in fingerprints(template):
                self.places[int(runs[at])].append((number, int(at)))
        self.known = np.array(sorted(self.places), np.uint64)

    def common_words(self, number: int, words: np.ndarray) -> int:
        """How many words of a template are among ``words``, in any order: the most that an alignment can match."""
        values, counts = self.counts[number]
        words = np.sort(words)
        return int(np.minimum(counts, np.searchsorted(words, values, "right") - np.searchsorted(words, values)).sum())

    def telling_words(self, words: np.ndarray) -> tuple[Counter, Counter]:
        """How often each naming word stands in a text, and each number.  What follows "GNU" names a licence too."""
        names = np.isin(words, self.naming)
        names[1:] |= words[:-1] == self.gnu
        return Counter(words[names].tolist()), Counter(words[np.isin(words, self.numbers)].tolist())

    def same_license(self, number: int, words: np.ndarray) -> bool:
        """Whether the matched words name the template's licence.

        They may hold no naming word that the template lacks; those of a
        notice hold all of its naming words and numbers.  Templates that name
        no licence tell by their text alone.
        """
        (names, numbers), (found, found_numbers) = self.telling[number], self.telling_words(words)
        if not names:
            return True
        return found <= names and (len(self.templates[number]) >= NOTICE_WORDS or (names <= found and numbers <= found_numbers))

    def matches(self, hashes: np.ndarray) -> list[tuple[int, int, str, float]]:
        """``(first word, end word, license, coverage)`` of a text's licences; of overlapping ones the longest match."""
        runs = sequence_hashes(hashes, RUN_WORDS)
        at = np.flatnonzero(np.isin(runs, self.known)) if len(runs) else np.zeros(0, np.int64)
        if not len(at):
            return []
        starts = defaultdict(list)
        for place in at[np.isin(at, fingerprints(hashes))]:
            for number, offset in self.places[int(runs[place])]:
                starts[number].append(int(place) - offset)
        found: list[tuple[int, float, int, int, str]] = []
        for number in sorted(starts, key=lambda n: -len(self.templates[n])):
            template, places = self.templates[number], sorted(starts[number])
            size = len(template)
            band, least, wanted = max(BAND, size // 50), max(1, size // 100), (LEAST_COVERAGE if size >= SHORT_WORDS else 1) * size
            if len(places) < least or len(hashes) < wanted:
                continue
            tried: list[int] = []
            # Most fingerprints of one occurrence lie on the same diagonal and need one alignment.
            for start, _ in Counter(places).most_common():
                low, high = max(0, start - band), min(len(hashes), start + size + band)
                if (high - low < wanted or any(abs(start - other) <= band - BAND for other in tried)
                        or bisect_right(places, start + band) - bisect_left(places, start - band) < least
                        # A match here would overlap a longer one, which goes first, or a long text's own best place.
                        or any((count > size or band > BAND and name == self.names[number]) and high - low - max(0, min(high, end) - max(low, first)) < wanted
                               for count, _, first, end, name in found)
                        or self.common_words(number, hashes[low:high]) < wanted):
                    continue
                tried.append(start)
                count, first, end = align(template, hashes, start, band)
                coverage = count / size
                if count >= wanted and self.same_license(number, hashes[first:end]):
                    found.append((count, coverage, first, end, self.names[number]))
        chosen: list[tuple[int, int, str, float]] = []
        for count, coverage, first, end, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            at = bisect_left(chosen, (first,))
            if (at == len(chosen) or end <= chosen[at][0]) and (at == 0 or chosen[at - 1][1] <= first):
                chosen.insert(at, (first, end, name, coverage))
        return chosen


def license_spans(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id`` and ``licenses`` (``license, coverage, start, end``) per row of ``docs``.

    ``coverage`` is the share of the template's words found in order, at least
    0.8, and 1 for notices of a single short sentence; the span counts code points, the end exclusive.  Words are compared
    with A-Z in lower case and without punctuation.  Null and empty texts have
    none.  ``templates`` are pairs of a license and a text of three words or
    more; they are sent to every task.
    """
    kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates)
        for part in slices(batches):
            words = Words(part.column(1), APART, fold=True)
            hashes = words.hashes()
            # Only texts with a run of words that is in the index are looked at one by one.
            runs = sequence_hashes(hashes, RUN_WORDS)
            hits = np.unique(np.searchsorted(words.first, np.flatnonzero(np.isin(runs, index.known)), "right") - 1)
            rows: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for row in hits:
                lo, text = words.first[row], words.bytes[words.offsets[row]:words.offsets[row + 1]]
                characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
                for first, end, name, coverage in index.matches(hashes[lo:words.first[row + 1]]):
                    span = [int(characters[x - words.offsets[row]]) for x in (words.start[lo + first], words.end[lo + end - 1])]
                    rows[row].append({"license": name, "coverage": coverage, "start": span[0], "end": span[1]})
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(kind))], names=["doc_id", "licenses"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, licenses array<struct<license: string, coverage: double, start: int, end: int>>")


def license_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and license notices in all documents."""
    return license_spans(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
