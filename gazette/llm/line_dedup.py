"""Removing passages that a document shares with an earlier one, by alignment.

Lines are cut into sentences, so that a passage is also found inside a line. The
sentences are hashed in the shortest runs that are long enough to be deleted,
which few documents share by chance. A run that occurs in several documents
points each of them to the first one that has it. These pairs are aligned
sentence by sentence with a patience diff, and the common blocks are deleted
from the later document. In the functions on hashes, a line is one sentence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.shingles import mix, powers
from gazette.llm.storage import bound_batches
from gazette.operators.common import broadcast_if_small
from gazette.operators.sinks import store

_BASE = 0xD6E8FEB86659FD93
_END = re.compile(r"""[.!?…。！？](?:(?<=[。！？])|['")\]»”’]{0,2} +)""")


def sentences(line: str) -> list[str]:
    """The sentences of a line, each with the spaces after it; joined they are the line again."""
    ends = [m.end() for m in _END.finditer(line) if m.end() < len(line)]
    return [line[i:j] for i, j in zip([0, *ends], [*ends, len(line)])]


def sentence_hashes(text: str) -> tuple[np.ndarray, list[int]]:
    """Hash of every sentence of a text, without the white space after it, and its number of words."""
    found = [s.rstrip() for line in text.split("\n") for s in sentences(line)]
    hashes = b"".join(blake2b(s.encode(errors="surrogateescape"), digest_size=8).digest() for s in found)
    return np.frombuffer(hashes, dtype=np.int64), [len(s.split()) for s in found]


def without_sentences(text: str, removed: set[int]) -> tuple[str, list[int]]:
    """The text without the sentences of these numbers, and the numbers of the lines they were in.

    A line that loses all its sentences goes with its line break; all other text stays as it is.
    """
    kept, changed, at = [], [], 0
    for number, line in enumerate(text.split("\n")):
        own = sentences(line)
        left = [s for i, s in enumerate(own, at) if i not in removed]
        at += len(own)
        if len(left) < len(own):
            changed.append(number)
            line = "".join(left)
            if at - 1 in removed:  # the space before a deleted end
                line = line.rstrip(" ")
        if left:
            kept.append(line)
    return "\n".join(kept), changed


def _runs(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the shortest runs of lines with ``min_words`` words.

    One run starts at each line with words and one ends there, so every line of
    a longer common block lies in a run that both texts have.
    """
    n, filled = len(lines), np.flatnonzero(words)
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[filled] + min_words)
    starts = np.searchsorted(total, total[filled + 1] - min_words, side="right") - 1
    start = np.concatenate([filled[ends <= n], starts[starts >= 0]])
    end = np.concatenate([ends[ends <= n], filled[starts >= 0] + 1])
    terms = lines.view(np.uint64) * powers(_BASE, n)
    before = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return start, end, mix((before[end] - before[start]) * powers(pow(_BASE, -1, 1 << 64), n)[start]).view(np.int64)


def run_hashes(lines: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Distinct hashes of the shortest runs of lines with ``min_words`` words."""
    return np.unique(_runs(lines, words, min_words)[2])


def _numbered(lines: list[int]) -> list[tuple[int, int]]:
    """Each line with how often it has occurred before."""
    seen: Counter = Counter()
    found = []
    for h in lines:
        found.append((h, seen[h]))
        seen[h] += 1
    return found


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Lines that occur once in both texts, as the longest run in the order of both.

    If there are none, the first occurrences of a line match, the second ones, and so on.
    """
    once_a, once_b = Counter(a), Counter(b)
    place = {h: i for i, h in enumerate(a) if once_a[h] == 1}
    pairs = [(place[h], j) for j, h in enumerate(b) if once_b[h] == 1 and h in place]
    if not pairs:
        place = {h: i for i, h in enumerate(_numbered(a))}
        pairs = [(place[h], j) for j, h in enumerate(_numbered(b)) if h in place]
    tops: list[int] = []  # least last place in a of a run of each length
    runs: list[int] = []  # which pair that is
    before = [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        before[k] = runs[at - 1] if at else -1
        tops[at : at + 1], runs[at : at + 1] = [i], [k]
    found, k = [], runs[-1] if runs else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Matching lines (i, j) of two texts by patience diff, in order."""
    matches, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        i, i_end, j, j_end = parts.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        anchors = [(i + x, j + y) for x, y in _anchors(a[i:i_end], b[j:j_end])]
        if anchors:
            for x, y in anchors:
                parts.append((i, x, j, y))
                matches.append((x, y))
                i, j = x + 1, y + 1
            parts.append((i, i_end, j, j_end))
    return sorted(matches)


def shared_blocks(
    earlier: np.ndarray, earlier_words: np.ndarray, later: np.ndarray, words: np.ndarray, min_words: int
) -> list[int]:
    """Numbers of the lines of ``later`` that lie in common blocks of at least ``min_words`` words.

    The rest is aligned again for blocks in another order and further copies,
    until all runs that both texts have are found. An alignment can prefer
    short common lines to a block that crosses them, and blocks can overlap;
    the lines of shared runs that are left then go as well.
    """
    start, end, runs = _runs(later, words, min_words)
    shared = np.isin(runs, run_hashes(earlier, earlier_words, min_words))
    missing = {x for i, j in set(zip(start[shared].tolist(), end[shared].tolist())) for x in range(i, j)}
    found: set[int] = set()
    first, second, counts = earlier.tolist(), later.tolist(), words.tolist()
    rest = list(range(len(second)))
    while missing:
        blocks: list[list[int]] = []
        last = (-2, -2)
        for i, j in align(first, [second[x] for x in rest]):
            if last != (i - 1, rest[j] - 1):
                blocks.append([])
            blocks[-1].append(rest[j])
            last = (i, rest[j])
        gone = {x for block in blocks if sum(counts[x] for x in block) >= min_words for x in block} or missing
        found |= gone
        missing -= gone
        rest = [x for x in rest if x not in gone]
    return sorted(found)


def remove_shared_blocks(
    docs: DataFrame, min_words: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Delete from every document the passages that an earlier one has.

    Documents are ordered by id. A passage is a run of equal sentences in both,
    over any number of lines; it goes if it has at least ``min_words`` words, so
    short formulas that many texts share by chance stay. The first document
    with a passage always keeps it. White space after a sentence doesn't count.

    Returns the columns of ``docs`` with the shortened text, and
    ``removed_lines``, the numbers (from 0) of the lines that were deleted or
    lost sentences, or null; an input column of that name is replaced. A text
    without shared passages is unchanged, null and empty ones too; a text that
    is all shared becomes empty. Rows with a null id, and rows that share an id,
    are not compared with each other. An empty table gives an empty result.
    """
    text, key = F.col(f"`{text_column}`"), ["doc", "print"]
    rows = docs.select(F.col(f"`{id_column}`").alias("doc"), F.xxhash64(text).alias("print"), text.cast("binary").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sentence_hashes(t.as_py().decode(errors="surrogateescape")) for t in batch.column("text")]
            lines, words = (pa.array([x[i] for x in found], pa.list_(t)) for i, t in enumerate((pa.int64(), pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("print"), lines, words], names=[*key, "lines", "words"])

    lines = store(
        bound_batches(rows)
        .where("doc is not null and text is not null")
        .mapInArrow(cut, f"doc {kind}, print long, lines array<long>, words array<int>"),
        "line-dedup",
    )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                run_hashes(np.array(h.values, dtype=np.int64), np.array(w.values, dtype=np.int64), min_words)
                for h, w in zip(batch.column("lines"), batch.column("words"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("print"), pa.array(found, pa.list_(pa.int64()))], names=[*key, "runs"]
            )

    # Runs with the first document that has them.
    places = bound_batches(lines).select(*key, "lines", "words").mapInArrow(runs, f"doc {kind}, print long, runs array<long>")
    places = store(places.select(*key, F.explode("runs").alias("run")), "line-dedup")
    first = places.groupBy("run").agg(F.min(F.struct(*key)).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = broadcast_if_small(store(first.select("run", "first"), "line-dedup"))
    pairs = places.join(first, "run").where("first.doc < doc").select(*key, "first").distinct()
    earlier = lines.select(
        F.struct(*key).alias("first"), F.col("lines").alias("earlier"), F.col("words").alias("earlier_words")
    ).dropDuplicates(["first"])
    sides = ["earlier", "earlier_words", "lines", "words"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [
                shared_blocks(*(np.array(x.values, dtype=np.int64) for x in pair), min_words)
                for pair in zip(*(batch.column(c) for c in sides))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("print"), pa.array(removed, pa.list_(pa.int32()))],
                names=[*key, "removed"],
            )

    aligned = (
        pairs.join(earlier, "first")
        .join(lines.dropDuplicates(key), key)
        .select(*key, *sides)
        .mapInArrow(compare, f"doc {kind}, print long, removed array<int>")
        .where(F.size("removed") > 0)
    )
    removed = aligned.select(*key, F.explode("removed").alias("line")).groupBy(*key).agg(
        F.sort_array(F.collect_set("line")).alias("_removed")
    )
    # Whole texts meet their deletions by a sorted join at every size. Numbered
    # names keep the columns of ``docs`` apart from those of the join.
    names = {f"c{i}": c for i, c in enumerate(docs.columns)}
    numbers = {c: i for i, c in names.items()}
    text = F.col(numbers[text_column])
    joined = docs.toDF(*names).join(
        removed.hint("merge"), (F.col(numbers[id_column]) == F.col("doc")) & (F.xxhash64(text) == F.col("print")), "left"
    )

    @F.pandas_udf("text binary, lines array<int>")
    def shorten(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        found = [
            (None, None) if t is None else without_sentences(t.decode(errors="surrogateescape"), set(r.tolist()))
            for t, r in zip(texts, removed)
        ]
        new = [t if t is None else t.encode(errors="surrogateescape") for t, _ in found]
        return pd.DataFrame({"text": new, "lines": [x for _, x in found]})

    # Only texts that lose something go through Python, and once.
    changed = F.when(F.col("_removed").isNotNull(), text.cast("binary"))
    found = joined.select(*names, "_removed", shorten.asNondeterministic()(changed, F.col("_removed")).alias("_found"))
    shortened = F.when(F.col("_removed").isNull(), text).otherwise(F.col("_found.text").cast("string"))
    return found.select(
        *((shortened if c == text_column else F.col(i)).alias(c) for i, c in names.items() if c.lower() != "removed_lines"),
        F.col("_found.lines").alias("removed_lines"),
    )
