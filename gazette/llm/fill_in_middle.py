"""Fill-in-the-middle training texts, made by moving pieces of a document.

A document is a piece table: descriptors (buffer, start, length) over its own
text and the text of the sentinels, neither of which is ever changed. Cutting
splits descriptors, an arrangement permutes them, its inverse restores the
document, and a checksum reads them one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.storage import bound_batches
from gazette.llm.tokens import text_slices, utf8_texts

# Sentinels in front of prefix, middle and suffix.
SENTINELS = (b"<P>", b"<M>", b"<S>")

# Order in which a form lists prefix (0), middle (1) and suffix (2).
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


class PieceTable:
    """A text as pieces (buffer, start, length) of buffers that stay as they are."""

    def __init__(self, pieces: list[tuple[bytes, int, int]]):
        self.pieces = pieces

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls([(text, 0, len(text))])

    def cut(self, first: int, second: int) -> list[PieceTable]:
        """Three tables: the bytes before ``first``, those up to ``second``, and the rest."""
        parts: list[list] = [[], [], []]
        at = 0
        for buffer, start, length in self.pieces:
            for part, low, high in zip(parts, (0, first, second), (first, second, at + length)):
                begin, end = max(low, at), min(high, at + length)
                if begin < end:
                    part.append((buffer, start + begin - at, end - begin))
            at += length
        return [PieceTable(p) for p in parts]

    def slices(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start : start + length] for buffer, start, length in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.slices())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for piece in self.slices():
            digest.update(piece)
        return digest.hexdigest()


def arrange(parts: list[PieceTable], form: str) -> PieceTable:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    pieces = []
    for part in ARRANGEMENTS[form]:
        pieces += [(SENTINELS[part], 0, len(SENTINELS[part])), *parts[part].pieces]
    return PieceTable(pieces)


def restore(text: bytes, form: str) -> PieceTable:
    """The document that ``text`` was made from."""
    if form not in ARRANGEMENTS:
        return PieceTable.of(text)
    # The parts hold no sentinel, so the first one of each kind is the one set in.
    starts = [text.index(SENTINELS[part]) for part in ARRANGEMENTS[form]]
    parts = {
        part: (text, start + len(SENTINELS[part]), end - start - len(SENTINELS[part]))
        for part, start, end in zip(ARRANGEMENTS[form], starts, [*starts[1:], len(text)])
    }
    return PieceTable([parts[i] for i in range(3)])


def unit_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which units begin: runs of ASCII letters, and every other character."""
    data = np.frombuffer(text, dtype=np.uint8)
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def _characters(text: bytes, start: int, end: int) -> int:
    return int(((np.frombuffer(text, dtype=np.uint8)[start:end] & 0xC0) != 0x80).sum())


def rearrange(text: bytes, key: str, moved_percent: int, spm_percent: int) -> tuple:
    """Number of units, form, characters of prefix and middle, and the new piece table of one text.

    All choices come from the SHA-256 of ``key``, so a repeated run makes the same text.
    """
    starts = unit_starts(text)
    n = len(starts)
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, moved, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or moved % 100 >= moved_percent or any(s in text for s in SENTINELS):
        return n, "plain", None, None, PieceTable.of(text)
    ends = np.append(starts, len(text))
    first, second = (int(ends[i]) for i in sorted((one % (n + 1), two % (n + 1))))
    form = "spm" if order % 100 < spm_percent else "psm"
    table = arrange(PieceTable.of(text).cut(first, second), form)
    return n, form, _characters(text, 0, first), _characters(text, first, second), table


def rearrange_documents(
    docs: DataFrame,
    seed: int = 1,
    moved_percent: int = 90,
    spm_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Turn ``moved_percent`` % of the documents into fill-in-the-middle texts.

    Each text is cut at two random places between units (runs of ASCII
    letters, or single other characters). Returns ``doc_id``, ``n`` (units of
    the text), ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix first,
    for ``spm_percent`` % of the moved ones; ``plain``: unchanged),
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``text`` and
    ``text_sha256``.

    The places depend on ``seed`` and the id only: rows with the same id and
    text give equal rows, and a null id counts as an empty one. A null text is
    empty; empty texts and texts that hold a sentinel stay plain. Every row is
    returned once, an empty table gives an empty one, and other columns are
    ignored.
    """
    docs = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"),
        F.col(f"`{text_column}`").alias("text"),
        F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))).alias("key"),
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                keys = part.column("key").to_pylist()
                rows = [rearrange(t, k, moved_percent, spm_percent) for t, k in zip(utf8_texts(part.column("text")), keys)]
                n, form, prefix, middle, tables = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(n, pa.int64()),
                        pa.array(form),
                        pa.array(prefix, pa.int64()),
                        pa.array(middle, pa.int64()),
                        pa.array([t.text() for t in tables], pa.binary()).cast(pa.string()),
                        pa.array([t.sha256() for t in tables]),
                    ],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text", "text_sha256"],
                )

    return bound_batches(docs).mapInArrow(
        moved,
        f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string, text_sha256 string",
    )


def restore_documents(moved: DataFrame) -> DataFrame:
    """The same rows with ``text`` as it was before ``rearrange_documents``, found from ``text`` and ``form``."""

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in text_slices(batch):
                forms = part.column("form").to_pylist()
                texts = [restore(t, f).text() for t, f in zip(utf8_texts(part.column("text")), forms)]
                yield part.set_column(at, "text", pa.array(texts, pa.binary()).cast(pa.string()))

    return bound_batches(moved).mapInArrow(restored, moved.schema)
