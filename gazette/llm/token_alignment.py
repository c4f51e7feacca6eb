"""Alignment of the tokens that two tokenizers make of the same texts.

After both have encoded a text, a place where tokens of both end and
space-marked tokens of both follow cuts it into windows, most of them one word
long. Windows recur, so their alignment is remembered by their token ids.

Documents are taken in chunks. A chunk keeps its documents as lists of
windows, and its linked id pairs with their numbers. The numbers are added up
over all chunks and come back to each chunk once, not once for every document.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gazette.llm.storage import bound_batches
from gazette.llm.tokens import load_tokenizer_json, text_slices, utf8_texts
from gazette.operators.sinks import store

CHUNK_BYTES = 8 << 20  # text in a chunk; one longer text is a chunk of its own

NEW_WORDS = 5_000  # words encoded at once; both tokenizers take up to a hundred times the size of a text
KEPT_LINKS = 1_200_000  # links of windows kept by a Python worker between chunks; no result depends on them


def load_piece_model(path: str | None = None) -> bytes:
    """Content of a sentencepiece model; by default the 32,000-piece one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def byte_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every token of a byte-level tokenizer, by id."""
    # Printable characters stand for their own byte, the others in turn for the characters from 256 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    value = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = (tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size()))
    return [bytes(value[c] for c in t) if all(c in value for c in t) else t.encode() for t in tokens]


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece of a sentencepiece model, by id."""
    return [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    ]


class TokenPairs:
    """Cuts texts into windows of both tokenizers' ids, and keeps the alignments of the windows seen so far."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core a task
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.bytes = byte_tokens(self.a), piece_tokens(self.b)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in self.bytes]
        self.marked = [np.array([t[:1] == b" " for t in tokens]) for tokens in self.bytes]
        # Both then begin a new token at every single space, and words can be encoded alone.
        splits = isinstance(self.a.pre_tokenizer, ByteLevel) and self.a.pre_tokenizer.use_regex
        self.by_word = splits and not any(b" " in t.lstrip(b" ") for t in self.bytes[1])
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}  # words that are one window
        self.unsure: set[str] = set()  # words whose texts are encoded whole
        self.windows = Windows(self.sizes)

    def _encode(self, text: str) -> tuple[bytes, bytes] | None:
        """Packed ids of a text behind a space; None if the tokens of either are not its bytes."""
        whole = b" " + text.encode()
        found = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text)
        if any(b"".join(map(t.__getitem__, ids)) != whole for t, ids in zip(self.bytes, found)):
            return None
        return tuple(array("I", ids).tobytes() for ids in found)

    def _windows(self, text: str) -> list[int] | None:
        """Numbers of a text's windows: the ids between shared ends that space-marked tokens follow."""
        encoded = self._encode(text)
        if not encoded:
            return None
        a, b = encoded
        ids = [np.frombuffer(packed, dtype=np.uint32) for packed in encoded]
        starts = [np.cumsum(size[i]) - size[i] for size, i in zip(self.sizes, ids)]
        first, second = (np.flatnonzero(marked[i]) for marked, i in zip(self.marked, ids))
        at = np.full(starts[0][-1] + self.sizes[0][ids[0][-1]], -1, dtype=np.int32)
        at[starts[1][second]] = second
        shared = at[starts[0][first]]
        first, second = first[shared >= 0], shared[shared >= 0]
        i, k = ((4 * np.append(x, len(y))).tolist() for x, y in zip((first, second), ids))
        return self.windows.numbers([(a[p:q], b[r:s]) for p, q, r, s in zip(i, i[1:], k, k[1:])])

    def _learn(self, words: Iterable[str]) -> None:
        """Find the window of each word; all are encoded as one text, or one by one if that loses bytes."""
        # White space before a word can be one token with white space that ends the word before.
        self.unsure.update(w for w in words if w[:1].isspace())
        words = [w for w in words if not w[:1].isspace()]
        if (windows := self._windows(" ".join(words))) is None:
            windows = [w[0] if (w := self._windows(word)) else None for word in words]
            self.unsure.update(word for word, w in zip(words, windows) if w is None)
        self.words.update((word, w) for word, w in zip(words, windows, strict=True) if w is not None)

    def cut(self, texts: list[str]) -> list[list[int]]:
        """Windows of each text; none for empty texts and those that a tokenizer cannot give back."""
        split = [t.split(" ") if self.by_word else [""] for t in texts]
        new = set().union(*(s for s in split if "" not in s)).difference(self.words, self.unsure)
        for words in batched(new, NEW_WORDS):
            self._learn(words)
        found = []
        for text, words in zip(texts, split):
            if "" not in words and self.unsure.isdisjoint(words):
                found.append(list(map(self.words.__getitem__, words)))
            else:  # spaces in a row can be one token, too
                found.append(text and self._windows(text) or [])
        return found


class Windows:
    """Alignments of windows, remembered by their packed ids."""

    def __init__(self, sizes: list[np.ndarray]):
        self.sizes = sizes  # bytes of each token
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.texts: list[str] = []
        self.tokens = array("q")  # tokens of either side, window by window
        self.links = array("Q")  # the linked ids of all windows, the first tokenizer's in the upper half
        self.ends = array("q", [0])

    def numbers(self, keys: list[tuple[bytes, bytes]]) -> list[int]:
        """Number of each window; those not seen before are aligned first."""
        if new := list(dict.fromkeys(k for k in keys if k not in self.known)):
            self._align(new)
            self.known.update(zip(new, range(len(self.known), len(self.texts))))
        return list(map(self.known.__getitem__, keys))

    def _align(self, windows: list[tuple[bytes, bytes]]) -> None:
        sides = list(zip(*windows))
        ids = [np.frombuffer(b"".join(side), dtype=np.uint32) for side in sides]
        tokens = [np.fromiter(map(len, side), dtype=np.int64) // 4 for side in sides]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        # Every stretch between two neighbouring ends of either side lies in one token of each: a link.
        stretches = np.union1d(*ends)
        at = [np.searchsorted(e, stretches) for e in ends]
        links = ids[0][at[0]].astype(np.uint64) << np.uint64(32) | ids[1][at[1]]
        window_ends = ends[0][np.cumsum(tokens[0]) - 1]
        self.tokens.extend(np.stack(tokens, axis=1).ravel().tolist())
        self.ends.extend((len(self.links) + 1 + np.searchsorted(stretches, window_ends)).tolist())
        self.links.frombytes(links.tobytes())
        # The groups as text: tokens in the order of group and side, each behind its separator.
        shared = stretches[(ends[0][at[0]] == stretches) & (ends[1][at[1]] == stretches)]
        places = np.concatenate([2 * np.searchsorted(shared, e) + side for side, e in enumerate(ends)])
        order = np.argsort(places, kind="stable")
        places = places[order]
        opens = np.diff(places, prepend=-1) != 0
        starts = np.append(True, np.isin(shared, window_ends)[:-1])  # groups that begin a window
        separator = np.where(opens, np.where(places % 2, 1, np.where(starts[places // 2], 3, 2)), 0)
        names = map(str, np.concatenate(ids)[order].tolist())
        text = "".join(chain.from_iterable(zip(map(",|;\n".__getitem__, separator.tolist()), names)))
        self.texts += text[1:].split("\n")


class Part(NamedTuple):
    """Documents of a chunk: their ids, the number of windows of each, and all windows in a row."""

    ids: pa.Array
    counts: list[int]
    windows: np.ndarray


def _part(pairs: TokenPairs, batch: pa.RecordBatch) -> Part:
    found = pairs.cut([t.decode() for t in utf8_texts(batch.column("text"))])
    windows = np.fromiter(chain.from_iterable(found), dtype=np.int32)
    return Part(batch.column("doc_id"), [len(f) for f in found], windows)


_KNOWN: dict[bytes, TokenPairs] = {}


def _packed(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.astype(np.uint32).tobytes(), 1)


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype=np.uint32)


def _chunk(number: int, parts: list[Part], known: Windows) -> pa.RecordBatch:
    """One row for a chunk of documents, with the ids linked in it and how often."""
    used, windows, times = np.unique(np.concatenate([p.windows for p in parts]), return_inverse=True, return_counts=True)
    ends, links = np.array(known.ends), np.array(known.links, dtype=np.uint64)
    sizes = np.diff(ends)[used]
    # Links of all windows in use, one after the other.
    at = np.repeat(ends[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    linked, places = np.unique(links[at], return_inverse=True)
    n = np.bincount(places, weights=np.repeat(times, sizes), minlength=len(linked)).astype(np.int64)
    tokens = np.array(known.tokens).reshape(-1, 2)[used]
    lists = {
        "ids": pa.concat_arrays([p.ids for p in parts]),
        "counts": pa.array([n for p in parts for n in p.counts], pa.int64()),
        "a": pa.array((linked >> np.uint64(32)).astype(np.int32)),
        "b": pa.array((linked & np.uint64(0xFFFFFFFF)).astype(np.int32)),
        "n": pa.array(n),
    }
    columns = {"chunk": pa.array([number], pa.int64())}
    columns |= {name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in lists.items()}
    texts = "\n".join(map(known.texts.__getitem__, used.tolist())).encode()
    binaries = {"windows": windows, "tokens": tokens, "sizes": sizes, "places": places, "texts": texts}
    columns |= {name: pa.array([_packed(v)], pa.binary()) for name, v in binaries.items()}
    return pa.RecordBatch.from_pydict(columns)


def _document_rows(chunk: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a chunk with sums over their links, given the corpus-wide count of each linked pair."""
    _KNOWN.clear()  # all texts are encoded by now, so this makes room
    row = {name: chunk.column(name)[0] for name in chunk.column_names}
    windows, tokens, sizes, places = (_numbers(row[k].as_py()) for k in ("windows", "tokens", "sizes", "places"))
    texts = zstandard.decompress(row["texts"].as_py()).split(b"\n")
    ends = np.cumsum(row["counts"].values.to_numpy())
    link_ends = np.cumsum(sizes, dtype=np.int64)

    def sums(of_windows: np.ndarray) -> pa.Array:
        """Add up a number of each window over every document."""
        total = np.append(0, np.cumsum(of_windows[windows], dtype=np.int64))
        return pa.array(np.diff(total[ends], prepend=0), pa.int64())

    def of_links(name: str) -> np.ndarray:
        """Add up a number of each linked pair over every window."""
        values = np.zeros(len(found), dtype=np.int64)
        values[found.column("place").to_numpy()] = found.column(name).to_numpy()
        total = np.append(0, np.cumsum(values[places], dtype=np.int64))
        return np.diff(total[link_ends], prepend=0)

    def groups(first: int) -> pa.Array:
        bounds = zip(np.append(0, ends)[first : first + 500], ends[first : first + 500])
        return pa.array([b";".join([texts[w] for w in windows[i:j].tolist()]) for i, j in bounds], pa.binary()).cast(pa.string())

    return pa.table(
        {
            "doc_id": row["ids"].values,
            "n_a": sums(tokens[::2]),
            "n_b": sums(tokens[1::2]),
            "n_groups": sums(np.array([t.count(b"|") for t in texts])),
            "n_links": sums(sizes),
            "n_best": sums(of_links("best")),
            "count_sum": sums(of_links("total")),
            "groups": pa.chunked_array([groups(i) for i in range(0, len(ends), 500)], pa.string()),
        }
    )


def _token_pairs(tokenizer_json: str, piece_model: bytes) -> TokenPairs:
    """The encoders of this Python worker, kept from task to task."""
    key = hashlib.sha256(tokenizer_json.encode() + piece_model).digest()
    if key not in _KNOWN:
        _KNOWN[key] = TokenPairs(tokenizer_json, piece_model)
    return _KNOWN[key]


def align_tokens(
    docs: DataFrame,
    tokenizer_json: str | None = None,
    piece_model: bytes | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer with those of a sentencepiece model, over whole texts.

    Both encode a text behind one space and without special tokens; tokens
    are linked if they share a byte. Returns for each row ``doc_id``, ``n_a`` and
    ``n_b`` (its tokens), ``n_groups`` (parts between places where tokens of both
    end), ``n_links``, ``n_best`` (links to the id that is linked most often with
    the second tokenizer's id in all texts, ties included), ``count_sum`` (over
    its links, how often their ids are linked in all texts) and ``groups``: the
    ids of each part, as in ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that either tokenizer cannot give back byte
    by byte, has no tokens: all its numbers are 0 and ``groups`` is empty.
    Repeated rows count each time, a null id is an id like any other, an empty
    table gives an empty result and other columns are ignored.
    """
    tokenizer_json = tokenizer_json or load_tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    piece_model = piece_model or load_piece_model()
    docs = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _token_pairs(tokenizer_json, piece_model)
        number = TaskContext.get().partitionId() << 32
        parts, held = [], 0
        for batch in batches:
            for part in text_slices(batch):
                size = part.column("text").nbytes
                if parts and held + size > CHUNK_BYTES:
                    yield _chunk(number, parts, pairs.windows)
                    pa.default_memory_pool().release_unused()
                    if len(pairs.windows.links) > KEPT_LINKS:
                        pairs.forget()
                    number, parts, held = number + 1, [], 0
                parts.append(_part(pairs, part))
                held += size
        if parts:
            yield _chunk(number, parts, pairs.windows)

    stored = store(
        bound_batches(docs).mapInArrow(
            chunks,
            f"chunk long, ids array<{kind}>, counts array<long>, a array<int>, b array<int>, n array<long>, "
            "windows binary, tokens binary, sizes binary, places binary, texts binary",
        ),
        "token-alignment",
    )
    linked = stored.select("chunk", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "link")).select(
        "chunk", "place", "link.*"
    )
    totals = store(linked.groupBy("a", "b").agg(F.sum("n").alias("total")), "token-alignment")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    totals = totals.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    found = linked.select(F.col("chunk").alias("of"), "place", "a", "b").join(totals, ["a", "b"])
    return (
        stored.drop("a", "b", "n")
        .groupBy("chunk")
        .cogroup(found.select("of", "place", "total", "best").groupBy("of"))
        .applyInArrow(
            _document_rows,
            f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
        )
    )
