"""Token counts that follow edits without encoding whole texts again.

Every document keeps a segment tree over runs of its words: leaves hold the
characters and tokens of a run, inner nodes the sums below them. An edit finds
its leaves by walking down the character sums, encodes only these runs again,
with the next one where an edit reaches a border, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.llm.storage import bound_batches
from gazette.llm.tokens import ID_BYTES, TextEncoder, text_encoder, text_slices

LEAF_CHARS = 512  # a leaf ends at the first white space after so many characters

_BREAK = re.compile(r"[ \t\n\r\v\f]")


def cut_leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Runs of whole words, each with the white space before it; no token spans two runs."""
    leaves, at = [], 0
    while at < len(text):
        found = _BREAK.search(text, at + size)
        end = found.start() if found else len(text)
        leaves.append(text[at:end])
        at = end
    return leaves or [""]


def count_tokens(encoder: TextEncoder, texts: list[str]) -> list[int]:
    return [len(ids) // ID_BYTES for ids in encoder.encode([t.encode() for t in texts])]


class CountTree:
    """Characters and tokens of the leaves of one text, with all partial sums."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes  # (2 * width, 2): children of node i are 2i and 2i + 1, leaves start at width
        self.width = len(nodes) // 2

    @classmethod
    def build(cls, chars: list[int], tokens: list[int]) -> CountTree:
        width = 1 << (len(chars) - 1).bit_length()
        nodes = np.zeros((2 * width, 2), dtype=np.int64)
        nodes[width : width + len(chars)] = np.column_stack([chars, tokens])
        while width > 1:
            width //= 2
            nodes[width : 2 * width] = nodes[2 * width : 4 * width : 2] + nodes[2 * width + 1 : 4 * width : 2]
        return cls(nodes)

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """Leaf that holds a character, and where the leaf starts; past the end, the last leaf with text."""
        at = min(at, max(int(self.nodes[1, 0]) - 1, 0))
        node, start = 1, 0
        while node < self.width:
            node *= 2
            left = int(self.nodes[node, 0])
            if at - start >= left:
                node, start = node + 1, start + left
        return node - self.width, start

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        change = np.array([chars, tokens]) - self.nodes[node]
        while node:
            self.nodes[node] += change
            node //= 2


def apply_edits(tree: CountTree, text: str, edits: list[tuple[int, int, str]], encoder: TextEncoder) -> tuple[str, int]:
    """Update ``tree`` for edits (start, length, replacement) of ``text``.

    Edits are in order, don't overlap, and count characters of the old text.
    Returns the new text and how many of its characters were encoded again.
    """
    encoded = 0
    for start, length, new in reversed(edits):  # from the end, so that earlier places stay right
        first, begin = tree.find(start)
        last, last_begin = tree.find(max(start + length - 1, start))
        end = last_begin + int(tree.nodes[last + tree.width, 0])
        # Boundary context: an edit at a border can join its word to the neighbour's.
        if start <= begin and begin:
            first, begin = tree.find(begin - 1)
        while start + length >= end and end < int(tree.nodes[1, 0]):
            last, at = tree.find(end)
            end = at + int(tree.nodes[last + tree.width, 0])
        text = text[:start] + new + text[start + length :]
        region = text[begin : end + len(new) - length]
        encoded += len(region)
        for leaf in range(first + 1, last + 1):
            tree.set(leaf, 0, 0)
        tree.set(first, len(region), count_tokens(encoder, [region])[0])
    return text, encoded


def build_count_trees(
    docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count tree of every whole text: ``doc_id``, ``n_tokens`` and ``nodes``, the packed tree.

    A null text counts as empty, with no tokens. Repeated rows have equal
    trees; an empty table gives an empty result; other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        for batch in batches:
            for part in text_slices(batch):
                leaves = [cut_leaves(t or "") for t in part.column("text").to_pylist()]
                counts = iter(count_tokens(encoder, [x for own in leaves for x in own]))
                trees = [CountTree.build([len(x) for x in own], [next(counts) for _ in own]) for own in leaves]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([t.tokens for t in trees], pa.int64()),
                        pa.array([t.nodes.astype("<i4").tobytes() for t in trees], pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "nodes"],
                )

    docs = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return bound_batches(docs).mapInArrow(build, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, nodes binary")


def update_count_trees(trees: DataFrame, edited: DataFrame, tokenizer_json: str) -> DataFrame:
    """Trees after edits, for the documents that have any.

    ``edited`` has ``doc_id``, the old ``text`` and ``edits``, an array of
    structs that begin with the fields start, length and replacement, ordered
    and apart. Returns ``doc_id``, ``n_tokens``, ``nodes`` and
    ``encoded_chars``, the characters that had to be encoded again. A document
    without a tree, or with a null id, text or list, gives no row.
    """
    tokenizer = trees.sparkSession.sparkContext.broadcast(tokenizer_json)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        for batch in batches:
            tokens, nodes, encoded = [], [], []
            for text, edits, packed in zip(*(batch.column(c) for c in ("text", "edits", "nodes"))):
                tree = CountTree(np.frombuffer(packed.as_py(), "<i4").astype(np.int64).reshape(-1, 2))
                changes = [(e["start"], e["length"], e["replacement"]) for e in edits.as_py()]
                encoded.append(apply_edits(tree, text.as_py(), changes, encoder)[1])
                tokens.append(tree.tokens)
                nodes.append(tree.nodes.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(nodes, pa.binary()), pa.array(encoded, pa.int64())],
                names=["doc_id", "n_tokens", "nodes", "encoded_chars"],
            )

    kind = trees.schema["doc_id"].dataType.simpleString()
    joined = edited.where("text is not null and edits is not null").join(trees.select("doc_id", "nodes"), "doc_id")
    return joined.select("doc_id", "text", "edits", "nodes").mapInArrow(
        update, f"doc_id {kind}, n_tokens long, nodes binary, encoded_chars long"
    )
