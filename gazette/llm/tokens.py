"""Token ids of whole texts, for tasks that read Arrow batches."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4  # ids are kept as little-endian unsigned 32-bit integers

# Words kept with their ids in each Python worker, about 200 bytes each.
# Later words are encoded again whenever they occur; no result depends on it.
KEPT_WORDS = 600_000

# A full stop or comma that ends a word: always a token boundary after a letter.
_CLOSING = re.compile(rb"[.,](?<=[a-z][.,])(?=\s)")

# Texts that show whether a tokenizer treats each word alone and ignores case.
_PROBES = ["in the end. of it, all", "Don't  stop\n\tat 42 is-it", "é à\r\nß ÀB"]


def load_tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level BPE in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to packed ids, remembering the ids of words seen before.

    A tokenizer that drops white space and never joins two words gives the same
    ids word by word as for the whole text, so most words cost one lookup. The
    encoder checks that on probe texts and encodes whole texts otherwise.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core a task
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words: dict[bytes, bytes] = {}
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = all(
            self._plain(p) == b"".join(self._plain(w.lower()) for w in p.split()) for p in _PROBES
        )

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _new_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words not seen before; plain ASCII words skip the normalizer."""
        found, rest = {}, []
        model = self.tokenizer.model
        for w in words:
            if w.isalpha():  # ASCII letters only, as bytes
                found[w] = array("I", [t.id for t in model.tokenize(w.decode())]).tobytes()
            else:
                rest.append(w)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        for w, e in zip(rest, encoded):
            found[w] = array("I", e.ids).tobytes()
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each UTF-8 text, without special tokens added."""
        if not self.by_word:
            return [self._plain(t.decode()) for t in texts]
        split = []
        for t in texts:
            lower = t.lower()
            whole = any(s in lower for s in self.specials)  # the tokenizer looks for these before lower-casing
            split.append(None if whole else _CLOSING.sub(rb" \g<0>", lower).split())
        found = self._new_words(list(set().union(*(s for s in split if s)).difference(self.words)))
        self.words.update(found)
        ids = self.words.__getitem__
        packed = [
            self._plain(t.decode()) if s is None else b"".join(map(ids, s)) for t, s in zip(texts, split)
        ]
        if len(self.words) > KEPT_WORDS:
            for word in found:
                del self.words[word]
        return packed


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = hashlib.blake2b(tokenizer_json.encode(), digest_size=16).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]


def text_slices(batch: pa.RecordBatch, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text (column ``text``).

    Bounds what a task holds beside the batch; one longer text is a run of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
