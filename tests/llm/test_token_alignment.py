"""Alignment of two tokenizers against a comparison of all byte ranges."""

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gazette.llm.token_alignment import TokenPairs, align_tokens, byte_tokens, load_piece_model, piece_tokens
from gazette.llm.tokens import load_tokenizer_json
from tests.llm.samples import ROWS, documents, no_documents

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = ["a  b", " a", "a ", "a\n \nb", "a \n\n b", "\xa0 \xa0 x \xa0 \xa0", "tab\t tab", "▁x y", "<s> </s> <0x41>", "x ▁ y", "😀 日本語 ½", "\x00 \x85 \x1c"]


def _ranges(tokens, ids):
    ends, at = [], 0
    for i in ids:
        ends.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return ends


def _expected(texts):
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_proto=load_piece_model())
    first.encode_special_tokens = True
    tokens = byte_tokens(first), piece_tokens(second)
    found, counts = [], Counter()
    for text in texts:
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if not text or any(b"".join(t[i] for i in x) != b" " + text.encode() for t, x in zip(tokens, ids)):
            found.append(None)
            continue
        a, b = (_ranges(t, i) for t, i in zip(tokens, ids))
        links, k = [], 0
        for start, end, i in a:
            while b[k][1] <= start:
                k += 1
            links += [(i, j) for low, high, j in b[k : k + end - start] if low < end and high > start]
        groups, at = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for low, high, i in side if at <= low and high <= end) for side in (a, b)))
            at = end
        counts.update(links)
        found.append((len(a), len(b), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (*f[:2], f[3].count("|"), len(f[2]), sum(counts[x] == most[x[1]] for x in f[2]), sum(counts[x] for x in f[2]), f[3])
        if f else (0, 0, 0, 0, 0, 0, "")
        for f in found
    ]


def test_alignment_equals_comparison_of_ranges(spark):
    rows = [(r[0], r[1][:3_000] if r[1] else r[1]) for r in ROWS] + [(100 + i, t) for i, t in enumerate(TEXTS)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(i, *e) for (i, _), e in zip(rows, _expected([t for _, t in rows]))]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_extra_columns_and_empty_tables(spark):
    assert align_tokens(documents(spark)).count() == len(ROWS)
    assert align_tokens(no_documents(spark)).count() == 0


def test_recurring_windows_are_aligned_once():
    pairs = TokenPairs(load_tokenizer_json(BYTE_LEVEL), load_piece_model())
    (one, two, three) = pairs.cut(["stone houses", "houses houses  stone", "stone"])
    assert one[::-1] == [two[0], three[0]] and two[0] == two[1]
    assert len(pairs.windows.texts) == len(set(one + two))
