"""Quality rules, languages, pseudonyms, token counts, mixing, search and the pipeline."""

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gazette.llm import langid, mixing, pseudonyms, quality, queries, token_counts, tokens, top_k
from tests.conftest import data_root
from tests.llm.samples import ROWS, documents, no_documents, prose


def test_quality_counts(spark):
    repeated = " ".join(["one two three four five six seven eight nine"] * 2) + "\nrow\nrow\n#$ x"
    df = spark.createDataFrame([(repeated,), (None,), ("",)], "text string")
    rows = quality.apply_rules(df).collect()
    counts = rows[0]["measures"]
    assert (counts["n_words"], counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == (22, 2, 1, 18)
    assert [r["measures"]["n_words"] for r in rows[1:]] == [0, 0] and not rows[1]["passed"]
    judged = {r["doc_id"]: r["passed"] for r in quality.apply_rules(documents(spark)).collect()}
    assert judged[1] and not judged[10] and not judged[2]
    assert quality.apply_rules(no_documents(spark)).count() == 0


def test_quality_runs_without_python(spark):
    plan = quality.apply_rules(documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_language_accuracy_on_held_out_documents(spark):
    root = data_root("sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, root).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(spark):
    samples = langid.learn_dictionaries(documents(spark))
    assert set(samples) == {"en"}
    found = {r["doc_id"]: r for r in langid.identify_languages(documents(spark), samples).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 11)] == ["en", "und", "und", "und", "und"]
    unlearned = langid.identify_languages(documents(spark), langid.learn_dictionaries(no_documents(spark)))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}


def test_copies_take_no_place_in_a_language_sample(spark):
    texts = [prose(i, 30) for i in range(6)]
    df = spark.createDataFrame([(t, "en") for t in texts for _ in range(6)], "text string, lang string")
    sample = langid.learn_dictionaries(df, sample_texts=6)["en"].decode()
    assert all(langid.normalize(t) in sample for t in texts)


# Values of each kind, made up for the test.
PRIVATE = "pay 4111 1111 1111 1111 or 4111-1111-1111-1111, call +1 (612) 555-4887, 10.0.0.255, born 1987-02-28, ann.lee@mail.example"
PLAIN = "4111 1111 1111 1112 and 2021-02-30 and 300.1.1.1 and version 2.0.1"


def test_pseudonyms_keep_format_and_links(spark):
    df = spark.createDataFrame([(1, PRIVATE), (2, PRIVATE), (3, PLAIN), (4, None), (5, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymize(df, b"key").collect()}
    new = rows[1]["text"]
    assert new == rows[2]["text"] != PRIVATE
    shape = lambda t: re.sub("[a-z]", "a", re.sub(r"\d", "9", re.sub(r"\d+\.\d+\.\d+\.\d+", "ip", t)))
    assert shape(new) == shape(PRIVATE)
    assert [x["kind"] for x in rows[1]["replaced"]] == ["card", "card", "phone", "address", "date", "email"]
    card = re.sub(r"\D", "", rows[1]["replaced"][0]["replacement"])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert card == re.sub(r"\D", "", rows[1]["replaced"][1]["replacement"])
    assert (rows[3]["text"], rows[4]["text"], rows[5]["text"]) == (PLAIN, None, "")
    assert pseudonyms.pseudonymize(documents(spark), b"key").count() == len(ROWS)
    assert pseudonyms.pseudonymize(no_documents(spark), b"key").count() == 0


def _replaced(text):
    return pseudonyms.replace_spans(text, pseudonyms.find_personal_data(text, pseudonyms.Feistel(b"key")))


# All numbers, addresses and secrets here are made up for the test.
@pytest.mark.parametrize("text,kept", [
    ("order 2 4111 1111 1111 1111", "order 2 4"),
    ("seats 12 34 4111 1111 1111 1111 then", "seats 12 34 4"),
    ("IBAN DE89 3704 0044 0532 0130 00 is", "IBAN DE"),
    ("call 06 12 34 56 78 now", "call 06 "),
    ("Tel 030 1234567 in Berlin", "Tel 03"),
    ("movil 612 34 56 78 hoy", "movil 61"),
    ("call 4155550123 now", "call "),
    ("born 5/3/1999 there", "born "),
    ("born 5.3.1999 there", "born "),
    ("host 2001:db8::8a2e:370:7334 up", "host "),
    ("password: p@ss!word99secret", "password: "),
    ("password=correcthorse", "password="),
])
def test_personal_data_in_many_formats(text, kept):
    net = pseudonyms.Feistel(b"key")
    ((start, length, _, new),) = pseudonyms.find_personal_data(text, net)
    changed = pseudonyms.replace_spans(text, [(start, length, "", new)])
    assert changed.startswith(kept) and text[start : start + length] != new
    assert changed.endswith(text[start + length :])
    # What comes out has the format that went in.
    assert "secret" in text or "password" in text or pseudonyms.find_personal_data(changed, net)


@pytest.mark.parametrize("text", [
    "The secret: everyone knows", "token: well-known words", "at 12:30:45 in 1999", "std::vector and a::b", "612 345 678 people",
    "DE88 3704 0044 0532 0130 00", "31/31/1999", "version 1.2.3", "1700000000 seconds", "4111 1111 1111 1112",
])
def test_prose_and_other_numbers_stay(text):
    assert not pseudonyms.find_personal_data(text, pseudonyms.Feistel(b"key"))


def test_long_secrets_are_replaced_to_their_end():
    # Secrets made up for the test.
    secret = "".join(random.Random(5).choices("abcdefghijkmnopqrstuvwxyzABCDEFGH0123456789", k=700))
    for name in ("token=", "client_secret=", "DB_PASSWORD="):
        new = _replaced(f"{name}{secret} end")
        assert new.startswith(name) and new.endswith(" end") and len(new) == len(name) + 704
        same = [a == b for a, b in zip(new[len(name) :], secret)]
        assert all(sum(same[i : i + 35]) < 15 for i in range(0, 700, 35))


@pytest.mark.parametrize("after", [" 123", "-123", " 12/27", " 12/27/2027", " 1 2 3"])
def test_cards_are_replaced_before_other_digits(after):
    card = "4111 1111 1111 1111"  # a test number that no one holds
    new = _replaced(card + after)
    assert new[:19] != card and pseudonyms.luhn_digit(re.sub(r"\D", "", new[:18])) == new[18]
    assert len(new) == len(card + after)


def test_dates_with_slashes_in_either_order():
    days = [f"{d:02}/{m:02}/{y}" for y in (1999, 2000) for m in range(1, 13) for d in range(1, 29)]
    new = [_replaced(d) for d in days]
    assert len(set(new)) == len(days) and sum(a == b for a, b in zip(new, days)) < 3
    assert all((a[:2] > "12") == (b[:2] > "12") for a, b in zip(new, days))
    assert _replaced("31/02/1999") == "31/02/1999"


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_permutations_are_one_to_one(size):
    net = pseudonyms.Feistel(b"key")
    assert sorted(net.permute(i, size, "test") for i in range(size)) == list(range(size))


def test_counts_follow_random_edits():
    encoder, draw = tokens.TextEncoder(tokens.load_tokenizer_json()), random.Random(1)
    for seed in range(40):
        text = prose(seed, draw.randrange(0, 900))
        leaves = token_counts.cut_leaves(text, 64)
        tree = token_counts.CountTree.build([len(x) for x in leaves], token_counts.count_tokens(encoder, leaves))
        for _ in range(3):
            places = sorted(draw.sample(range(len(text) + 1), min(6, len(text) // 2 * 2)))
            edits = [(a, b - a, draw.choice(["", " ", "new words", "x", "."])) for a, b in zip(places[::2], places[1::2])]
            text, _ = token_counts.apply_edits(tree, text, edits, encoder)
            assert tree.tokens == token_counts.count_tokens(encoder, [text])[0]
            assert tree.nodes[1, 0] == len(text)


def test_count_trees_of_odd_rows(spark):
    trees = token_counts.build_count_trees(documents(spark), tokens.load_tokenizer_json())
    counts = {r["doc_id"]: r["n_tokens"] for r in trees.collect()}
    assert counts[2] == counts[3] == counts[4] == 0 < counts[7] and len(counts) == 12
    assert token_counts.build_count_trees(no_documents(spark), tokens.load_tokenizer_json()).count() == 0


def test_weights_meet_entropy_and_repetition(spark):
    totals = spark.createDataFrame([("a", 8_000), ("b", 1_000), ("c", 1_000)], "source string, tokens long")
    weights = [r["weight"] for r in mixing.temperature_weights(totals, target_entropy=1.0).collect()]
    assert math.isclose(-sum(w * math.log(w) for w in weights), 1.0, abs_tol=1e-4)
    rows = mixing.temperature_weights(totals, max_repeats=2.0).collect()
    used = [r["weight"] / r["share"] for r in rows]
    assert math.isclose(max(used) / min(used), 2.0, rel_tol=1e-4)


def test_mix_repeats_small_sources_and_keeps_all(spark):
    rows = [(i, prose(i, 20), "big" if i % 5 else "small") for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(df, max_repeats=2.0).collect()
    assert {r["doc_id"] for r in used} == set(range(500))
    count = {s: sum(r["source"] == s for r in used) for s in ("big", "small")}
    assert count["big"] == 400 and abs(count["small"] - 200) <= 6
    early = [r for r in used if r["position"] < 0.5]
    assert abs(sum(r["source"] == "small" for r in early) / len(early) - 1 / 3) < 0.08
    half = mixing.mix_sources(df, max_repeats=2.0, budget=5_000).agg(F.sum(mixing.word_count())).first()[0]
    assert abs(half - 5_000) < 250
    assert {r["doc_id"] for r in mixing.mix_sources(documents(spark)).collect()} == {r[0] for r in ROWS}
    assert mixing.mix_sources(no_documents(spark)).count() == 0


def test_top_k_equals_full_search(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 7)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 50)
    x = np.random.default_rng(2).integers(-3, 4, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [1, None, 2, 3, 4, 5]), (None, [1] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = top_k.exact_top_k(df, F.col("vec_id") % 20 == 0, 9).collect()
    expected = set()
    for i in range(0, 300, 20):
        best = sorted((-int(x[i] @ x[j]), j) for j in range(300) if j != i)[:9]
        expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert top_k.exact_top_k(df.where("vec_id = 0"), F.lit(True)).count() == 0
    assert top_k.exact_top_k(df.where("false"), F.lit(True)).count() == 0


def test_pipeline_stages(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.001"), "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, ""), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() > 100
    columns = docs.columns
    odd = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    for table in (odd, odd.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.store(stage(spark, table.select(*columns), ""), "test")
    assert table.count() == 0


def test_pipeline_keeps_columns_of_any_name(spark):
    odd = ["doc", "print", "score", "position", "a.b", "run", "further_6", "component_id"]
    table = documents(spark).select("doc_id", "text", "lang", "source", *(F.concat(F.lit(f"{c}-"), "doc_id").alias(c) for c in odd))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.store(stage(spark, table, ""), "test")
        rows = table.collect()
        assert table.columns == ["doc_id", "text", "lang", "source", *odd] and rows, name
        assert all(list(r)[4:] == [f"{c}-{r['doc_id']}" for c in odd] for r in rows), name
    assert corpus_pipeline.STAGES[-1][1](spark, table, "").count() > 0


def test_texts_without_letters_have_no_language():
    model = langid.LanguageModel({"en": b"the river and the stone", "fr": b"la pierre et le fleuve"})
    assert [model.identify(t)[0] for t in ("\u00bd \u00b2 \u2460", "12 _ !", "\u0301", "x\u00bd")][:3] == ["und"] * 3
    assert model.identify("the stone")[0] == "en"
