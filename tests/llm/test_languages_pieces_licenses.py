"""Language identification, piece encoding and licence scan on small texts made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from streetflow.llm import language_codes, license_scan, piece_tokens

LETTERS = {"aa": "abcde ", "bb": "fghij ", "cc": "klmno ", "dd": "pqrst "}


def made_up_text(lang, n, rng):
    return "".join(rng.choice(LETTERS[lang]) for _ in range(n))


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 20):
        code = language_codes.codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(lang, 200, rng), lang, 1) for i, lang in enumerate(list(LETTERS) * 20)]
    odd = [(900, None, "aa", 1), (901, "", None, 1), (902, "12 %% 3", "bb", 1), (903, "abcde " * 50_000, None, 1),
           (None, "fghij fghij", None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    model = language_codes.fit_language_model(docs.where("doc_id < 60"))
    found = {r["doc_id"]: r["language"]["lang_pred"] for r in language_codes.predict_language(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows)
    assert [found[i] for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "bb"]
    kept = language_codes.drop_undetermined(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(rows) + 2


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = language_codes.fit_language_model(docs)
    assert language_codes.predict_language(docs, model).first()["language"]["lang_pred"] == "und"
    assert language_codes.predict_language(docs.limit(0), model).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return piece_tokens.PieceVocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def best_score(vocabulary, text, unknown):
    """The score of the best split, by plain dynamic programming over the whole text."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[s] + vocabulary.scores[vocabulary.ids[text[s:end]]]
                   for s in range(max(0, end - vocabulary.longest), end) if text[s:end] in vocabulary.ids]
        best.append(max(options + ([] if text[end - 1] in vocabulary.ids else [best[end - 1] + unknown])))
    return best[-1]


def test_stream_finds_the_best_split(vocabulary):
    encoder, rng = piece_tokens.PieceEncoder(vocabulary), random.Random(2)
    for n in (1, 7, 60, 900):
        text = "".join(rng.choice(["th", "e", "in", "g", "▁", "a", "tion", "Ж"]) for _ in range(n))
        parts = list(encoder.stream(text))
        ids = [i for part in parts for i in part]
        assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best_score(vocabulary, text, encoder.unknown_score))
    assert len(parts) > 1


def test_ids_match_the_sentencepiece_library(vocabulary):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor()
    library.LoadFromSerializedProto(model.SerializeToString())
    encoder = piece_tokens.PieceEncoder(vocabulary)
    for text in ("The quick brown fox, 42 times!", "  two  spaces \n and\ttabs ", "naïve café 漢字 🙂", "a", ""):
        assert encoder.encode(text) == library.encode(text)


def test_pieces_round_trip_of_odd_texts(spark, vocabulary):
    texts = [None, "", " ", "\n\n  x ", "🙂 漢字 \x00", "word" * 40_000, "the same", "the same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = piece_tokens.encode_pieces(docs, vocabulary)
    flat = encoded.select("doc_id", "text", F.col("pieces.ids").alias("ids"), "pieces.exact")
    for row in piece_tokens.decode_pieces(flat, vocabulary).collect():
        assert row["decoded"] == row["text"] and row["exact"] in (True, None)
    assert piece_tokens.encode_pieces(docs.limit(0), vocabulary).count() == 0


def test_longest_runs_equal_brute_force():
    scanner, rng = license_scan.LicenseScanner(), random.Random(1)
    known = lambda ws: any(n[i:i + len(ws)] == ws for n in scanner.notices for i in range(len(n)))
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 4)):
            notice = rng.choice(scanner.notices)
            at = rng.randrange(len(notice))
            words += notice[at:at + rng.randint(1, 7)]
        longest = [max(n for n in range(e + 1) if n == 0 or known(words[e - n:e])) for e in range(1, len(words) + 1)]
        expected = [(e + 1, n) for e, n in enumerate(longest)
                    if n >= 4 and (e + 1 == len(words) or longest[e + 1] != n + 1)]
        assert [(end, n) for end, n, _ in scanner.runs(words)] == expected


def test_license_phrases_and_notices(spark):
    from streetflow.llm.license_texts import MIT

    texts = ["An MIT license, an Apache-License and the mit LICENSE again", "x " * 30_000 + MIT.replace("copy", "duplicate"),
             None, "", "mit", "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    found = [r["license"] for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert (found[0]["n_words"], found[0]["n_base"], found[0]["first_word"], found[0]["last_word"]) == (11, 3, 1, 8)
    assert found[0]["base_labels"] == "apache,mit"
    assert (found[1]["labels"], found[1]["n_base"], found[1]["first_word"]) == ("mit-text", 0, None)
    assert 0.6 <= found[1]["score"] < 1
    assert all((f["n_base"], f["labels"], f["score"]) == (0, "", 0.0) for f in found[2:5])
    assert found[5]["labels"] == "cc-by,cc-by-nc-4.0"


def test_texts_stay_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language_codes.drop_undetermined(spark, docs, "").collect()] == [1]


def test_texts_far_from_every_language_are_dropped(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([
        ("the cat sat on the mat and the dog lay by the door", "en"), ("the house by the river has a red door", "en"),
        ("der hund und die katze liegen auf dem teppich", "de"), ("das haus an dem fluss hat eine rote tuer", "de")])]
    docs = spark.createDataFrame([*rows, (9, "zqxj vvkq xxzw qqjz", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in language_codes.drop_undetermined(spark, docs, "").collect()} == {0, 1, 2, 3}
    # Only a bounded model leaves a text with letters without a language.
    model = language_codes.fit_language_model(docs)
    assert model.predict("Привет мир")[0] in ("en", "de") and model.predict("12 !")[0] == "und"


def test_ids_of_ordinary_texts_are_committed_early(vocabulary):
    encoder, words = piece_tokens.PieceEncoder(vocabulary), ["The", "committee", "met", "on", "Tuesday,", "naïve", "x" * 700]
    text = " ".join(random.Random(3).choices(words, weights=[9, 9, 9, 9, 9, 9, 1], k=900))
    parts = list(encoder.commits(text))
    whole = list(encoder.stream("▁" + text.replace(" ", "▁")))
    assert [i for p in parts for i in p] == [i for p in whole for i in p]
    assert len(parts) > 8 and max(map(len, parts)) < 1500


@pytest.mark.parametrize("text, labels", [
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version. This "
     "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY", "gpl,gpl-2.0"),
    ("Licensed under CC BY-SA 4.0", "cc-by,cc-by-sa-4.0"), ("Licensed under CC BY 4.0", "cc-by,cc-by-4.0"),
    ("Licensed under CC BY-XY 4.0", "cc-by"), ("Licensed under the Apache License, Version 1.1", "apache"),
    ("Licensed under the Apache License, Version 2.0", "apache,apache-2.0"),
    ("This work is licensed under a Creative Commons Attribution-Other 4.0 International License.", "")])
def test_versions_and_variants_of_licences(text, labels):
    assert license_scan.LicenseScanner().scan(text)["labels"] == labels
