"""Near duplicates, benchmark leaks and pseudonyms on small texts made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from streetflow.llm import benchmark_leaks, near_duplicates, pseudonyms
from streetflow.llm.components import connected_components


def groups_by_brute_force(prints, most):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= most:
                root[find(a)] = find(b)
    return {frozenset(q for q in prints if find(q) == find(p)) for p in prints}


@pytest.mark.parametrize("most", [1, 2, 3])
@pytest.mark.parametrize("bucket", [2, 16])
def test_links_connect_what_brute_force_connects(spark, most, bucket):
    rng = random.Random(most)
    signed = lambda v: v - 2 ** 64 if v >> 63 else v
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {signed(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))) for c in centres for _ in range(12)}
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = near_duplicates.similar_fingerprints(rows, most, bucket)
    root = {r["node"]: r["root"] for r in connected_components(links).collect()}
    found = {}
    for p in prints:
        found.setdefault(root.get(p, p), set()).add(p)
    assert {frozenset(g) for g in found.values()} == groups_by_brute_force(prints, most)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {**{i: 0 for i in range(1, 201)}, 501: 500}
    assert connected_components(links.limit(0)).count() == 0


def test_thresholds_have_the_least_cost():
    assert near_duplicates.allot_thresholds([[5, 6, 7], [1, 2, 30], [9, 99, 999]], 0) == [0, 1, -1]


def test_one_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten " * 30
    rows = [(3, text, 1), (2, text.upper(), 1), (9, text + "more", 1), (4, None, 1), (5, "", 1), (6, "alone here", 1),
            (6, "alone here", 1), (None, "no id at all", 1), (None, "no id at all", 1), (None, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    found = {(r["id"], r["component"]) for r in near_duplicates.duplicate_groups(docs).collect()}
    assert {(3, 2), (2, 2), (4, 4), (5, 4), (6, 6), (None, None), (None, 2)} <= found
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect() if r["doc_id"] != 9) == [0, 2, 4, 6]
    assert near_duplicates.keep_one_of_each(spark, docs.limit(0), "").count() == 0


QUESTION = ("If Alice buys 12 apples for 3 dollars each and sells 12 pears to Bob, how much money does Alice have left "
            "over at the end")


def test_leaks_with_changed_parameters(spark):
    changed = QUESTION.replace("Alice", "Carol").replace("12", "15").replace("Bob", "Dave")
    rows = [(1, f"some words {QUESTION} more words", 0), (2, f"x {changed} y", 0), (3, changed.replace("15 pears", "16 pears"), 0),
            (4, None, 0), (5, "", 0), (6, "nothing of it " * 20_000, 0), (2, f"x {changed} y", 0), (None, QUESTION, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int")
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (1, QUESTION)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert {(r["id"], r["item_id"], r["exact"]) for r in found} == {(1, 1, True), (2, 1, False), (None, 1, True)}
    assert len(found) == 3
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0
    assert benchmark_leaks.find_leaks(docs.limit(0), items).count() == 0


def test_different_texts_with_one_id_are_judged_apart(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    others = ["a clean text about rivers and hills", "quite other words on ships, harbours, storms"]
    docs = spark.createDataFrame([(None, QUESTION), *[(i, t) for i in (None, 5) for t in others]], "doc_id long, text string")
    clean = benchmark_leaks.drop_leaks(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted(others * 2)
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(0, QUESTION), *[(5, t) for t in others]])


def leaks(spark, text, question):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    return [(r["cover"], r["exact"]) for r in benchmark_leaks.find_leaks(docs, items).collect()]


def test_values_after_the_copied_part_do_not_matter(spark):
    question = ("when Tom walks to the market he buys some bread and then he goes on to the old harbour where "
                "his friend waits for him until Tom has eaten all of it")
    copied = " ".join(question.split()[:22])
    found = leaks(spark, f"{copied} a stranger and they both talk Greek Latin Dutch Welsh Irish Czech", question)
    assert len(found) == 1 and found[0][0] < 1 and found[0][1]


def test_values_with_another_number_of_words(spark):
    question = ("a train leaves Boston with 12 people on board and after 7 hours it has met so many others that "
                "nobody can say how many of them will reach the last stop")
    changed = question.replace("Boston", "New York").replace("12", "1,250").replace("7", "3.5")
    found = leaks(spark, f"so {changed.replace('on board and', 'on board, and then')} or not", question)
    assert len(found) == 1 and found[0][0] > 0.6 and not found[0][1]


# Invented personal data in its usual formats, with check digits that fit.
PERSONAL = ["4465 7583 8288 9437", "+1 (743) 555-3824", "29.02.1984", "2001-12-31", "227.5.221.1", "123-45-6789",
            "DE89 3704 0044 0532 0130 00", "a.person19@mail5.example.com"]
PLAIN = ["4465 7583 8288 9438", "31.02.1984", "300.1.1.1", "000-12-3456", "room 12, 3.5 metres"]


def test_pseudonyms_keep_format_and_links(spark):
    rows = [(i, f"before {p} after {p}", 7) for i, p in enumerate(PERSONAL + PLAIN)] + [(98, None, 7), (99, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, l int")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, "k", count_col="n").collect()}
    for i, value in enumerate(PERSONAL):
        new = re.fullmatch("before (.*) after (.*)", found[i]["text"])
        assert new[1] == new[2] != value and found[i]["n"] == 2
        if "@" not in value:
            assert re.sub(r"\d+", "0", new[1]) == re.sub(r"\d+", "0", value)
    again = [(i, found[i]["text"], 7) for i in range(len(PERSONAL))]
    valid = pseudonyms.pseudonymise(spark.createDataFrame(again, docs.schema), "k", count_col="n")
    assert {r["n"] for r in valid.collect()} == {2}
    assert all(found[i]["text"] == t for i, t, _ in rows[len(PERSONAL):])


# Invented too: (text before, the personal data, text after).
BESIDE = [("", "4111 1111 1111 1111", " 12/27"), ("", "4111 1111 1111 1111", " 123"), ("order 12 ", "4111-1111-1111-1111", ""),
          ("", "3782 822463 10005", " 1234"), ("paid ", "4111111111111111", " 12.50"), ("", "720-12-3456", ""),
          ("", "GB29 NWBK 6016 1331 9268 19", " IS MINE"), ("", "NL91ABNA0417164300", ""),
          ("", "FR14 2004 1010 0505 0001 3M02 606", ""), ("", "BE68 5390 0754 7034", " 1234 PAID"), ("", "1980-02-03", "T10:00:00Z"),
          ("+49", " 30 12345678", ""), ("+44", " 20 7946 0958", ""), ("+33", "123456789", ""), ("password=", "AB12CDEF", "")]


def test_pseudonyms_of_values_beside_others_and_in_other_layouts(spark):
    docs = spark.createDataFrame([(i, "".join(parts)) for i, parts in enumerate(BESIDE)], "doc_id int, text string")
    once = pseudonyms.pseudonymise(docs, "k", count_col="n")
    found = {r["doc_id"]: r for r in once.collect()}
    for i, (before, value, after) in enumerate(BESIDE):
        text = found[i]["text"]
        assert text.startswith(before) and text.endswith(after) and found[i]["n"] == 1, text
        new = text[len(before):len(text) - len(after)]
        assert new != value and len(new) == len(value)
        assert before == "password=" or re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value)
    # A pseudonym passes its format's check, so it is found again.
    assert {r["n"] for r in pseudonyms.pseudonymise(once.drop("n"), "k", count_col="n").collect()} == {1}


def test_two_cards_in_a_row_are_both_found(spark):
    pair = "3782 822463 10005 4111 1111 1111 1111"
    text = pseudonyms.pseudonymise(spark.createDataFrame([(pair,)], "text string"), "k").first()["text"]
    assert text[:17] != pair[:17] and text[18:] != pair[18:] and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", pair)


def test_social_numbers_stay_in_valid_areas(spark):
    numbers = spark.range(1, 900).where("id != 666").select(F.format_string("%03d-12-3456", "id").alias("text"))
    changed = [r["text"] for r in pseudonyms.pseudonymise(numbers, "k").collect()]
    areas = {int(t[:3]) for t in changed}
    assert len(set(changed)) == 898 and areas <= set(range(1, 900)) - {666} and max(areas) > 666


def test_digits_are_permuted_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    changed = digits.select(pseudonyms.permute_digits(F.col("d"), F.lit("k"), "test").alias("d"))
    assert changed.distinct().count() == 1000 and changed.intersect(digits).count() == 1000


def test_short_and_title_case_questions_are_found(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Which Planet In The Solar System Has The Most Moons Today?"),
                                   (3, "Why not?"), (4, None), (5, "?!")], "item_id long, text string")
    texts = ["So we asked: what is the capital of France? Nobody knew.", "what is the capital of Spain",
             "quiz: which planet in the Solar System has the most moons today? Easy", "And why not? It is late.", "why NOT", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert {(r["id"], r["item_id"], r["first_word"], r["exact"]) for r in found} == {(0, 1, 3, True), (2, 2, 1, True), (4, 3, 0, True)}


def test_an_address_with_very_many_parts_passes(spark):
    text = "made up for the test: me@x" + ".a" * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pseudonyms.pseudonymise(docs, "k").first()["text"] != text


def test_the_pipeline_takes_its_key_from_the_settings(spark):
    docs = spark.createDataFrame([(1, "born 1980-02-03")], "doc_id long, text string")
    hidden = lambda: pseudonyms.hide_personal_data(spark, docs, "").first()["text"]
    spark.conf.set(pseudonyms.KEY_SETTING, "one")
    first, again = hidden(), hidden()
    assert first == again == pseudonyms.pseudonymise(docs, "one").first()["text"]
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert pseudonyms.secret_key(spark) != pseudonyms.secret_key(spark)
