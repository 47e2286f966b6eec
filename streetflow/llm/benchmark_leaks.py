"""Finds benchmark questions in training texts, also with changed parameters.

Numbers, capitalised names and units become typed placeholders.  Windows of
such words are hashed, and windows of texts and questions are joined on their
hashes.  Matches that keep their distance line up as one passage; it counts if
it covers enough of the question and each of the question's values is always
replaced by the same value.  Questions that are too short, or have hardly a word
that isn't a placeholder, are looked for word by word instead.  Everything is
built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetflow.functions.sizing import broadcast_if_small
from streetflow.llm.store import kept, read_table

NUMBER, NAME, UNIT = 1, 2, 3
# Units of length, weight, volume, time, speed, money and share, as separate words.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ml l litre "
         "litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
         "year years kmh mph dollar dollars cent cents euro euros usd eur percent").split()
# Code points of capital letters: Latin, Greek, Cyrillic.
CAPITALS = ((0x41, 0x5A), (0xC0, 0xDE), (0x391, 0x3A9), (0x400, 0x42F))
WINDOW = 8
# Passages whose places differ by at most so many words are one passage with words put in or left out.
DRIFT = 4
# Questions with fewer words count only where they are the whole text.
SHORTEST = 4
_LETTER = r"[\w&&[^_]]"
_CAPITAL = "[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in CAPITALS) + r"&&\p{L}]"
WORD = (rf"(?U){_CAPITAL}{_LETTER}*+(?:\s++{_CAPITAL}{_LETTER}*+)*+"
        rf"|[0-9]++(?:[.,:/'’][0-9]++)*+{_LETTER}*+|{_LETTER}++")


def words(text: Column) -> Column:
    """The words of a text; a number with its separators is one, and so are capitalised words in a row."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def code(word: Column) -> Column:
    """The placeholder of a number, capitalised name or unit; the hash of any other word."""
    first = F.ascii(word)
    capital = F.lit(False)
    for low, high in CAPITALS:
        capital = capital | first.between(low, high)
    return (F.when(first.between(48, 57), F.lit(NUMBER)).when(capital, F.lit(NAME))
            .when(word.isin(UNITS), F.lit(UNIT)).otherwise(F.xxhash64(word)))


def is_slot(code_: Column) -> Column:
    return code_.isin(NUMBER, NAME, UNIT)


def windows(rows: DataFrame, text_col: str, window: int) -> DataFrame:
    """One row for each window of ``window`` words (a power of two): its first word's number and its hash.

    Hashes of neighbouring words are paired, then those of neighbouring pairs,
    and so on.  A text with fewer words has one row with nulls.
    """
    others = [c for c in rows.columns if c != text_col]
    hashed = rows.select(*others, F.transform(words(F.col(text_col)), code).alias("__h"))
    step = 1
    while step < window:
        after = F.slice("__h", F.lit(step + 1), F.size("__h"))
        hashed = hashed.select(*others, F.zip_with("__h", after, lambda a, b: F.xxhash64(a, b)).alias("__h"))
        step *= 2
    whole = F.slice("__h", F.lit(1), F.greatest(F.size("__h") - window + 1, F.lit(0)))
    return hashed.select(*others, F.posexplode_outer(whole).alias("at", "hash"))


def plain_windows(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """One row for each run of ``size`` lower-cased words of ``text``, for each of ``sizes``: its place and hash."""
    others = [c for c in rows.columns if c != "text"]
    plain = rows.select(*others, F.regexp_extract_all(F.lower("text"), F.lit(rf"(?U){_LETTER}++"), F.lit(0)).alias("words"))

    def runs(size: int) -> Column:
        hashed = lambda at: F.struct(F.lit(size).alias("size"), F.size("words").alias("n_words"), at.alias("at"),
                                     F.xxhash64(F.array_join(F.slice("words", at + 1, size), " ")).alias("hash"))
        return F.when(F.size("words") >= size, F.transform(F.sequence(F.lit(0), F.size("words") - size), hashed))

    return plain.select(*others, F.explode(F.flatten(F.array_compact(F.array(*map(runs, sizes))))).alias("run")).select(*others, "run.*")


def find_plain_copies(texts: DataFrame, items: DataFrame, window: int, min_cover: float) -> DataFrame:
    """Passages of ``texts`` (id, text, copy) that repeat ``items`` (item_id, text) in their own words, whatever their case.

    Questions of fewer than ``window`` words must be there whole.
    """
    n_words = F.size(F.regexp_extract_all(F.lower("text"), F.lit(rf"(?U){_LETTER}++"), F.lit(0)))
    items = kept(items.withColumn("own", F.least(n_words, F.lit(window))).where("own > 0"), "leaks")
    # At most one size for each number of words up to the window.
    sizes = sorted(r["own"] for r in items.select("own").distinct().collect())
    if not sizes:
        return texts.where("false").selectExpr("id", "copy", "NULL AS item_id", "0 AS first_word", "0D AS cover", "true AS exact")
    asked = plain_windows(items, sizes).where("size = own").select("item_id", "size", "hash", F.col("at").alias("item_at"), F.col("n_words").alias("asked"))
    met = plain_windows(texts, sizes).join(broadcast_if_small(asked), ["size", "hash"])
    met = met.where((F.col("asked") >= SHORTEST) | (F.col("asked") == F.col("n_words")))
    cover = F.countDistinct("item_at") / (F.first("asked") - F.first("size") + 1)
    return (met.groupBy("id", "copy", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).agg(cover.alias("cover"))
            .where(F.col("cover") >= min_cover).withColumn("exact", F.lit(True)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
               min_cover: float = 0.5) -> DataFrame:
    """(id, copy, item_id, first_word, cover, exact) for each passage of a text that repeats a benchmark question.

    ``cover`` is the share of the question's windows in the passage, at least
    ``min_cover``; ``exact`` tells passages with unchanged values.  Null texts and
    questions without words match nothing.  A question listed
    twice counts once.  ``copy`` is the text's hash: only rows that share id and text
    are judged together.
    """
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    # Windows with fewer than half their words outside placeholders say too little.
    codes = F.transform(words(F.col("text")), code)
    said = items.select("item_id", F.posexplode(F.transform(codes, lambda c: (~is_slot(c)).cast("int"))).alias("at", "said"))
    ahead = Window.partitionBy("item_id").orderBy("at").rowsBetween(0, window - 1)
    telling = said.select("item_id", "at", F.sum("said").over(ahead).alias("said")).where(F.col("said") >= window / 2)
    item_windows = kept(windows(items, "text", window).where("hash is not null")
                        .join(telling, ["item_id", "at"]).select("item_id", "at", "hash"), "leaks")
    sizes = item_windows.groupBy("item_id").agg(F.countDistinct("at").alias("size"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("copy"))
    met = windows(texts, "text", window).join(
        broadcast_if_small(item_windows.select("item_id", "hash", F.col("at").alias("item_at"))), "hash")
    pair = ["id", "copy", "item_id"]
    along = Window.partitionBy(*pair).orderBy("shift")
    apart = F.coalesce((F.col("shift") - F.lag("shift").over(along) > DRIFT).cast("int"), F.lit(0))
    # The parts of a passage, the one with most windows first.
    part = F.struct((-F.size("places")).alias("order"), "shift", "places")
    n_met = F.size(F.array_distinct(F.flatten("parts.places")))
    passages = (met.groupBy(*pair, (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(F.sort_array(F.collect_set("item_at")).alias("places"))
                .withColumn("apart", apart).withColumn("passage", F.sum("apart").over(along))
                .groupBy(*pair, "passage").agg(F.sort_array(F.collect_list(part)).alias("parts"))
                .join(broadcast_if_small(sizes), "item_id")
                .where(n_met >= min_cover * F.col("size"))
                .select(*pair, "parts", (n_met / F.col("size")).alias("cover")))
    passages = kept(passages, "leaks")
    same_text = F.col("id").eqNullSafe(F.col("__id")) & (F.col("copy") == F.col("__copy"))
    # Only texts with a passage are read again, for the values behind the placeholders.
    listed = texts.join(broadcast_if_small(passages.select(F.col("id").alias("__id"), F.col("copy").alias("__copy")).distinct()),
                        same_text, "left_semi")
    compared = (listed.select(F.col("id").alias("__id"), F.col("copy").alias("__copy"), words(F.col("text")).alias("words"))
                .join(broadcast_if_small(passages), same_text)
                .join(broadcast_if_small(items.select("item_id", words(F.col("text")).alias("item_words"),
                                                      codes.alias("slots"))), "item_id"))
    # Each value in the question's matched windows beside the value at its place in the text.
    covers = lambda part, i: F.exists(part["places"], lambda at: (at <= i) & (i < at + window))
    shift = lambda i: F.get(F.filter("parts", lambda part: covers(part, i)), F.lit(0))["shift"]
    plain = lambda word: F.regexp_replace(F.lower(word), r"\s+", " ")

    def value(asked: Column, found: Column) -> Column:
        """Both values; further capitalised words next to the same name do not change it."""
        longer = found.startswith(F.concat(asked, F.lit(" "))) | found.endswith(F.concat(F.lit(" "), asked))
        return F.struct(asked.alias("asked"), F.when(longer, asked).otherwise(found).alias("found"))

    places = F.filter(F.sequence(F.lit(0), F.size("slots") - 1), lambda i: is_slot(F.get("slots", i)) & shift(i).isNotNull())
    beside = F.transform(places, lambda i: value(plain(F.get("item_words", i)),
                                                 plain(F.get("words", (i + shift(i)).cast("int")))))
    slots = F.array_distinct(F.col("beside"))
    return (compared.withColumn("beside", beside)
            .where(F.size(slots) == F.size(F.array_distinct(F.col("beside.asked"))))
            .select("id", "copy", "item_id", F.get("parts", F.lit(0))["shift"].alias("first_word"), "cover",
                    F.forall("beside", lambda p: p["asked"] == p["found"]).alias("exact")).distinct()
            .unionByName(find_plain_copies(texts, items.join(sizes, "item_id", "left_anti"), window, min_cover)))


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark in all documents: none for a clean document."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("copy").withColumnRenamed("id", "doc_id")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark, with their columns as they were."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(F.col("id").alias("__leak"), "copy").distinct()
    same_text = F.col("doc_id").eqNullSafe(F.col("__leak")) & (F.xxhash64(docs["text"]) == leaks["copy"])
    return docs.join(broadcast_if_small(leaks), same_text, "left_anti")
