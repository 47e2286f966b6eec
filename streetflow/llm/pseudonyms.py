"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's own check (a card's check digit, a
calendar date, an address's ranges) are permuted with a key inside that format
by a Feistel network.  The result passes the same check, and equal values get
equal pseudonyms in every text, so records stay linked.  Everything is built
from SQL functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.llm.store import read_table

ROUNDS = 8
# The Spark setting that holds the key.
KEY_SETTING = "spark.streetflow.pseudonymKey"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# Length of an account number by country; other countries' numbers are found if they have only digits.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"\b(?=[A-Z]{2}\d{2})(?:"
        + "|".join(rf"(?:{names.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]){{{size - 4}}}\b" for size, names in IBAN_COUNTRIES.items())
        + r"|[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,3})?\b)")
# Three, three and four digits, or any layout of 8 to 15 digits after a plus sign.
PHONE = (r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
         r"|\+[1-9](?:[ .()/-]{0,3}\d){7,14}(?!\d))")
# Country codes are such that none starts another.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ISO_DATE = r"\b\d{4}-\d{2}-\d{2}(?=[Tt_]\d|\b)"
DATE = r"\b\d{2}([./])\d{2}\1\d{4}\b"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
# Groups of digits, 13 digits or more: cards and what stands next to them.
CARD = r"(?<![\d.-])(?=\d(?:[ -]?\d){12})\d++(?!\.\d)(?:[ -]\d++(?!\.\d))*+"
SECRET = r"\bAKIA[0-9A-Z]{16}\b|\b[0-9a-f]{32,64}\b|password=[^\s\"']+"
# Dates from 1900-01-01 on, for 270 * 270 days.
FIRST_DAY, DATE_SIDE = "1900-01-01", 270


def _draw(key: Column, purpose: str, step: int, value: Column, size: Column | int) -> Column:
    """A keyed number from 0 to below ``size`` that only ``value`` decides."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(f"{purpose}|{step}"), value.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(size).cast("long"))


def _named(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def feistel(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: Column,
            purpose: str, then: Callable[[Column, Column], Column]) -> Column:
    """Permute the pairs (left, right) below (left_size, right_size) and pass the result to ``then``."""
    pair = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def turn(step: int) -> Callable[[Column], Column]:
        def rounds(p: Column) -> Column:
            if step == ROUNDS:
                return then(p["l"], p["r"])
            if step % 2:
                l, r = p["l"], F.pmod(p["r"] + _draw(key, purpose, step, p["l"], right_size), F.lit(right_size).cast("long"))
            else:
                l, r = F.pmod(p["l"] + _draw(key, purpose, step, p["r"], left_size), F.lit(left_size).cast("long")), p["r"]
            return _named(F.struct(l.alias("l"), r.alias("r")), turn(step + 1))
        return rounds

    return _named(pair, turn(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permute_digits(digits: Column, key: Column, purpose: str) -> Column:
    """A string of 2 to 36 digits, permuted among those of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    return feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size - half), power(half),
                   power(size - half), key, purpose,
                   lambda l, r: F.concat(F.lpad(l.cast("string"), half, "0"), F.lpad(r.cast("string"), size - half, "0")))


def _laid_out(digits: Column, like: Column) -> Column:
    """``digits`` with the separators of ``like``."""
    def place(i: Column) -> Column:
        char = F.substring(like, i, F.lit(1))
        return F.when(char.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(like, F.lit(1), i))), F.lit(1))
                      ).otherwise(char)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(like)), place), "")


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes ``payload`` and it a valid card number."""
    digit = lambda i: F.substring(payload, -i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)).otherwise(digit(i))
    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), lambda sum_, i: sum_ + doubled(i))
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def _card(m: Column, key: Column) -> Column:
    def changed(digits: Column, like: Column) -> Column:
        payload = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return _laid_out(_named(payload, lambda p: F.concat(p, luhn_digit(p))), like)

    def cards(groups: Column) -> Column:
        """Replace, from left to right, the longest valid card that starts at each group and ends with one."""
        joined = lambda at, size: F.array_join(F.slice(groups, at, size), "")

        def step(state: Column, at: Column) -> Column:
            sizes = F.sequence(F.least(F.size(groups) - at + 1, F.lit(19)), F.lit(1), F.lit(-1))
            valid = lambda size: _named(_digits(joined(at, size)), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))
            # Only a number written digit by digit starts with a group of fewer than four.
            starts = (at >= state["next"]) & ((at == 1) | (F.length(_digits(F.get(groups, at - 1))) >= 4))
            size = F.when(starts, F.get(F.filter(sizes, valid), F.lit(0)))
            found = lambda n: F.when(n.isNull(), state).otherwise(F.struct(
                F.concat(state["text"], joined(state["next"], at - state["next"]),
                         _named(joined(at, n), lambda card: changed(_digits(card), card))).alias("text"),
                (at + n).alias("next")))
            return _named(size, found)

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step,
                           lambda end: F.concat(end["text"], joined(end["next"], F.size(groups))))
    return _named(F.regexp_extract_all(m, F.lit("[ -]?[0-9]+"), F.lit(0)), cards)


def _iban_check(country: Column, account: Column) -> Column:
    """The two check digits of an account number; letters count as 10 to 35."""
    def remainder(text: Column) -> Column:
        def add(rest: Column, i: Column) -> Column:
            char = F.ascii(F.substring(text, i, F.lit(1)))
            return F.when(char < 58, rest * 10 + char - 48).otherwise(rest * 100 + char - 55) % 97
        return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)
    return F.lpad((98 - _named(F.concat(account, country, F.lit("00")), remainder)).cast("string"), 2, "0")


def _iban(m: Column, key: Column) -> Column:
    """Permutes the account's digits; its letters, mostly the bank's code, stay."""
    def valid(packed: Column) -> Column:
        country, account = F.substring(packed, 1, 2), F.substring(packed, F.lit(5), F.length(packed) - 4)
        digits = permute_digits(_digits(account), key, "iban")
        changed = _named(_named(digits, lambda d: _laid_out(d, account)), lambda a: F.concat(_iban_check(country, a), a))
        return F.when(F.length(_digits(account)).between(2, 32) & (F.substring(packed, 3, 2) == _iban_check(country, account)),
                      _named(F.regexp_replace(changed, "[^0-9]", ""), lambda d: _laid_out(d, m))).otherwise(m)
    return _named(F.replace(m, F.lit(" "), F.lit("")), valid)


def _address(m: Column, key: Column) -> Column:
    def valid(part: Column) -> Column:
        octet = [F.element_at(part, i).cast("long") for i in range(1, 5)]
        shown = lambda l, r: F.concat_ws(".", *[x.cast("string") for v in (l, r) for x in (F.floor(v / 256), v % 256)])
        changed = feistel(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], 65536, 65536, key, "address", shown)
        return F.when(F.greatest(*octet) < 256, changed).otherwise(m)
    return _named(F.split(m, r"\."), valid)


def _social(m: Column, key: Column) -> Column:
    """Permutes the numbers of all 898 areas: 1 to 899 without 666."""
    area, group, serial = (F.substring(m, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    numbered = lambda l: F.floor(l / 99) + F.when(l >= 665 * 99, 2).otherwise(1)
    shown = lambda l, r: F.format_string("%03d-%02d-%04d", numbered(l), l % 99 + 1, r + 1)
    changed = feistel(place * 99 + group - 1, serial - 1, 898 * 99, 9999, key, "social", shown)
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), changed).otherwise(m)


def _date(m: Column, key: Column, form: str) -> Column:
    def valid(day: Column) -> Column:
        changed = feistel(F.floor(day / DATE_SIDE), day % DATE_SIDE, DATE_SIDE, DATE_SIDE, key, "date",
                          lambda l, r: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"),
                                                                (l * DATE_SIDE + r).cast("int")), form))
        return F.when(day.between(0, DATE_SIDE * DATE_SIDE - 1), changed)
    return _named(F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")), valid)


def _phone(m: Column, key: Column) -> Column:
    country = F.regexp_extract(m, COUNTRY_CODE, 0)
    local = F.substring(m, F.length(country) + 1, F.length(m))
    return F.concat(country, _laid_out(permute_digits(_digits(local), key, "phone"), local))


def _email(m: Column, key: Column) -> Column:
    short = lambda part, n: F.substring(F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(part)), 256), 1, n)
    return F.concat(F.lit("u"), short(F.substring_index(m, "@", 1), 12), F.lit("@m"),
                    short(F.substring_index(m, "@", -1), 8), F.lit(".invalid"))


def _secret(m: Column, key: Column) -> Column:
    """Same length: hexadecimal digits, after AKIA if there."""
    start = F.regexp_extract(m, "^AKIA", 0)
    digest = lambda n: F.sha2(F.concat_ws("|", key, F.lit(f"secret{n}"), m), 256)
    fresh = F.rpad(F.concat(digest(0), digest(1)), (F.length(m) - F.length(start)).cast("int"), "0")
    return F.concat(start, F.when(start == "", fresh).otherwise(F.upper(fresh)))


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def pseudonym(m: Column, key: Column) -> Column:
    """The pseudonym of one value that ``PERSONAL`` found; ``m`` itself if it fails its format's check."""
    dated = F.coalesce(_date(m, key, "dd.MM.yyyy"), _date(m, key, "dd/MM/yyyy"), _date(m, key, "MM/dd/yyyy"), m)
    password = F.substring(m, F.lit(len("password=") + 1), F.length(m))
    return (F.when(m.startswith("password="), F.concat(F.lit("password="), _secret(password, key)))
            .when(m.contains("@"), _email(m, key))
            .when(m.rlike(_whole(r"\d{4}-\d{2}-\d{2}")), F.coalesce(_date(m, key, "yyyy-MM-dd"), m))
            .when(m.rlike(_whole(r"\d{2}[./]\d{2}[./]\d{4}")), dated)
            .when(m.rlike(_whole(r"\d{1,3}(\.\d{1,3}){3}")), _address(m, key))
            .when(m.rlike(_whole(r"\d{3}-\d{2}-\d{4}")), _social(m, key))
            .when(m.rlike(_whole(r"[A-Z]{2}\d{2}[A-Z\d ]+")), _iban(m, key))
            .when(m.rlike(_whole(r"\+.*|(\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}")), _phone(m, key))
            .when(m.rlike(_whole(r"\d[\d -]{11,}\d")), _card(m, key))
            .otherwise(_secret(m, key)))


PERSONAL = "|".join([EMAIL, SECRET, IBAN, ISO_DATE, DATE.replace(r"([./])", "[./]").replace(r"\1", "[./]"), ADDRESS,
                     SOCIAL, PHONE, CARD])


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace personal data in ``text_col``; with ``count_col``, add how many values changed.

    Texts without any stay byte for byte as they are, and so do null texts,
    numbers that fail their check and dates outside 1900 to 2099.
    """
    text, secret = F.col(text_col), F.lit(key)
    # Few texts have a digit or an at sign next to what the patterns need.
    found = F.when(text.rlike(r"[0-9@]|password="), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    changed = docs.withColumn("__found", found).withColumn("__new", F.when(
        F.size("__found") > 0, F.transform("__found", lambda m: pseudonym(m, secret))))
    joined = F.array_join(F.zip_with(F.split(text, PERSONAL, -1), F.concat("__new", F.array(F.lit(""))),
                                     lambda gap, value: F.concat(gap, value)), "")
    out = changed.withColumn(text_col, F.when(F.col("__new").isNotNull(), joined).otherwise(text))
    if count_col:
        differs = F.filter(F.arrays_zip("__found", "__new"), lambda p: p["__found"] != p["__new"])
        out = out.withColumn(count_col, F.greatest(F.size(differs), F.lit(0)))
    return out.drop("__found", "__new")


def secret_key(spark: SparkSession) -> str:
    """The key in ``KEY_SETTING``; without one, a new key that nobody knows, so that only one run's values are linked."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def run_document_pseudonyms(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data under pseudonyms, and how many values changed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key or secret_key(spark), count_col="n_changed")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the personal data in their texts under pseudonyms."""
    return pseudonymise(docs, secret_key(spark))
