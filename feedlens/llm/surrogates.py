"""Pseudonyms for personal data.

Personal data in a text is found by pattern and replaced by invented data of the
same type and format, derived from a secret key: the same person or address
gets the same pseudonym everywhere, and two different ones never share one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import bound, keep

# Given and family names to invent people from, by script and gender. The given names also tell people who have no title.
_NAMES = {
    ("latin", "f"): ["Anna", "Carmen", "Claire", "Clara", "Elena", "Emily", "Emma", "Julia", "Laura", "Lisa", "Maria", "Marie", "Mary", "Nina", "Paula",
                     "Sara", "Sarah", "Sophie", "Vera"],
    ("latin", "m"): ["Adam", "Bruno", "Carlos", "David", "Felix", "Hans", "James", "John", "Jonas", "Leon", "Martin", "Michael", "Oscar", "Paul", "Peter",
                     "Pierre", "Robert", "Simon", "Thomas", "Victor"],
    ("latin", "family"): ["Adler", "Bach", "Conti", "Duval", "Ferrer", "Hale", "Lindt", "Moreau", "Perez", "Stone"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("cyrillic", "m"): ["Андрей", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("cyrillic", "family"): ["Белых", "Гончар", "Долгих", "Коваль", "Мороз", "Седых", "Чернык", "Шевчук"],
}
_TITLE = r"(?:Mrs|Mr|Ms|Herr|Frau|Señora|Señor|Monsieur|Madame|Господин|Госпожа)\.? "
_GIVEN = {gender: "|".join(_NAMES["latin", gender] + _NAMES["cyrillic", gender]) for gender in "fm"}
# Country calling codes begin with 1 or 7, or have two digits in these ranges, or three.
_COUNTRY = r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))"

# What is replaced, most specific first. Each pattern is one alternative of a single search.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|[0-9a-f]{40}|[0-9a-f]{32}|[0-9a-f]{64})\b",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]*\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "name": rf"(?<!\p{{L}})(?:{_TITLE}\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?|(?:{_GIVEN['f']}|{_GIVEN['m']}) \p{{Lu}}\p{{Ll}}+)",
}
# Rounds of drawing in which pseudonyms keep their value's length. An address may have any length, a card number may not.
SAME_LENGTH = {"email": 3, "other": 20}
_FEMALE = rf"^(?:(?:Mrs|Ms|Frau|Señora|Madame|Госпожа)\.? |(?:{_GIVEN['f']}) )"


def _draw(seed: Column, i: Column, n: int | Column) -> Column:
    """A number below ``n`` that only holders of the key can predict."""
    return F.pmod(F.xxhash64(seed, i), n if isinstance(n, Column) else F.lit(n)).cast("int")


def _same_format(value: Column, seed: Column, first: int = 0) -> Column:
    """``value`` with letters and digits from ``first`` on redrawn: letters keep their case, other scripts their alphabet."""
    def redraw(c: Column, i: Column) -> Column:
        pick = lambda alphabet: F.substr(F.lit(alphabet), _draw(seed, i, len(alphabet)) + 1, F.lit(1))
        return (F.when(i < first, c).when(c.rlike("[0-9]"), pick("0123456789")).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
                .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).when(c.rlike(r"[а-яё]"), pick("абвгдежзиклмнопрстуфхцчшэюя"))
                .when(c.rlike(r"[А-ЯЁ]"), pick("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")).when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz")).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), redraw), "")


def _hex(value: Column, seed: Column) -> Column:
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9a-f]"), F.substr(F.lit("0123456789abcdef"), _draw(seed, i, 16) + 1, F.lit(1))).otherwise(c)), "")


def _card(value: Column, seed: Column) -> Column:
    """Redrawn digits after the issuer's first, with a valid check digit where the original's was valid."""
    def check_sum(text: Column) -> Column:
        digits = F.transform(F.reverse(F.split(F.regexp_replace(text, r"\D", ""), "")), lambda c, i: F.when(
            i % 2 == 1, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int"))).otherwise(c.cast("int")))
        return F.aggregate(digits, F.lit(0), lambda a, d: a + d) % 10

    drawn = _same_format(value, seed, first=1)
    last = F.right(drawn, F.lit(1)).cast("int")
    valid = F.concat(F.left(drawn, F.length(drawn) - 1), F.pmod(last - check_sum(drawn), F.lit(10)).cast("string"))
    return F.when(check_sum(value) == 0, valid).otherwise(drawn)


def _invent(kind: Column, value: Column, seed: Column, domain_seed: Column, longer: Column) -> Column:
    """A pseudonym of the value's type and format, with ``longer`` more characters where the format has run out of values."""
    value = (F.when(kind == "email", F.concat(F.repeat(F.lit("a"), longer), value)).when(kind.isin("ip", "name"), value)
             .otherwise(F.concat(value, F.repeat(F.lit("0"), longer))))
    highest = F.when(longer > 0, 999).otherwise(254)
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(seed, i, highest) + 1).cast("string")), ".")
    at = F.instr(value, "@")
    domain = F.substr(value, at + 1, F.length(value))
    ending = F.regexp_extract(domain, r"(\.[^.]+)$", 1)
    host = F.left(domain, F.length(domain) - F.length(ending))
    email = F.concat(_same_format(F.left(value, at - 1), seed), F.lit("@"), _same_format(host, domain_seed), ending)
    country = F.regexp_extract(value, _COUNTRY, 1)
    phone = F.concat(country, _same_format(F.substr(value, F.length(country) + 1, F.length(value)), seed))
    pick = lambda script, part, i: F.get(F.array(*map(F.lit, _NAMES[script, part])), _draw(seed, F.lit(i), len(_NAMES[script, part])))

    def person(script: str, initials: str, letters: str) -> Column:
        # a third part keeps large numbers of invented people apart
        middle = F.concat(F.substr(F.lit(initials), _draw(seed, F.lit(2), len(initials)) + 1, F.lit(1)),
                          F.translate(F.hex(F.abs(F.xxhash64(seed, F.lit(3)))), "0123456789ABCDEF", letters))
        given = F.when(value.startswith("f"), pick(script, "f", 0)).otherwise(pick(script, "m", 0))
        return F.concat(F.left(value, F.lit(2)), given, F.lit(" "), F.left(middle, longer + 6), F.lit("-"), pick(script, "family", 1))

    name = (F.when(value.rlike(r"\p{IsCyrillic}"), person("cyrillic", "АБВГДЕЖЗИКЛМНОПРСТ", "абвгдежзиклмнопр"))
            .otherwise(person("latin", "ABCDEFGHIJKLMNOPRSTVWZ", "ghijklmnopabcdef")))
    return (F.when(kind == "email", email).when(kind == "ip", octets).when(kind == "card", _card(value, seed))
            .when(kind == "secret", F.when(value.rlike("^[0-9a-f]+$"), _hex(value, seed)).otherwise(_same_format(value, seed, first=4)))
            .when(kind == "iban", _same_format(value, seed, first=2)).when(kind == "phone", phone).when(kind == "name", name)
            .otherwise(_same_format(value, seed)))


def _meant(kind: Column, value: Column) -> Column:
    """What a spelling stands for: numbers without their separators, and people without title but with their gender."""
    person = F.concat(F.when(value.rlike(_FEMALE), "f ").otherwise("m "), F.regexp_replace(value, f"^{_TITLE}", ""))
    return (F.when(kind.isin("phone", "card", "iban"), F.regexp_replace(value, "[^+0-9A-Z]", "")).when(kind == "name", person).otherwise(value))


def _spelled(kind: Column, value: Column, surrogate: Column) -> Column:
    """The pseudonym of what ``value`` stands for, with the separators or the title of ``value``."""
    used = lambda text: F.length(F.regexp_replace(text, "[^+0-9A-Z]", ""))
    number = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[+0-9A-Z]"), F.substr(surrogate, used(F.left(value, i)) + 1, F.lit(1))).otherwise(c)), "")
    rest = F.substr(surrogate, used(value) + 1, F.length(surrogate))
    person = F.concat(F.regexp_extract(value, f"^({_TITLE})", 1), F.substr(surrogate, F.lit(3), F.length(surrogate)))
    return F.when(kind.isin("phone", "card", "iban"), F.concat(number, rest)).when(kind == "name", person).otherwise(surrogate)


def pseudonyms(values: DataFrame, key: str) -> DataFrame:
    """Distinct values (value) with their pseudonyms (value, kind, surrogate).

    Spellings of one number or person get spellings of one pseudonym; otherwise no two are alike."""
    kind = F.coalesce(*[F.when(F.col("value").rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("other"))
    spellings = keep(values.select("value").distinct().withColumn("kind", kind).withColumn("meant", _meant(F.col("kind"), F.col("value"))), "personal-values")
    drawn = distinct_pseudonyms(spellings.select(F.col("meant").alias("value"), "kind").distinct(), key)
    return (spellings.join(drawn.withColumnRenamed("value", "meant"), ["meant", "kind"])
            .select("value", "kind", _spelled(F.col("kind"), F.col("value"), F.col("surrogate")).alias("surrogate")))


def distinct_pseudonyms(real: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for distinct values (value, kind), no two surrogates alike.

    A pseudonym that two values drew, or that is itself a real value, is drawn again
    by all but the first of them; rounds end when every value has one of its own.
    Values that still clash after SAME_LENGTH rounds get one character more in each
    further round, so a format with fewer free values than it needs cannot hold the rounds up.
    """
    # the key comes from a table, since literals stand in the plans that Spark logs
    keys = F.broadcast(real.sparkSession.createDataFrame([(kind, key) for kind in (*PATTERNS, "other")], "kind string, key string"))
    longer = F.greatest(F.col("round") - F.when(F.col("kind") == "email", SAME_LENGTH["email"]).otherwise(SAME_LENGTH["other"]), F.lit(0))
    norm = F.when(longer > 0, F.col("value")).otherwise(F.lower("value"))  # spellings that keep clashing with each other part
    domain = F.substring_index(F.lower("value"), "@", -1)
    draw = lambda df: keep(df.join(keys, "kind").withColumns({"seed": F.sha2(F.concat_ws("|", "key", F.col("round").cast("string"), norm), 256),
                                                              "domain_seed": F.sha2(F.concat_ws("|", "key", domain), 256)})
                           .withColumn("surrogate", _invent(F.col("kind"), F.col("value"), F.col("seed"), F.col("domain_seed"), longer))
                           .select("value", "kind", "round", "surrogate"), "pseudonyms")
    found = draw(real.withColumn("round", F.lit(0)))
    for turn in count(1):
        owner = found.groupBy("surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
        clash = keep(found.join(owner, "surrogate").where("value != owner").select("value")
                     .union(found.join(real.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")).distinct(), "clashes")
        if clash.isEmpty():
            return found.drop("round")
        again = draw(found.join(clash, "value", "left_semi").drop("surrogate").withColumn("round", F.lit(turn)))
        found = keep(found.join(clash, "value", "left_anti").unionByName(again), "pseudonyms")


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, text with personal data replaced, n_replaced.

    Equal values get equal pseudonyms in every document. Null texts stay null
    and texts without personal data stay as they are. Texts are told apart by two
    hashes, so copies of a text are searched together and doc_id may repeat or be null.
    """
    search = "|".join(f"(?:{p})" for p in PATTERNS.values())
    maybe = F.col("text").rlike(rf"[0-9@]|{_TITLE}|{_GIVEN['f']}|{_GIVEN['m']}")
    text_key = [F.xxhash64("text").alias("h1"), F.hash("text").alias("h2")]  # also for texts without matches, which spreads them
    matches = F.when(maybe, F.regexp_extract_all("text", F.lit(f"({search})"), F.lit(1)))
    found = keep(docs.select(*text_key, F.posexplode_outer(matches).alias("at", "value")).where("value is not null").distinct(), "personal-data")
    drawn = (found.join(pseudonyms(found, key), "value").groupBy("h1", "h2")
             .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("new")))
    parts = bound(F.split("text", search), lambda parts: F.array_join(F.transform(parts, lambda p, i: F.concat(
        p, F.coalesce(F.get(F.col("new"), i)["surrogate"], F.lit("")))), ""))
    return docs.select("doc_id", "text", *text_key).join(drawn, ["h1", "h2"], "left").select(
        "doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(parts).alias("text"),
        F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_replaced"))
