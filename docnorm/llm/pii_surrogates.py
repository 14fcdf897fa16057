"""Replace personal data by surrogates of the same kind and form.

E-mail addresses, phone, card and bank account numbers, IP addresses, access tokens and keys,
and personal names are found by pattern; card and account numbers only count if their check
digits are right, and so are those of their surrogates.  Each gets a surrogate derived from a secret key: names keep their
gender and script, numbers their punctuation, addresses their ending.  One person or number
has one surrogate throughout the corpus, however its mentions are written, and the given
and family names of a person are replaced one by one, so "Mr Smith" still belongs to "John
Smith".  A name found once in a text is replaced wherever it stands there, also alone.

Surrogates are checked against each other and against everything that was found.  Where two
would collide, or one is somebody's real value, the next draw is taken, until all differ.
All of it runs on Spark's own functions.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnorm.llm.corpus import stored, table
from docnorm.llm.given_names import GIVEN_NAMES

#: Forms of address that come before a family name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora господин госпожа"
#: Words that don't count as later mentions of a name, even if they follow a given name or title somewhere.
ORDINARY = (
    "The This That These Those He She It We They You His Her Our Your Their My And But Or For In On At From To Of With By As Is Was Are Has Had "
    "When Where What Who How Why If Not No Yes Please Thank Thanks Dear Phone Tel Email Mail Fax Date Subject Address "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday University College School Hospital Institute Company"
)
#: Syllables of invented family names.
SYLLABLES = {
    "latin": "ba de fi go ha ke li mo na pe ri so ta ve wi bra cle dro fen gar hol lin mer ton",
    "cyrillic": "ба ве го да зе ки ло ма не по ру са ти фе хо бра кле дро гор лин мер сон тар вол",
}


def _any_of(words: str) -> str:
    """A pattern for each of ``words`` that tries common beginnings once."""
    tree: dict = {}
    for word in words.split():
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def pattern(node: dict) -> str:
        longer = "|".join(re.escape(letter) + pattern(rest) for letter, rest in node.items() if letter)
        return f"(?:{longer}){'?' if '' in node else ''}" if longer else ""

    return pattern(tree)


_GIVEN = " ".join(GIVEN_NAMES.values())
_BEFORE = _any_of(f"{_GIVEN} {TITLES}")
#: One capitalised word, without a possessive 's. The parts of a double name are words of their own.
_NAME = r"\p{Lu}(?:\p{L}|['’](?!s(?!\p{L})))*\p{Ll}(?!\p{L})"
_INITIALS = r"(?:\s\p{Lu}\.){0,2}"

#: Phone numbers without "+": after 00, Russian, North American, and others that begin with 0 and aren't dates.
NATIONAL_PHONES = [
    r"00\d{1,3}[ .-](?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}",
    r"8[ -]?(?:\(\d{3}\) ?|\d{3}[ -])\d{3}[ -]?\d{2}[ -]?\d{2}",
    r"(?:1[ .-]?)?(?:\([2-9]\d{2}\)[ .-]?|[2-9]\d{2}[ ./-])\d{3}[ .-]\d{4}",
    r"(?!\d{2}[./-]\d{1,2}[./-](?:\d{4}|\d{2}(?![./-]?\d))(?!\d))(?=(?:[ ()./-]{0,2}\d){9,14}(?!\d))"
    r"(?:\(0\d{1,4}\)[ ./-]?|0\d{1,4}[ ./-])\d{2,8}(?:[ ./-]\d{2,4}){0,4}",
]

#: Length of a bank account number (IBAN) and the countries whose numbers have it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ CY DO GT HU LB PL SV", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items())
#: Keys of widely used services, which begin with a fixed mark.
ACCESS_KEYS = [r"A(?:KI|SI)A[A-Z0-9]{16}", r"AIza[\w-]{35}", r"gh[opsur]_[A-Za-z0-9]{36,}+", r"xox[abeprs]-[A-Za-z0-9-]{10,}+"]
_GROUPS = "(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,6})?"

#: Kinds and their patterns. The first that matches a place wins. Each begins with what
#: rules out most places at once, so that long texts are read fast.
PATTERNS = {
    "email": r"(?=[\p{L}\p{N}._%+-])(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "phone": r"\+(?<![\p{L}\p{N}]\+)\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "ip": r"(?=\d)(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ip 6": r"(?=[0-9a-fA-F:])(?<![\p{L}\p{N}:.])(?=[a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|" + f"{_GROUPS}::{_GROUPS}" + r")(?![\p{L}\p{N}:])",
    "key": r"(?=[Agx])(?<![\p{L}\p{N}])(?=[A-Za-z_-]*\d)(?:" + "|".join(ACCESS_KEYS) + r")(?![\p{L}\p{N}])",
    "iban": r"(?=[A-Z]{2}\d)(?<![\p{L}\p{N}])(?:" + _IBANS + r")(?![\p{L}\p{N}])",
    "card": r"(?=\d)(?<![\p{L}\p{N}])(?:\d{16}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "token": r"(?=[0-9a-fA-F])(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "national phone": r"(?=[(\d])(?<![\p{L}\p{N}])(?<!\d[.,:/-])(?:" + "|".join(NATIONAL_PHONES) + r")(?!\d)",
}
_GIVEN_NAME = rf"(?=\p{{Lu}})(?<!\p{{L}}){_any_of(_GIVEN)}(?=(?:-{_NAME})?{_INITIALS}\s{_NAME})"
_FAMILY_NAME = (
    rf"(?=\p{{Lu}})(?<=[\s-])(?<=(?<!\p{{L}}){_BEFORE}\.?{_INITIALS}\s(?:\p{{Lu}}[\p{{L}}'’]{{1,24}}-)?)"
    rf"(?!{_any_of(TITLES)}(?!\p{{L}})){_NAME}"
)
#: Names that a title or given name gives away.
NAMES = f"{_GIVEN_NAME}|{_FAMILY_NAME}"
#: Everything but names, and the same with all words that may be later mentions of a name.
NUMBERS = "|".join(PATTERNS.values())
NUMBERS_AND_WORDS = rf"{NUMBERS}|{_FAMILY_NAME}|(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(ORDINARY)}(?!\p{{L}})){_NAME}"
#: A quick test that every text with a match passes.
_HINT = rf"[@0-9]|(?=[\p{{Lu}}г])(?<!\p{{L}}){_BEFORE}\.?[\s-]\p{{Lu}}"


#: Where a mention is split into its characters.
_BETWEEN = "(?<=.)(?=.)"
#: How often a value without a free surrogate draws again before it changes places with others.
DRAWS = 8


def _words(text: str) -> Column:
    return F.split(F.lit(text), " ")


def _kind(mention: Column) -> Column:
    """The kind of a mention, told by its form."""
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip")
        .when(mention.rlike("^[0-9a-fA-F]*:"), "ip 6")
        .when(mention.rlike(f"^(?:{'|'.join(ACCESS_KEYS)})$"), "key")
        .when(mention.rlike(r"^[A-Z]{2}\d\d"), "iban")
        .when(mention.rlike(r"^(\d{16}|\d{4}([ -]\d{4}){3})$"), "card")
        .when(mention.rlike(r"^[0-9a-fA-F]{32,}$"), "token")
        .when(mention.rlike(r"^[+(\d]"), "phone")
        .when(F.array_contains(_words(_GIVEN), mention), "given")
        .otherwise("family")
    )


def _identity(kind: Column, mention: Column) -> Column:
    """What all spellings of one value share."""
    digits = F.regexp_replace(mention, r"\D", "")
    abroad = F.regexp_replace(F.regexp_replace(F.regexp_replace(digits, "^00", ""), r"^8(?=\d{10}$)", "7"), r"^(?=[2-9]\d{9}$)", "1")
    return (
        F.when(kind.isin("email", "token", "ip 6"), F.lower(mention)).when(kind == "iban", F.replace(mention, F.lit(" "), F.lit(""))).when((kind == "phone") & ~mention.startswith("+"), abroad)
        .when(kind.isin("phone", "card"), digits).otherwise(mention)
    )


def _luhn(digits: Column) -> Column:
    """The check sum of a card number of 16 digits; 0 if it is valid."""
    digit = lambda c: F.ascii(c) - 48
    parts = F.transform(F.split(digits, _BETWEEN), lambda c, i: F.when(i % 2 == 1, digit(c)).otherwise(2 * digit(c) - F.when(digit(c) > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part) % 10


def _iban_remainder(country: Column, check: Column, account: Column) -> Column:
    """The remainder by 97 that tells whether an account number is valid: it is then 1."""
    step = lambda rest, c: F.when(c < "A", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(F.concat(account, country, check), _BETWEEN), F.lit(0), step)


def _valid(mention: Column) -> Column:
    """Whether the check digits of a mention are right, if its kind has any."""
    kind, bare = _kind(mention), F.regexp_replace(mention, "[ -]", "")
    iban = _iban_remainder(F.substring(bare, 1, 2), F.substring(bare, 3, 2), F.substring(bare, 5, 64))
    return F.when(~mention.rlike("[0-9]"), True).when(kind == "card", _luhn(bare) == 0).when(kind == "iban", iban == 1).otherwise(True)


def _following(names: str, key: str) -> str:
    """For each of ``names`` the one after it in an order that only the key tells."""
    order = sorted(names.split(), key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
    after = dict(zip(order, order[1:] + order[:1]))
    return " ".join(after[name] for name in names.split())


def _pick(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(number, F.lit(len(choices))) + 1).cast("int"))


def _surrogate(kind: Column, value: Column, key: str, turn: int) -> Column:
    """The ``turn``-th surrogate of a value under ``key``."""
    secret = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(turn))), 256)
    draw = lambda i: F.xxhash64(secret, i)
    scripts = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}

    def same_shape(text: Column, digits: str = "0123456789") -> Column:
        return F.array_join(F.transform(F.split(text, _BETWEEN), lambda c, i: (
            F.when(c.rlike("[0-9]"), _pick(list(digits), draw(i)))
            .when(c.rlike(r"\p{IsCyrillic}"), _pick(list(scripts["cyrillic"]), draw(i)))
            .when(c.rlike("[A-Z]"), F.upper(_pick(list(scripts["latin"]), draw(i))))
            .when(c.rlike(r"\p{L}"), _pick(list(scripts["latin"]), draw(i)))
            .otherwise(c)
        )), "")

    ending = F.regexp_extract(value, r"\.[^.]*$", 0)
    email = F.concat(same_shape(F.regexp_replace(value, r"\.[^.]*$", "")), ending)
    number = F.concat(F.substring(value, 1, 1), same_shape(F.substring(value, 2, 64)))  # country or issuer stays
    card = F.substring(number, 1, 15)
    card = F.concat(card, F.pmod(-_luhn(F.concat(card, F.lit("0"))), F.lit(10)).cast("string"))
    country, account = F.substring(value, 1, 2), same_shape(F.substring(value, 5, 64))
    iban = F.concat(country, F.lpad((98 - _iban_remainder(country, F.lit("00"), account)).cast("string"), 2, "0"), account)
    access_key = F.concat(F.substring(value, 1, 4), same_shape(F.substring(value, 5, 1024)))
    ip = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(draw(i), F.lit(254)) + 1).cast("string")), ".")
    ip_6 = F.array_join(F.transform(F.split(value, _BETWEEN), lambda c, i: F.when(c == ":", c).otherwise(_pick(list("123456789abcdef"), draw(i)))), "")
    token = F.array_join(F.transform(F.split(value, _BETWEEN), lambda _, i: _pick(list("0123456789abcdef"), draw(i))), "")

    given = value
    for names in GIVEN_NAMES.values():  # one name's surrogate tells nothing of the others'
        place = F.array_position(_words(names), value)
        given = F.when(place > 0, F.element_at(_words(_following(names, key)), place.cast("int"))).otherwise(given)

    def family(script: str) -> Column:
        return F.initcap(F.concat(*(_pick(SYLLABLES[script].split(), draw(F.lit(i))) for i in range(3 + turn))))

    russian = F.concat(family("cyrillic"), F.when(value.rlike("[ая]$"), "ова").otherwise("ов"))
    return (
        F.when(kind == "email", email).when(kind == "phone", number).when(kind == "card", card).when(kind == "iban", iban)
        .when(kind == "ip", ip).when(kind == "ip 6", ip_6).when(kind == "token", token).when(kind == "key", access_key)
        .when(kind == "given", given).when(value.rlike(r"\p{IsCyrillic}"), russian).otherwise(family("latin"))
    )


def _written(kind: Column, mention: Column, surrogate: Column) -> Column:
    """``surrogate`` in the way the mention is written."""
    digits = lambda text: F.length(F.regexp_replace(text, r"\D", ""))
    # Numbers are aligned at their end, as the country may be missing. The first digit, and a 00 or 8 before, stay.
    place = lambda i: digits(F.substring(mention, F.lit(1), i + 1)) + F.length(surrogate) - digits(mention)
    poured = F.array_join(
        F.transform(F.split(mention, _BETWEEN), lambda c, i: F.when(c.rlike("[0-9]") & (place(i) > 1), F.substring(surrogate, place(i), F.lit(1))).otherwise(c)), ""
    )
    bare_place = lambda i: F.length(F.replace(F.substring(mention, F.lit(1), i + 1), F.lit(" "), F.lit("")))
    spaced = F.array_join(F.transform(F.split(mention, _BETWEEN), lambda c, i: F.when(c == " ", c).otherwise(F.substring(surrogate, bare_place(i), F.lit(1)))), "")
    shouted = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return F.when(kind.isin("phone", "card"), poured).when(kind == "iban", spaced).when(shouted, F.upper(surrogate)).otherwise(surrogate)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate``: a surrogate for each distinct value, no two alike and none a value itself.

    Given names change places within their list, so they may become each other.  So do
    values of a form that the corpus all but exhausts, such as very short addresses, if
    ``DRAWS`` draws found them no free surrogate.
    """
    waiting, settled, turn = values, None, 0
    while True:
        if turn == DRAWS:
            kept = F.when(F.col("kind") == "email", F.regexp_extract("value", r"\.[^.]*$", 0)).otherwise(F.substring("value", 1, 1))
            form = Window.partitionBy("kind", F.length("value"), kept)
            following = F.coalesce(F.lead("value").over(form.orderBy("value")), F.min("value").over(form))
            swapped = stored(waiting.withColumn("surrogate", following).where("surrogate <> value"), "swapped")
            settled = settled.union(swapped)
            waiting = waiting.join(swapped, ["kind", "value"], "left_anti")
            if waiting.isEmpty():
                return settled
        drawn = stored(waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), key, turn)), "drawn")
        free = drawn.join(values.select("kind", F.col("value").alias("surrogate")).where("kind <> 'given'"), ["kind", "surrogate"], "left_anti")
        if settled is not None:
            free = free.join(settled.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        first = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        accepted = stored(first.select("kind", "value", "surrogate"), "accepted")
        settled = accepted if settled is None else settled.union(accepted)
        waiting, turn = drawn.join(accepted, ["kind", "value"], "left_anti").select("kind", "value"), turn + 1
        if waiting.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, n_replaced, text`` of every row of ``docs`` (``doc_id``, ``text``), personal data replaced.

    The same ``key`` gives the same surrogates for the same corpus.  A null text stays null.
    Repeated rows, and rows without ``doc_id``, are treated like any other; other columns
    are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    concerned = F.coalesce(F.col("text").rlike(_HINT), F.lit(False))
    found = texts.where(concerned).withColumn("names", F.array_distinct(F.regexp_extract_all("text", F.lit(NAMES), F.lit(0))))
    named = F.size("names") > 0
    extracted = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    found = stored(found.select(
        "doc_id", "names", F.when(named, F.split("text", NUMBERS_AND_WORDS, -1)).otherwise(F.split("text", NUMBERS, -1)).alias("between"),
        F.when(named, extracted(NUMBERS_AND_WORDS)).otherwise(extracted(NUMBERS)).alias("mentions"),
    ), "found")
    personal = lambda m: F.when(m.rlike(f"^{_NAME}$"), F.array_contains("names", m)).otherwise(_valid(m))

    each = found.select("doc_id", F.explode(F.array_distinct(F.filter("mentions", personal))).alias("mention"))
    kind = _kind(F.col("mention"))
    mentions = stored(each.select("mention").distinct().select("mention", kind.alias("kind"), _identity(kind, F.col("mention")).alias("value")), "mentions")
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    written = stored(
        mentions.join(surrogates, ["kind", "value"]).select("mention", _written(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("written")), "written"
    )
    by_doc = each.distinct().join(written, "mention").groupBy(F.col("doc_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("mention", "written"))).alias("new"))
    replaced = found.join(by_doc, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", F.size(F.filter("mentions", personal)).cast("long").alias("n_replaced"),
        F.array_join(F.zip_with("between", F.transform("mentions", lambda m: F.when(personal(m), F.col("new")[m]).otherwise(m)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "").alias("text"),
    )
    return texts.where(~concerned).select("doc_id", F.lit(0).cast("long").alias("n_replaced"), "text").union(replaced)


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced; give a secret ``key`` of your own."""
    return replace_personal_data(table(spark, folder, "documents"), key)
