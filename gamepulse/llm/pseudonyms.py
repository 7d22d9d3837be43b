"""Replacing personal data in texts by pseudonyms of the same format.

Card numbers, telephone numbers, IP addresses, dates and e-mail addresses are
found, validated and mapped by a keyed Feistel network onto other values of
the same form: a card number stays a valid card number, a date a real date.
The mapping is one to one, so equal values stay equal in all documents and can
be joined, but only the holder of the key can trace a pseudonym back.

Telephone numbers are found with a country code after a plus, or with separators
in the groupings usual for national numbers.  Dates are found in digits with a
four-digit year; months in words and two-digit years stay.

Everything here is column expressions; texts never leave Spark's engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read_corpus

ROUNDS = 6
#: For trials only: pseudonyms are traceable for anyone who knows the key.
DEFAULT_KEY = "corpus-pseudonyms"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Candidates by kind, as they look from their first character on.  The parts of a
#: domain are as long and as many as the domain name system allows, and an address
#: starts where no character of one precedes it, so that any text is read in one go.
EMAIL = r"(?<![._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}+\.){1,126}[A-Za-z]{2,63}"
IP = rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)"
YEAR, MONTH, DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
#: The year comes first or last, with the same separator twice.
DATE = "(?:" + "|".join(
    rf"(?<!\d{s})(?:{YEAR}{s}(?:0[1-9]|1[0-2]){s}(?:0[1-9]|[12]\d|3[01])|(?:{DAY}{s}{MONTH}|{MONTH}{s}{DAY}){s}{YEAR})(?!\w|{s}\d)"
    for s in ("-", r"\.", "/")) + ")"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
SPACE = r"[ \xA0]"
GAP = r"[ \xA0.-]"
#: A date or an address after a telephone number is not part of it.
INSIDE = rf"(?!{SPACE}(?:{DATE}|{IP}))"
#: A plus and 8 to 15 digits.
INTERNATIONAL = (rf"\+(?:1{GAP}?\(?\d{{3}}\)?{GAP}?\d{{3}}{GAP}?\d{{4}}(?!\w)"
                 rf"|[1-9](?:{INSIDE}[ \xA0()./-]{{0,3}}\d){{7,14}}(?!\w))")
#: Numbers without a plus need separators, which tell them from other numbers.
NATIONAL = "(?:" + "|".join((
    rf"1{GAP}?\(?\d{{3}}\)?{GAP}?\d{{3}}{GAP}\d{{4}}",
    rf"(?:\(\d{{3}}\){GAP}?|\d{{3}}{GAP})\d{{3}}{GAP}\d{{4}}",
    # An area code in brackets, which is not a year.
    rf"\((?!{YEAR}\))\d{{2,5}}\){GAP}?\d{{3,5}}{GAP}?\d{{3,5}}",
    # A leading zero and at least eight more digits.
    rf"(?=\(?0(?:{INSIDE}[ \xA0()/-]{{0,3}}\d){{8}})\(?0\d{{1,5}}(?:{INSIDE}[ \xA0()/-]{{1,3}}\d{{2,8}}){{1,4}}", r"0\d(?:\.\d\d){4}",
    # Nine or eleven digits in the groups usual for telephones; round numbers are amounts.
    rf"[6-9]\d\d(?:(?:[ \xA0-]\d\d){{3}}|(?!{SPACE}\d{{3}}{SPACE}000)(?:[ \xA0-]\d{{3}}){{2}})",
    r"[89]\d[ \xA0-]\d{3}(?:[ \xA0-]\d\d){2}", r"\d{3}(?:[ \xA0-]\d{4}){2}")) + ")"
#: Not the end of a longer number such as 12 045 678 901.
PHONE = (rf"(?:{INTERNATIONAL}|(?<!\d[./-])(?!(?<=\d{SPACE})\d{{3}}{SPACE}\d{{3}}{SPACE}\d{{3}}(?!\d))"
         rf"{NATIONAL}(?!\w|{GAP}?\d{{3}}(?!\d)|[./-]\d))")
#: What a + is followed by: country codes have one, two or three digits.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Any of them, tried only where a word or number begins.
ANY = rf"(?<![A-Za-z0-9_])(?:(?=[+(\d])(?:{IP}|{DATE}|{CARD}|{PHONE})|{EMAIL})"
#: The days from 1900 to 2099 are 319 times 229, the sizes of a date's two halves.
FIRST_DAY, DATE_HALVES = "1900-01-01", (319, 229)
#: A date is permuted until it can be written like the original; far fewer turns do.
DATE_TURNS = 300


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _feistel(a: Column, b: Column, change: Callable[[Column, Column, Column], Column]) -> Column:
    """Change the halves in turn, each by an amount that depends on the other one only."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(a.alias("a"), b.alias("b")),
        lambda s, turn: F.struct(s["b"].alias("a"), change(s["a"], s["b"], turn).alias("b")))


def _keyed(key: str, turn: Column, value: Column) -> Column:
    """A keyed hash in hex digits."""
    return F.sha2(F.concat_ws("/", F.lit(key), turn, value), 256)


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def permute_pair(a: Column, b: Column, sizes: tuple[Column, Column], key: str) -> Column:
    """A one-to-one map of pairs of numbers below ``sizes``, as a struct ``a, b``."""
    def change(half: Column, other: Column, turn: Column) -> Column:
        size = F.when(turn % 2 == 1, sizes[0]).otherwise(sizes[1])
        return (half + _number(F.substring(_keyed(key, turn, other), 1, 12))) % size
    return _feistel(a.cast("long"), b.cast("long"), change)


def permute_characters(value: Column, key: str) -> Column:
    """A one-to-one map of strings that keeps digits digits, letters letters and all else."""
    def moved(c: Column, i: Column, stream: Column) -> Column:
        # Four hex digits per character; long values use the stream again.
        step = _number(F.substr(stream, (i * 4) % 61 + 1, F.lit(4)))
        first = F.when(c <= "9", ord("0")).when(c <= "Z", ord("A")).otherwise(ord("a"))
        size = F.when(c <= "9", 10).otherwise(26)
        return F.when(c.rlike("^[0-9A-Za-z]$"), F.char(first + (F.ascii(c) - first + step) % size)).otherwise(c)

    def change(half: Column, other: Column, turn: Column) -> Column:
        return _let(_keyed(key, turn, other), lambda stream: F.array_join(
            F.transform(F.split(half, ""), lambda c, i: moved(c, i, stream)), ""))

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), change)
    return _let(halves, lambda s: F.concat(s["a"], s["b"]))


def permute_date(value: Column, key: str) -> Column:
    """A one-to-one map of dates that keeps their notation; NULL for a day that does not exist.

    Day and month keep their places and numbers of digits.  Where both are 12
    or less, so that either may be the day, this also holds for the pseudonym.
    """
    part = F.split(value, "[./-]")
    year_first, month_first = F.length(part[0]) == 4, part[1].cast("int") > 12
    year = F.when(year_first, part[0]).otherwise(part[2])
    month = F.when(year_first | month_first, part[F.when(year_first, 1).otherwise(0)]).otherwise(part[1])
    day = F.when(year_first, part[2]).when(month_first, part[1]).otherwise(part[0])
    written = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    number = F.datediff(F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))

    def date(n: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), n.cast("int"))

    def alike(n: Column) -> Column:
        return year_first | (((F.day(date(n)) > 12) == (day.cast("int") > 12))
                             & ((F.length(day) == 2) | (F.day(date(n)) < 10))
                             & ((F.length(month) == 2) | (F.month(date(n)) < 10)))

    def again(state: Column, turn: Column) -> Column:
        n = state["n"]
        moved = permute_pair(F.floor(n / DATE_HALVES[1]), n % DATE_HALVES[1], tuple(map(F.lit, DATE_HALVES)), key)
        return F.when(state["done"], state).otherwise(_let(
            _let(moved, lambda m: m["a"] * DATE_HALVES[1] + m["b"]),
            lambda m: F.struct(m.alias("n"), alike(m).alias("done"))))

    found = F.aggregate(F.sequence(F.lit(1), F.when(year_first, 1).otherwise(DATE_TURNS)),
                        F.struct(number.cast("long").alias("n"), number.isNull().alias("done")), again)["n"]

    def write(n: Column) -> Column:
        d = F.lpad(F.day(date(n)).cast("string"), F.length(day), F.lit("0"))
        m = F.lpad(F.month(date(n)).cast("string"), F.length(month), F.lit("0"))
        y, mark = F.year(date(n)).cast("string"), F.regexp_extract(value, "[./-]", 0)
        return F.when(year_first, F.concat(y, mark, m, mark, d)).when(
            month_first, F.concat(m, mark, d, mark, y)).otherwise(F.concat(d, mark, m, mark, y))
    return _let(found, write)


def check_digit(number: Column) -> Column:
    """The digit that completes a card number; separators are ignored."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))),
        F.lit(0), lambda total, d: total + d)
    return ((10 - total % 10) % 10).cast("string")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate, or the value itself if it fails validation.

    Addresses and dates are permuted as numbers.  Of a card number the digits
    between the first and the check digit are permuted, of a telephone number
    those after the country code or, without one, after the first digit, of an
    e-mail address the part before the @.
    """
    is_email, is_ip = F.contains(value, F.lit("@")), value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$")
    is_date = value.rlike(r"^(?:\d{4}([./-])\d\d\1\d\d|\d\d?([./-])\d\d?\2\d{4})$")
    is_phone = ~(is_email | is_ip | is_date | value.rlike(f"^{CARD}$"))
    is_card = (~is_ip & ~is_date & ~is_phone & value.between("2", "7")
               & (F.right(value, F.lit(1)) == check_digit(F.substr(value, F.lit(1), F.length(value) - 1))))

    part = F.transform(F.split(value, r"\."), lambda p: F.when(is_ip, p.cast("long")))
    address = _let(permute_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(1 << 16), F.lit(1 << 16)), key),
                   lambda n: F.concat_ws(".", F.floor(n["a"] / 256), n["a"] % 256, F.floor(n["b"] / 256), n["b"] % 256))

    start = F.when(is_email, 0).when(is_phone, F.length(F.regexp_extract(
        value, rf"{COUNTRY}|^\(?\d", 0))).otherwise(1)
    stop = F.when(is_email, F.instr(value, "@") - 1).when(is_phone, F.length(value)).otherwise(F.length(value) - 1)
    changed = F.concat(F.substr(value, F.lit(1), start),
                       permute_characters(F.substr(value, start + 1, stop - start), key))
    as_text = _let(changed, lambda c: F.when(is_card, F.concat(c, check_digit(c)))
                   .otherwise(F.concat(c, F.substr(value, stop + 1))))

    return (F.when(is_ip, address).when(is_date, F.coalesce(permute_date(value, key), value))
            .when(is_email | is_phone | is_card, as_text).otherwise(value))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms for the personal data in ``text``.

    All other characters, columns and rows stay as they are; a NULL text stays
    NULL.  Runs with the same ``key`` give the same pseudonyms.
    """
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    renewed = F.transform(found, lambda v: pseudonym(v, key))
    joined = _let(renewed, lambda values: F.array_join(F.transform(
        F.split(text, ANY), lambda between, i: F.concat(between, F.coalesce(F.get(values, i), F.lit("")))), ""))
    # Most texts have neither a digit nor an @, which is quick to see.
    concerned = F.col(text).rlike("[0-9@]") & F.col(text).rlike(ANY)
    return docs.withColumn(text, F.when(concerned, joined).otherwise(F.col(text)))


def pseudonymised_documents(spark: SparkSession, root: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every document with pseudonyms in place of personal data.

    Give a secret ``key`` of your own to keep the pseudonyms untraceable.
    """
    return pseudonymise(read_corpus(spark, root).select("doc_id", "text"), key)
