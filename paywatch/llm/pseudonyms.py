"""Pseudonyms for personal data that keep its format.

Personal values are found by pattern and checked (card numbers by their check
digit, addresses by their ranges, dates by the calendar). A keyed Feistel
network then permutes each value among the values of the same format: a card
number becomes another valid card number, a date another date. The permutation
depends on the key and the value alone, so equal values stay equal in all
documents, different values stay different, and who holds the key can undo it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Characters of half a string from which its digest stands for it.
LONG_HALF = 128
#: Column that holds the key while texts are worked on.
KEY = "_pseudonym_key"

#: What a secret is called, up to its value.
_SECRET_NAME = (r"(?i:(?:token|secret|password|passwd|pwd|passphrase|(?:api|access|private)[_-]?key)(?:[_-]?key)?)"
                r"\\?[\"']?\s*[=:]\s*")
#: The value, in quotes that may be escaped, or up to a space or separator.
_SECRET = (r"(?:\\[\"'][^\"'\\\r\n]+|\"[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+|'[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+"
           r"|[^\s\"'<>,;&]*[^\s\"'<>,;&.:!?)\]}])")

#: Kinds of personal data and their patterns, tried in this order at each place of a text. Cards are found before.
PATTERNS = {
    # A domain name has at most 127 labels; a group that may repeat without end could exhaust a task's stack.
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]+@(?:[A-Za-z0-9-]++\.){1,127}[A-Za-z]{2,}",
    "secret": _SECRET_NAME + _SECRET,
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:" + "|".join(rf"(?:19|20)\d\d{mark}\d\d?{mark}\d\d?|\d\d?{mark}\d\d?{mark}(?:19|20)\d\d" for mark in ("-", "/", r"\."))
            + r")(?![\w-]|[./]\d)",
    "phone": r"(?<![\w.])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,3})(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    "ssn": r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "local_phone": r"(?<![\w.])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
}
#: A text without any of these characters has no personal data of these kinds.
HINT = r"[0-9@]|(?i:secret|passw|pwd|passphrase|token|key)"

#: A card number as issuers print it.
PRINTED_CARD = (r"(?:(?:[2456]\d{3}|35\d\d)(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})"
                r"|3[47]\d\d(?:\d{11}|[ -]\d{6}[ -]\d{5})|3[068]\d\d(?:\d{10}|[ -]\d{6}[ -]\d{4}))(?!\w)")
_OTHERS = "|".join(PATTERNS[kind] for kind in ("ip", "date", "ssn", "local_phone"))
#: Each number that can begin a card, with those after it up to a card's 19 digits. Numbers before a printed card or in a phone number begin none.
CARD_START = (r"(?<![\w.+])(?<!(?:^|\D)-)(?=("
              rf"(?={PRINTED_CARD})\d(?:[ -]?(?!{_OTHERS})\d){{12,18}}(?!\w)"
              rf"|(?<!\+[\d .()-]{{1,16}})(?!{_OTHERS})\d(?:[ -]?(?!{_OTHERS}|(?<!\d){PRINTED_CARD})\d){{12,18}}(?!\w)))")
#: What may be the card among such numbers, the likeliest first.
CARD_FORMS = [PRINTED_CARD, *(rf"\d(?:[ -]?\d){{{size - 1}}}(?!\w)" for size in range(19, 12, -1))]

#: Days from 1900-01-01 to 2099-12-31, as the product of the two halves of a date's Feistel network.
DAYS = (17, 4297)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _keyed_number(key: str | Column, step: Column, half: Column) -> Column:
    """A keyed pseudo-random number below 2^48 for one round and one half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string"), F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permute_number(value: Column, left: Column, right: Column, key: str | Column, undo: bool = False) -> Column:
    """Permute the integers below ``left * right`` with a keyed Feistel network.

    A value is a pair (value div right, value mod right); each round adds a
    keyed function of one half to the other, modulo that half's size.
    """
    steps = F.sequence(F.lit(ROUNDS), F.lit(1)) if undo else F.sequence(F.lit(1), F.lit(ROUNDS))

    def turn(state: Column, step: Column) -> Column:
        odd = step % 2 == 1
        other = F.when(odd, state["b"]).otherwise(state["a"])
        shift = _keyed_number(key, step, other) * (-1 if undo else 1)
        return F.struct(F.when(odd, F.pmod(state["a"] + F.pmod(shift, left), left)).otherwise(state["a"]).alias("a"),
                        F.when(odd, state["b"]).otherwise(F.pmod(state["b"] + F.pmod(shift, right), right)).alias("b"))

    start = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, right).cast("long").alias("b"))
    return F.aggregate(steps, start, turn, lambda state: state["a"] * right + state["b"])


def permute_digits(digits: Column, key: str | Column, undo: bool = False) -> Column:
    """Permute digit strings of one length (2 to 18) among themselves."""
    power = lambda length: F.rpad(F.lit("1"), length + 1, "0").cast("long")
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    number = permute_number(digits.cast("long"), power(size - half), power(half), key, undo)
    return F.lpad(number.cast("string"), size, "0")


def permute_characters(text: Column, key: str | Column, letters: int = 26, undo: bool = False) -> Column:
    """Permute strings of one length among those with digits, small and capital letters in the same places.

    The Feistel halves are the two halves of the string; a round shifts each
    character within its class by a keyed stream made from the other half.
    ``letters`` is the size of the alphabet (6 for hexadecimal digits). The
    stream of a long half is made from its digest, so the work grows with the
    string's length and not with its square.
    """
    steps = F.sequence(F.lit(ROUNDS), F.lit(1)) if undo else F.sequence(F.lit(1), F.lit(ROUNDS))

    def shifted(half: Column, other: Column, step: Column) -> Column:
        return _let(F.when(F.length(other) > LONG_HALF, F.sha2(other, 256)).otherwise(other), lambda source: moved(half, source, step))

    def moved(half: Column, other: Column, step: Column) -> Column:
        def character(c: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), F.floor(i / 16).cast("string"), other), 256)
            move = F.conv(F.substring(digest, (i % 16 * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int") * (-1 if undo else 1)
            within = lambda first, size: F.char(F.ascii(F.lit(first)) + F.pmod(F.ascii(c) - F.ascii(F.lit(first)) + move, F.lit(size)))
            return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", letters))
                    .when(c.between("A", "Z"), within("A", letters)).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), character), "")

    def turn(state: Column, step: Column) -> Column:
        odd = step % 2 == 1
        return F.struct(F.when(odd, shifted(state["a"], state["b"], step)).otherwise(state["a"]).alias("a"),
                        F.when(odd, state["b"]).otherwise(shifted(state["b"], state["a"], step)).alias("b"))

    half = F.floor((F.length(text) + 1) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(steps, start, turn, lambda state: F.concat(state["a"], state["b"]))


def luhn_sum(digits: Column) -> Column:
    """Sum whose last digit is 0 for a valid card number: from the right, every second digit counts double."""
    def add(total: Column, c: Column, i: Column) -> Column:
        double = c.cast("int") * 2
        return total + F.when(i % 2 == 1, double - F.when(double > 9, 9).otherwise(0)).otherwise(c.cast("int"))
    parts = F.transform(F.split(F.reverse(digits), ""), lambda c, i: add(F.lit(0), c, i))
    return F.aggregate(parts, F.lit(0), lambda total, x: total + x)


def _refill(template: Column, digits: Column) -> Column:
    """Write ``digits`` in the places of the digits of ``template``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(state: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(state["out"], F.when(digit, F.substring(digits, state["next"], F.lit(1))).otherwise(c)).alias("out"),
                        (state["next"] + digit.cast("int")).alias("next"))
    return F.aggregate(F.split(template, ""), start, put, lambda state: state["out"])


def _digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _email(value: Column, key: str | Column) -> Column:
    """Permute the name in small letters and give it back its capitals, so that one address stays one however it is written."""
    name = F.substring_index(value, "@", 1)
    capital = lambda c: c.between("A", "Z")
    small = F.array_join(F.transform(F.split(name, ""), lambda c: F.when(capital(c), F.lower(c)).otherwise(c)), "")
    letters = F.zip_with(F.split(name, ""), F.split(permute_characters(small, key), ""),
                         lambda old, new: F.when(capital(old), F.upper(new)).otherwise(new))
    return F.concat(F.array_join(letters, ""), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: str | Column) -> Column:
    name = F.regexp_extract(value, f"^{_SECRET_NAME}", 0)
    secret = F.substring(value, F.length(name) + 1, F.length(value))
    # A shorter value of these letters may be a word, whose pseudonym can have any letters.
    hexadecimal = secret.rlike("^[\\\\\"']*(?:[0-9a-f]{16,}|[0-9A-F]{16,})$")
    return F.concat(name, F.when(hexadecimal, permute_characters(secret, key, 6)).otherwise(permute_characters(secret, key)))


def _ip(value: Column, key: str | Column) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total * 256 + x.cast("long"))
    new = permute_number(number, F.lit(65536), F.lit(65536), key)
    return F.array_join(F.transform(F.array(*(F.lit(1 << shift) for shift in (24, 16, 8, 0))),
                                    lambda unit: F.pmod(F.floor(new / unit), F.lit(256)).cast("string")), ".")


def _date(value: Column, key: str | Column) -> Column:
    """Permute a date among those from 1900 to 2099 and write it in the order that it had.

    Between slashes the month comes first and otherwise the day, if the calendar
    allows both. A date that only the other order allows is permuted until its
    day is above 12 again, so no two dates get the same pseudonym.
    """
    parts, mark, slashes = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0), value.contains("/")
    year_first = F.length(parts[0]) == 4
    month_first = F.when(parts[0].cast("int") > 12, False).when(parts[1].cast("int") > 12, True).otherwise(slashes)
    year = F.when(year_first, parts[0]).otherwise(parts[2])
    month = F.when(year_first | ~month_first, parts[1]).otherwise(parts[0])
    day = F.when(year_first, parts[2]).when(month_first, parts[1]).otherwise(parts[0])
    first = F.lit("1900-01-01").cast("date")
    number = F.datediff(F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d"), first)
    permuted = lambda n: permute_number(n, F.lit(DAYS[0]), F.lit(DAYS[1]), key).cast("int")
    again = lambda n: ~year_first & (month_first != slashes) & (F.dayofmonth(F.date_add(first, n)) <= 12)
    new = F.aggregate(F.sequence(F.lit(1), F.lit(99)), permuted(number), lambda n, _: F.when(again(n), permuted(n)).otherwise(n))

    def written(date: Column) -> Column:
        like = lambda x, old: F.when(F.length(old) == 2, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string"))
        y, m, d = F.year(date).cast("string"), like(F.month(date), month), like(F.dayofmonth(date), day)
        return F.when(year_first, F.concat(y, mark, m, mark, d)).when(month_first, F.concat(m, mark, d, mark, y)).otherwise(
            F.concat(d, mark, m, mark, y))
    return F.when(number.isNotNull(), _let(F.date_add(first, new), written)).otherwise(value)


def _phone(value: Column, key: str | Column) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _refill(rest, permute_digits(_digits_of(rest), key)))


def _number(value: Column, key: str | Column) -> Column:
    return _refill(value, permute_digits(_digits_of(value), key))


def _card(value: Column, key: str | Column) -> Column:
    """Permute all digits but the last, which checks the others."""
    digits = _digits_of(value)
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    valid = _let(body, lambda b: F.concat(b, F.pmod(10 - F.pmod(luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)), F.lit(10)).cast("string")))
    return _refill(value, valid)


PSEUDONYMS = {"email": _email, "secret": _secret, "ip": _ip, "date": _date, "phone": _phone, "ssn": _number,
              "local_phone": _number}


def _key_of(key: str | Column, kind: str) -> Column:
    """The key for one kind of data, so that equal digits of two kinds are not linked."""
    return F.concat(F.lit(key), F.lit(f":{kind}"))


def _pseudonym(value: Column, key: str | Column) -> Column:
    """Replace one found value by the pseudonym of the first kind whose pattern it fits as a whole."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    cases = [(whole(PATTERNS[kind]), make(value, _key_of(key, "phone" if "phone" in kind else kind))) for kind, make in PSEUDONYMS.items()]
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), value)


def _find_cards(text: Column) -> Column:
    """Return the places ``(start, end)`` of the valid card numbers in ``text``, from 0 and in order.

    Numbers can stand in a row with a card, so every number may begin one.
    """
    led = F.concat(F.lit("\n"), text)  # so that the first piece is always what stands before the first number
    forms = F.array(*(F.lit(f"^{form}") for form in CARD_FORMS))

    def card_size(numbers: Column) -> Column:
        cards = F.transform(forms, lambda form: F.regexp_substr(numbers, form))
        return F.coalesce(F.length(F.get(F.filter(cards, lambda card: luhn_sum(_digits_of(card)) % 10 == 0), F.lit(0))), F.lit(0))

    sizes = F.transform(F.regexp_extract_all(led, F.lit(CARD_START), F.lit(1)), card_size)
    steps = F.zip_with(F.transform(F.split(led, CARD_START), F.length), sizes,
                       lambda before, size: F.struct(before.alias("before"), F.coalesce(size, F.lit(0)).alias("size")))
    start = F.struct(F.lit(-1).alias("at"), F.lit(0).alias("end"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("cards"))

    def add(state: Column, step: Column) -> Column:
        at = state["at"] + step["before"]
        is_card = (step["size"] > 0) & (at >= state["end"])
        card = F.struct(at.alias("start"), (at + step["size"]).alias("end"))
        return F.struct(at.alias("at"), F.when(is_card, card["end"]).otherwise(state["end"]).alias("end"),
                        F.when(is_card, F.array_append(state["cards"], card)).otherwise(state["cards"]).alias("cards"))
    return F.aggregate(steps, start, add, lambda state: state["cards"])


def _replace_others(text: Column, key: str | Column) -> Column:
    """Replace the personal values in a text without cards."""
    pattern = "|".join(PATTERNS.values())
    gaps = F.split(text, pattern)
    values = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    return F.array_join(F.zip_with(
        gaps, F.transform(values, lambda value: _pseudonym(value, key)),
        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")


def replace_personal_data(text: Column, key: str | Column) -> Column:
    """Return ``text`` with every personal value replaced by its pseudonym.

    The text between the values stays as it is. Null stays null.
    """
    def replaced(cards: Column) -> Column:
        last = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))

        def part(card: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(cards, i - 1)["end"]).otherwise(0)
            number = F.substring(text, card["start"] + 1, card["end"] - card["start"])
            return F.concat(_replace_others(F.substring(text, before + 1, card["start"] - before), key),
                            F.when(card["end"] > card["start"], _card(number, _key_of(key, "card"))).otherwise(""))
        return F.array_join(F.transform(F.array_append(cards, last), part), "")
    return F.when(text.rlike(HINT), _let(_find_cards(text), replaced)).otherwise(text)


def pseudonymise(texts: DataFrame, key: str | Column, text_col: str = "text") -> DataFrame:
    """Return ``texts`` with the personal data in ``text_col`` replaced by pseudonyms.

    All rows and all other columns stay as they are. ``key`` is the secret that
    the pseudonyms depend on; use one key for all tables whose values are to
    stay linked. Null and empty texts stay as they are, repeated rows stay
    equal, and an empty table gives an empty result.
    """
    # As a column of a table with one row, the key appears in no plan or event log.
    secret = F.broadcast(texts.sparkSession.createDataFrame([(key,)], f"{KEY} string"))
    return texts.join(secret).withColumn(text_col, replace_personal_data(F.col(text_col), F.col(KEY))).drop(KEY)
