"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every value found is checked first (card numbers by their check digit, dates by
the calendar, address parts by their range). Its digits are then split in two
halves that take turns in shifting each other by a keyed amount, a Feistel
network. That is a permutation of all values of the format, so equal values get
equal pseudonyms in every document, different values different ones, and a card
number stays a valid card number. All of it is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, quoted, unused_name

ROUNDS = 8
# How dates are written. Where both orders fit, the month comes first in a date with slashes.
DATE_FORMS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
# What counts as a candidate, by kind; the first that matches at a place is taken.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "card": r"\d(?:[ -]?\d){12,18}",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}+(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-]|T\d)|(?<![\w./-])(?:\d{2}\.\d{2}\.|\d{2}/\d{2}/)\d{4}(?![\w/-]|\.\d)",
}
# Numbers side by side, with enough digits for a card. Which of them belong together is found out by ``numbers_apart``.
ROW = r"(?<![\w.-])(?=\d(?:[ -]?\d){12})N(?:[ -]N)*+".replace("N", r"(?!\d{1,3}\.\d{1,3}\.)\d{1,19}+(?!\w|-(?!\d))")
ANY = "|".join((PATTERNS | {"card": ROW}).values())
# The ways in which card numbers are written.
CARDS = [r"^\d{13,19}(?!\d)", r"^\d{4}(?:[ -]\d{4}){3}(?!\d)", r"^\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)", r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}(?!\d)", r"^\d{6}[ -]\d{13}(?!\d)"]
OTHERS = "^(?:" + "|".join(PATTERNS[kind] for kind in ("phone", "social", "date")) + ")"


def whole(kind: str, value: Column) -> Column:
    return value.rlike(r"\A(?:" + PATTERNS[kind] + r")\z")


def keyed_number(key: str, *parts: Column) -> Column:
    """A number of 60 bits that only holders of the key can predict."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def permuted(key: str, kind: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """A keyed permutation of the pairs (left below ``lefts``, right below ``rights``), as a struct."""

    def turn(pair: Column, step: Column) -> Column:
        a, b = pair["a"], pair["b"]
        shift = keyed_number(key, F.lit(kind), step.cast("string"), lefts.cast("string"), F.when(step % 2 == 0, b).otherwise(a).cast("string"))
        return F.struct(
            F.when(step % 2 == 0, (a + shift % lefts) % lefts).otherwise(a).alias("a"),
            F.when(step % 2 == 1, (b + shift % rights) % rights).otherwise(b).alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")), turn)


def permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 36)."""
    first = F.floor(F.length(digits) / 2).cast("int")
    second = F.length(digits) - first
    pair = permuted(key, kind, digits.substr(F.lit(1), first), digits.substr(first + 1, second), F.pow(F.lit(10), first).cast("long"), F.pow(F.lit(10), second).cast("long"))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), first, "0"), F.lpad(p["b"].cast("string"), second, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right, the last but one first, doubled and reduced to one digit."""

    def add(total: Column, i: Column) -> Column:
        digit = digits.substr(-i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def is_card(value: Column) -> Column:
    return whole("card", value) & (luhn_sum(F.regexp_replace(value, r"\D", "")) % 10 == 0)


def numbers_apart(row: Column) -> Column:
    """The values in a row of numbers, each as ``old`` after the text ``gap`` before it; the last ``old`` is empty.

    From left to right, the first way of writing a card that gives a valid one is
    taken, then other kinds of values. A row without any may be a card as a whole.
    """

    def step(state: Column, _: Column) -> Column:
        ahead = row.substr(state["next"], F.lit(40))
        cards = F.filter(F.array(*(F.regexp_extract(ahead, way, 0) for way in CARDS)), is_card)
        value = F.coalesce(F.get(cards, F.lit(0)), F.regexp_extract(ahead, OTHERS, 0))

        def after(v: Column) -> Column:
            end = state["next"] + F.length(v)
            gap = row.substr(state["done"], state["next"] - state["done"])
            passed = F.struct((state["next"] + F.length(F.regexp_extract(ahead, r"^\d+[ -]?", 0))).alias("next"), state["done"].alias("done"), state["found"].alias("found"))
            taken = F.struct((end + 1).alias("next"), end.alias("done"), F.concat(state["found"], F.array(F.struct(gap.alias("gap"), v.alias("old")))).alias("found"))
            return F.when(v == "", passed).otherwise(taken)

        return F.transform(F.array(value), after)[0]

    def finished(state: Column) -> Column:
        rest = row.substr(state["done"], F.length(row))
        card = (F.size(state["found"]) == 0) & is_card(row)
        return F.concat(
            F.when(card, F.array(F.struct(F.lit("").alias("gap"), row.alias("old")))).otherwise(state["found"]),
            F.array(F.struct(F.when(card, "").otherwise(rest).alias("gap"), F.lit("").alias("old"))),
        )

    none = F.from_json(F.lit("[]"), "array<struct<gap:string,old:string>>")
    start = F.struct(F.lit(1).alias("next"), F.lit(1).alias("done"), none.alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.size(F.split(row, "[ -]"))), start, step, finished)


def refilled(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, everything else in place."""

    def put(filled: Column, character: Column) -> Column:
        is_digit = character.rlike("[0-9]")
        text = F.concat(filled["text"], F.when(is_digit, digits.substr(filled["next"], F.lit(1))).otherwise(character))
        return F.struct(text.alias("text"), (filled["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put, lambda filled: filled["text"])


def other_date(key: str, value: Column, form: str) -> Column:
    """Another date of the years 1800 to 2199 in the same form; null if the value isn't one."""
    first = F.lit("1800-01-01").cast("date")
    day = F.datediff(F.try_to_date(value, form), first)
    # The calendar repeats after 146,097 = 189 * 773 days, so that these years are permuted within themselves.
    date = permuted(key, "date", F.floor(day / 773), day % 773, F.lit(189), F.lit(773))
    return F.when(day.between(0, 146_096), F.transform(F.array(date), lambda p: F.date_format(F.date_add(first, (p["a"] * 773 + p["b"]).cast("int")), form))[0])


def other_social(key: str, value: Column) -> Column:
    """Another valid social security number: no area 000, 666 or above 899, no group 00, no serial 0000."""
    area, group, serial = (part.cast("long") for part in (value.substr(1, 3), value.substr(5, 2), value.substr(8, 4)))
    pair = permuted(key, "social", area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999))

    def written(p: Column) -> Column:
        numbers = (p["a"] + F.when(p["a"] >= 665, 2).otherwise(1), F.floor(p["b"] / 9999) + 1, p["b"] % 9999 + 1)
        return F.concat_ws("-", *(F.lpad(n.cast("string"), size, "0") for n, size in zip(numbers, (3, 2, 4))))

    return F.when(~value.rlike("^(?:000|666|9)|-00-|-0000$"), F.transform(F.array(pair), written)[0])


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of a candidate, or null if it isn't valid."""
    digits = F.regexp_replace(value, r"\D", "")
    body = permuted_digits(key, "card", digits.substr(F.lit(1), F.length(digits) - 1))
    card = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]
    prefix = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    number = value.substr(F.length(prefix) + 1, F.length(value))
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    address = permuted(key, "address", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536))
    return (
        F.when(whole("email", value), F.concat(F.lit("user"), keyed_number(key, F.lit("email"), F.lower(value)).cast("string"), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole("card", value), F.when(luhn_sum(digits) % 10 == 0, refilled(value, card)))
        .when(whole("phone", value), F.concat(prefix, refilled(number, permuted_digits(key, "phone", F.regexp_replace(number, r"\D", "")))))
        .when(whole("address", value), F.when(F.forall(parts, lambda p: p < 256), F.transform(F.array(address), lambda p: F.concat_ws(".", *((x.cast("string")) for half in ("a", "b") for x in (F.shiftright(p[half], 8), p[half] % 256))))[0]))
        .when(whole("social", value), other_social(key, value))
        .when(whole("date", value), F.coalesce(*(other_date(key, value, form) for form in DATE_FORMS)))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in their texts, and ``n_replaced``, the number of values replaced.

    Values are e-mail addresses (whose names become keyed numbers), card, phone
    and social security numbers, IPv4 addresses and dates (``DATE_FORMS``). Candidates
    that fail their check stay as they are. A null text stays null with nothing
    replaced; a column named ``n_replaced`` gives way.
    """
    value = quoted(text)
    found = F.transform(
        F.regexp_extract_all(value, F.lit(ANY), F.lit(0)),
        lambda v: F.transform(
            F.when(v.rlike(r"\A(?:" + ROW + r")\z"), numbers_apart(v)).otherwise(F.array(F.struct(F.lit("").alias("gap"), v.alias("old")))),
            lambda part: F.struct(part["gap"].alias("gap"), part["old"].alias("old"), pseudonym(key, part["old"]).alias("new")),
        ),
    )
    # Most texts have no digit at all and skip the search.
    found = F.when(value.rlike("[0-9@]"), found)
    held = unused_name(docs, "found")
    docs = add_fields(docs, F.struct(value.alias(text), found.alias(held)), [text, held])
    between = F.split(quoted(text), ANY, -1)
    replaced = F.array_join(F.flatten(F.zip_with(between, held, lambda gap, parts: F.concat(F.array(gap), F.coalesce(F.transform(parts, lambda v: F.concat(v["gap"], F.coalesce(v["new"], v["old"]))), F.array(F.lit("")))))), "")
    count = F.size(F.filter(F.flatten(held), lambda v: v["new"].isNotNull()))
    result = F.struct(
        F.when(F.size(held) > 0, replaced).otherwise(quoted(text)).alias(text),
        F.when(F.size(held) > 0, count).otherwise(0).cast("long").alias("n_replaced"),
    )
    return add_fields(docs, result, [text, "n_replaced"]).drop(held)
