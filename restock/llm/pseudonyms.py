"""Personal data replaced by format-preserving pseudonyms, in SQL expressions only.

Numbers and dates are first validated (Luhn digit, byte ranges, calendar), then permuted
within their own format by a keyed Feistel network.  The permutation is one to one and
depends on nothing but the key and the value, so the same card or phone number gets the
same pseudonym in every document, two numbers never meet in one, and texts stay linked.
E-mail addresses have no fixed format to permute and get a keyed digest as their name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
DAYS = 65_536

EMAIL = r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++)+"
IP_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
SLASH_DATE = r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
CARD = r"(?<!\d)(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"
CARD_DIGITS = range(19, 12, -1)
# Beside other numbers only groups as on cards count, so that lists of small numbers are no cards.
CARD_GROUPS = r"\d{3,}(?:[ -]\d{3,})*(?:[ -]\d{1,2})?"
KINDS = (EMAIL, IP_ADDRESS, ISO_DATE, SLASH_DATE, SOCIAL_SECURITY, PHONE)


def pseudonymise(docs: DataFrame, secret: str, text: str = "text", count: str | None = "n_replaced") -> DataFrame:
    """Replace the personal data in each whole text and append how many values were replaced.

    Replaced are e-mail addresses, IPv4 addresses, phone numbers of ten digits after the
    country code, social security numbers, payment card numbers with a valid Luhn digit
    (the first digit stays, the last is made valid again), and valid dates from 1900 to
    mid-2079.  A card number may stand beside other numbers, such as its expiry date or
    security code.  Numbers and dates that fail validation stay as they are.  Null texts
    stay null with a count of 0; all other columns and rows are kept, and a column already
    named `count` is replaced.
    """
    # Every kind holds a digit or an @; texts without either are passed on unread.
    found = F.when(F.col(text).rlike(r"[@\d]"), F.regexp_extract_all(text, F.col("__pattern"), F.lit(0)))
    changed = F.transform("__found", lambda m: F.coalesce(_pseudonym(m, secret), m))
    between = F.split(text, F.col("__pattern"), -1)
    joined = F.array_join(F.zip_with(between, "__changed", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    names = [c for c in docs.columns if c != count]
    out = (docs.select(*names, _pattern(F.col(text)).alias("__pattern")).withColumn("__found", found)
           .withColumn("__changed", F.when(F.size("__found") > 0, changed))
           .select(*[F.when(F.col("__changed").isNull(), F.col(text)).otherwise(joined).alias(text) if c == text else F.col(c)
                     for c in names],
                   F.coalesce(F.size(F.filter(F.zip_with("__found", "__changed", lambda a, b: a != b), lambda x: x)),
                              F.lit(0)).alias(count or "__count")))
    return out if count else out.drop("__count")


def _pattern(text: Column) -> Column:
    """What to look for in a text: all kinds of fixed form, and the valid card numbers that it holds."""
    fixed = "|".join(f"(?:{kind})" for kind in KINDS)
    # A look-ahead takes no text, so runs of each length are found from every number on.
    beside = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=(\d(?:[ -]?\d){{{n - 1}}})(?!\d))"), F.lit(1))
                                 for n in CARD_DIGITS]))
    runs = F.concat(F.regexp_extract_all(text, F.lit(CARD), F.lit(0)), F.filter(beside, lambda x: x.rlike(f"^{CARD_GROUPS}$")))
    valid = F.filter(runs, lambda x: F.call_function("luhn_check", F.regexp_replace(x, r"\D", "")))
    cards = F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.array_join(F.array_distinct(valid), "|"))
    return F.when(cards != "", F.concat(F.lit(rf"{fixed}|(?<!\d)(?:"), cards, F.lit(r")(?!\d)"))).otherwise(fixed)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, secret: str, kind: str) -> Column:
    """Permute the pairs (left, right), 0 <= left < left_size and 0 <= right < right_size, under a key."""

    def mixed(value: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(kind), i, value), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def one_round(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (state.l + mixed(state.r, i)) % left_size).otherwise(state.l).alias("l"),
            F.when(even, state.r).otherwise((state.r + mixed(state.l, i)) % right_size).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def _pseudonym(match: Column, secret: str) -> Column:
    """The pseudonym of one match, or null if it is no valid value."""
    digits = F.regexp_replace(match, r"\D", "")
    full = lambda kind: match.rlike(f"^(?:{kind})$")
    address = F.sha2(F.concat(F.lit(f"{secret}|email|"), F.lower(match)), 256)
    return (F.when(match.contains("@"), F.concat(F.lit("user."), F.substring(address, 1, 16), F.lit("@example.com")))
            .when(full(IP_ADDRESS), _ip(match, secret))
            .when(full(ISO_DATE), _date(match, "yyyy-MM-dd", secret))
            .when(full(SLASH_DATE), _date(match, "dd/MM/yyyy", secret))
            .when(full(SOCIAL_SECURITY), _refill(match, _digits(digits, secret, "ssn")))
            .when(full(PHONE), _refill(match, F.concat(
                digits.substr(F.lit(1), F.length(digits) - 10),
                _digits(F.right(digits, F.lit(10)), secret, "phone"))))
            .when(F.call_function("luhn_check", digits), _refill(match, _card(digits, secret))))


def _digits(digits: Column, secret: str, kind: str) -> Column:
    """Permute a string of 2 to 36 digits among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), size(half), size(rest), secret, kind)
    return F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p.l.cast("string"), half, "0"), F.lpad(p.r.cast("string"), rest, "0")))[0]


def _card(digits: Column, secret: str) -> Column:
    """Permute a card number's digits between the first and the last, then set the Luhn digit."""
    inner = _digits(digits.substr(F.lit(2), F.length(digits) - 2), secret, "card")
    return F.transform(F.array(F.concat(F.left(digits, F.lit(1)), inner)), lambda body: F.concat(body, F.filter(
        F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d)))[0]))[0]


def _ip(match: Column, secret: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65_536), F.lit(65_536), secret, "ip")
    text = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *[x.cast("string") for half in (p.l, p.r) for x in (F.floor(half / 256), half % 256)]))[0]
    return F.when(F.forall(parts, lambda x: x < 256), text)


def _date(match: Column, form: str, secret: str) -> Column:
    """A valid date becomes another of the DAYS days from FIRST_DAY on."""
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_date(match, form), first)
    pair = feistel(F.floor(day / 256), day % 256, F.lit(256), F.lit(DAYS // 256), secret, "date")
    moved = F.transform(F.array(pair), lambda p: F.date_format(F.date_add(first, (p.l * 256 + p.r).cast("int")), form))[0]
    return F.when((day >= 0) & (day < DAYS), moved)


def _refill(match: Column, digits: Column) -> Column:
    """The match with its digits replaced in order, and its other characters as they were."""

    def character(held: Column, i: Column) -> Column:
        own = match.substr(i, F.lit(1))
        nth = F.length(F.regexp_replace(match.substr(F.lit(1), i), r"\D", ""))
        return F.when(own.rlike(r"\d"), held.substr(nth, F.lit(1))).otherwise(own)

    # The array of one holds the new digits, so that they are worked out once and not for each character.
    return F.transform(F.array(digits), lambda held: F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(match)), lambda i: character(held, i)), ""))[0]
