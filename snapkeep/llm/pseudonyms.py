"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone numbers, bank accounts (IBAN), IPv4 and IPv6 addresses, social
security numbers and dates are validated and then permuted within their own format
by a keyed Feistel network: the result is again a valid value, equal values stay
equal across documents, and only the key's holder can undo it. E-mail addresses have
no fixed length and become keyed hashes in address form. Everything is built from
Spark SQL functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.tables import read

ROUNDS = 8
#: Session setting that holds the key; without it each run draws its own. Spark redacts settings named secret.
KEY_SETTING = "spark.snapkeep.pseudonymSecret"

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
DATE = r"(?<![0-9/.-])(?:(?:19|20)[0-9]{2}([-/])[0-9]{2}\1[0-9]{2}|[0-9]{2}([./])[0-9]{2}\2(?:19|20)[0-9]{2})(?![0-9/-])"
#: Up to 15 digits after a plus sign.
ABROAD = r"(?<![0-9+])\+[1-9](?:[ ./-]?[0-9]){7,14}(?![0-9])"
#: In one piece or in groups of four, of which all but the first after the check digits hold a digit.
ACCOUNT = (
    r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
    r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![\p{L}\p{N}])"
)
#: Addresses that hosts can have: global ones, those of private networks and of a single link.
ADDRESS_6 = r"(?<![\p{L}\p{N}:])(?:[23][0-9A-Fa-f]{3}|[Ff][CDcd][0-9A-Fa-f]{2}|[Ff][Ee]80)(?::[0-9A-Fa-f]{0,4}){2,7}(?![\p{L}\p{N}:])"
PERSONAL = "|".join((EMAIL, ACCOUNT, ADDRESS_6, CARD, PHONE, ABROAD, ADDRESS, SOCIAL, DATE))

#: The days from 1900-01-01 to 2099-12-31 number 73,049, which is 17 times 4,297.
_DATE_SIDES = (17, 4297)


def feistel(x: Column, y: Column, x_size: int, y_size: int, key: str) -> Column:
    """A keyed permutation of the pairs (x, y) with 0 <= x < x_size and 0 <= y < y_size.

    Each round adds a hash of one side to the other, modulo its size.
    """

    def noise(turn: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(f"{x_size}x{y_size}"), turn, other), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    def step(pair: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        return F.struct(
            F.when(odd, (pair.x + noise(turn, pair.y)) % x_size).otherwise(pair.x).alias("x"),
            F.when(odd, pair.y).otherwise((pair.y + noise(turn, pair.x)) % y_size).alias("y"),
        )

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    step = lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s.out, F.substr(s.rest, F.lit(1), F.lit(1))).alias("out"), F.substr(s.rest, F.lit(2)).alias("rest"))
    ).otherwise(F.struct(F.concat(s.out, c).alias("out"), s.rest.alias("rest")))
    return F.aggregate(F.split(pattern, ""), F.struct(F.lit("").alias("out"), digits.alias("rest")), step, lambda s: s.out)


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers; a whole number is valid when it divides by ten."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    value = lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _card(found: Column, key: str) -> Column:
    """Keeps the issuer's six digits, permutes the next six, and any beyond, and mends the check digit."""
    digits = _digits(found)
    head, middle = F.substring(digits, 1, 6), F.substring(digits, 7, 6)
    rest = F.substr(digits, F.lit(13), F.length(digits) - 13)
    sides = feistel(F.substring(middle, 1, 3), F.substring(middle, 4, 3), 1000, 1000, key)
    # The digits after the twelfth shift by an amount that the first twelve decide.
    shift = F.conv(F.substring(F.sha2(F.concat(F.lit(key), head, middle), 256), 1, 14), 16, 10).cast("long")
    size = F.pow(F.lit(10.0), F.length(rest)).cast("long")
    moved = F.when(F.length(rest) == 0, "").otherwise(
        F.lpad(((F.coalesce(rest.try_cast("long"), F.lit(0)) + shift) % size).cast("string"), F.length(rest), "0")
    )
    body = F.concat(head, _padded(sides.x, 3), _padded(sides.y, 3), moved)
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return _refill(found, F.concat(body, check))


def _phone(found: Column, key: str) -> Column:
    """Keeps country code and the first digits of area and exchange; permutes the other eight."""
    digits = _digits(found)
    code = F.substr(digits, F.lit(1), F.length(digits) - 10)
    local = F.right(digits, F.lit(10))
    sides = feistel(F.concat(F.substring(local, 2, 2), F.substring(local, 5, 2)), F.substring(local, 7, 4), 10_000, 10_000, key)
    first = _padded(sides.x, 4)
    new = F.concat(code, F.substring(local, 1, 1), F.substring(first, 1, 2), F.substring(local, 4, 1), F.substring(first, 3, 2), _padded(sides.y, 4))
    return _refill(found, new)


def _last_six(digits: Column, key: str) -> Column:
    """``digits`` with the last six permuted."""
    sides = feistel(F.substring(digits, -6, 3), F.substring(digits, -3, 3), 1000, 1000, key)
    return F.concat(F.substr(digits, F.lit(1), F.length(digits) - 6), _padded(sides.x, 3), _padded(sides.y, 3))


def account_remainder(account: Column) -> Column:
    """The remainder by 97 that checks bank accounts; a whole account is valid when it is 1."""
    plain = F.replace(account, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))  # letters count from 10 for A

    def add(total: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), total * 10 + c.try_cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def _account(found: Column, key: str) -> Column:
    """Keeps country and bank; permutes the last six digits and mends the check digits."""
    moved = _refill(found, _last_six(_digits(found), key))
    open_check = F.concat(F.substring(moved, 1, 2), F.lit("00"), F.substr(moved, F.lit(5)))
    check = _padded(98 - account_remainder(open_check), 2)
    return F.concat(F.substring(moved, 1, 2), check, F.substr(moved, F.lit(5)))


def _groups(found: Column) -> Column:
    """The eight groups of an IPv6 address, or NULL when it is none."""
    parts = F.split(found, "::")
    side = lambda k: F.coalesce(F.split(F.get(parts, F.lit(k)), ":"), F.array().cast("array<string>"))
    missing = 8 - F.size(side(0)) - F.size(side(1))
    whole = F.concat(side(0), F.array_repeat(F.lit("0"), missing), side(1))
    fits = F.when(F.size(parts) == 1, missing == 0).otherwise((F.size(parts) == 2) & (missing > 0))
    return F.when(fits & ~F.array_contains(whole, ""), whole)


def _address_6(found: Column, key: str) -> Column:
    """Keeps the provider's two groups and permutes the other six; all eight are written out."""
    groups = _groups(found)
    value = lambda k: F.conv(F.get(groups, F.lit(k)), 16, 10).cast("long")
    side = lambda k: (value(k) * 65_536 + value(k + 1)) * 65_536 + value(k + 2)
    sides = feistel(side(2), side(5), 1 << 48, 1 << 48, key)
    text = lambda n: [F.lower(F.hex(F.shiftright(n, bits) % 65_536)) for bits in (32, 16, 0)]
    return F.concat_ws(":", *(F.lower(F.get(groups, F.lit(k))) for k in (0, 1)), *text(sides.x), *text(sides.y))


def _address(found: Column, key: str) -> Column:
    part = lambda k: F.split(found, r"\.")[k].cast("long")
    sides = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), 65_536, 65_536, key)
    halves = (F.floor(sides.x / 256), sides.x % 256, F.floor(sides.y / 256), sides.y % 256)
    return F.concat_ws(".", *(h.cast("string") for h in halves))


def _social(found: Column, key: str) -> Column:
    """Keeps the area; permutes group (1 to 99) and serial number (1 to 9999)."""
    sides = feistel(F.substring(found, 5, 2).cast("long") - 1, F.substring(found, 8, 4).cast("long") - 1, 99, 9999, key)
    return F.concat(F.substring(found, 1, 4), _padded(sides.x + 1, 2), F.lit("-"), _padded(sides.y + 1, 4))


def _date_of(found: Column, order: str) -> Column:
    """The date that the text states in this order of its parts, or NULL when there is no such day."""
    first, second, year = F.substring(found, 1, 2), F.substring(found, 4, 2), F.right(found, F.lit(4))
    if order == "yyyyMMdd":
        return F.when(found.rlike("^[0-9]{4}"), F.translate(found, "/", "-")).try_cast("date")
    if order == "ddMMyyyy":
        return F.when(found.rlike("^[0-9]{2}[./]"), F.concat_ws("-", year, second, first)).try_cast("date")
    return F.when(found.rlike("^[0-9]{2}/"), F.concat_ws("-", year, first, second)).try_cast("date")


def _date(found: Column, key: str) -> Column:
    """Month-first dates are those that are no date when read day-first; NULL stands for no date at all."""
    first = F.lit("1900-01-01").cast("date")
    orders = ("yyyyMMdd", "ddMMyyyy", "MMddyyyy")
    number = F.datediff(F.coalesce(*(_date_of(found, order) for order in orders)), first)
    a, b = _DATE_SIDES
    sides = feistel(F.floor(number / b), number % b, a, b, key)
    moved = F.date_add(first, (sides.x * b + sides.y).cast("int"))
    own = F.coalesce(*(F.when(_date_of(found, order).isNotNull(), F.date_format(moved, order)) for order in orders))
    return _refill(found, own)


def _email(found: Column, key: str) -> Column:
    digest = F.sha2(F.concat(F.lit(key), F.lower(found)), 256)
    return F.concat(F.lit("user."), F.substring(digest, 1, 12), F.lit("@mail."), F.substring(digest, 13, 8), F.lit(".invalid"))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself when it isn't valid."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    octets = F.forall(F.split(found, r"\."), lambda x: x.try_cast("int") <= 255)
    social = (F.substring(found, 5, 2) != "00") & (F.substring(found, 8, 4) != "0000") & ~found.rlike("^(000|666|9)")
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(whole(ACCOUNT), F.when(account_remainder(found) == 1, _account(found, key)).otherwise(found))
        .when(whole(ADDRESS_6), F.when(_groups(found).isNotNull(), _address_6(found, key)).otherwise(found))
        .when(whole(CARD), F.when(luhn_sum(_digits(found)) % 10 == 0, _card(found, key)).otherwise(found))
        .when(whole(SOCIAL), F.when(social, _social(found, key)).otherwise(found))
        .when(whole(ADDRESS), F.when(octets, _address(found, key)).otherwise(found))
        .when(whole(DATE), F.coalesce(_date(found, key), found))
        .when(whole(PHONE), _phone(found, key))
        .otherwise(_refill(found, _last_six(_digits(found), key)))
    )


def pseudonymise(documents: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """The documents with personal data in ``text`` replaced; other columns stay.

    NULL stays NULL, and a text without personal data is returned unchanged. With
    ``count``, a column of that name tells how many values were replaced; it is 0 for
    NULL texts. Repeated rows stay repeated, and an empty table stays empty.
    """
    # As the result of a subquery, the key stands in no printed or logged plan.
    hidden = documents.sparkSession.createDataFrame([(key,)], "key string").scalar()
    kept = documents.columns
    spare = "_" * (1 + max(map(len, kept)))  # longer than any given name
    key_column, pairs_column = f"{spare}k", f"{spare}p"
    documents = documents.withColumn(key_column, hidden)
    source, key = F.col(text), F.col(key_column)
    found = F.regexp_extract_all(source, F.lit(PERSONAL), 0)
    new = F.transform(found, lambda m: pseudonym(m, key))
    # Only texts with an @, two near colons or four digits can hold a match; the full pattern skips the rest.
    likely = source.rlike("@|:[0-9A-Fa-f]{0,4}:|[0-9][0-9./ )-]{0,2}[0-9][0-9./ )-]{0,2}[0-9][0-9./ )-]{0,2}[0-9]")
    pairs = F.when(likely, F.arrays_zip(found.alias("old"), new.alias("new")))
    marked = documents.withColumn(pairs_column, pairs)
    joined = F.array_join(
        F.flatten(
            F.zip_with(
                F.split(source, PERSONAL, -1),
                F.col(f"{pairs_column}.new"),
                lambda between, value: F.array(between, F.coalesce(value, F.lit(""))),
            )
        ),
        "",
    )
    hit = F.size(pairs_column) > 0
    columns = [F.when(hit, joined).otherwise(source).alias(text) if c == text else F.col(f"`{c}`") for c in kept]
    if count:
        columns.append(F.coalesce(F.size(F.filter(pairs_column, lambda p: p.old != p.new)), F.lit(0)).alias(count))
    return marked.select(columns)


def run_key(spark: SparkSession) -> str:
    """The session's key, or a fresh one that links values within this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text under pseudonyms, with the number of values replaced."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(documents, run_key(spark), count="n_replaced")
