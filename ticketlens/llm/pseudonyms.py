"""Replaces personal data by pseudonyms of the same format.

Card numbers, phone numbers, IPv4 addresses, dates, e-mail names and
credentials are found by pattern and checked (check digit, ranges, calendar). Phone numbers are North
American ones, and any behind ``+`` and a country code. A credential is what follows a name such as
``password`` and an equals sign or colon. Each valid value is
permuted inside the set of all values of its format by a keyed Feistel network: two halves take turns
in shifting each other by a keyed hash. So a card number stays a valid card number, equal values
get equal pseudonyms in all documents and different values different ones, and who
holds the key can undo it (``undo=True``).

Digits in a row may hold several values, as in tables and payment lines. Phone numbers and dates are taken
out by their form; in what is left, cards in their usual groups go before any other grouping. Undoing can
misread a card if digits beside it happen to form another valid card with its pseudonym.

The key is read from a one-row table, so no plan or event log shows it.

What fails its check stays as it is, and so does all other text. Null texts stay null.
Dates outside 1900-01-01 to 2100-05-02 are not personal and stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.common import LOWER, UPPER, let

DIGITS = "0123456789"
ROUNDS = 8

# Possessive groups, because Java's matcher goes one call deeper for each repeat of others.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
CARD = r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
PHONE = r"(?<![0-9])(?:\+1[ .-]?)?\(?[2-9][0-9]{2}\)?[ .-]?[2-9][0-9]{2}[ .-]?[0-9]{4}(?![0-9])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"
ACCESS_KEY = r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])"
#: A number behind a plus sign; a date that follows is not part of it.
_NO_DATE = r"(?![0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})"
INTERNATIONAL = rf"(?<![0-9A-Za-z+])\+[1-9](?:(?:[ ./-]?[()]?|\)[ ]){_NO_DATE}[0-9]){{7,14}}(?![0-9A-Za-z])"
BRACKETED = r"(?<![0-9A-Za-z])\([0-9]{3}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
_CREDENTIAL = r"(?:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|client[_-]?secret)"
_NAMED = rf"(?i:{_CREDENTIAL})[\"']?[ ]?"
#: Behind an equals sign any value without a space counts, behind a colon one that holds a digit.
#: The short look back comes first, as it fails at once nearly everywhere.
SECRET = rf"(?<=[=:][ ]?[\"']?)(?:(?<={_NAMED}=[ ]?[\"']?)|(?<={_NAMED}:[ ]?[\"']?)(?=[^\s\"'<>,;&]*[0-9]))[^\s\"'<>,;&=]{{6,}}"
#: Digits grouped as on cards, at the start of a text or behind one separator.
GROUPED = r"^[ -]?(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})(?![0-9])"
_SHORT_CARD = r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4}(?![0-9A-Za-z])"
#: Groups of digits, 13 digits or more, up to the next phone number or date.
RUN = (
    rf"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){{12}})(?:{_SHORT_CARD}|[0-9]++(?![A-Za-z])"
    rf"(?:[ -](?!{_SHORT_CARD}|{PHONE}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?![0-9])|[0-9]{{2}}[./][0-9]{{2}}[./][0-9]{{4}}(?![0-9]))[0-9]++(?![0-9A-Za-z]))*+)"
)
ANY = "|".join([SECRET, EMAIL, ADDRESS, DATE, PHONE, INTERNATIONAL, BRACKETED, RUN, ACCESS_KEY])

#: Days from 1900-01-01 that dates are permuted in, as the product of the halves' sizes.
DATE_HALVES = (270, 271)


class Permutation:
    """Keyed permutations of number pairs and of strings, or their inverses."""

    def __init__(self, key: Column, undo: bool):
        order = range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS)
        self.rounds = F.array(*[F.lit(i) for i in order])
        self.key, self.sign = key, -1 if undo else 1

    def _digest(self, kind: str, turn: Column, half: Column) -> Column:
        return F.sha2(F.concat_ws(":", self.key, F.lit(kind), turn.cast("string"), half.cast("string")), 256)

    def _run(self, left: Column, right: Column, shifted: Callable[[Column, Column, Column, int], Column]) -> Column:
        def step(s: Column, turn: Column) -> Column:
            return F.when(
                turn % 2 == 0, F.struct(shifted(s["l"], s["r"], turn, 0).alias("l"), s["r"].alias("r"))
            ).otherwise(F.struct(s["l"].alias("l"), shifted(s["r"], s["l"], turn, 1).alias("r")))

        return F.aggregate(self.rounds, F.struct(left.alias("l"), right.alias("r")), step)

    def numbers(self, kind: str, left: Column, right: Column, sizes: tuple[Column, Column]) -> Column:
        """Permutes pairs of numbers under ``sizes``; a struct ``l, r``."""

        def shifted(half: Column, other: Column, turn: Column, side: int) -> Column:
            by = F.conv(F.substring(self._digest(kind, turn, other), 1, 14), 16, 10).cast("long")
            return F.pmod(half + self.sign * F.pmod(by, sizes[side]), sizes[side])

        return self._run(left.cast("long"), right.cast("long"), shifted)

    def characters(self, kind: str, text: Column, *alphabets: str) -> Column:
        """Permutes strings; each character stays in its alphabet, others stay put."""

        def shifted(half: Column, other: Column, turn: Column, side: int) -> Column:
            def moved(char: Column, i: Column, digest: Column) -> Column:
                by = F.conv(digest.substr(i % 31 * 2 + 1, F.lit(4)), 16, 10).cast("int")
                result = char
                for letters in alphabets:
                    place = F.instr(F.lit(letters), char)
                    new = F.lit(letters).substr(F.pmod(place - 1 + self.sign * by, F.lit(len(letters))) + 1, F.lit(1))
                    result = F.when(place > 0, new).otherwise(result)
                return result

            return let(
                self._digest(kind, turn, other),
                lambda d: F.array_join(F.transform(_characters(half), lambda c, i: moved(c, i, d)), ""),
            )

        middle = F.floor(F.length(text) / 2).cast("int")
        done = self._run(text.substr(F.lit(1), middle), text.substr(middle + 1, F.length(text)), shifted)
        return let(done, lambda s: F.concat(s["l"], s["r"]))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced in turn by those of ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        new = F.when(is_digit, digits.substr(s["used"] + 1, F.lit(1))).otherwise(c)
        return F.struct(F.concat(s["text"], new).alias("text"), (s["used"] + is_digit.cast("int")).alias("used"))

    return F.aggregate(_characters(layout), start, put, lambda s: s["text"])


def _padded(number: Column, length: Column | int) -> Column:
    return F.lpad(number.cast("string"), length, "0")


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` pass the Luhn test."""
    doubled = F.transform(
        F.reverse(_characters(body)),
        lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)).otherwise(c.cast("int")),
    )
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10)).cast("string")


def _is_card(value: Column) -> Column:
    return let(
        F.regexp_replace(value, "[^0-9]", ""),
        lambda d: (F.length(d) > 12) & (_check_digit(d.substr(F.lit(1), F.length(d) - 1)) == F.right(d, F.lit(1))),
    )


def _swapped(text: Column, pattern: str, values: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced in turn by ``values``."""
    return F.array_join(F.zip_with(F.split(text, pattern), values, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _cards(run: Column, permute: Permutation) -> Column:
    """Replaces the cards in a run of digit groups: those in usual groups or, if there are none, in any."""

    def step(s: Column, g: Column) -> Column:
        state = lambda text, skip: F.struct(text.alias("text"), skip.alias("skip"))
        return (
            F.when(s["skip"] > 0, state(s["text"], s["skip"] - 1))
            .when(g["card"] != "", state(F.concat(s["text"], _card(g["card"], permute)), F.regexp_count(g["card"], F.lit("[0-9]+")) - 1))
            .otherwise(state(F.concat(s["text"], g["group"]), F.lit(0)))
        )

    def with_cards(groups: Column) -> Column:
        card = lambda i: F.regexp_extract(F.array_join(F.slice(groups, i + 1, 5), ""), GROUPED, 0)
        return F.transform(
            groups, lambda g, i: F.struct(g.alias("group"), let(card(i), lambda c: F.when(_is_card(c), c).otherwise("")).alias("card"))
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("skip"))
    loose = _swapped(run, CARD, F.transform(F.regexp_extract_all(run, F.lit(CARD), F.lit(0)), lambda c: _card(c, permute)))
    phone_inside = run.rlike(f"^{_SHORT_CARD}$") & ~_is_card(run) & run.substr(6, 99).rlike(f"^{PHONE}$")
    return F.when(phone_inside, F.concat(run.substr(1, 5), _phone(run.substr(6, 99), permute))).otherwise(
        let(
            with_cards(F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0))),
            lambda found: F.when(F.exists(found, lambda g: g["card"] != ""), F.aggregate(found, start, step, lambda s: s["text"])).otherwise(loose),
        )
    )


def _card(value: Column, permute: Permutation) -> Column:
    def replaced(digits: Column) -> Column:
        n = F.length(digits) - 1
        body, first = digits.substr(F.lit(1), n), F.floor(n / 2).cast("int")
        sizes = F.pow(F.lit(10.0), first).cast("long"), F.pow(F.lit(10.0), n - first).cast("long")
        moved = permute.numbers("card", body.substr(F.lit(1), first), body.substr(first + 1, n), sizes)
        new = let(moved, lambda s: F.concat(_padded(s["l"], first), _padded(s["r"], n - first)))
        valid = _check_digit(body) == digits.substr(n + 1, F.lit(1))
        return F.when(valid, let(new, lambda b: _refill(value, F.concat(b, _check_digit(b))))).otherwise(value)

    return let(F.regexp_replace(value, "[^0-9]", ""), replaced)


def _phone(value: Column, permute: Permutation) -> Column:
    """Area and exchange codes start at 200, before and after."""
    prefix = F.regexp_extract(value, r"^(\+1[ .-]?)?", 0)

    def replaced(d: Column) -> Column:
        right = (d.substr(4, 3).cast("long") - 200) * 10000 + d.substr(7, 4).cast("long")
        moved = permute.numbers("phone", d.substr(1, 3).cast("long") - 200, right, (F.lit(800), F.lit(8_000_000)))
        digits = let(moved, lambda s: F.concat((s["l"] + 200).cast("string"), (s["r"] + 2_000_000).cast("string")))
        return let(digits, lambda new: F.concat(prefix, _refill(value.substr(F.length(prefix) + 1, F.length(value)), new)))

    return let(F.right(F.regexp_replace(value, "[^0-9]", ""), F.lit(10)), replaced)


def _other_phone(value: Column, permute: Permutation) -> Column:
    """Numbers of other countries keep their first digits; North American ones stay without a valid code."""
    line = F.lit(10_000)

    def local(d: Column) -> Column:
        area, exchange = d.substr(1, 3).cast("long"), d.substr(4, 3).cast("long")
        # all pairs of codes of which one is below 200, in order
        place = F.when(area < 200, area * 1000 + exchange).otherwise(200_000 + (area - 200) * 200 + exchange)
        moved = permute.numbers("other phone", place, d.substr(7, 4), (F.lit(360_000), line))

        def codes(s: Column) -> Column:
            low, rest = s["l"] < 200_000, s["l"] - 200_000
            area = F.when(low, F.floor(s["l"] / 1000)).otherwise(200 + F.floor(rest / 200))
            exchange = F.when(low, s["l"] % 1000).otherwise(rest % 200)
            return F.concat(_padded(area, 3), _padded(exchange, 3), _padded(s["r"], 4))

        return F.when((area >= 200) & (exchange >= 200), _phone(value, permute)).otherwise(let(moved, lambda s: refilled(codes(s), 10)))

    def refilled(digits: Column, n: Column | int) -> Column:
        return _refill(value, F.concat(F.substring(all_digits, F.lit(1), F.length(all_digits) - n), digits))

    def abroad(body: Column) -> Column:
        first = F.floor(F.length(body) / 2).cast("int")
        sizes = F.pow(F.lit(10.0), first).cast("long"), F.pow(F.lit(10.0), F.length(body) - first).cast("long")
        moved = permute.numbers("phone abroad", body.substr(F.lit(1), first), body.substr(first + 1, F.length(body)), sizes)
        return let(moved, lambda s: refilled(F.concat(_padded(s["l"], first), _padded(s["r"], F.length(body) - first)), F.length(body)))

    all_digits = F.regexp_replace(value, "[^0-9]", "")
    american = ~value.startswith("+") | (value.startswith("+1") & (F.length(all_digits) == 11))
    kept = F.when(all_digits.substr(1, 1).isin("1", "7"), 1).otherwise(2)
    return F.when(american, let(F.right(all_digits, F.lit(10)), local)).otherwise(let(all_digits.substr(kept + 1, F.length(all_digits)), abroad))


def _address(value: Column, permute: Permutation) -> Column:
    def replaced(o: Column) -> Column:
        size = F.lit(65536)
        moved = permute.numbers("address", o[0] * 256 + o[1], o[2] * 256 + o[3], (size, size))
        new = let(moved, lambda s: F.concat_ws(".", *[x.cast("string") for h in (s["l"], s["r"]) for x in (F.floor(h / 256), h % 256)]))
        return F.when(F.forall(o, lambda x: x < 256), new).otherwise(value)

    return let(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), replaced)


def _date(value: Column, layout: str, permute: Permutation) -> Column:
    left, right = DATE_HALVES
    start = F.lit("1900-01-01").cast("date")

    def replaced(day: Column) -> Column:
        moved = permute.numbers("date", F.floor(day / right), day % right, (F.lit(left), F.lit(right)))
        new = let(moved, lambda s: F.date_format(F.date_add(start, (s["l"] * right + s["r"]).cast("int")), layout))
        return F.when((day >= 0) & (day < left * right), new).otherwise(value)

    return let(F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), start), replaced)


def _secret(value: Column, permute: Permutation) -> Column:
    """Hexadecimal digits stay such."""
    return permute.characters("secret", value, DIGITS, LOWER[:6], LOWER[6:], UPPER)


def _pseudonym(value: Column, permute: Permutation) -> Column:
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(permute.characters("email", name, LOWER, UPPER, DIGITS), F.lit("@"), host))
        .when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), permute.characters("access", value.substr(5, 16), UPPER, DIGITS)))
        .when(whole(ADDRESS), _address(value, permute))
        .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(value, "yyyy-MM-dd", permute))
        .when(value.rlike("^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$"), _date(value, "dd.MM.yyyy", permute))
        .when(value.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _date(value, "MM/dd/yyyy", permute))
        .when(whole(PHONE), _phone(value, permute))
        .when(whole(INTERNATIONAL) | whole(BRACKETED), _other_phone(value, permute))
        .when(value.rlike("^[0-9][0-9 -]+$") & (F.length(F.regexp_replace(value, "[^0-9]", "")) > 12), _cards(value, permute))
        .otherwise(_secret(value, permute))
    )


def pseudonymise(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """``docs(text, ...)`` with personal data in ``text`` replaced, and ``n_replaced``, which replaces a column of that name."""
    keys = docs.sparkSession.createDataFrame([(key,)], "pseudonym_key string")
    docs = docs.withColumn("_pseudonym_key", keys.scalar())
    permute = Permutation(F.col("_pseudonym_key"), undo)
    pattern = ANY

    def replaced(found: Column) -> Column:
        new = F.transform(found, lambda value: F.coalesce(_pseudonym(value, permute), value))
        return let(
            new,
            lambda values: F.struct(
                _swapped(F.col("text"), pattern, values).alias("text"),
                F.size(F.filter(F.zip_with(found, values, lambda a, b: a != b), lambda x: x)).cast("long").alias("n"),
            ),
        )

    has_any = F.col("text").rlike("[0-9@=]") & F.col("text").rlike(pattern)
    unchanged = F.struct(F.col("text").alias("text"), F.lit(0).cast("long").alias("n"))
    result = F.when(has_any, let(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), replaced)).otherwise(unchanged)
    return (
        docs.withColumn("_new", result)
        .withColumns({"text": F.col("_new.text"), "n_replaced": F.col("_new.n")})
        .drop("_new", "_pseudonym_key")
    )
