"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each valid value (card, phone and social security numbers, IP addresses,
dates, the local part of e-mail addresses, access keys) is replaced by
another valid value of the same format. The replacement is a keyed Feistel
permutation of the format's values, so equal values get equal pseudonyms in
all documents, different values stay different, and without the key nobody
can tell what stood there. Only DataFrame functions are used.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.sources.tables import table_path

ROUNDS = 8
KEY_SETTING = "sparktext.pseudonymKey"

CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})(?![\w/-])"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
SECRET = r"(?<!\w)(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[\w+/-]{8,}"
ANY = "|".join([EMAIL, ACCESS_KEY, SECRET, ADDRESS, DATE, SOCIAL, CARD, PHONE])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once and not copied into the expression at each use."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _permute(values: Column, radices: Column, key: Column) -> Column:
    """Keyed permutation of number arrays, each number below the radix at its place.

    A Feistel network: in turns, one half is shifted by amounts that depend
    on the key, the round and the other half.
    """
    def shifted(part: Column, limits: Column, other: Column, turn: Column) -> Column:
        seed = F.sha2(F.concat_ws("|", key, turn.cast("string"), F.array_join(other.cast("array<string>"), ",")), 256)
        return _let(seed, lambda s: F.zip_with(
            F.transform(part, lambda x, i: x + F.pmod(F.xxhash64(s, i), F.lit(1 << 20))), limits, lambda x, m: F.pmod(x, m).cast("int")))

    def network(v: Column) -> Column:
        half = F.floor(F.size(v["values"]) / 2).cast("int")
        halves = F.struct(*[F.slice(v[c], at, n).alias(name) for c, at, n, name in (
            ("values", F.lit(1), half, "a"), ("values", half + 1, F.size(v["values"]), "b"),
            ("radices", F.lit(1), half, "m"), ("radices", half + 1, F.size(v["values"]), "n"))])
        return _let(halves, lambda h: _let(
            F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(h["a"].alias("a"), h["b"].alias("b")), lambda s, turn: F.when(
                turn % 2 == 1, F.struct(shifted(s["a"], h["m"], s["b"], turn).alias("a"), s["b"].alias("b"))).otherwise(
                F.struct(s["a"].alias("a"), shifted(s["b"], h["n"], s["a"], turn).alias("b")))),
            lambda done: F.concat(done["a"], done["b"])))

    return _let(F.struct(values.alias("values"), radices.alias("radices")), network)


# Kinds of characters, the code of the first of each, and how many there are. "." stays as it is:
# digits, digits from 2, digits below 2, lower-case letters, hexadecimal letters, capitals.
_KINDS, _FIRST, _MANY = ".0NBahA", (0, 48, 50, 48, 97, 97, 65), (1, 10, 8, 2, 26, 6, 26)


def _permute_characters(value: Column, kinds: Column, key: Column) -> Column:
    """Permute ``value`` so that each character stays within its kind."""
    def permuted(v: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(v["value"]))
        characters = F.transform(places, lambda i: _let(
            F.instr(F.lit(_KINDS), F.substring(v["kinds"], i, F.lit(1))) - 1, lambda k: F.struct(
                F.substring(v["value"], i, F.lit(1)).alias("old"), F.get(F.array(*map(F.lit, _FIRST)), k).alias("first"),
                F.get(F.array(*map(F.lit, _MANY)), k).alias("many"))))
        return _let(characters, lambda c: F.array_join(F.zip_with(
            c, _permute(F.transform(c, lambda x: F.when(x["first"] == 0, 0).otherwise(F.ascii(x["old"]) - x["first"])), c["many"], key),
            lambda x, new: F.when(x["first"] == 0, x["old"]).otherwise(F.char(new + x["first"]))), ""))

    return F.when(F.length(value) > 0, _let(F.struct(value.alias("value"), kinds.alias("kinds")), permuted)).otherwise("")


def _kinds_of(value: Column) -> Column:
    out = F.regexp_replace(value, "[^0-9a-zA-Z]", ".")
    for pattern, kind in (("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0")):
        out = F.regexp_replace(out, pattern, kind)
    return out


def _luhn(digits: Column, doubled: int) -> Column:
    """Checksum; ``doubled`` says which places from the right, odd or even, count twice."""
    def worth(i: Column) -> Column:
        return _let(F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == doubled, 2).otherwise(1),
                    lambda d: F.when(d > 9, d - 9).otherwise(d))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + worth(i)) % 10


def _card(value: Column, key: Column) -> Column:
    """Keeps the leading digit, which names the network, and ends in the right check digit."""
    kinds = F.regexp_replace(_kinds_of(value), "^0|0$", ".")
    body = _let(_permute_characters(value, kinds, key), lambda new: F.substring(new, F.lit(1), F.length(new) - 1))
    return _let(body, lambda b: F.concat(b, _let(F.regexp_replace(b, r"\D", ""), lambda d: (10 - _luhn(d, 1)) % 10).cast("string")))


def _phone(value: Column, key: Column) -> Column:
    """Keeps the country code, and keeps three-digit groups from starting with 0 or 1 if they did not."""
    code = F.length(F.regexp_extract(value, r"^\+\d{1,3}", 0))
    kinds = F.concat(F.repeat(F.lit("."), code), F.substring(_kinds_of(value), code + 1, F.length(value)))
    kinds = F.regexp_replace(kinds, "(?<!0)0(?=00(?!0))", "N")
    low = lambda k: F.array_join(F.transform(F.sequence(F.lit(1), F.length(k)), lambda i: _let(F.substring(k, i, F.lit(1)), lambda x: F.when(
        (x == "N") & (F.substring(value, i, F.lit(1)) < "2"), "B").otherwise(x))), "")
    return _permute_characters(value, _let(kinds, low), key)


def _address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    return F.array_join(_permute(parts, F.array(*[F.lit(256)] * 4), key).cast("array<string>"), ".")


_DAYS = (17, 4297)  # the days from 1900-01-01 to 2099-12-31 as a product


def _date(value: Column, key: Column) -> Column:
    """Another day of the years 1900 to 2099 in the same notation; other dates stay."""
    first, out = F.to_date(F.lit("1900-01-01")), value

    def moved(notation: str) -> Callable[[Column], Column]:
        return lambda day: F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), _let(
            _permute(F.array(F.floor(day / _DAYS[1]).cast("int"), (day % _DAYS[1]).cast("int")), F.array(*map(F.lit, _DAYS)), key),
            lambda new: F.date_format(F.date_add(first, F.get(new, F.lit(0)) * _DAYS[1] + F.get(new, F.lit(1))), notation)))

    for pattern, notation in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d/", "dd/MM/yyyy"), (r"^\d\d\.", "dd.MM.yyyy")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(notation)), first)
        out = F.when(value.rlike(pattern), F.coalesce(_let(day, moved(notation)), value)).otherwise(out)
    return out


def _tail(value: Column, head: str, key: Column) -> Column:
    """Keep what ``head`` matches at the start and permute the rest."""
    def permuted(rest: Column) -> Column:
        kinds = _kinds_of(rest)
        return _permute_characters(rest, F.when(rest.rlike("^[0-9a-f]+$"), F.regexp_replace(kinds, "a", "h")).otherwise(kinds), key)
    return F.concat(F.regexp_extract(value, head, 0), _let(F.regexp_replace(value, head, ""), permuted))


def pseudonym(value: Column, key: Column) -> Column:
    """Pseudonym of one found value; a value that is not valid in its format stays."""
    digits = F.regexp_replace(value, r"\D", "")
    at = F.instr(value, "@")
    local = F.substring(value, F.lit(1), at - 1)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    octets = F.split(value, r"\.").cast("array<int>")
    return (F.when(at > 0, F.concat(_permute_characters(local, _kinds_of(local), key), F.substring(value, at, F.length(value))))
            .when(whole(ACCESS_KEY), _tail(value, "^AKIA", key))
            .when(value.rlike(r"^[A-Za-z]"), _tail(value, r"^[A-Za-z_-]+\s*[=:]\s*[\"']?", key))
            .when(whole(ADDRESS), F.when(F.forall(octets, lambda x: x < 256), _address(value, key)).otherwise(value))
            .when(whole(DATE), _date(value, key))
            .when(whole(SOCIAL), _permute_characters(value, _kinds_of(value), key))
            .when(whole(CARD) & (_luhn(digits, 0) == 0), _card(value, key))
            .when(whole(PHONE) & F.length(digits).between(7, 15), _phone(value, key))
            .otherwise(value))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced, and ``n_replaced`` per row.

    A null text stays null with 0 replaced; texts without personal values
    are returned unchanged. All rows and other columns stay, also repeated
    rows; a column named ``n_replaced`` is replaced.
    """
    kept = [c for c in docs.columns if c != "n_replaced"]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], F.regexp_extract_all("text", F.lit(ANY), 0).alias("_values"))
    new = found.withColumn("_new", F.transform("_values", lambda v: pseudonym(v, F.lit(key))))
    joined = F.array_join(F.zip_with(F.split("text", ANY, -1), F.col("_new"), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_values", "_new", lambda a, b: a != b), lambda x: x))
    return new.select(*[F.when(F.size("_values") > 0, joined).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in kept],
                      F.when(F.size("_values") > 0, changed).otherwise(0).alias("n_replaced"))


def pseudonymised_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text, n_replaced)`` for every row of ``documents``.

    The key is the setting ``sparktext.pseudonymKey``. Without it each run
    draws its own, and pseudonyms are then linked within the run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return pseudonymised(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"), key)
