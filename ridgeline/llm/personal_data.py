"""Find personal data: patterns propose spans, checksums confirm them, words nearby add to the score."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import read_table

#: Characters before and after a span in which words that hint at its kind are looked for.
NEAR = 40
#: Spans with at least this score are reported.
THRESHOLD = 0.5
FOUND = "array<struct<start:int,end:int,score:double>>"


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def n_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda span: F.length(digits(span)).between(least, most)


def luhn(span: Column) -> Column:
    """From the right, every second digit doubled (less 9 if above 9); the sum must end in 0."""
    reverse = F.reverse(digits(span))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add) % 10 == 0


def mod_97(span: Column) -> Column:
    """With the first four characters moved to the end and A-Z read as 10-35, the rest by 97 must be 1."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def bytes_only(span: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return span.rlike(rf"^{part}(?:\.{part}){{3}}$")


class Kind(NamedTuple):
    """``needs``: a character without which no text holds this kind. ``score`` is that of a span
    that passes ``check``; one of the words ``near`` it adds 0.4."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    near: str
    needs: str | None = None


# A pattern begins where a run of its first characters begins, or where the last match ended, and
# gives nothing back (++): so long runs take linear time and no stack.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda span: F.lit(True), 0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", bytes_only, 0.6, "ip|address|server|host", "."),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", lambda span: n_digits(13, 19)(span) & luhn(span), 0.8, "card|visa|credit|paid"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", n_digits(9, 15), 0.7, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", mod_97, 0.8, "iban|account|bank|konto"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|tax", "-"),
)


def spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind, leftmost first and not overlapping, in code points with the end excluded."""
    gaps, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def add(sofar: Column, k: Column) -> Column:
        span, gap = F.get(matches, k), F.get(gaps, k)
        start = sofar["end"] + F.length(gap)
        end = start + F.length(span)
        around = F.lower(F.concat(F.right(gap, F.lit(NEAR)), F.lit(" "), F.left(F.get(gaps, k + 1), F.lit(NEAR))))
        score = F.lit(kind.score) + F.when(around.rlike(rf"\b(?:{kind.near})"), 0.4).otherwise(0.0)
        new = F.when(kind.check(span) & (score >= THRESHOLD), F.array(F.struct(start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))))
        return F.struct(end.alias("end"), F.concat(sofar["found"], F.coalesce(new, F.array().cast(FOUND))).alias("found"))

    nothing = F.array().cast(FOUND)
    found = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), F.struct(F.lit(0).alias("end"), nothing.alias("found")), add, lambda sofar: sofar["found"])
    holds = text.rlike(kind.pattern) if kind.needs is None else text.contains(kind.needs) & text.rlike(kind.pattern)
    return F.when(holds, found).otherwise(nothing)


def personal_data(docs: DataFrame, output: str, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with the new column ``output``: a struct with the array of spans of each kind.

    Null is an empty text, and an empty text has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(output, F.struct(*(spans(whole, kind).alias(kind.name) for kind in kinds)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of e-mail addresses, IP addresses, cards and phones, and all spans as text."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "found").select("doc_id", "found.*")
    base, all_ = [k.name for k in KINDS[:4]], [k.name for k in KINDS]

    def written(name: str) -> Column:
        return F.transform(name, lambda span: F.concat_ws(":", F.lit(name), span["start"], span["end"]))

    def listed(names: list[str]) -> Column:
        return F.array_join(F.concat(*map(written, names)), ",")

    return found.select("doc_id", *(F.size(n).cast("bigint").alias(f"n_{n}") for n in base), F.sha2(listed(base), 256).alias("base_sha256"), listed(all_).alias("spans"))
