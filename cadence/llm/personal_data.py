"""Personal data in texts: patterns propose spans, checks confirm them, context rates them.

Everything is a column expression, so the search runs inside the scan's stage without a
shuffle and without Python.  A text is cut at the matches of one pattern; the lengths of the
pieces give the places of the matches, counted in code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CUT = "\u0001"  # marks the matches; the same character in a text is replaced first
_NEARBY = 40

# Possessive repeats (``++``) never step back, so a long run of digits or letters costs one
# pass.  Where a run that failed once must not be tried again from its second character, a
# look-behind says so.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_iban(match: Column) -> Column:
    """Whether the account number leaves 1 when divided by 97 (letters count from A = 10)."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(
        F.filter(moved, lambda c: c != ""), F.lit(0),
        lambda acc, c: F.when(c >= "A", (acc * 100 + F.ascii(c) - 55) % 97)
        .otherwise((acc * 10 + F.ascii(c) - 48) % 97))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a character that every match holds, so most texts skip the pattern.  Spans
    score ``score``, and ``near`` more beside one of the ``context`` words.  Only those that
    reach ``least`` are reported.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    hint: str = ""
    score: float = 0.6
    near: float = 0.3
    context: str = "$^"
    least: float = 0.0


KINDS = (
    Kind("email", EMAIL, lambda m: F.lit(True), "@", 0.9, 0.1, "e-?mail|contact|write|@"),
    Kind("ip", IP, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), ".", 0.6, 0.3,
         r"\bip\b|address|server|host|login"),
    Kind("card", CARD, lambda m: F.call_function("luhn_check", _digits(m)), "", 0.7, 0.3,
         "card|visa|credit|debit|payment|karte|tarjeta|carte"),
    Kind("phone", PHONE, lambda m: F.length(_digits(m)).between(9, 15), "+", 0.6, 0.3,
         "phone|call|tel|mobile|fax|whatsapp"),
    Kind("iban", IBAN, is_iban, "", 0.8, 0.2, "iban|account|bank|konto|cuenta|compte", 0.5),
    Kind("social", SOCIAL, lambda m: ~m.rlike("^(?:000|666|9..)|-00-|-0000$"), "-", 0.3, 0.4,
         r"social|ssn|security|tax\b", 0.5),
)
BASE = ("email", "ip", "card", "phone")


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind, as structs that sort by place and then by kind."""
    parts = F.split(F.regexp_replace(text, kind.pattern, f"{_CUT}$0{_CUT}"), _CUT)
    none = F.array().cast("array<struct<start:int,text:string>>")
    found = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("out")),
        lambda acc, part: F.struct(
            (acc["at"] + F.length(part)).alias("at"), (~acc["inside"]).alias("inside"),
            F.when(acc["inside"], F.array_append(acc["out"], F.struct(
                acc["at"].alias("start"), part.alias("text")))).otherwise(acc["out"]).alias("out")),
        lambda acc: acc["out"])

    def rated(span: Column) -> Column:
        end = span["start"] + F.length(span["text"])
        before = F.greatest(span["start"] - _NEARBY, F.lit(0))
        nearby = F.lower(F.concat_ws(" ", F.substring(text, before + 1, span["start"] - before),
                                     F.substring(text, end + 1, F.lit(_NEARBY))))
        score = F.when(nearby.rlike(kind.context), kind.score + kind.near).otherwise(kind.score)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.round(score, 2).alias("score"))

    spans = F.transform(F.filter(found, lambda s: kind.confirm(s["text"])), rated)
    possible = text.rlike(kind.pattern)
    if kind.hint:
        possible = F.contains(text, F.lit(kind.hint)) & possible
    return F.when(possible, F.filter(spans, lambda s: s["score"] >= kind.least)).otherwise(
        F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>"))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id``, ``text`` and the array ``found`` of each input row's spans.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``.
    Spans of one kind never overlap; a match that its check refuses is dropped whole.  A null
    text counts as empty; repeated rows and null ids give one row each, and other columns are
    ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    safe = texts.withColumn("safe", F.translate("text", _CUT, "\u0002"))
    each = [spans_of(F.col("safe"), kind, rank) for rank, kind in enumerate(kinds)]
    return safe.select("doc_id", "text", F.sort_array(F.flatten(F.array(*each))).alias("found"))
