"""PII kind definitions: candidate patterns, plus the validators, gazetteers and cues for labelers.

Patterns use possessive quantifiers and match only from the start of a character run, so they take
linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers for English, German, French and Spanish.
_GIVEN_NAMES = _any_of(
    """Alice Ana Andrea Andreas Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma François Hans Isabel James Jane Javier Jean Jennifer
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Manuel Maria
    María Marie Mark Mary Michael Michel Miguel Monika Nathalie Nicolas Olivia Patricia Paul Pedro
    Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William"""
)
_FAMILY_NAMES = _any_of(
    """Anderson Becker Bernard Brown Chen Davis Dubois Dupont Durand Fernández Fischer Garcia García
    González Hoffmann Johnson Jones Khan Kim Laurent Lee Lefebvre Leroy López Martin Martínez Meyer
    Miller Moreau Müller Nguyen Patel Pérez Rodríguez Sánchez Schmidt Schneider Schulz Singh Smith
    Taylor Wagner Wang Weber Williams Wilson"""
)
_TOP_DOMAINS = _any_of(
    "at au be br ca ch com de edu es eu fr gov in info io it mx net nl org uk us"
)
_BANK_COUNTRIES = _any_of("AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE")
_STREET_TYPES = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way"
)
_CARD_ISSUERS = _any_of("2[2-7] 3[04-8] 4 5[1-5] 6[0245]")
_DIALLING_CODES = _any_of("1 3[1-49] 4[134689] 5[2457] 61 8[126] 91")

# Context words indicating that the following number or name does not refer to a person.
IMPERSONAL_CUES = _any_of(
    "build hotel invoice isbn order release rev serial sku ticket version"
)

# Common placeholder values that are not real PII.
PLACEHOLDERS = (
    r"^(?:\D*+(\d)(?:\D*+\1){3,}+\D*+$|127\.0\.0\.1$|no-?reply@|J(?:ohn|ane) Doe$)"
)

_CAPITALISED = r"(?!(?:Dr|Mrs?|Ms|Prof)\b)\p{Lu}\p{Ll}++"
_MAILBOX = "[A-Za-z0-9._%+-]"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    `pattern` extracts candidates from texts that match the `hint` prefilter. `is_valid` validates a
    candidate's format, `listed` is its gazetteer pattern, and `cues` matches context words that
    typically precede it.
    """

    name: str
    hint: str
    pattern: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    listed: str | None = None


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(digits, luhn_term), lit(0), lambda acc, term: acc + term
    )
    return when(length(_digits(value)).between(14, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_mod97)
        == 1
    )


# Valid candidates of these kinds are always reported as PII, regardless of labeler votes.
CORE_KINDS = (
    PiiKind(
        "email",
        hint="@",
        pattern=rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_any_of("contact correo courriel e-?mail kontakt mailto write"),
        is_valid=isnotnull,
        listed=rf"(?i)\.{_TOP_DOMAINS}$",
    ),
    PiiKind(
        "ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues=_any_of("client host ip login"),
        is_valid=_is_ip_address,
    ),
    PiiKind(
        "card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        cues=_any_of("amex card carte karte mastercard tarjeta visa"),
        is_valid=_is_card,
        listed=f"^{_CARD_ISSUERS}",
    ),
    PiiKind(
        "phone",
        hint="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_any_of("call fax mobile phone tel telefon teléfono téléphone"),
        is_valid=_is_phone,
        listed=rf"^\+{_DIALLING_CODES}",
    ),
)

KINDS = (
    *CORE_KINDS,
    PiiKind(
        "local_phone",
        hint="[0-9]",
        pattern=r"(?<![\w+.-])(?<![0-9)] )\(?[0-9]{2,5}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?![\w-])",
        cues=CORE_KINDS[3].cues,
        is_valid=lambda value: when(
            _matches(
                r"(?:\([2-9]\d\d\) |[2-9]\d\d[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}"
            )(value),
            True,
        ).when(~length(_digits(value)).between(7, 12), False),
    ),
    PiiKind(
        "national_id",
        hint="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues=_any_of("id security ssn taxpayer"),
        is_valid=_matches(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+"),
    ),
    PiiKind(
        "iban",
        hint="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues=_any_of("account compte cuenta iban konto"),
        is_valid=_is_iban,
        listed=f"^{_BANK_COUNTRIES}",
    ),
    PiiKind(
        "birth_date",
        hint="[0-9]",
        pattern=r"\b(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](?:19|20)\d\d)\b",
        cues=_any_of("birth birthday born dob geboren nacid[ao] née?"),
    ),
    PiiKind(
        "street",
        hint="[0-9]",
        pattern=rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+",
        cues=_any_of("address adresse dirección lives resides"),
        listed=f" {_STREET_TYPES}$",
    ),
    PiiKind(
        "spelled_email",
        hint=r"at[\])]",
        pattern=rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?[\w-]++(?:{_SPELLED_DOT}[\w-]++)++",
        cues=CORE_KINDS[0].cues,
        listed=rf"(?i)\W{_TOP_DOMAINS}$",
    ),
    PiiKind(
        "name",
        hint=r"\p{Lu}",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_GIVEN_NAMES}(?: {_CAPITALISED}){{1,2}}+"
        rf"|{_CAPITALISED} {_CAPITALISED}(?! \p{{Lu}}\p{{Ll}}))(?!\p{{L}})",
        cues=_any_of(
            "dear dr frau herr madame monsieur mr mrs ms name prof señora? signed"
        ),
        listed=f"^{_GIVEN_NAMES} | {_FAMILY_NAMES}$",
    ),
)
