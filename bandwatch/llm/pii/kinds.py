"""PII kinds: the candidate pattern for each, and the labeling functions that vote for or against its candidates.

All patterns use Java regex syntax. They use possessive quantifiers and only match from the start of a character run,
so they run in linear time and constant stack space regardless of text or match length.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.llm.pii import gazetteers as lists

# A text predicate: either a regex to search for or a function that returns a boolean column.
Test = str | Callable[[Column], Column]


class Labeler(NamedTuple):
    """Votes on one ``part`` of a candidate: ``value``, ``before`` or ``around``. Negative votes take precedence."""

    supports: Test | None = None
    objects: Test | None = None
    part: str = "value"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _cue_labeler(words: str) -> Labeler:
    return Labeler(
        supports=rf"(?iu)(?<!\p{{L}}){_regex_alternation(words.split())}(?!\p{{L}})[^\n]{{0,20}}\z",
        part="before",
    )


# In ``around``, the candidate itself is replaced by a NUL placeholder.
_MISSING_TOKEN_BOUNDARY = Labeler(
    objects=r"[\p{L}\p{N}_/]\x00|\x00[\p{L}\p{N}_/]|\d[.-]\x00|\x00[.-]\d",
    part="around",
)
_NON_PII_CONTEXT = Labeler(
    objects=rf"(?i)\b{_regex_alternation(lists.NON_PII_CUES)}(?: (?:no|number|id))?\W{{0,3}}\x00"
    rf"|\x00 ?{_regex_alternation(lists.UNITS)}\b",
    part="around",
)

# Three labelers check the span's format, two look up its prefix and suffix in gazetteers, and two check its context.
LABELERS = ("form", "checksum", "boundary", "head", "tail", "cue", "counter_cue")


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind. ``pattern`` extracts candidates from texts that match the cheaper ``trigger``.

    If set, ``proof`` is a definitive validator: a candidate is PII if and only if it passes.
    """

    name: str
    pattern: str
    trigger: str | None = "[0-9]"
    proof: Callable[[Column], Column] | None = None
    form: Labeler = Labeler()
    checksum: Labeler = Labeler()
    boundary: Labeler = _MISSING_TOKEN_BOUNDARY
    head: Labeler = Labeler()
    tail: Labeler = Labeler()
    cue: Labeler = Labeler()
    counter_cue: Labeler = _NON_PII_CONTEXT

    @property
    def labelers(self) -> list[Labeler]:
        return [getattr(self, name) for name in LABELERS]


def _binary_labeler(predicate: Test) -> Labeler:
    """Build a labeler that never abstains. A regex predicate must match the entire value."""
    is_valid = (
        (lambda value: value.rlike(rf"\A(?:{predicate})\z"))
        if isinstance(predicate, str)
        else predicate
    )
    return Labeler(supports=is_valid, objects=lambda value: ~is_valid(value))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|\z)){4}\z")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r" ?[\[(](?:at|AT)[\])] ?"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"
_CARD_DIGITS = "(?:[0-9]{15,16}+|[0-9]{4}(?:[ -][0-9]{4}){3})"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_ROLE_MAILBOX = Labeler(
    objects=rf"(?i)\A{_regex_alternation(lists.ROLE_MAILBOXES)}[@ \[(]"
)
_MAIL_DOMAIN = Labeler(
    rf"(?i)\W{_regex_alternation(lists.TOP_LEVEL_DOMAINS)}\z",
    rf"(?i)\W{_regex_alternation(lists.FILE_EXTENSIONS)}\z",
)
_CARD_ISSUER = _binary_labeler(rf"{_regex_alternation(lists.CARD_PREFIXES)}.*+")
_CALLING_CODE = Labeler(rf"\A\+{_regex_alternation(lists.CALLING_CODES)}", r"\A\+0")
_CARD_CUE = _cue_labeler(
    "card credit debit visa mastercard amex payment karte kreditkarte carte tarjeta"
)
_MAIL_CUE = _cue_labeler(
    "mail email mailto contact write reach courriel correo kontakt"
)
_PHONE_CUE = _cue_labeler(
    "phone telephone tel mobile cell fax call dial telefon handy téléphone portable teléfono móvil"
)

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        proof=lambda value: F.lit(True),
        form=_binary_labeler(r"[^@]{1,64}@.{1,250}\.[A-Za-z]{2,24}"),
        head=_ROLE_MAILBOX,
        tail=_MAIL_DOMAIN,
        cue=_MAIL_CUE,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        proof=_is_ip_address,
        form=_binary_labeler(r"(?:(?:0|[1-9][0-9]{0,2})(?:\.|\z)){4}"),
        checksum=_binary_labeler(_is_ip_address),
        head=Labeler(objects=rf"\A{_regex_alternation(lists.PRIVATE_NETWORKS)}\."),
        cue=_cue_labeler("ip address host client server login from adresse dirección"),
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        proof=_is_card_number,
        form=_binary_labeler(
            r"[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4,6}(?:\1[0-9]{3,5}){1,3}"
        ),
        checksum=_binary_labeler(_is_card_number),
        head=_CARD_ISSUER,
        cue=_CARD_CUE,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        proof=_is_phone_number,
        form=_binary_labeler(
            r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{1,12}+(?:[ .-][0-9]{2,8}+){0,5}"
        ),
        checksum=_binary_labeler(_is_phone_number),
        head=_CALLING_CODE,
        cue=_PHONE_CUE,
    ),
    # A card number next to other digits (e.g. an expiry date), where the greedy "card" match would fail validation.
    PiiKind(
        "payment",
        rf"(?=[0-9])(?<![0-9])(?:(?<=[0-9] ){_CARD_DIGITS}(?![0-9])|{_CARD_DIGITS}(?= [0-9]))",
        checksum=_binary_labeler(_is_card_number),
        head=Labeler(objects=_CARD_ISSUER.objects),
        cue=_CARD_CUE,
    ),
    # Likewise, an international phone number directly followed by another number.
    PiiKind(
        "contact",
        r"\+[0-9]{1,3} (?:\([0-9]{3}\) |[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?=\.? [0-9][ .0-9]{4})",
        head=_CALLING_CODE,
        cue=_PHONE_CUE,
    ),
    # An email address obfuscated to evade filters.
    PiiKind(
        "mailbox",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_OBFUSCATED_AT}[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++)++",
        trigger=r"[\[(](?:at|AT)[\])]",
        form=Labeler(supports=r"(?i)[\[(]dot[\])]"),
        head=_ROLE_MAILBOX,
        tail=_MAIL_DOMAIN,
        cue=_MAIL_CUE,
    ),
    # A phone number without a country code.
    PiiKind(
        "telephone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9)][ .-])"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{6,8})(?![ .-]?[0-9])",
        form=Labeler(
            supports=r"\A(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-|\A0[1-9][ .]"
        ),
        head=Labeler(objects=rf"\A\(?{_regex_alternation(lists.TOLL_FREE_PREFIXES)}"),
        cue=_PHONE_CUE,
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![0-9]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
        form=_binary_labeler(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        cue=_cue_labeler("ssn social security taxpayer"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3}(?![A-Za-z0-9]))?",
        checksum=_binary_labeler(_passes_mod_97),
        head=_binary_labeler(
            "|".join(
                f"{country}(?: ?\\w){{{length - 2}}}"
                for country, length in lists.IBAN_LENGTHS.items()
            )
        ),
        cue=_cue_labeler("iban account bank transfer konto compte cuenta"),
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9.,].)[0-9]{{0,4}}+(?: {_CAPITALISED}){{2,4}}+",
        head=Labeler(objects=rf"\A[0-9]+ {_regex_alternation(lists.MONTHS)} "),
        tail=_binary_labeler(rf".* {_regex_alternation(lists.STREET_TYPES)}"),
        cue=_cue_labeler("address lives live living resides home moved ship deliver"),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b{_regex_alternation(lists.TITLES + lists.SENTENCE_OPENERS)})"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED}(?:-{_CAPITALISED})?){{1,2}}+",
        trigger=None,
        head=Labeler(
            rf"\A{_regex_alternation(lists.GIVEN_NAMES)} ",
            rf"\A{_regex_alternation(lists.PLACE_NAME_PREFIXES)} ",
        ),
        tail=Labeler(
            rf"[ -]{_regex_alternation(lists.FAMILY_NAMES)}\z",
            rf" {_regex_alternation(lists.ORGANISATION_SUFFIXES)}\z",
        ),
        cue=Labeler(
            supports=rf"\b(?:{_regex_alternation(lists.TITLES)}\.?|(?i:name is|name:|named|signed|regards,|sincerely,))\s+\z",
            part="before",
        ),
    ),
)
