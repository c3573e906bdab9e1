"""PII entity types, with their candidate regexes and the validators and keyword lists used by the labelers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers and context cues are whitespace-separated keyword lists, matched case-insensitively as whole words.
GIVEN_NAMES = """
    ahmed alice ana andrea anna antonio barbara carlos carmen charles chen claire daniel david elena elizabeth emily
    emma fatima hans isabel james jane javier jean jennifer john jose josé juan julia jürgen karen klaus laura linda
    luca lucia luis manuel maria marie maría mark mary michael mohammed olga olivia patricia paul peter pierre priya
    richard robert sarah sofia sophie stefan susan thomas ursula wei william wolfgang yuki
"""
STREET_TYPES = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
EMAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo"
# Keywords within a span that indicate a placeholder or the name of something other than a person.
PLACEHOLDERS = """
    changeme company corporation doe dummy example foundation inc license noreply sample test university xxxx
"""
# Keywords preceding a span that indicate a non-personal identifier.
NOT_PERSONAL_CUES = """
    build checksum commit digest doi ean hash invoice isbn order revision serial sha sku tracking version
"""

_EMAIL_CUES = "contact email mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_PAYMENT_CUES = (
    "account amex bank card carte compte cuenta iban konto mastercard tarjeta visa"
)


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of personal data.

    The ``finder`` regex extracts candidate spans from texts that match the ``sign`` prefilter (by default, any digit).
    A span gets a positive vote for matching ``format``, containing a ``gazetteer`` word or following one of ``cues``.
    The ``check`` validator votes either for or against it, and alone decides the result if ``by_rule`` is set. Spans
    that satisfy ``unless`` are excluded because they belong to another entity type.
    """

    name: str
    finder: str
    sign: str = ""
    format: str = ""
    check: Callable[[Column], Column] | None = None
    gazetteer: str = ""
    cues: str = ""
    by_rule: bool = False
    unless: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_email(value: Column) -> Column:
    return value.contains("@")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    """Check for 13 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""
    digits = F.split(F.reverse(_extract_digits(value)), "")
    terms = F.transform(
        digits,
        lambda d, i: F.when(
            i % 2 == 1, F.translate(d, "0123456789", "0246813579")
        ).otherwise(d),
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    After moving the first four characters to the end and mapping letters to 10-35, the remainder must be 1.
    """
    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rearranged, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


# Quantifiers are possessive and matches begin only at the start of a run, so long runs are scanned in linear time.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        format=r"[^@]{1,64}@.*\.[A-Za-z]{2,12}",
        check=_is_email,
        gazetteer=EMAIL_PROVIDERS,
        cues=_EMAIL_CUES,
        by_rule=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        format=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        check=_is_ip,
        cues="address client from host ip login",
        by_rule=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        format=r"[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
        check=_is_card,
        cues=_PAYMENT_CUES,
        by_rule=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        format=r"\+[1-9][0-9]{0,2}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}",
        check=_is_phone,
        cues=_PHONE_CUES,
        by_rule=True,
    ),
    EntityType(
        "account",
        r"(?<![\w.+-])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19})(?![\w-])",
        format="(?:[0-9]{4}[ -]?){4}",
        cues=_PAYMENT_CUES,
        unless=_is_card,
    ),
    EntityType(
        "address",
        r"(?<![\w.])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        gazetteer=STREET_TYPES,
        cues="address deliver live lives ship",
    ),
    EntityType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        check=_is_iban,
        cues=_PAYMENT_CUES,
    ),
    EntityType(
        "localphone",
        r"(?<![\w+(])(?<![0-9)][ .-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-][0-9]{2,8}){2,4}(?![\w-])",
        format=r"(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        cues=_PHONE_CUES,
    ),
    EntityType(
        "maskedmail",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        sign=r"[(\[]at",
        format=r".*\W[A-Za-z]{2,6}",
        gazetteer=EMAIL_PROVIDERS,
        cues=_EMAIL_CUES,
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Señor|Señora)"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        sign=" ",
        gazetteer=GIVEN_NAMES,
        cues="dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        format=r"(?:AKIA|gh[opsu]_|[ps]k[_-]|xox[abp]-)[\w-]++",
        cues="apikey authorization bearer key passwd password secret token",
    ),
    EntityType(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        format="(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues="security social ssn",
    ),
)
