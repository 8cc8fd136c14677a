"""PII span types, with their candidate patterns and the signals used by the labeling functions.

The patterns use possessive quantifiers and match only at the start of a run of their characters,
so they run in linear time and do not overflow the stack on texts of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

NEVER_MATCH_PATTERN = "(?!)"

# Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alexander Ana Andrea Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christine
    Christopher Claudia Daniel David Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane
    Javier Jean Jennifer Jessica John Jose José Joseph Juan Julia Karen Klaus Laura Linda Luis
    Manuel Maria María Marie Mary Matthew Michael Michel Monika Nathalie Nicolas Patricia Paul Peter
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Words that are often capitalised but are not part of a person's name.
NAME_STOPWORDS = """
    And Avenue Bank City Company Das Der Die For Foundation Inc Les License Los New Public Road
    Street The This University Version
""".split()
# Context words indicating that the following number or code is not personal data.
NEGATIVE_CUES = """
    build checksum commit hash invoice isbn md5 order part release section serial sha1 sha256 sku
    version
""".split()
TITLES = "Mr|Mrs|Ms|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora"


class SpanKind(NamedTuple):
    """Detection rules for one type of PII span.

    ``is_valid`` is a strict format check. ``known`` and ``ordinary`` are gazetteers of positive and
    negative evidence, and ``cues`` are context words that precede the span. For a ``base`` kind,
    valid matches are always reported and invalid matches never are.
    """

    name: str
    pattern: str
    cues: str
    is_valid: Callable[[Column], Column] = lambda _: lit(None).cast("boolean")
    known: str = NEVER_MATCH_PATTERN
    ordinary: str = NEVER_MATCH_PATTERN
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column, min_digits: int, max_digits: int) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(
        length(_extract_digits(value)).between(min_digits, max_digits), passes_luhn
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


MAIL_CUES = "e-?mail|mail|contact|write|reach|courriel|correo"
MAIL_HOSTS = r"(?i)\b(gmail|yahoo|outlook|hotmail|icloud|proton|gmx|mail[0-9]*)\b"
ROLE_MAILBOXES = r"(?i)^(no-?reply|info|support|admin|sales|webmaster)\b"
NETWORK_CUES = "ip|ipv[46]|host|client|address|login"
CARD_CUES = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
PHONE_CUES = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        MAIL_CUES,
        lambda _: lit(True),
        known=MAIL_HOSTS,
        ordinary=ROLE_MAILBOXES,
        base=True,
    ),
    SpanKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        NETWORK_CUES,
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        ordinary=r"^(0|10|127|255|192\.168|169\.254)\.",
        base=True,
    ),
    SpanKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        CARD_CUES,
        lambda value: _is_card(value, 16, 19),
        known="^(4.|5[1-5]|2[2-7]|35|6[025]).{14}",
        base=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        PHONE_CUES,
        lambda value: length(_extract_digits(value)).between(8, 15),
        known=r"^\+(1|7|3[1349]|4[149]|5[25]|61|8[16]|91)",
        base=True,
    ),
    SpanKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        MAIL_CUES,
        lambda value: value.rlike("[A-Za-z]{2}$"),
        known=MAIL_HOSTS,
        ordinary=ROLE_MAILBOXES,
    ),
    SpanKind(
        "ipv6",
        r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        NETWORK_CUES,
        lambda value: value.contains("::") | (size(split(value, ":")) == 8),
        ordinary="(?i)^fe80:",
    ),
    SpanKind(
        "short_card",
        r"[3-6](?<![0-9].|[0-9][ -].)(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        CARD_CUES,
        lambda value: _is_card(value, 13, 15),
        known="^3[04678]",
    ),
    SpanKind(
        "local_phone",
        r"[(0-9](?<![\w+].)[0-9]{2,4}+\)?[ ./-][0-9]{3,4}+[ .-][0-9]{4}(?![ .-]?[0-9])",
        PHONE_CUES,
        lambda value: when(value.rlike(r"^(\([2-9]..\) |[2-9]..-)[2-9]..-"), True),
        ordinary=r"^\(?8(00|88|77|66)",
    ),
    SpanKind(
        "social_security",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "ssn|social security",
        lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
    ),
    SpanKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "iban|account|bank|konto|compte|cuenta",
        _is_iban,
    ),
    SpanKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        "password|passwd|token|secret|key|api_?key|bearer",
        known="^(AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[bpa]-)",
    ),
    SpanKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{TITLES}) )(\p{{Lu}}\p{{Ll}}++) (?!\1\b)"
        r"\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        f"{TITLES}|name|signed|regards",
        known=f"^({'|'.join(GIVEN_NAMES)}) ",
        ordinary=f"(^| )({'|'.join(NAME_STOPWORDS)})( |$)",
    ),
)
