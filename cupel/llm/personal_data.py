"""Detect personal data (PII) in text using regexes, check digits and lists of given names.

A *mention* is a text span with three parts. Its `value` identifies a person, while its prefix
(`lead`) and suffix (`tail`) only indicate the type of value, such as a calling code or a feminine
surname ending. Mentions that differ only in case or punctuation normalize to the same `identity`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_format,
    instr,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from cupel.functions.reuse import let

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima "
        "Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía "
        "Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Priya Sarah Sofia Sophie "
        "Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David François George "
        "Giovanni Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Marco Matthew "
        "Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Stefan Thomas "
        "William Wolfgang"
    ).split(),
    ("Cyrillic", "female"): (
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): (
        "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης"
    ).split(),
}
# Titles that precede a name, and surname suffixes that indicate gender.
_TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
_GENDERED_SUFFIXES = (
    "ová ska ski ев ева ин ина ов ова ская ский α ας η ης ος ου".split()
)
# Street types in English, French, German and Spanish.
_STREET_EN = "Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|St|Street|Terrace"
_STREET_FR = "allée|avenue|boulevard|chemin|impasse|quai|rue"
_STREET_DE = r"allee|gasse|platz|str\.|strasse|straße|weg"
_STREET_ES = "Avenida|Calle|Paseo|Plaza"
# Keywords that precede a phone number or a date of birth.
_PHONE_KEYWORDS = "fax|mobile|phone|tel|telefon|telephone|teléfono|tél|téléphone"
_BIRTH_DATE_KEYWORDS = (
    "born|born on|date of birth|dob|geboren am|nacida el|nacido el|né le|née le"
)

# PII kinds that normalize to their digits and uppercase letters, kinds made of words, and kinds
# that are case-insensitive.
NUMERIC_KINDS = ("card", "iban", "phone", "social_security")
WORD_KINDS = ("email", "street", "surname")
CASE_INSENSITIVE_KINDS = ("device_address", *WORD_KINDS)


class _PiiPattern(NamedTuple):
    kind: str
    lead: str
    value: str
    tail: str = ""


_ALNUM = r"\p{LC}\p{N}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++){0,3}"
_STREET_NAME = rf"{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
_HOUSE_NUMBER = r"\d{1,5}+[A-Za-z]?"
_STREET_PARTICLE = "(?:de la |de l['’]|del |des |de |du |d['’])?"
_SECRET_PREFIX = (
    r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"
    r"""["']? ?[:=] ?["']?|Bearer |AKIA|gh[pousr]_|xox[abps]-|sk_(?:live|test)_"""
)

_STRUCTURED_PATTERNS = (
    _PiiPattern(
        "email",
        "",
        rf"[{_ALNUM}][{_ALNUM}._%+'-]{{0,254}}+@[{_ALNUM}-]++(?:\.[{_ALNUM}-]++){{0,8}}",
        r"\.\p{LC}{2,24}",
    ),
    _PiiPattern(
        "secret", rf"(?:{_SECRET_PREFIX})?eyJ[\w-]{{8,512}}+\.", r"[\w-]++\.[\w-]++"
    ),
    _PiiPattern(
        "secret", r"BEGIN (?:[A-Z]++ )?PRIVATE KEY-----\s++", r"[A-Za-z\d+/\r\n]{32,}+"
    ),
    _PiiPattern(
        "secret", _SECRET_PREFIX, r"(?=[\w+/-]{16}|[A-Za-z_+/-]{0,15}\d)[\w+/-]{8,}+"
    ),
    _PiiPattern("iban", "", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"),
    _PiiPattern(
        "card",
        "",
        r"(?=2[2-7]|3[04-8]|4|5[1-5]|6[0245])"
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    ),
    _PiiPattern(
        "ip_address", "", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"
    ),
    _PiiPattern(
        "device_address",
        "",
        rf"(?={_HEXTET}+:)(?:(?:{_HEXTET}:){{7}}|(?:{_HEXTET}:){{2,6}}:(?:{_HEXTET}:){{0,4}}"
        rf"|(?:\p{{XDigit}}{{2}}:){{5}}){_HEXTET}",
    ),
    _PiiPattern("social_security", "", r"\d{3}-\d{2}-\d{4}"),
    _PiiPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    _PiiPattern(
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
    ),
    _PiiPattern(
        "phone",
        rf"(?iu:{_PHONE_KEYWORDS})(?:\.?:|\.) (?:1[ .-])?\(?0?",
        r"\d(?:[ ./()-]{0,2}\d){6,13}+(?![ .-]?\d)",
    ),
    _PiiPattern(
        "birth_date",
        rf"(?iu:{_BIRTH_DATE_KEYWORDS}):? ",
        r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d?\.\d\d?\.|\d\d?/\d\d?/)(?:19|20)\d\d",
    ),
    _PiiPattern("street", f"{_HOUSE_NUMBER} ", _STREET_NAME, f" (?:{_STREET_EN})"),
    _PiiPattern(
        "street",
        f"{_HOUSE_NUMBER},? (?i:{_STREET_FR}) {_STREET_PARTICLE}",
        _STREET_NAME,
    ),
    _PiiPattern(
        "street", "", r"\p{Lu}\p{Ll}{2,24}?", f"(?:{_STREET_DE}) {_HOUSE_NUMBER}"
    ),
    _PiiPattern(
        "street",
        f"(?:{_STREET_ES}) {_STREET_PARTICLE}",
        _STREET_NAME,
        f",? {_HOUSE_NUMBER}",
    ),
)
_NAME_PATTERNS = (
    _PiiPattern("given_name", "", _GIVEN_NAME),
    _PiiPattern("surname", "", r".{2,}?", f"(?:{'|'.join(_GENDERED_SUFFIXES)})?"),
)

_START = rf"(?<![{_ALNUM}])(?:"
_END = rf")(?![{_ALNUM}])"
_ANY_STRUCTURED = "|".join(
    "(?:{})(?:{})(?:{})".format(*pattern[1:]) for pattern in _STRUCTURED_PATTERNS
)
_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_FULL_NAME = rf"(?:(?:{_GIVEN_NAME}) ){{1,3}}(?:\p{{Lu}}\. )?{_NAME_WORD}"
# The lookahead rejects most words before the title and name lists are tried. The only capture
# group is the name without its titles.
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{_TITLE}){{1,3}}|(?={_FULL_NAME}))"
    rf"({_FULL_NAME}|{_NAME_WORD}(?: {_NAME_WORD})?)"
)


def may_contain_mentions(text: Column) -> Column:
    """Prefilter for PII in one pass, ruling out most texts. Check digits are not validated."""
    return coalesce(
        text.rlike(f"{_START}{_ANY_STRUCTURED}|{_PERSON}{_END}"), lit(False)
    )


def split_at_mentions(text: Column) -> Column:
    """Split text into a struct of candidate `mentions` and the `gaps` around and between them.

    Names are detected by a title or a known given name. Each word of a detected name then counts
    as a mention anywhere in that text, even on its own.
    """
    names = regexp_extract_all(text, lit(_START + _PERSON + _END), 1)
    words = regexp_extract_all(array_join(names, " "), lit(_NAME_WORD), 0)
    alternation = concat_ws(
        "|", lit(_ANY_STRUCTURED), sort_array(array_distinct(words), False)
    )
    return let(
        concat(lit(_START), alternation, lit(_END)),
        lambda pattern: struct(
            regexp_extract_all(text, pattern, 0).alias("mentions"),
            split(text, pattern).alias("gaps"),
        ),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of kind, lead, value, tail and identity.

    Returns null if its check digits or date are invalid.
    """

    def extract_parts(pattern: _PiiPattern) -> Column:
        regex = "^({})({})({})$".format(*pattern[1:])
        parts = (
            regexp_extract(mention, regex, group).alias(name)
            for group, name in enumerate(_PiiPattern._fields[1:], 1)
        )
        return when(
            mention.rlike(regex), struct(lit(pattern.kind).alias("kind"), *parts)
        )

    def normalize_and_validate(parsed: Column) -> Column:
        identity = (
            when(
                parsed.kind.isin(*NUMERIC_KINDS),
                regexp_replace(parsed.value, r"[^A-Z\d]", ""),
            )
            .when(parsed.kind.isin(*CASE_INSENSITIVE_KINDS), lower(parsed.value))
            .when(parsed.kind == "birth_date", _parse_date(parsed.value).cast("string"))
            .otherwise(parsed.value)
        )
        is_valid = (
            when(parsed.kind == "card", identity == fix_luhn_check_digit(identity))
            .when(parsed.kind == "iban", identity == fix_iban_check_digits(identity))
            .otherwise(identity.isNotNull())
        )
        return when(is_valid, parsed.withField("identity", identity))

    return let(
        coalesce(*map(extract_parts, _STRUCTURED_PATTERNS + _NAME_PATTERNS)),
        normalize_and_validate,
    )


def format_date_like(date: Column, example: Column) -> Column:
    """Format `date` with the field order, separator and zero padding of the string `example`."""
    order = _infer_date_order(example)
    is_padded = (length(example) == 10) | example.rlike(r"\b0")
    formats = {"ymd": "yyyy-MM-dd", "dmy": "dd-MM-yyyy", "mdy": "MM-dd-yyyy"}
    formatted = coalesce(
        *(when(order == name, date_format(date, fmt)) for name, fmt in formats.items())
    )
    formatted = when(is_padded, formatted).otherwise(
        regexp_replace(formatted, r"\b0", "")
    )
    return replace(formatted, lit("-"), regexp_extract(example, r"\D", 0))


def _infer_date_order(date_str: Column) -> Column:
    """Infer the field order: ymd for dashes, mdy for slashes where possible, otherwise dmy."""
    month_first = date_str.rlike(r"^(?:0?\d|1[0-2])/")
    return when(date_str.contains("-"), "ymd").when(month_first, "mdy").otherwise("dmy")


def _parse_date(date_str: Column) -> Column:
    fields = split(date_str, r"\D")
    order = _infer_date_order(date_str)
    ymd_fields = (try_element_at(fields, instr(order, field)) for field in "ymd")
    return concat_ws("-", *ymd_fields).try_cast("date")


def fix_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit of a card number with the correct Luhn check digit."""
    payload = left(number, length(number) - 1)

    def to_luhn_value(digit: Column, idx: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(idx % 2 == 0, doubled).otherwise(digit).try_cast("int")

    values = transform(split(reverse(payload), ""), to_luhn_value)
    total = aggregate(values, lit(0), lambda acc, value: acc + value)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def fix_iban_check_digits(iban: Column) -> Column:
    """Replace the third and fourth characters of an IBAN with the correct check digits."""
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    chars = split(concat(account, country, lit("00")), "")
    values = transform(chars, lambda char: conv(char, 36, 10).try_cast("int"))
    remainder = aggregate(
        values, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
