"""Replacing personal data by surrogates, in built-in column functions alone.

A surrogate is of the same kind, script, gender and layout as what it replaces, so the text stays
natural. It is drawn from an HMAC of the entity under a secret key. One entity has one surrogate in
the whole corpus, however it is written, and a draw is repeated if it equals a real entity or
another surrogate. The corpus therefore still shows what is the same and what is not.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    date_from_unix_date,
    inline,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trunc,
    try_element_at,
    unhex,
    unix_date,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cupel.functions.reuse import let, eval_once
from cupel.llm.columns import named
from cupel.llm.personal_data import (
    CASE_INSENSITIVE_KINDS,
    GIVEN_NAMES,
    NUMERIC_KINDS,
    WORD_KINDS,
    split_at_mentions,
    format_date_like,
    may_contain_mentions,
    parse_mention,
    fix_iban_check_digits,
    fix_luhn_check_digit,
)
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize, materialize_with_count

# A character is replaced by one from the first alphabet whose pattern it matches. The letters for
# words cannot spell a gendered ending, so a surrogate has one only where the original has.
_Alphabets = Sequence[tuple[str, str]]
_WORD_ALPHABETS = (
    (r"\p{N}", digits),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бгдзклмпрстш"),
    ("[αάεέηήιίοόυύωώ]", "ειοω"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφ"),
    (r"\p{L}", "bcdfghlmnprstvwz"),
)
# Hexadecimal codes stay hexadecimal.
_CODE_ALPHABETS = (
    ("[0-9]", digits),
    ("[a-f]", ascii_lowercase[:6]),
    ("[g-z]", ascii_lowercase[6:]),
    ("[A-F]", ascii_uppercase[:6]),
    ("[G-Z]", ascii_uppercase[6:]),
)

# A format may have fewer values than the corpus needs. After so many draws it gives way: first the
# widths of an IP address's parts, and then the length, by a character per draw.
_SAME_WIDTH_ATTEMPTS = 4
_SAME_LENGTH_ATTEMPTS = 8
_HMAC_BLOCK_SIZE = 64
_ENTITY_KEYS = ["kind", "identity"]


def replace_personal_data(
    docs: DataFrame,
    key: str,
    *,
    text_column: str = "text",
    spans_column: str = "entities",
) -> DataFrame:
    """`docs` with surrogates in the text, and their kind, start and length in `spans_column`.

    Replaced are e-mail, IP and device addresses, phone, card, bank and social security numbers,
    credentials, the names of persons, the street of an address, and the day and month of a birth.
    Spans count code points of the new text, from 0, and replace a column of the same name. A text
    without personal data, also a null or empty one, stays as it is and is not shuffled. Every row
    comes back once, repeated ones too, and needs no id.

    The result depends only on the key and on the set of entities in the corpus. The key can be read
    from the query plan, so treat event logs as you treat the key.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    [text_column] = (
        name for name in docs.columns if name.lower() == text_column.lower()
    )
    text = named(text_column)
    others = [name for name in docs.columns if name.lower() != spans_column.lower()]
    blanked = (lit("") if name == text_column else named(name) for name in others)
    cut = docs.where(may_contain_mentions(text)).select(
        struct(*blanked).alias("doc"), inline(array(split_at_mentions(text)))
    )
    cut = materialize(cut.withColumn("row", monotonically_increasing_id()))

    mentions = _explode_mentions(cut)
    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEYS).dropna(), key)
    rewritten = cut.join(_build_replacements(mentions, surrogates), "row", "left")
    new_text = _interleave(col("gaps"), coalesce("written", array()))
    columns = (new_text if name == text_column else col("doc")[name] for name in others)
    changed = rewritten.select(*columns, "spans")

    no_spans = array().cast(rewritten.schema["spans"].dataType).alias(spans_column)
    return (
        docs.where(~may_contain_mentions(text))
        .select(*map(named, others), no_spans)
        .union(changed)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """For each distinct kind and identity, a `surrogate` that no other entity of the kind has.

    Nor is it an identity of that kind, except for given names and birth dates: a large corpus holds
    them all, so they are exchanged among themselves. Of entities that draw the same surrogate the
    least identity keeps it, and the others draw again.
    """
    entities = materialize(entities.distinct())
    is_exchanged = col("kind").isin("birth_date", "given_name")
    other = when(col("kind") == "birth_date", _surrogate_birth_date(key)).otherwise(
        _surrogate_given_name(key)
    )
    assigned = [entities.where(is_exchanged).withColumn("surrogate", other)]
    taken = entities.select("kind", col("identity").alias("surrogate"))
    waiting = entities.where(~is_exchanged)
    missing = waiting.count()
    for attempt in count():
        if not missing:
            return reduce(DataFrame.unionByName, assigned)
        drawn = waiting.withColumn(
            "surrogate", eval_once(_generate_candidate(key, attempt))
        )
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy(
            "kind", "surrogate"
        )
        granted, n_granted = materialize_with_count(
            free.agg(F.min("identity").alias("identity"))
        )
        assigned.append(granted)
        taken = taken.union(granted.select("kind", "surrogate"))
        if missing := missing - n_granted:
            waiting = materialize(waiting.join(granted, _ENTITY_KEYS, "left_anti"))


def _explode_mentions(cut: DataFrame) -> DataFrame:
    """A row per possible mention, with its place in its text and the length of the gap before."""

    def after_gap(mention: Column, place: Column) -> Column:
        gap = F.length(col("gaps")[place]).alias("gap")
        return struct(place.alias("place"), mention.alias("mention"), gap)

    mentions = cut.select("row", inline(transform("mentions", after_gap)))
    return materialize(
        mentions.select("*", inline(array(parse_mention(col("mention")))))
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """For each text, what is `written` in place of each mention, and the `spans` of surrogates."""
    written = concat("lead", _format_surrogate(col("surrogate"), col("value")), "tail")
    replaced = lookup_join(mentions.dropna(subset="kind"), surrogates, _ENTITY_KEYS)
    place = ["row", "place", "gap", "kind"]
    pieces = replaced.select(*place, written.alias("written"))
    pieces = pieces.union(
        mentions.where(col("kind").isNull()).select(*place, "mention")
    )

    length = F.length("written").cast("long")
    end = F.sum(col("gap") + length).over(Window.partitionBy("row").orderBy("place"))
    span = struct("kind", (end - length).alias("start"), length.alias("length"))
    in_order = sort_array(collect_list(struct("place", "written", "span"))).alias(
        "pieces"
    )
    texts = pieces.withColumn("span", span).groupBy("row").agg(in_order)
    spans = F.filter("pieces.span", lambda found: found.kind.isNotNull())
    return texts.select("row", "pieces.written", spans.alias("spans"))


def _format_surrogate(surrogate: Column, value: Column) -> Column:
    """The surrogate with the punctuation, capitals or order of this mention of its entity."""

    def in_case(new: Column, old: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    characters = split(surrogate, "")
    punctuated = _interleave(split(value, r"[A-Z\d]"), characters)
    capitalised = array_join(zip_with(characters, split(value, ""), in_case), "")
    return (
        when(col("kind").isin(*NUMERIC_KINDS), punctuated)
        .when(col("kind").isin(*CASE_INSENSITIVE_KINDS), capitalised)
        .when(
            col("kind") == "birth_date",
            format_date_like(surrogate.try_cast("date"), value),
        )
        .otherwise(surrogate)
    )


def _interleave(gaps: Column, fillings: Column) -> Column:
    return array_join(
        zip_with(gaps, fillings, lambda gap, new: concat_ws("", gap, new)), ""
    )


def _generate_candidate(key: str, attempt: int) -> Column:
    kind, identity = col("kind"), col("identity")
    extra = max(attempt - _SAME_LENGTH_ATTEMPTS + 1, 0)
    filler = when(kind.isin("street", "surname"), "a").otherwise("0")
    pattern = concat(identity, repeat(filler, extra))

    def draw(seed: Column) -> Column:
        def after(start: Column) -> Column:
            code = _substitute_chars(pattern, _CODE_ALPHABETS, seed)
            return concat(start, substr(code, F.length(start) + 1))

        address = _surrogate_ip_address(
            identity, seed, keep_widths=attempt < _SAME_WIDTH_ATTEMPTS
        )
        overflow = _substitute_chars(lit("0" * extra), _CODE_ALPHABETS, seed)
        return (
            when(
                kind.isin(*WORD_KINDS),
                _substitute_chars(pattern, _WORD_ALPHABETS, seed),
            )
            .when(kind == "ip_address", concat(address, overflow))
            .when(kind == "card", fix_luhn_check_digit(after(left(identity, lit(2)))))
            .when(kind == "iban", fix_iban_check_digits(after(left(identity, lit(2)))))
            .when(
                kind.isin("phone", "social_security"),
                after(_pick_char("2345678", seed, lit(0))),
            )
            .otherwise(after(lit("")))
        )

    return let(_hmac(key, concat_ws(" ", kind, lit(str(attempt)), identity)), draw)


def _substitute_chars(value: Column, alphabets: _Alphabets, seed: Column) -> Column:
    def replaced(character: Column, place: Column) -> Column:
        choices = (
            when(character.rlike(members), _pick_char(alphabet, seed, place))
            for members, alphabet in alphabets
        )
        return coalesce(*choices, character)

    return array_join(transform(split(value, ""), replaced), "")


def _pick_char(alphabet: str, seed: Column, place: Column) -> Column:
    choice = pmod(xxhash64(seed, place), lit(len(alphabet))).cast("int")
    return substr(lit(alphabet), choice + 1, lit(1))


def _surrogate_ip_address(
    address: Column, seed: Column, *, keep_widths: bool
) -> Column:
    def octet(old: Column, place: Column) -> Column:
        def within(values: range) -> Column:
            return values.start + pmod(xxhash64(seed, place), lit(len(values)))

        if not keep_widths:
            return within(range(1, 255))
        by_width = map(within, (range(1, 10), range(10, 100), range(100, 255)))
        return try_element_at(array(*by_width), F.length(old))

    return array_join(
        transform(split(address, r"\."), octet).cast("array<string>"), "."
    )


def _surrogate_given_name(key: str) -> Column:
    """The next name of the same script and gender, in a circle that the key shuffles."""
    pairs = []
    for names in GIVEN_NAMES.values():
        circle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += zip(circle, circle[1:] + circle[:1])
    exchange = create_map(*(lit(name) for pair in pairs for name in pair))
    return try_element_at(exchange, "identity")


def _surrogate_birth_date(key: str) -> Column:
    """The next day of the same year, in a circle that the key shuffles. Ages therefore stay."""
    day = col("identity").try_cast("date")
    new_year = trunc(day, "year")
    days = sequence(unix_date(new_year), unix_date(add_months(new_year, 12)) - 1)

    def shuffled(seed: Column) -> Column:
        lots = transform(
            days, lambda each: struct(xxhash64(seed, each), each.alias("day"))
        )
        return sort_array(lots).day

    def following(circle: Column) -> Column:
        place = array_position(circle, unix_date(day)) % size(circle)
        return date_from_unix_date(circle[place.cast("int")]).cast("string")

    return let(let(_hmac(key, new_year.cast("string")), shuffled), following)


def _hmac(key: str, message: Column) -> Column:
    """HMAC-SHA-256 as RFC 2104 defines it, in hexadecimal."""
    secret = key.encode()
    secret = (
        hashlib.sha256(secret).digest() if len(secret) > _HMAC_BLOCK_SIZE else secret
    )
    padded = secret.ljust(_HMAC_BLOCK_SIZE, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in padded)) for pad in (0x36, 0x5C))
    digest = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, digest), 256)
