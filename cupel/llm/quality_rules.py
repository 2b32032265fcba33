"""Rule-based quality filtering, in built-in column functions alone.

Two base rules reject texts that are very short or repeat themselves. The others are compared with
reference languages that are measured on the corpus itself: the Jensen-Shannon distance between
histograms of character classes finds symbol noise and shouting, and that between histograms of a
language's commonest words finds lists and keyword spam.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cupel.functions.reuse import let, eval_once
from cupel.llm.columns import named, sanitize_text, with_struct_fields
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize

# In Java, just the space and U+0009 to U+000D.
_SPACE = r"\s"
_SYMBOLS = r"#*$%\&|<>"
# The character classes. Whatever is in no other class counts as a letter.
_LETTERS, _NUMBERS, _SPACES, _CAPITALS, _PUNCTUATION, _NOISE = range(6)

_WINDOW_WORDS = 5
_MAX_LANGUAGES = 1_000
# Copies that make up one part in so many of their language share the weight of one document.
_DUPLICATE_BUCKETS = 1_000
_FULL_WEIGHT = 1_000


@dataclass(frozen=True)
class QualityRules:
    """The limits. Distances are in base 2, so they lie between 0 and 1.

    A histogram of few observations is far from its source by chance alone. Below the `min_*`
    lengths it is therefore not judged, and above them the squared limit is raised by
    `chance_allowance` times the divergence that is expected of a sample of so many words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.15
    max_word_distance: float = 0.25
    min_class_characters: int = 40
    min_common_words: int = 50
    chance_allowance: float = 1.5


@dataclass(frozen=True)
class LanguageReference:
    """The shares of the character classes, and of `common_words` followed by all other words."""

    language: str | None
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def build_language_references(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    common_words: int = 20,
) -> list[LanguageReference]:
    """A reference per language, counted over all of its documents that look like prose.

    A text that is copied in masses counts once at most, or it would become the reference.
    Documents with a null language have a reference only if no document has a language.
    """
    rows = docs.select(
        named(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    )
    rows = _downweight_duplicates(rows).withColumn(
        "classes", eval_once(_char_class_counts(col("text")))
    )
    prose = rows.where(_looks_like_prose(col("classes")))
    class_shares = _char_class_frequencies(prose)
    word_shares = _word_frequencies(prose, common_words)
    references = [
        LanguageReference(
            language,
            class_shares[language],
            list(shares),
            [*shares.values(), max(1 - sum(shares.values()), 0.0)],
        )
        for language, shares in word_shares.items()
    ]
    return [found for found in references if found.language is not None] or references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """`docs` with the measures and the verdict, which replace columns of the same names.

    n_words, word_chars   runs of characters other than ASCII white space, and their length
    n_symbols             characters among `#*$%&|<>`
    n_dup_lines           lines with a word that equal an earlier line
    n_repeat_words        words inside five-word windows that occur more than once
    base_failed           too few words, or too many repeated ones
    kept                  not base_failed, and near enough to one of the references
    reference_language    the reference that fits best
    class_distance, word_distance   the distances from it; null where the text is too short

    A null text has no words and fails. Without references only the base rules apply. Of references
    that fit equally, the first wins. Each row is judged on its own, with no shuffle.
    """
    return with_struct_fields(
        docs, _quality_verdict(sanitize_text(text_column), references, rules)
    )


def keep_good_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """The rows that `judge_quality` keeps, with their own columns unchanged."""
    return docs.where(
        _quality_verdict(sanitize_text(text_column), references, rules)["kept"]
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """The distance in base 2 between two histograms, one given as counts and one as shares."""

    def surprise(own: Column, other: Column) -> Column:
        return when(own > 0, own * log2(2 * own / (own + other))).otherwise(0.0)

    def divergence(total: Column) -> Column:
        def term(count: Column, share: Column) -> Column:
            return (surprise(count / total, share) + surprise(share, count / total)) / 2

        return _sum(zip_with(counts, shares, term), 0.0)

    return sqrt(greatest(let(_sum(counts), divergence), lit(0.0)))


def _quality_verdict(
    text: Column, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )

    def measure(text: Column, words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
        return struct(
            size(words).cast("long").alias("n_words"),
            length(text).cast("long").alias("n_chars"),
            _char_class_counts(text).alias("classes"),
            _common_word_counts(words, vocabulary).alias("common"),
            length(regexp_replace(text, f"[^{_SYMBOLS}]+", "")).alias("n_symbols"),
            let(lines, lambda own: size(own) - size(array_distinct(own))).alias(
                "dup_lines"
            ),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def decide(seen: Column, fit: Column) -> Column:
        repeats = 100 * seen.n_repeat_words > rules.max_repeat_percent * seen.n_words
        failed = (seen.n_words < rules.min_words) | repeats
        return struct(
            seen.n_words.alias("n_words"),
            (seen.n_chars - seen.classes[_SPACES]).alias("word_chars"),
            seen.n_symbols.cast("long").alias("n_symbols"),
            seen.dup_lines.cast("long").alias("n_dup_lines"),
            seen.n_repeat_words.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & coalesce(fit.strain <= 1, lit(True))).alias("kept"),
            fit.language.alias("reference_language"),
            fit.class_distance.alias("class_distance"),
            fit.word_distance.alias("word_distance"),
        )

    measures = let(
        text, lambda text: let(_split_words(text), lambda words: measure(text, words))
    )
    return let(
        measures,
        lambda seen: let(
            _best_matching_reference(seen, references, rules),
            lambda fit: decide(seen, fit),
        ),
    )


def _best_matching_reference(
    seen: Column, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    """The reference of least `strain`, the greater ratio of a distance to its limit; or null."""

    def limit(distance: float, shares: Column) -> Column:
        by_chance = try_divide(size(shares) - 1, 8 * math.log(2) * seen.n_words)
        return sqrt(distance**2 + rules.chance_allowance * by_chance)

    def fit(reference: Column, place: Column) -> Column:
        def count(word: Column) -> Column:
            return coalesce(try_element_at(seen.common, word), lit(0))

        common = transform(reference.common_words, count)
        words = let(
            common,
            lambda own: array_append(own, (seen.n_words - _sum(own)).cast("int")),
        )
        by_class = jensen_shannon_distance(seen.classes, reference.class_shares)
        by_word = jensen_shannon_distance(words, reference.word_shares)
        distances = array(
            when(seen.n_chars >= max(rules.min_class_characters, 1), by_class),
            when(seen.n_words >= max(rules.min_common_words, 1), by_word),
        )
        class_limit = limit(rules.max_class_distance, reference.class_shares)
        word_limit = limit(rules.max_word_distance, reference.word_shares)
        return let(
            distances,
            lambda found: struct(
                greatest(found[0] / class_limit, found[1] / word_limit).alias("strain"),
                place.alias("place"),
                reference.language.alias("language"),
                found[0].alias("class_distance"),
                found[1].alias("word_distance"),
            ),
        )

    return array_min(transform(_references_literal(references), fit))


def _references_literal(references: Sequence[LanguageReference]) -> Column:
    fields = (
        "language: string, class_shares: array<double>, "
        "common_words: array<string>, word_shares: array<double>"
    )
    structs = [struct(*map(lit, vars(reference).values())) for reference in references]
    return array(*structs).cast(f"array<struct<{fields}>>")


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SPACE), "")


def _sum(values: Column, zero: float = 0) -> Column:
    return aggregate(values, lit(zero), lambda total, value: total + value)


def _char_class_counts(text: Column) -> Column:
    """How many characters are of each class. A number counts once, however many digits it has."""

    def counts(rest: Column) -> Column:
        def count(members: str) -> Column:
            return length(rest) - length(regexp_replace(rest, f"[{members}]+", ""))

        blanks = octet_length(text) - octet_length(replace(text, lit(" ")))
        others = array(
            blanks + count(_SPACE),
            count(r"\p{Lu}\p{Lt}"),
            count(rf"\p{{P}}&&[^{_SYMBOLS}]"),
            count(rf"[\p{{S}}\p{{C}}{_SYMBOLS}]&&[^{_SPACE}]"),
        )
        numbers = when(
            rest.rlike(r"\p{N}"), regexp_count(text, lit(r"\p{N}+"))
        ).otherwise(0)
        not_digits = length(text) - count(r"\p{N}")
        return let(
            others, lambda own: concat(array(not_digits - _sum(own), numbers), own)
        )

    # One quick pass removes most of a text, so that the classes are sought in what is left.
    return let(regexp_replace(text, f"[{ascii_lowercase} ]+", ""), counts)


def _common_word_counts(words: Column, vocabulary: list[str]) -> Column:
    """A map from each word of `vocabulary` that occurs to how often it does."""

    def counts(common: Column, distinct: Column) -> Column:
        def count(word: Column) -> Column:
            return size(common) - size(array_remove(common, word))

        return map_from_arrays(distinct, transform(distinct, count))

    common = F.filter(words, lambda word: word.isin(vocabulary))
    return let(
        common, lambda own: let(array_distinct(own), lambda each: counts(own, each))
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting short hashes, each packed into one number with its position, finds the few windows that
    may repeat. Only those are then compared by their words.
    """

    def window(start: Column) -> list[Column]:
        # Not `slice`, which inside a lambda copies the whole array for every call.
        return [words[start + shift] for shift in range(_WINDOW_WORDS)]

    def packed(start: Column) -> Column:
        return shiftleft(F.hash(*window(start)).cast("long"), 32) + start

    def spelled(suspect: Column) -> Column:
        start = suspect.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        def gained(start: Column, place: Column) -> Column:
            return least(lit(_WINDOW_WORDS), start - get(starts, place - 1))

        return _sum(transform(starts, gained))

    hashes = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), packed)
    suspects = _values_with_duplicate_keys(hashes, lambda value: shiftright(value, 32))
    repeated = _values_with_duplicate_keys(
        transform(suspects, spelled), lambda value: value.window
    )
    count = let(sort_array(repeated.start), covered)
    return when(size(words) > _WINDOW_WORDS, count).otherwise(0)


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values whose key another value has too. Values must sort by their keys first."""

    def among(ordered: Column) -> Column:
        def has_twin(value: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (key(value) == key(before)) | (key(value) == key(after))

        return F.filter(ordered, has_twin)

    return let(sort_array(values), among)


def _looks_like_prose(classes: Column) -> Column:
    others = classes[_NUMBERS] + classes[_CAPITALS] + classes[_PUNCTUATION]
    return (classes[_LETTERS] > 2 * others) & (classes[_LETTERS] > 20 * classes[_NOISE])


def _downweight_duplicates(rows: DataFrame) -> DataFrame:
    """Add a whole-numbered `weight`, which the copies of a mass-copied text share among them."""
    rows = rows.withColumn("print", xxhash64("language", "text"))
    texts = materialize(
        rows.groupBy("language", "print").agg(F.count("*").alias("copies"))
    )
    sizes = texts.groupBy("language").agg(F.sum("copies").alias("documents"))
    if sizes.limit(_MAX_LANGUAGES + 1).count() > _MAX_LANGUAGES:
        raise ValueError(
            f"The language column holds more than {_MAX_LANGUAGES} values."
        )
    copied = lookup_join(
        texts.where(col("copies") > 1), sizes, ["language"], nulls_match=True
    )
    # No language can have more than _COPY_PARTS of these.
    massed = copied.where(col("copies") * _DUPLICATE_BUCKETS >= col("documents"))
    weights = massed.select(
        "print", floor(_FULL_WEIGHT / col("copies")).alias("weight")
    )
    return rows.join(broadcast(weights), "print", "left").fillna(
        {"weight": _FULL_WEIGHT}
    )


def _char_class_frequencies(prose: DataFrame) -> dict[str | None, list[float]]:
    sums = (F.sum(col("classes")[kind] * col("weight")) for kind in range(_NOISE + 1))
    totals = prose.groupBy("language").agg(array(*sums)).collect()
    return {
        language: [n / max(sum(counts), 1) for n in counts]
        for language, counts in totals
    }


def _word_frequencies(
    prose: DataFrame, commonest: int
) -> dict[str | None, dict[str, float]]:
    words = prose.select(
        "language", "weight", explode(_split_words(col("text"))).alias("word")
    )
    counts = materialize(
        words.groupBy("language", "word").agg(F.sum("weight").alias("n"))
    )
    totals = dict(counts.groupBy("language").sum("n").collect())
    rank = row_number().over(Window.partitionBy("language").orderBy(desc("n"), "word"))
    leading = (
        counts.where("n > 0").withColumn("rank", rank).where(col("rank") <= commonest)
    )
    shares: dict[str | None, dict[str, float]] = {}
    for row in sorted(
        leading.collect(), key=lambda row: (row.language or "", row.rank)
    ):
        shares.setdefault(row.language, {})[row.word] = row.n / totals[row.language]
    return shares
