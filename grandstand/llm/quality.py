"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Each text is summarised by a few statistics, transformed to be roughly normally distributed for ordinary prose. Texts
too far from their group's minimum covariance determinant (MCD) estimate are rejected. Unlike the sample mean and
covariance, MCD is not inflated by junk, and no threshold needs tuning per language. Everything runs in Spark SQL.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.frames import (
    WORD_PATTERN,
    pack_passthrough_columns,
    named,
    materialize,
    text_or_empty,
)
from grandstand.llm.robust_covariance import (
    chi_square_quantile,
    fit_estimates,
    with_distance,
)
from grandstand.plans.joins import join_lookup

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
VERDICT_COLUMNS = ("base_failed", "distance", "kept")

# Maps each feature expression to its standard deviation floor, which applies even in a group with zero variance.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_digits / word_chars))": 0.15,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}

_GLOBAL_CELL = ""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails outright if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them
    are in repeated trigrams. Other texts are scored within their ``groups`` against an estimate fitted to the closest
    ``support`` fraction, and pass if their distance is within the ``coverage`` quantile for normally distributed data.
    A group with fewer than ``min_group`` distinct eligible texts falls back to the corpus-wide estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    groups: tuple[str, ...] = ("lang", "source")
    support: float = 0.6
    coverage: float = 0.999999
    min_group: int = 30


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``carry`` columns (default: all), ``STATISTICS`` and ``VERDICT_COLUMNS`` for each row of ``docs``.

    ``base_failed`` flags texts that violate a fixed threshold, ``distance`` is the Mahalanobis distance of the other
    texts, and ``kept`` is the final verdict. Existing columns with these names are replaced. Texts are not truncated,
    and null or empty texts have no words and fail. A null language or source is a regular group key. Duplicate texts
    in a group get the same verdict and count once in its estimate, so that mass duplication cannot skew it. If the
    whole corpus is too small to fit, distances are null and only the thresholds apply. Empty input gives empty output.
    """
    passthrough = pack_passthrough_columns(
        docs.columns if carry is None else carry, STATISTICS + VERDICT_COLUMNS
    )
    group_key = F.to_json(
        F.array(*[named(name).cast("string") for name in rules.groups]).cast(
            "array<string>"
        )
    )
    texts = docs.select(
        passthrough, group_key.alias("cell"), text_or_empty(text_col).alias("text")
    )
    stats = materialize(
        _with_statistics(texts).select("row", "cell", *STATISTICS), "text-statistics"
    )

    n_words = F.col("n_words")
    failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    features = stats.withColumns(
        {
            "base_failed": failed,
            "point": F.when(~failed, F.array(*map(F.expr, FEATURES))),
        }
    )
    cells = F.explode(F.array("cell", F.lit(_GLOBAL_CELL))).alias("cell")
    points = features.filter(~failed).select(cells, "point").distinct()
    estimates = fit_estimates(
        points, list(FEATURES.values()), rules.support, rules.min_group
    )

    joined = join_lookup(
        features, estimates.select("cell", F.col("cell").alias("own")), ["cell"], "left"
    )
    scored = with_distance(
        joined.withColumn("cell", F.nvl("own", F.lit(_GLOBAL_CELL))),
        estimates,
        len(FEATURES),
    )
    is_outlier = F.nvl(
        F.col("squared_distance") > chi_square_quantile(rules.coverage, len(FEATURES)),
        F.lit(False),
    )
    passed = ~(F.col("base_failed") | is_outlier)
    distance = F.sqrt("squared_distance")
    return scored.select(
        "row.*",
        *STATISTICS,
        "base_failed",
        distance.alias("distance"),
        passed.alias("kept")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with exactly the columns of ``docs``."""
    packed = docs.select(
        pack_passthrough_columns(docs.columns, ()),
        *map(named, {text_col, *rules.groups})
    )
    return (
        evaluate_quality(packed, rules, text_col, carry=["row"])
        .filter("kept")
        .select("row.*")
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` of the non-null ``text`` column. Lines without a word are not counted."""
    intermediate_columns = {
        "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "unusual": F.regexp_replace("text", "[a-z ]++", ""),
        "by_hash": _sorted_trigram_hashes(F.col("words")),
        "suspects": _candidate_duplicate_trigrams(F.col("words"), F.col("by_hash")),
    }
    for name, expr in intermediate_columns.items():
        df = df.withColumn(name, expr)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("unusual", F.lit(pattern))

    stat_columns = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("suspects")),
        "n_lines": F.size("lines"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches(r"\p{Nd}"),
        "n_punctuation": count_matches(r"\p{P}"),
    }
    return df.withColumns(
        {name: expr.cast("long") for name, expr in stat_columns.items()}
    )


def _indexes(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _filter_duplicated(
    sorted_items: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that match an adjacent element according to ``equals``."""
    pair_starts = F.filter(
        _indexes(F.size(sorted_items) - 1),
        lambda i: equals(sorted_items[i], sorted_items[i + 1]),
    )
    return F.transform(
        F.array_union(pair_starts, F.transform(pair_starts, lambda i: i + 1)),
        lambda i: sorted_items[i],
    )


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return sorted word trigrams, packed into longs for fast sorting: hash in the high 32 bits, index in the low."""

    def pack_trigram(index: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(words[index], words[index + 1], words[index + 2]), 32
            )
            + index
        )

    return F.sort_array(F.transform(_indexes(F.size(words) - 2), pack_trigram))


def _candidate_duplicate_trigrams(words: Column, sorted_hashes: Column) -> Column:
    """Return the trigrams whose hash occurs more than once, sorted by text."""

    def unpack_trigram(packed: Column) -> Column:
        index = F.pmod(packed, F.lit(1 << 32)).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, index + 1, 3)).alias("text"),
            index.alias("at"),
        )

    return F.sort_array(
        F.transform(
            _filter_duplicated(
                sorted_hashes, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
            ),
            unpack_trigram,
        )
    )


def _count_repeated_words(candidates: Column) -> Column:
    """Count the words covered by trigrams that occur more than once."""
    starts = _filter_duplicated(candidates, lambda a, b: a["text"] == b["text"])["at"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )
