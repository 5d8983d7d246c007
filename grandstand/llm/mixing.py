"""Sample sources to target mixture weights, with exact word budgets.

Each document gets a hash key, and each source is sampled in key order until its word budget is reached, repeating
for further epochs if the budget exceeds the source size. The keys are uniformly distributed, so their leading bits
partition any source into even ranges without sampling for boundaries. A document's running total is the total of the
preceding ranges, which needs only one row per range, plus a cumulative sum within its own range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.frames import (
    WORD_PATTERN,
    pack_passthrough_columns,
    named,
    materialize,
    text_or_empty,
    word_count,
)
from grandstand.plans.scans import number_rows, scan_groups, scan_rows, sum_before
from grandstand.session import create_local_df, get_shuffle_partitions

PLAN_COLUMNS = ("size", "source_size", "target", "taken")

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class Mix:
    """Source weights and size limits for a data mix.

    ``weights`` maps source names to weights; unlisted sources get 0. A sequence is instead assigned round-robin to
    the sources in code point order, nulls last. The total budget is ``share`` times the corpus word count. Each source
    is capped at ``max_epochs`` epochs, and any excess budget is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a share that are not negative, and at least one epoch"
            )


def plan_mix(
    docs: DataFrame,
    mix: Mix,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``PLAN_COLUMNS`` to every row of ``docs``, replacing any existing columns with those names.

    ``size`` is the document's word count (0 for null text) and ``source_size`` is its source's. ``taken`` is the number
    of words sampled from the document, including repeats. Per source it sums to ``target`` rounded to a whole word, so
    one document per source may be truncated. A null source is treated like any other. Ids may be null or duplicated,
    and every duplicate row counts. The result is deterministic for given rows and seed, regardless of row order or
    partitioning. Empty input gives empty output.
    """
    return _build_plan(
        docs,
        pack_passthrough_columns(docs.columns, PLAN_COLUMNS),
        mix,
        id_col,
        text_col,
        source_col,
    ).select("row.*", *PLAN_COLUMNS)


def mix_sources(
    docs: DataFrame,
    mix: Mix,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mix described by ``plan_mix``, with the columns of ``docs`` and one row each time a document is sampled.

    Repeated documents keep their id. If a budget ends mid-document, the text is truncated after the last word that
    fits. Documents with no words contribute nothing and are dropped.
    """
    plan = _build_plan(
        docs,
        pack_passthrough_columns(docs.columns, ()),
        mix,
        id_col,
        text_col,
        source_col,
    ).filter(F.col("taken") > 0)
    sampled_docs = plan.withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    text = F.col("row")[text_col]
    words = F.regexp_extract_all(text, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0)
    truncated_text = F.array_join(F.slice(words, 1, F.col("left").cast("int")), "")
    output_text = F.when(F.col("left") < F.col("size"), truncated_text).otherwise(text)
    return sampled_docs.select(
        *[
            (output_text if name == text_col else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _source_key(source: Column) -> Column:
    """Return a non-null string key that sorts by source name, nulls last."""
    return F.nvl(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _build_plan(
    docs: DataFrame,
    passthrough: Column,
    mix: Mix,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    text = text_or_empty(text_col)
    range_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    keyed_docs = docs.select(
        passthrough,
        _source_key(named(source_col)).alias("source"),
        named(id_col).alias("id"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(mix.seed), named(id_col), text).alias("key"),
    ).withColumn("range", F.shiftright("key", 64 - range_bits))

    range_sizes = materialize(
        keyed_docs.groupBy("source", "range").agg(F.sum("size").alias("words")),
        "mix-ranges",
    )
    sources = range_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    range_offsets = scan_groups(
        range_sizes, ["source"], ["range"], start=sum_before("words")
    )
    with_targets = keyed_docs.join(
        materialize(
            range_offsets.join(_compute_targets(sources, mix), "source"), "mix-budgets"
        ),
        ["source", "range"],
    )
    with_offsets = scan_groups(
        with_targets,
        ["source", "range"],
        ["key", "id", "size"],
        within=sum_before("size"),
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(budget % epoch_size - F.col("start") - F.col("within"), F.lit(0)),
        "size",
    )
    return with_offsets.withColumn(
        "taken",
        F.call_function("div", budget, epoch_size) * F.col("size")
        + partial_epoch_words,
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if not isinstance(weights, Mapping):
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        return number_rows(sources, ["source"], "number").withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        )
    weights_df = create_local_df(
        sources.sparkSession, list(weights.items()), "name string, weight double"
    )
    source_weights = weights_df.select(
        _source_key(F.col("name")).alias("source"), "weight"
    )
    return sources.join(source_weights, "source", "left").fillna(0.0, "weight")


def _compute_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common scale factor, up to its cap.

    Sources saturate in order of cap / weight. Assuming the first k are saturated, the remaining budget gives a scale
    factor for the rest. A wrong k can only underestimate that factor, so the maximum over all k is the correct one.
    """
    with_caps = _with_weights(sources, mix.weights).withColumn(
        "cap", F.col("source_size") * mix.max_epochs
    )
    total_words, total_weight = with_caps.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    active_sources = with_caps.filter(F.col("weight") > 0).withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    prefix_sums = scan_rows(
        active_sources,
        [],
        ["full_at", "source"],
        held=sum_before("cap"),
        used=sum_before("weight"),
    )
    candidate_scales = F.try_divide(
        float(mix.share * (total_words or 0)) - F.col("held"),
        F.lit(total_weight or 0.0) - F.col("used"),
    )
    scale = prefix_sums.agg(F.max(candidate_scales)).first()[0] or 0.0
    return with_caps.select(
        "source",
        "source_size",
        F.least(F.col("weight") * scale, F.col("cap") * 1.0).alias("target"),
    )
