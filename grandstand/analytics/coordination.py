"""Detect groups of user ids that inflate counts by replaying the same events.

A user's *fingerprints* (the ``mark`` column) are their distinct (emoji type, client time) pairs. Two users
are linked if they share at least ``min_shared`` fingerprints and at least half of each user's fingerprints:
the *required overlap* (``needed``). In a large audience thousands of users share any given fingerprint by
chance, and a group can have millions of members, so a direct self-join on fingerprint is avoided.
Five exact reductions are applied first:

1. Candidate filtering. Fingerprints are hashed into fewer classes than the user's required overlap, so a
   linked user must share two from one class. Users who share no such pair with anyone are dropped. Pairs
   rarely match by chance, so only this step, on rows of two numbers, processes the whole audience.
2. Singleton pruning. A fingerprint with only one user cannot be shared. Users with too few others are dropped.
3. Deduplication. Users with the same required overlap and the same shareable fingerprints are collapsed
   into one *representative* (``twin``).
4. Prefix filtering. Fingerprints are hashed into c classes. Linked users share c + 1 of each user's rarest
   fingerprints, so two of those fall in one class. Only users who share such a *signature*, with enough
   fingerprints remaining after it, are compared.
5. Large-bucket handling. Users who share a signature with many others form a *large bucket*, such as bots
   that replay one list with a little added noise. Its high-frequency fingerprints are its *core*. Links based
   on the core alone are found by recursing on the core, where the bots collapse into one representative.
   Any other link in the bucket requires a low-frequency fingerprint, and is found by joining on it.

Fingerprints and fingerprint sets are identified by 128-bit hashes. Step 1 uses 64 bits, because a collision
between two users' fingerprints only passes extra candidates to the next step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.functions.times import floor_div
from grandstand.plans.components import connected_components
from grandstand.plans.hot_keys import hot_keys, split_by_key
from grandstand.plans.joins import join_aggregate, join_lookup, join_salted
from grandstand.plans.partitions import repartition_by_keys
from grandstand.plans.scans import assign_balanced_blocks, scan_blocks, sum_before
from grandstand.schemas import EVENT_COLUMNS
from grandstand.session import cut_lineage

LARGE_BUCKET_THRESHOLD = 64

# Users with up to this many fingerprints are compared as arrays. Larger sets are compared with a row-level join.
ARRAY_MARKS = 2_000

# Approximate required overlap per hash class, chosen to keep each user's classes small.
_OVERLAP_PER_CLASS = 8

_MAX_BROADCAST_IDS = 2_000_000


def find_coordinated_groups(
    reactions: DataFrame, min_shared: int = 5, crowd: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return each linked user's group id (its smallest user id), group size and number of direct ``links``.

    A signature shared by more than ``crowd`` users forms a large bucket. This affects performance, never the result.
    """
    if min_shared < 2 or crowd < 1:
        raise ValueError(
            "A link takes at least two shared marks, and a crowd more than one user"
        )
    complete_events = reactions.dropna(subset=EVENT_COLUMNS)
    candidate_events = join_lookup(
        complete_events,
        _find_candidate_users(complete_events, min_shared),
        ["user_id"],
        limit=_MAX_BROADCAST_IDS,
    )
    fingerprint = F.unhex(
        F.md5(
            F.concat_ws(":", F.octet_length("emoji_type"), "emoji_type", "client_time")
        )
    )
    fingerprints = _with_key_count(
        candidate_events.select("user_id", fingerprint.alias("mark")).distinct(),
        "mark",
        "holders",
    )
    required_overlap = _required_overlap(F.count("*"), min_shared)
    members = cut_lineage(
        _groups(fingerprints, F.col("holders") > 1, required_overlap, F.lit(1), crowd)
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_aggregate(members, group_sizes, ["group_id"]).select(
        "user_id", "group_id", "group_size", "links"
    )


def _required_overlap(fingerprint_count: Column, min_shared: int) -> Column:
    """Return the overlap required to link a user who has ``fingerprint_count`` fingerprints."""
    return F.greatest(floor_div(fingerprint_count + 1, 2), F.lit(min_shared))


def _find_candidate_users(events: DataFrame, min_shared: int) -> DataFrame:
    """Return each ``user_id`` sharing a same-class fingerprint pair with another user: a superset of linked users.

    Classes are hashes modulo a power of two, so a same-class pair in the larger set is also one in the smaller set.
    """
    hashed_events = events.select(
        "user_id", F.xxhash64("emoji_type", "client_time").alias("code")
    )
    row_count = hashed_events.count()

    def build_pairs(fingerprints: DataFrame) -> DataFrame:
        num_classes = _floor_power_of_two(
            _required_overlap(F.col("size"), min_shared) - 1
        )
        classified = fingerprints.filter(F.col("size") >= min_shared).withColumn(
            "class", F.pmod("code", num_classes)
        )
        preceding_window = (
            Window.partitionBy("user_id", "class")
            .orderBy("code")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_preceding = classified.select(
            "user_id",
            "code",
            F.collect_list("code").over(preceding_window).alias("others"),
        )
        paired = with_preceding.withColumn("other", F.explode("others"))
        return paired.select("user_id", F.xxhash64("other", "code").alias("pair"))

    def build_regular_user_pairs(df: DataFrame) -> DataFrame:
        fingerprints = repartition_by_keys(df, ["user_id"], row_count).distinct()
        return build_pairs(
            fingerprints.withColumn(
                "size", F.count("*").over(Window.partitionBy("user_id"))
            )
        )

    def build_hot_user_pairs(df: DataFrame) -> DataFrame:
        fingerprints = df.distinct()
        return build_pairs(
            fingerprints.join(
                F.broadcast(
                    fingerprints.groupBy("user_id").agg(F.count("*").alias("size"))
                ),
                "user_id",
            )
        )

    # A class averages two to four fingerprints, which gives up to two pairs per fingerprint.
    pairs = split_by_key(
        hashed_events,
        "user_id",
        hot_keys(hashed_events, "user_id"),
        build_regular_user_pairs,
        build_hot_user_pairs,
    )
    pairs = repartition_by_keys(pairs, ["pair"], 2 * row_count)
    shared_pairs = (
        pairs.groupBy("pair")
        .agg((F.min("user_id") < F.max("user_id")).alias("shared"))
        .filter("shared")
    )
    # Both sides reuse one shuffle. A semi join would be pushed below it and compute the pairs twice.
    return cut_lineage(
        pairs.join(shared_pairs.hint("shuffle_hash"), "pair")
        .select("user_id")
        .distinct()
    )


def _groups(
    fingerprints: DataFrame,
    is_shareable: Column,
    required_overlap: Column,
    weight: Column,
    crowd: int | None,
) -> DataFrame:
    """Return ``group_id`` and ``links`` for each user linked by fingerprints that satisfy ``is_shareable``.

    ``required_overlap`` and ``weight`` (the number of users represented) are aggregates over a user's fingerprints.
    """
    candidates = _with_representatives(
        fingerprints, is_shareable, required_overlap, weight
    )
    representatives = candidates.filter(F.col("user_id") == F.col("twin"))
    representatives = representatives.select(
        "user_id", "needed", "size", F.col("members").alias("weight")
    )
    edges = cut_lineage(
        _build_edges(
            fingerprints.filter(is_shareable)
            .select("user_id", "mark", "holders")
            .join(representatives, "user_id"),
            crowd,
        )
    )

    link_counts = edges.groupBy(F.col("a").alias("twin")).agg(
        F.sum("gained").alias("gained")
    )
    components = connected_components(edges, "a", "b").withColumnRenamed("node", "twin")
    memberships = join_aggregate(
        candidates, link_counts.join(components, "twin", "left"), ["twin"], "left"
    ).select(
        "user_id",
        F.coalesce("component", "twin").alias("group_id"),
        (F.col("members") - F.col("weight") + F.coalesce("gained", F.lit(0))).alias(
            "links"
        ),
    )
    return memberships.filter(F.col("links") > 0)


def _with_key_count(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Add the row count per ``key`` as ``count_col``, and materialize the result."""
    return cut_lineage(
        join_aggregate(df, df.groupBy(key).agg(F.count("*").alias(count_col)), [key])
    )


def _with_representatives(
    fingerprints: DataFrame,
    is_shareable: Column,
    required_overlap: Column,
    weight: Column,
) -> DataFrame:
    """Return candidate users with their representative (``twin``) and how many users it represents (``members``)."""
    digests = [
        F.bit_xor(F.when(is_shareable, F.xxhash64(F.lit(seed), "mark")))
        for seed in (0, 1)
    ]
    users = fingerprints.groupBy("user_id").agg(
        required_overlap.alias("needed"),
        weight.alias("weight"),
        F.count_if(is_shareable).alias("size"),
        F.struct(*digests).alias("digest"),
    )
    users = users.filter(F.col("size") >= F.col("needed"))
    dedup_keys = ["needed", "size", "digest"]
    representatives = users.groupBy(*dedup_keys).agg(
        F.min("user_id").alias("twin"), F.sum("weight").alias("members")
    )
    return cut_lineage(
        join_aggregate(users, representatives, dedup_keys).drop("digest")
    )


def _build_edges(fingerprints: DataFrame, crowd: int | None) -> DataFrame:
    """Build edges from user ``a`` to user ``b``, with the number of links each adds to ``a`` in ``gained``."""
    fingerprints = assign_balanced_blocks(fingerprints, ["user_id", "holders", "mark"])
    signatures = _build_signatures(
        scan_blocks(
            fingerprints, ["user_id"], ["holders", "mark"], rarer=sum_before(F.lit(1))
        )
    )
    signatures = _with_key_count(signatures, "signature", "sharers")
    if (
        crowd is None
        or (large_buckets := signatures.filter(F.col("sharers") > crowd)).isEmpty()
    ):
        return _verify_candidate_pairs(
            _find_candidate_pairs(signatures, salted=crowd is None),
            fingerprints.withColumn("is_core", F.lit(False)),
        )

    bucket_fingerprints = _with_key_count(
        fingerprints.drop("holders").join(large_buckets, "user_id", "left_semi"),
        "mark",
        "holders",
    )
    is_core = F.col("holders") > crowd
    core_edges = _groups(
        bucket_fingerprints, is_core, F.max("needed"), F.max("weight"), crowd=None
    )

    non_core_signatures = bucket_fingerprints.filter(~is_core).select(
        F.xxhash64("mark").alias("signature"), "user_id", "needed", "size"
    )
    rare_signatures = (
        signatures.filter(F.col("sharers") <= crowd)
        .drop("sharers")
        .unionByName(non_core_signatures)
    )
    flagged = fingerprints.join(
        bucket_fingerprints.select("user_id", "mark", is_core.alias("is_core")),
        ["user_id", "mark"],
        "left",
    )
    return _verify_candidate_pairs(
        _find_candidate_pairs(rare_signatures), flagged
    ).union(core_edges)


def _floor_power_of_two(limit: Column) -> Column:
    """Return the largest power of two not exceeding ``limit``, or 1 if ``limit`` is 0."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(limit)) - 1
    )


def _num_classes(overlap: Column) -> Column:
    """Return the hash class count for a required ``overlap``, as a power of two so similar users get the same count."""
    return _floor_power_of_two(floor_div(overlap, _OVERLAP_PER_CLASS))


def _build_signatures(ranked_fingerprints: DataFrame) -> DataFrame:
    """Hash each same-class pair among a user's rarest fingerprints. Linked users share at least one signature.

    ``size`` becomes the maximum possible overlap if this is the first signature that two users share.
    """
    # A pair's required overlap lies between this user's own required overlap and their shareable fingerprint count.
    class_counts = F.array_distinct(
        F.array(_num_classes(F.col("needed")), _num_classes(F.col("size")))
    )
    num_classes = F.col("classes")
    min_overlap = F.greatest(
        "needed", F.when(num_classes > 1, num_classes * _OVERLAP_PER_CLASS)
    )
    prefixes = ranked_fingerprints.withColumn(
        "classes", F.explode(class_counts)
    ).filter(F.col("rarer") <= F.col("size") - min_overlap + num_classes)
    hash_code = F.xxhash64("mark")
    grouped = prefixes.groupBy(
        "user_id",
        "needed",
        "size",
        "classes",
        F.pmod(hash_code, num_classes).alias("class"),
    ).agg(
        F.sort_array(F.collect_list(F.struct("rarer", hash_code.alias("code")))).alias(
            "codes"
        )
    )
    exploded = grouped.select("*", F.posexplode("codes").alias("at", "first"))
    pairs = exploded.withColumn(
        "second", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes")))
    )
    max_overlap = F.col("size") - F.greatest(
        F.col("second.rarer") - num_classes, F.lit(0)
    )
    signature = F.xxhash64("classes", "first.code", "second.code")
    return pairs.select(
        signature.alias("signature"), "user_id", "needed", max_overlap.alias("size")
    )


def _alias_join_side(df: DataFrame, side: str, key: str, *columns: str) -> DataFrame:
    """Prepare one side of a self-join: alias ``user_id`` as ``side``, and suffix ``columns`` with ``side``."""
    return df.select(
        key,
        F.col("user_id").alias(side),
        *[F.col(name).alias(f"{name}_{side}") for name in columns],
    )


def _find_candidate_pairs(signatures: DataFrame, salted: bool = False) -> DataFrame:
    """Return user pairs ``a < b`` that share a signature and can still reach both users' required overlap."""
    left, right = (
        _alias_join_side(signatures, side, "signature", "needed", "size")
        for side in "ab"
    )
    paired = (
        join_salted(left, right, ["signature"])
        if salted
        else left.join(right.hint("merge"), "signature")
    )
    required_overlap = F.greatest("needed_a", "needed_b")
    candidates = paired.filter(
        (F.col("a") < F.col("b")) & (required_overlap <= F.least("size_a", "size_b"))
    )
    return candidates.select("a", "b", required_overlap.alias("needed")).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Return edges in both directions for linked candidates, excluding those linked by core fingerprints alone."""
    fits_in_array = F.col("size") <= ARRAY_MARKS
    fingerprint = F.hex("mark")
    arrays = fingerprints.groupBy("user_id", "weight").agg(
        F.collect_list(F.when(fits_in_array & F.col("is_core"), fingerprint)).alias(
            "core"
        ),
        F.collect_list(F.when(fits_in_array, fingerprint)).alias("marks"),
    )
    pairs = candidates
    for side in "ab":
        pairs = join_aggregate(
            pairs,
            _alias_join_side(arrays, side, "user_id", "weight", "core", "marks").drop(
                "user_id"
            ),
            [side],
        )
    overlap, core_overlap = (
        F.size(F.array_intersect(f"{name}_a", f"{name}_b"))
        for name in ("marks", "core")
    )
    has_both_arrays = (F.size("marks_a") > 0) & (F.size("marks_b") > 0)
    pair_cols = ("a", "b", "weight_a", "weight_b", "needed")
    compared = cut_lineage(
        pairs.select(
            *pair_cols,
            F.when(has_both_arrays, overlap).alias("shared"),
            core_overlap.alias("in_core"),
        )
    )
    overlaps = compared.dropna()
    if not (oversized_pairs := compared.filter(F.isnull("shared"))).isEmpty():
        fingerprints_a, fingerprints_b = (
            _alias_join_side(fingerprints, side, "mark", "is_core") for side in "ab"
        )
        matches_by_pair = (
            oversized_pairs.join(fingerprints_a, "a")
            .join(fingerprints_b, ["b", "mark"])
            .groupBy(*pair_cols)
        )
        overlaps = overlaps.union(
            matches_by_pair.agg(
                F.count("*"), F.count_if(F.col("is_core_a") & F.col("is_core_b"))
            )
        )
    links = overlaps.filter(
        (F.col("shared") >= F.col("needed")) & (F.col("in_core") < F.col("needed"))
    )
    return links.select(
        F.stack(F.lit(2), "a", "b", "weight_b", "b", "a", "weight_a").alias(
            "a", "b", "gained"
        )
    )
