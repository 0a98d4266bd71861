"""Mix sources to target weights by Pareto order sampling, using only DataFrame operations.

A source with a target of 1.3 times its word count contributes one copy of every document, plus a
sample of 0.3 times its word count. To draw the sample, documents are ranked by their random odds
divided by their inclusion odds and selected in ascending order. The sample size is fixed and, like
the target, measured in words, so a source misses its target by at most half a document.

See Rosén, "On sampling with probability proportional to size".
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    nanvl,
    octet_length,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from memtide.llm.corpus import add_striped_row_numbers, read_documents, split_words
from memtide.session import checkpointed

# Size of the mix as a multiple of the corpus word count, and the maximum copies per document.
DEFAULT_VOLUME = 1.5
MAX_COPIES = 2
WEIGHT_CYCLE = (5, 2, 1)

MAX_BROADCAST_BYTES = 16 * 2**20
_SALT_BUCKETS = 64

# Ranks are integers below 2 ** 52. Each pass resolves 8 bits of the cutoff rank; the last resolves the rest.
_RANK_BITS = 52
_HISTOGRAM_SHIFTS = (44, 36, 28, 0)

WeightsFn = Callable[[DataFrame], DataFrame]
PreferenceFn = Callable[[Column], Column]


def cycling_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> WeightsFn:
    """Assign weights round-robin from ``cycle`` to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        partitioned = checkpointed(
            sources.repartitionByRange(order).withColumn("range", spark_partition_id())
        )
        counts = partitioned.groupBy("range").count()
        offset = F.sum("count").over(Window.orderBy("range")) - col("count")
        position = (
            col("before")
            + row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        weight = lit([float(weight) for weight in cycle])[
            (position % len(cycle)).cast("int")
        ]
        with_offsets = partitioned.join(
            counts.select("range", offset.alias("before")), "range"
        )
        return with_offsets.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def table_weights(weights: DataFrame) -> WeightsFn:
    """Look up ``weight`` in a table with one row per ``source``. Missing sources count as zero weight."""
    lookup = weights.select(col("source").alias("listed"), "weight")
    join_cond = col("source").eqNullSafe(col("listed"))
    return lambda sources: sources.join(lookup, join_cond, "left").drop("listed")


def prefer_longer(size: Column) -> Column:
    """Mildly favour longer documents: one of 1,000 words is twice as likely to be sampled as one of 30."""
    return log1p(size)


def plan_mix(
    docs: DataFrame,
    weights_fn: WeightsFn,
    volume: float = DEFAULT_VOLUME,
    max_copies: int = MAX_COPIES,
    preference: PreferenceFn = prefer_longer,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, shuffling only sizes and ranks.

    Sampling uses a hash of ``seed``, ``doc_id`` and ``text``, so it is deterministic. Rows with the
    same id and text tie; at the cutoff, the sample takes as many as bring it closest to its target.
    Null text has no words, and documents without words are never selected. A null source is treated
    like any other. Every input row is returned, so empty input gives empty output.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``.
        weights_fn: Adds a ``weight`` to a table of sources. Only positive weights contribute.
        volume: The size of the mix, as a multiple of the word count of ``docs``.
        max_copies: The maximum copies per document. A capped source's shortfall is redistributed.
        preference: Maps a document's word count to a positive sampling weight. Within a source,
            inclusion probability is proportional to this weight.
        seed: The sampling seed.

    Returns:
        ``docs`` with these columns added or replaced: the word counts ``size`` and ``source_size``,
        the source's ``target``, the document's ``copies``, and their total word count as ``taken``.
    """
    output_cols = ("size", "source_size", "target", "copies", "taken")
    row_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _RANK_BITS
    )
    sized_docs = docs.drop(*output_cols).select(
        struct("*").alias("doc"),
        col("source").cast("string"),
        F.size(split_words(col("text"))).cast("bigint").alias("size"),
        ((row_hash + 0.5) / 2**_RANK_BITS).alias("draw"),
    )
    # Use decimals so that sums do not depend on aggregation order.
    sized_docs = sized_docs.withColumn(
        "preference", preference(col("size")).cast("decimal(18, 6)")
    )

    sizes = checkpointed(sized_docs.drop("doc"))
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size") * col("preference")).cast("double").alias("preferred_words"),
    )
    targets = _with_targets(checkpointed(weights_fn(sources)), volume, max_copies)
    base_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumns(
        {"whole": base_copies, "rest": col("target") - base_copies * col("source_size")}
    )

    join_on_source = _choose_source_join(targets)
    ranks = (
        join_on_source(sizes, targets)
        .filter("size > 0")
        .select("source", "size", "rest", _sampling_rank())
    )
    cutoff_ranks = _find_cutoff_ranks(checkpointed(ranks)).withColumnRenamed(
        "source", "ranked"
    )
    plan = checkpointed(
        targets.join(cutoff_ranks, col("source").eqNullSafe(col("ranked")), "left")
    )

    flagged = join_on_source(sized_docs, plan).withColumn(
        "sampled", _sampling_rank() <= col("last_rank")
    )
    if not plan.filter(isnotnull("of_last_rank")).isEmpty():
        flagged = _break_ties(flagged)
    extra_copy = when(col("sampled"), 1).otherwise(0)
    copies = when(col("size") > 0, col("whole") + extra_copy).otherwise(0).cast("int")
    return flagged.withColumns(
        {"copies": copies, "taken": copies * col("size")}
    ).select("doc.*", *output_cols)


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    exploded = planned.withColumn("copy", explode(sequence(lit(0), "copies")))
    return exploded.filter(col("copy") < col("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a mix of 150% of the corpus, weighted 5:2:1."""
    planned = plan_mix(read_documents(spark, data_dir), cycling_weights())
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    weight = when(
        col("weight") > 0, nanvl(col("weight").cast("double"), lit(0.0))
    ).otherwise(0.0)
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (rate := (volume * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = rate


def _choose_source_join(
    sources: DataFrame,
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a function joining documents to source stats: broadcast if ``sources`` is small, else salted."""
    table_bytes = (
        sources.agg(F.sum(coalesce(octet_length("source"), lit(0)) + 100)).first()[0]
        or 0
    )

    def join_on_source(docs: DataFrame, source_stats: DataFrame) -> DataFrame:
        source_stats = source_stats.withColumnRenamed("source", "key")
        join_cond = col("source").eqNullSafe(col("key"))
        if table_bytes <= MAX_BROADCAST_BYTES:
            return docs.join(broadcast(source_stats), join_cond)
        salted = source_stats.withColumn(
            "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
        )
        return docs.join(
            salted.hint("merge"),
            join_cond & (floor(col("draw") * _SALT_BUCKETS) == col("salt")),
        )

    return join_on_source


def _sampling_rank() -> Column:
    """Compute q = random odds / inclusion odds and scale q / (1 + q), which preserves order, to an integer."""
    normalized_weight = try_divide(col("preference").cast("double"), "preferred_words")
    inclusion_prob = least(col("rest") * normalized_weight, lit(1.0))
    draw = col("draw")
    q_numerator = draw * (1 - inclusion_prob)
    q_denominator = inclusion_prob * (1 - draw)
    return floor(
        q_numerator / (q_numerator + q_denominator) * (2**_RANK_BITS - 1)
    ).alias("rank")


def _find_cutoff_ranks(ranks: DataFrame) -> DataFrame:
    """Find each source's cutoff ``last_rank``, where the cumulative word count is closest to ``rest``.

    To avoid sorting a source, each pass builds a histogram of word counts by rank and refines only
    the bucket that contains the cutoff. If only some of the rows tied at the cutoff are needed,
    ``of_last_rank`` holds how many.
    """
    candidates = ranks
    for shift in _HISTOGRAM_SHIFTS:
        bucket = shiftright("rank", shift)
        histogram = candidates.groupBy("source", "rest", bucket.alias("band")).agg(
            F.sum("size").alias("words"), count("*").alias("rows")
        )
        words_before = F.sum("words").over(
            Window.partitionBy("source").orderBy("band")
        ) - col("words")
        cutoff_buckets = histogram.withColumn(
            "rest", col("rest") - words_before
        ).filter("rest > 0 AND rest <= words")
        in_cutoff_bucket = col("source").eqNullSafe(col("key")) & (
            bucket == col("band")
        )
        narrowed = ranks.drop("rest").join(
            cutoff_buckets.withColumnRenamed("source", "key"), in_cutoff_bucket
        )
        candidates = narrowed.select(*ranks.columns)
    rows_needed = floor(col("rest") / col("words") * col("rows") + 0.5)
    return cutoff_buckets.select(
        "source",
        (col("band") - (rows_needed == 0).cast("int")).alias("last_rank"),
        when(rows_needed.between(1, col("rows") - 1), rows_needed).alias(
            "of_last_rank"
        ),
    )


def _break_ties(flagged: DataFrame) -> DataFrame:
    """Mark only ``of_last_rank`` of the rows tied at the cutoff as ``sampled``.

    Tied rows are numbered within their input partitions to avoid shuffling them all to one task.
    """
    is_tied = (
        isnotnull("of_last_rank")
        & (col("size") > 0)
        & _sampling_rank().eqNullSafe(col("last_rank"))
    )
    partition_cols = {"tie": struct("source"), "stripe": spark_partition_id()}
    tied = checkpointed(flagged.filter(is_tied).withColumns(partition_cols))
    numbered = add_striped_row_numbers(tied, "tie", order=["draw"])
    resolved = numbered.withColumn("sampled", col("number") < col("of_last_rank"))
    return flagged.filter(~is_tied).unionByName(resolved.select(*flagged.columns))
