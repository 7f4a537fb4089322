"""Mix sources to target weights with Efraimidis-Spirakis sampling, using native Spark functions.

Each source is first repeated for as many full epochs as its target allows. The remainder is filled
by weighted sampling without replacement: each document gets an exponential random key divided by
its quality, and documents are selected in key order until their total size is closest to target.

This yields one cutoff key per source, so the texts are never sorted. No source is sorted in a
single task either: sizes are aggregated per key bin, and only the bin containing the target is
sorted.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.frames import make_temp_column_names, whole_text
from cupel.operators.joins import join_dimension
from cupel.operators.shapes import record
from cupel.sources.scratch import materialize

_QUALITY_RANGE = (1e-9, 1e9)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_ratio(text: Column) -> Column:
    """Return a heuristic quality score in (0, 1] that penalizes markup and junk symbols."""
    symbol_count = F.regexp_count(text, F.lit(r"[!#$%&*<=>@^_{|}~]"))
    return F.pow(1 - symbol_count / (F.octet_length(text) + 1), 8)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    size: Column | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` must have the ``source`` column and a ``weight`` column. The token ``budget`` is
    split across sources and defaults to ``budget_share`` of all tokens. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. ``size`` is a
    document's token count and defaults to its word count.

    Adds or replaces ``size``, ``source_size``, the source's ``target``, and ``copies``. The total
    size sampled from a source is within half a document of its target. The result is deterministic
    across reruns and partitionings.

    Null is treated as a regular source. Sources with no positive weight or no tokens are excluded,
    and a source with several weights uses the maximum. Null or empty text has size 0, as does a
    null or negative ``size``; there is no limit on text length. Documents with null, NaN or
    non-positive quality are sampled last. Rows with the same ID, text and quality tie and are
    included or excluded together. Empty input returns no rows.
    """
    size = (
        word_count(whole_text(text))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    key = _weighted_sampling_key(F.xxhash64(F.lit(seed), doc_id, text), quality)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = record(source=source)

    keyed = materialize(
        docs.select(source_key.alias("group"), size.alias("size"), key.alias("key"))
    )
    weight = F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)))
    sources = join_dimension(
        keyed.groupBy("group").agg(F.sum("size").alias("source_size")),
        weights.groupBy(source_key.alias("group")).agg(weight.alias("weight")),
        ["group"],
    )
    targets = _compute_source_targets(
        materialize(sources), budget, budget_share, max_epochs
    )
    plan = materialize(
        join_dimension(targets, _compute_key_cutoffs(keyed, targets), ["group"])
    )

    group_col, plan_col = make_temp_column_names(docs, "group", "plan")
    plan_lookup = plan.select(
        F.col("group").alias(group_col), F.struct("*").alias(plan_col)
    )
    source_plan = F.col(plan_col)
    is_sampled = F.coalesce(key <= source_plan["cutoff"], F.lit(False))
    output_columns = {
        "size": size,
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": source_plan["epochs"] + is_sampled.cast("long"),
    }
    joined = join_dimension(
        docs.withColumn(group_col, source_key), plan_lookup, [group_col]
    )
    return joined.withColumns(output_columns).drop(group_col, plan_col)


def repeat_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row the number of times given by its ``copies`` column."""
    [temp_col] = make_temp_column_names(df, "each")
    repeated = F.explode(F.array_repeat(F.lit(True), F.col(copies).cast("int")))
    return df.withColumn(temp_col, repeated).drop(temp_col)


def _weighted_sampling_key(row_hash: Column, quality: Column | None) -> Column:
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / float(2**52)
    if quality is None:
        return -F.log(uniform)
    min_rate, max_rate = map(F.lit, _QUALITY_RANGE)
    rate = F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_rate), min_rate), max_rate
    )
    return -F.log(uniform) / rate


def _compute_source_targets(
    sources: DataFrame, budget: float | None, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, split into full ``epochs`` and remaining tokens (``rest``).

    Uses water-filling: tokens per unit of weight increase until no further source hits its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        token_budget = total_tokens * budget_share if budget is None else budget
        next_tokens_per_weight = (token_budget - (capped_tokens or 0)) / uncapped_weight
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight
    return (
        sources.withColumn("target", F.least(cap, weight * tokens_per_weight))
        .withColumn("epochs", F.expr("floor(target / greatest(source_size, 1))"))
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _compute_key_cutoffs(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest sampled key for each source that needs a partial epoch.

    The density of log(key) is below 0.37 for any quality distribution, so both the bins per source
    and the keys per bin scale with the square root of the row count.
    """
    bins_per_unit = math.isqrt(keyed.count()) // 8 + 1
    binned = keyed.withColumn("bin", F.floor(F.log("key") * bins_per_unit))
    bins = binned.groupBy("group", "bin").agg(
        F.expr("sum(size) size"), F.expr("max(key) key")
    )
    remainders = targets.filter("rest > 0").select("group", "rest")
    eligible_bins = _subtract_cumulative_size(
        join_dimension(bins, remainders, ["group"], "inner")
    ).filter("rest > 0")
    eligible_bins = materialize(eligible_bins)

    boundary_bins = eligible_bins.filter("rest < size").select("group", "bin", "rest")
    boundary_rows = join_dimension(binned, boundary_bins, ["group", "bin"], "inner")
    key_sizes = boundary_rows.groupBy("group", "rest", "key").agg(
        F.sum("size").alias("size")
    )
    sampled_keys = (
        _subtract_cumulative_size(key_sizes)
        .filter("rest >= size / 2")
        .select("group", "key")
    )
    full_bins = eligible_bins.filter("rest >= size").select("group", "key")
    return (
        full_bins.union(sampled_keys).groupBy("group").agg(F.max("key").alias("cutoff"))
    )


def _subtract_cumulative_size(df: DataFrame) -> DataFrame:
    """Subtract from ``rest`` the total size of the same source's rows with smaller keys."""
    running_total = F.sum("size").over(Window.partitionBy("group").orderBy("key"))
    return df.withColumn("rest", F.col("rest") - (running_total - F.col("size")))
