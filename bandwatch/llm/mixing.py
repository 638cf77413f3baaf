"""Mix sources to target weights by upsampling and downsampling their documents.

Per-source word counts determine each source's target size and sampling rate. Each document is emitted ``floor(rate)``
times, plus once more if its hash falls below the fractional part of the rate. Everything runs in the JVM, and the
texts are not shuffled unless there are too many sources to broadcast their rates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.documents import unique_column_name
from bandwatch.llm.words import split_on_whitespace
from bandwatch.operators.ordered import with_row_number
from bandwatch.operators.skew import HotKeys, join_lookup
from bandwatch.workspace import keeps_only_its_result, materialize


@dataclass(frozen=True)
class MixConfig:
    """Target weights and sampling limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is instead assigned round-robin to
    the sorted sources, nulls last. The total target is ``budget`` times the corpus word count. Each source is capped at
    ``max_repeats`` times its own word count, and any shortfall is redistributed to the other sources by weight.

    Sampling variance can leave a small source far from its target, so each source uses the seed in ``seeds`` that
    minimises its error.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seeds: Sequence[int] = range(16)


def plan_mix(
    docs: DataFrame,
    recipe: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the per-row plan: ``id``, ``size`` in words, ``copies``, ``source_size``, ``target`` and ``rate``.

    Null or empty texts have size 0. Null is treated as its own source, and a source with no words has rate 0. Sampling
    is keyed only on id and text, so it is deterministic across reruns, partitionings and duplicate rows.
    """
    sizes = _compute_document_sizes(docs, id_col, text_col, source_col)
    hot_keys = HotKeys(sizes, ["source"])
    plan_df = join_lookup(
        sizes,
        _compute_sampling_rates(sizes, hot_keys, recipe),
        ["source"],
        hot=hot_keys,
    )
    num_copies = _sample_copy_count(F.col("ticket"), F.col("rate"), F.col("seed"))
    return plan_df.select(
        "id", "size", num_copies.alias("copies"), "source_size", "target", "rate"
    )


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    output_col: str = "copy",
) -> DataFrame:
    """Replicate rows as per ``plan_mix``, with a 0-based copy index in ``output_col``. Other columns pass through."""
    key_col = unique_column_name(docs, "source_key")
    plan_col = unique_column_name(docs, "source_plan")
    sizes = _compute_document_sizes(docs, id_col, text_col, source_col)
    hot_keys = HotKeys(sizes, ["source"])
    rates_df = _compute_sampling_rates(sizes, hot_keys, recipe)
    lookup_df = rates_df.select(
        F.col("source").alias(key_col), F.struct("rate", "seed").alias(plan_col)
    )
    plan_df = join_lookup(
        docs.withColumn(key_col, _source_key(source_col)),
        lookup_df,
        [key_col],
        hot=hot_keys,
    )
    num_copies = _sample_copy_count(
        F.xxhash64(id_col, text_col), F.col(plan_col)["rate"], F.col(plan_col)["seed"]
    )
    copy_indices = F.slice(F.lit(list(range(recipe.max_repeats))), 1, num_copies)
    return plan_df.withColumn(output_col, F.explode(copy_indices)).drop(
        key_col, plan_col
    )


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).alias("name"))


def _compute_document_sizes(
    docs: DataFrame, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    return materialize(
        docs.select(
            F.col(id_col).alias("id"),
            _source_key(source_col).alias("source"),
            F.xxhash64(id_col, text_col).alias("ticket"),
            F.size(split_on_whitespace(F.col(text_col))).cast("bigint").alias("size"),
        )
    )


def _sample_copy_count(doc_hash: Column, rate: Column, seed: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(doc_hash, seed.cast("bigint")), 11) / 2**53
    )
    return F.floor(rate).cast("int") + (uniform < rate - F.floor(rate)).cast("int")


@keeps_only_its_result
def _compute_sampling_rates(
    sizes: DataFrame, hot: HotKeys, recipe: MixConfig
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``rate`` and the best sampling ``seed`` for each source."""
    sources_df = materialize(
        _assign_weights(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            recipe.weights,
        )
    )
    target = _allocate_targets(sources_df, recipe)
    rate = F.least(
        F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0)),
        F.lit(recipe.max_repeats),
    )
    rates_df = sources_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    def evaluate_seed(seed: int) -> Column:
        sampled_words = F.sum(
            F.col("size")
            * _sample_copy_count(F.col("ticket"), F.col("rate"), F.lit(seed))
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )

    best_seed = F.array_min(F.array(*map(evaluate_seed, recipe.seeds)))["seed"]
    return (
        join_lookup(sizes, rates_df, ["source"], hot=hot)
        .groupBy(*rates_df.columns)
        .agg(best_seed.alias("seed"))
    )


def _assign_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked_df = with_row_number(
        sources_df.withColumn("corpus", F.lit(0)),
        ["corpus"],
        [F.asc_nulls_last("source.name")],
        "place",
    )
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        *sources_df.columns,
        F.lit([float(weight) for weight in weights])[index].alias("weight"),
    )


def _allocate_targets(sources_df: DataFrame, recipe: MixConfig) -> Column:
    """Allocate per-source targets, redistributing the excess from capped sources until no more reach their cap."""
    cap = (F.col("source_size") * recipe.max_repeats).cast("double")
    allocation, prev_num_capped = F.lit(0.0), None
    while True:
        is_capped = allocation >= cap
        total_words, capped_words, uncapped_weight, num_capped = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            return F.least(allocation, cap)
        allocation = (
            (recipe.budget * total_words - capped_words)
            * F.col("weight")
            / uncapped_weight
        )
        prev_num_capped = num_capped
