"""Temperature mixing: sample a token budget from a flattened distribution over sources.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional). Its documents
are hashed into blocks and read in epochs, each with its own block permutation, until its quota is reached. Only
the cutoff for each source is computed; the texts are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyproof.operators.execution import materialize_as_parquet
from pennyproof.operators.joins import equi_join, lookup
from pennyproof.session import working_folder

# The default target entropy is this fraction of the way from the original source entropy to the maximum.
FLATTENING_EXPONENT = 0.75
_BISECTION_STEPS = 50
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for temperature mixing.

    `budget` is the number of tokens to sample. It defaults to the total available and is capped at `max_epochs`
    times that total. Weights are flattened just enough to reach `target_entropy` bits, subject to no source
    exceeding `max_epochs` epochs.
    """

    budget: int | None = None
    target_entropy: float | None = None
    max_epochs: float = 4.0
    seed: int = 0

    def solve(
        self, token_totals: np.ndarray, source_counts: np.ndarray
    ) -> tuple[float, float]:
        """Return the exponent and budget, given the positive token totals and the number of sources with each."""
        available_tokens = token_totals @ source_counts
        budget = min(
            available_tokens if self.budget is None else self.budget,
            self.max_epochs * available_tokens,
        )

        def weights(exponent: float) -> np.ndarray:
            return token_totals**exponent / (token_totals**exponent @ source_counts)

        def entropy(exponent: float) -> float:
            return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

        def is_within_epoch_limit(exponent: float) -> bool:
            return (
                budget * weights(exponent)
                <= self.max_epochs * token_totals * (1 + _ROUNDING_TOLERANCE)
            ).all()

        target = self.target_entropy
        if target is None:
            target = entropy(1) + FLATTENING_EXPONENT * (entropy(0) - entropy(1))
        entropy_exponent = _bisect_boundary(
            lambda exponent: entropy(exponent) >= target - _ROUNDING_TOLERANCE,
            start=0.0,
            towards=1.0,
        )
        return max(
            entropy_exponent,
            _bisect_boundary(is_within_epoch_limit, start=1.0, towards=0.0),
        ), float(budget)


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, towards: float
) -> float:
    """Bisect for the value closest to `towards` that satisfies a monotone predicate, falling back to `start`."""
    if predicate(towards):
        return towards
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + towards) / 2
        start, towards = (
            (midpoint, towards) if predicate(midpoint) else (start, midpoint)
        )
    return start


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
    *,
    annotate: bool = True
) -> DataFrame:
    """Resample `docs` to the configured mixture, returning each row zero or more times.

    Each source exceeds its quota by less than one document. `token_count` defaults to the word count of the text.
    `annotate` adds `n_tokens`, the source's `weight`, `epoch`, `block` and `position`, replacing existing columns
    with those names. Sorting by `position` interleaves the sources' blocks evenly.

    Null is treated as its own source. Null and empty texts have zero tokens and are sampled with their block;
    sources with no tokens are dropped. Rows with the same id and text, including nulls, are sampled together as one
    document. Sampling depends on ids, texts and the seed, not on partitioning. Empty input gives empty output.
    """
    token_count = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        F.xxhash64("doc_id", "text", F.lit(config.seed)).alias("key"),
        token_count.alias("n_tokens"),
    ).withColumn("n_tokens", F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)))
    with working_folder(docs.sparkSession, "mixing") as work_dir:
        doc_sizes = materialize_as_parquet(keyed_docs.drop("row"), work_dir)
        quotas = _compute_quotas(doc_sizes, config, work_dir)
        sampling_plan = materialize_as_parquet(
            equi_join(
                quotas,
                _compute_epoch_cutoffs(doc_sizes, quotas, config.seed, work_dir),
                ["source"],
                nulls_match=True,
            )
        )

    in_last_epoch = F.struct(
        _block_read_order(F.col("epochs"), config.seed).alias("turn"), "key"
    ) <= F.col("stop")
    num_copies = F.col("epochs") + F.when(in_last_epoch, 1).otherwise(0)
    sampled_docs = lookup(
        keyed_docs, sampling_plan, ["source"], "inner", nulls_match=True
    ).filter(num_copies > 0)
    sampled_docs = sampled_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )
    progress = F.col("epoch") + (
        _block_read_order(F.col("epoch"), config.seed) + 0.5
    ) / F.col("blocks")
    annotation_columns = {
        "n_tokens": F.col("n_tokens"),
        "weight": F.col("weight"),
        "epoch": F.col("epoch"),
        "block": F.pmod("key", "blocks"),
        "position": progress * F.col("total") / F.col("quota"),
    }
    if not annotate:
        return sampled_docs.select("row.*")
    input_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in annotation_columns
    )
    return sampled_docs.select(
        *input_columns,
        *(value.alias(name) for name, value in annotation_columns.items())
    )


def _compute_quotas(
    doc_sizes: DataFrame, config: MixtureConfig, work_dir: str
) -> DataFrame:
    """Compute each source's `weight`, `blocks` and `quota`, split into full `epochs` and remaining tokens (`wanted`).

    The block count is close to the block size, which limits each window to about the square root of a source's row
    count. The driver collects one row per distinct token total, at most sqrt(2 * total tokens) rows.
    """
    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("total"), F.count("*").alias("rows")
    )
    source_stats = materialize_as_parquet(source_stats.filter("total > 0"), work_dir)
    token_totals, source_counts = (
        np.array(sorted(source_stats.groupBy("total").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    exponent, budget = config.solve(token_totals, source_counts)
    weight = F.try_divide(
        F.pow("total", exponent), F.lit(float(token_totals**exponent @ source_counts))
    )
    return source_stats.select(
        "source",
        "total",
        weight.alias("weight"),
        F.round(weight * budget).cast("bigint").alias("quota"),
        F.pow(2.0, F.ceil(F.log2("rows") / 2)).cast("bigint").alias("blocks"),
    ).withColumns(
        {"epochs": F.expr("quota div total"), "wanted": F.col("quota") % F.col("total")}
    )


def _block_read_order(epoch: Column, seed: int) -> Column:
    """Return the rank of a row's block in `epoch`. The block count is a power of 2, so odd multipliers permute it."""
    multiplier, shift = (
        F.pmod(F.xxhash64("source", epoch, F.lit(seed), F.lit(salt)), "blocks")
        for salt in (0, 1)
    )
    return (F.pmod("key", "blocks") * multiplier.bitwiseOR(1) + shift) % F.col("blocks")


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int, work_dir: str
) -> DataFrame:
    """Compute `stop` for each source with a partial epoch: the last block's rank and the last key sampled from it."""

    def find_cutoff(token_counts: DataFrame, order_column: str) -> DataFrame:
        preceding_tokens = F.sum("n_tokens").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - F.col("n_tokens")
        token_counts = token_counts.withColumn(
            "wanted", F.col("wanted") - preceding_tokens
        )
        return token_counts.filter("wanted BETWEEN 1 AND n_tokens").drop("n_tokens")

    n_tokens = F.sum("n_tokens").alias("n_tokens")
    ranked_docs = lookup(doc_sizes, quotas, ["source"], "inner", nulls_match=True)
    ranked_docs = ranked_docs.withColumn(
        "turn", _block_read_order(F.col("epochs"), seed)
    )
    last_blocks = materialize_as_parquet(
        find_cutoff(
            ranked_docs.groupBy("source", "wanted", "turn").agg(n_tokens), "turn"
        ),
        work_dir,
    )
    last_block_docs = lookup(
        ranked_docs.drop("wanted"),
        last_blocks,
        ["source", "turn"],
        "inner",
        nulls_match=True,
    )
    last_keys = find_cutoff(
        last_block_docs.groupBy("source", "wanted", "turn", "key").agg(n_tokens), "key"
    )
    return last_keys.select("source", F.struct("turn", "key").alias("stop"))
