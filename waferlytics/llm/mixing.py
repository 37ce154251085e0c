"""Block-level mixing of sources to target weights, without a global shuffle of the text.

1. Each source's documents are concatenated in pseudorandom order and split into blocks with a
   fixed number of words. This step uses only sizes and offsets, not the text.
2. Each output shard allocates its slots to sources by sampling from a multinomial over their
   remaining quotas. Shard composition varies randomly, while the totals meet the targets.
3. A source's draws are mapped to blocks through a pseudorandom permutation that changes every
   epoch, so blocks are sampled without replacement within an epoch.
4. Slots and blocks are joined on source and block index.

Sources stay in a DataFrame throughout, so there can be as many sources as documents.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from waferlytics.functions.values import column, unique_column_name
from waferlytics.llm.batches import map_batches, lengths_to_offsets, with_arrow_columns
from waferlytics.llm.frames import (
    bind_once,
    deduplicate_by_key,
    materialize_as_parquet,
    text_or_empty,
    with_cumulative_offsets,
)
from waferlytics.llm.hashing import permute, splitmix64
from waferlytics.operators.joins import join_lookup
from waferlytics.operators.partitioning import with_row_number, choose_partition_count
from waferlytics.session import register_pickle_by_value
from waferlytics.sources.scratch import materialize

register_pickle_by_value(__name__)

type Weights = Mapping[str | None, float] | Callable[
    [list[str | None]], Iterable[float]
]

# Branching factor for splitting shard and source ranges, so no single task allocates them all.
FAN_OUT = 1024

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_WITH_WHITESPACE_PATTERN = (
    r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
)
_ALLOCATION_SCHEMA = "shard long, part long, source_no long, source_size long, first_draw long, draws long"
_MEMBER_FIELDS = ("source_no", "source_size", "first_draw", "draws")
_SLOTS_PER_TASK = (100_000, 5_000_000)


@dataclass(frozen=True)
class MixSettings:
    """Settings for a source mix.

    The mix targets ``scale`` times the corpus word count, using each word at most ``max_epochs``
    times.
    """

    scale: float = 1.5
    max_epochs: int = 2
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        counts = (self.max_epochs, self.block_words, self.shard_blocks)
        if min(counts) < 1 or min(self.scale, self.seed) < 0:
            raise ValueError(
                "the counts must be positive, and scale and seed not negative"
            )


@dataclass(frozen=True)
class WeightCycle:
    """Weights assigned round-robin to sources, in code-point order with null last."""

    weights: Sequence[float]

    def __call__(self, sources: list[str | None]) -> Iterator[float]:
        return islice(cycle(self.weights), len(sources))

    def at(self, number: Column) -> Column:
        """Return the weight for a zero-based source number."""
        weights = lit([float(weight) for weight in self.weights])
        return weights[(number % len(self.weights)).cast("int")]


class SourceMix:
    """A weighted corpus mix, deterministic for the same rows and seed regardless of partitioning.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    callable that takes the list of sources in code-point order, null last. Any callable other than
    a ``WeightCycle`` requires collecting all source names to the driver. The number of words
    sampled from each source is within half a block of its target.

    A null source is treated like any other source. Null texts and texts with no words have size 0
    and are never sampled, and long texts span multiple blocks. IDs may be null or duplicated;
    duplicate rows count as separate documents. Other columns don't affect the mix, and empty input
    produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        settings: MixSettings = MixSettings(),
        doc_id: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        self._docs = docs
        self._weights = weights
        self._settings = settings
        self._text = text
        self._key = struct(
            column(doc_id).alias("doc_id"),
            column(source).cast("string").alias("source"),
            xxhash64(text_or_empty(text)).alias("digest"),
        )

    @cached_property
    def sources(self) -> DataFrame:
        """One row per source: ``(source_no, source, source_size, target, draws)``."""
        weighted_df = self._weighted_sources()
        settings = self._settings
        share = _words_per_weight(weighted_df, settings)
        planned_df = with_arrow_columns(
            weighted_df,
            [col("source_size"), col("weight")],
            lambda sizes, weights: _plan_sources(settings, share, sizes, weights),
            "target double, draws long",
        )
        return materialize_as_parquet(planned_df.drop("weight"))[0]

    def slots(self) -> DataFrame:
        """Return the block assigned to each slot as ``(shard, slot, source_no, epoch, block)``."""
        settings = self._settings
        num_sources, total_draws = self.sources.agg(
            F.count("*"), zeroifnull(F.sum("draws"))
        ).first()
        num_partitions = choose_partition_count(
            self._docs.sparkSession, total_draws, *_SLOTS_PER_TASK
        )
        zero = lit(0).cast("long")
        quotas_df = self.sources.withColumns({"shard": zero, "first_draw": zero})
        for span in _range_sizes_by_level(
            math.ceil(total_draws / settings.shard_blocks)
        ):
            quotas_df = self._divided(
                quotas_df, span, _range_sizes_by_level(num_sources), num_partitions
            )
        return map_batches(
            quotas_df.repartition(num_partitions, "shard")
            .groupBy("shard")
            .agg(_collect_members()),
            partial(_fill_shards, settings),
            "shard long, slot int, source_no long, epoch int, block long",
        )

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per input row, in words."""
        taken_df = self._pieces().groupBy("row").agg(F.sum("words").alias("taken"))
        return self._layout.join(taken_df, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "key.source",
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        Fully sampled documents keep their exact text. Partially sampled documents keep only the
        segments sampled in that epoch, preserving their order and whitespace.
        """
        segments = array_sort(collect_list(struct("first_word", "words")))
        segments_if_partial = when(F.sum("words") < F.max("size"), segments)
        plans_df = (
            self._pieces()
            .groupBy("row", "epoch")
            .agg(segments_if_partial.alias("plan"))
        )
        docs, plan = self._with_plan(plans_df)
        excerpt = array_join(self._excerpts(plan), "")
        text = when(plan.isNull(), column(self._text)).otherwise(excerpt)
        return docs.withColumn(self._text, text).select(
            *map(column, self._docs.columns)
        )

    def blocks(self) -> DataFrame:
        """Return the mix as ``(shard, slot, source, doc_ids, text)``.

        The last block of a source may have fewer than ``block_words`` words.
        """
        segment = struct("first_word", "words", "shard", "slot", "offset")
        plans_df = (
            self._pieces().groupBy("row").agg(collect_list(segment).alias("plan"))
        )
        docs, plan = self._with_plan(plans_df)
        text_segments = zip_with(
            plan, self._excerpts(plan), lambda seg, text: seg.withField("text", text)
        )
        parts = array_sort(collect_list(struct("offset", "key.doc_id", "text")))
        return (
            docs.select(self._key.alias("key"), inline(text_segments))
            .groupBy("shard", "slot", "key.source")
            .agg(
                parts["doc_id"].alias("doc_ids"),
                array_join(parts["text"], "\n").alias("text"),
            )
        )

    @cached_property
    def _sized(self) -> DataFrame:
        word_count = regexp_count(text_or_empty(self._text), lit(_WORD_PATTERN)).cast(
            "long"
        )
        return materialize(
            self._docs.select(self._key.alias("key"), word_count.alias("size"))
        )

    @cached_property
    def _layout(self) -> DataFrame:
        """One row per document, with a unique ``row`` ID and its word ``offset`` in its source."""
        # Wrap the join key in a struct to make the join null-safe.
        joined_df = join_lookup(
            self._sized.withColumn("source", struct("key.source")),
            self.sources.drop("draws").withColumn("source", struct("source")),
            ["source"],
        ).drop("source")
        order_by = [xxhash64("key", lit(self._settings.seed)), col("key")]
        offsets_df = with_cumulative_offsets(
            joined_df, "source_no", order_by, "size", "offset"
        )
        return materialize(offsets_df.withColumn("row", monotonically_increasing_id()))

    def _weighted_sources(self) -> DataFrame:
        """Return ``(source_no, source, source_size, weight)`` for each source."""
        totals_df = self._sized.groupBy("key.source").agg(
            F.sum("size").alias("source_size")
        )
        ranked_df = with_row_number(totals_df, [], [asc_nulls_last("source")], "rank")
        sources_df = ranked_df.select(
            (col("rank") - 1).alias("source_no"), "source", "source_size"
        )
        weights = self._weights
        if isinstance(weights, WeightCycle):
            return materialize_as_parquet(
                sources_df.withColumn("weight", weights.at(col("source_no")))
            )[0]
        if callable(weights):
            names = sources_df.toArrow().sort_by("source_no")["source"].to_pylist()
            weights = dict(zip(names, weights(names)))
        weights_df = self._docs.sparkSession.createDataFrame(
            [((name,), float(weight)) for name, weight in weights.items()],
            "name struct<source: string>, weight double",
        )
        joined_df = sources_df.withColumn("name", struct("source")).join(
            weights_df, "name", "left"
        )
        return materialize_as_parquet(
            joined_df.drop("name").withColumn("weight", zeroifnull("weight"))
        )[0]

    def _divided(
        self,
        quotas_df: DataFrame,
        span: int,
        range_sizes: Sequence[int],
        num_partitions: int,
    ) -> DataFrame:
        """Allocate the draws of each ``(shard, source_no)`` row to subranges of ``span`` shards.

        Slots are allocated to ranges of ``range_sizes[0]`` sources first, then subdivided within
        each range, level by level.
        """
        allocated_df = None
        sum_exprs = [F.sum(name).alias(name) for name in _MEMBER_FIELDS[1:]]
        for depth, range_size in enumerate(range_sizes):
            groups_df = (
                quotas_df.groupBy(
                    "shard", expr(f"source_no DIV {range_size}").alias("source_no")
                )
                .agg(*sum_exprs)
                .withColumn("family", expr(f"source_no DIV {FAN_OUT}"))
                .repartition(num_partitions, "shard", "family")
                .groupBy("shard", "family")
                .agg(_collect_members())
            )
            if depth:
                parts = array_sort(collect_list(struct("part", "draws"))).alias("parts")
                parent_quotas_df = allocated_df.groupBy(
                    "shard", col("source_no").alias("family")
                ).agg(parts)
                groups_df = groups_df.join(
                    parent_quotas_df.hint("merge"), ["shard", "family"]
                )
            split_ranges = partial(_split_shard_ranges, self._settings, span, depth)
            allocated_df = map_batches(groups_df, split_ranges, _ALLOCATION_SCHEMA)
        return allocated_df.select(col("part").alias("shard"), *_MEMBER_FIELDS)

    def _pieces(self) -> DataFrame:
        """Return one row per slot and document in its block, with the sampled word range."""
        block_words = self._settings.block_words
        block_indices = expr(
            f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
        )
        block_start = col("block") * block_words - col("offset")
        start = greatest(block_start, lit(0))
        end = least(block_start + block_words, "size")
        segments_df = (
            self._layout.filter("size > 0")
            .select(
                "row",
                "source_no",
                "offset",
                "size",
                explode(block_indices).alias("block"),
            )
            .withColumns(
                {"first_word": start.cast("int"), "words": (end - start).cast("int")}
            )
        )
        # Force a sort-merge join: the slots are generated from only a few rows, so Spark would
        # underestimate their size.
        return segments_df.join(self.slots().hint("merge"), ["source_no", "block"])

    def _with_plan(self, plans_df: DataFrame) -> tuple[DataFrame, Column]:
        """Join the documents to ``(row, plan)`` rows and return the result and its plan column."""
        key_col = unique_column_name(self._docs, "key")
        plan_col = unique_column_name(self._docs, "plan")
        keyed_plans_df = (
            plans_df.join(self._layout, "row")
            .select("key", "plan")
            .toDF(key_col, plan_col)
        )
        docs = deduplicate_by_key(self._docs.withColumn(key_col, self._key), key_col)
        return docs.join(keyed_plans_df, key_col), col(plan_col)

    def _excerpts(self, segments: Column) -> Column:
        def extract_segments(words: Column) -> Column:
            return transform(
                segments,
                lambda seg: array_join(
                    F.slice(words, seg["first_word"] + 1, seg["words"]), ""
                ),
            )

        return bind_once(
            regexp_extract_all(
                text_or_empty(self._text), lit(_WORD_WITH_WHITESPACE_PATTERN), 0
            ),
            extract_segments,
        )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float | Fraction], settings: MixSettings
) -> list[Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    budget = Fraction(settings.scale) * sum(sizes)
    total_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    # Sort by ascending capacity per unit of weight so that one pass finds all capped sources.
    for i in sorted(
        nonzero_weights, key=lambda number: sizes[number] / nonzero_weights[number]
    ):
        target = min(
            budget * nonzero_weights[i] / total_weight, settings.max_epochs * sizes[i]
        )
        targets[i] = Fraction(target)
        budget = budget - target
        total_weight = total_weight - nonzero_weights[i]
    return targets


def _words_per_weight(sources_df: DataFrame, settings: MixSettings) -> Fraction:
    """Compute the number of words an uncapped source gets per unit of weight.

    Sources are grouped by weight and by whether they are known to be capped. Grouping can only
    underestimate the share, so it increases with each iteration until no more sources are capped.
    """
    share = Fraction(0)
    cap = col("source_size") * settings.max_epochs
    while True:
        is_capped = (cap <= col("weight") * float(share)).alias("capped")
        groups = (
            sources_df.groupBy("weight", is_capped)
            .agg(F.sum("source_size"), F.count("*"))
            .collect()
        )
        weights = [Fraction(weight) * count for weight, _, _, count in groups]
        targets = compute_capped_targets(
            [size for _, _, size, _ in groups], weights, settings
        )
        shares = (target / weight for target, weight in zip(targets, weights) if weight)
        if (max_share := max(shares, default=0)) <= share:
            return share
        share = max_share


def _plan_sources(
    settings: MixSettings, share: Fraction, sizes: pa.Array, weights: pa.Array
) -> tuple[list[float], list[int]]:
    """Return each source's target word count and the number of blocks to draw for it."""
    targets, draws = [], []
    for size, weight in zip(sizes.to_pylist(), weights.to_pylist()):
        targets.append(float(min(share * Fraction(weight), settings.max_epochs * size)))
        draws.append(_count_blocks_for_target(size, targets[-1], settings.block_words))
    return targets, draws


def _count_blocks_for_target(size: int, target: float, block_words: int) -> int:
    """Return the block count closest to ``target`` words. A partial block is last in its epoch."""
    if not size:
        return 0
    epochs, remainder = divmod(target, size)
    full_blocks = int(remainder // block_words)
    round_up = (
        min((full_blocks + 1) * block_words, size) - remainder
        <= remainder - full_blocks * block_words
    )
    return int(epochs) * math.ceil(size / block_words) + full_blocks + round_up


def _range_sizes_by_level(count: int) -> list[int]:
    """Return the range size at each level of a ``FAN_OUT``-ary split of ``count`` items, down to 1."""
    spans = [1]
    while spans[0] * FAN_OUT < count:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _collect_members() -> Column:
    return array_sort(collect_list(struct(*_MEMBER_FIELDS))).alias("members")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        yield from (dict(zip(batch.column_names, row)) for row in zip(*batch.columns))


def _struct_fields_to_numpy(structs: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in structs.values.flatten()]


def _split_shard_ranges(
    settings: MixSettings, span: int, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Split each source group's quotas for a shard range across subranges of ``span`` shards."""
    for row in _rows(batches):
        shard, group_id = row["shard"].as_py(), row["family"].as_py()
        sources, sizes, first_draws, quotas = _struct_fields_to_numpy(row["members"])
        if depth:
            parts = zip(*_struct_fields_to_numpy(row["parts"]))
            node_key = [depth, group_id]
        else:
            capacity, node_key = span * settings.shard_blocks, []
            remainders = enumerate(range(quotas.sum(), 0, -capacity))
            parts = [
                (shard + i * span, min(capacity, remainder))
                for i, remainder in remainders
            ]
        rng = np.random.default_rng([settings.seed, span, shard, *node_key])
        for part, num_slots in parts:
            draws = np.zeros_like(quotas)
            # Resample any slots that exceed a source's remaining quota.
            while num_unfilled := num_slots - draws.sum():
                remaining = quotas - draws
                draws += np.minimum(
                    rng.multinomial(num_unfilled, remaining / remaining.sum()),
                    remaining,
                )
            columns = np.broadcast_arrays(
                shard, part, sources, sizes, first_draws, draws
            )
            yield [values[draws > 0] for values in columns]
            first_draws = first_draws + draws
            quotas = quotas - draws


def _fill_shards(settings: MixSettings, batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Map each shard's draws to blocks and assign them to its slots in random order."""
    for row in _rows(batches):
        shard, (sources, sizes, first_draws, draws) = row[
            "shard"
        ].as_py(), _struct_fields_to_numpy(row["members"])
        sources = np.repeat(sources, draws)
        sizes = np.repeat(sizes, draws)
        full_blocks = sizes // settings.block_words
        total_blocks = -(-sizes // settings.block_words)
        draw_indices = np.arange(len(sources)) + np.repeat(
            first_draws - lengths_to_offsets(draws)[:-1], draws
        )
        epochs, blocks = np.divmod(draw_indices, total_blocks)
        is_full = blocks < full_blocks
        keys = splitmix64(
            splitmix64(sources) + np.uint64(settings.seed)
        ) + epochs.astype(np.uint64)
        blocks[is_full] = permute(blocks[is_full], full_blocks[is_full], keys[is_full])
        slots = np.random.default_rng([settings.seed, 0, shard]).permutation(
            len(sources)
        )
        yield np.full(len(sources), shard), slots, sources, epochs, blocks
