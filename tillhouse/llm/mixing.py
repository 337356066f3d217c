"""Source mixing to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count, including the document, divided by the source's target. Sorting by
finish time interleaves the sources proportionally, so every prefix is balanced and the mix can be
truncated at the budget. Only ids and sizes are sorted, using range partitioning so that a skewed
source does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small
from tillhouse.operators.ordering import with_running_values
from tillhouse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``sizes`` has doc_id, source, size and n_rows; ``targets`` has source, source_size and target.
    ``schedule`` has one row per sampled copy of a document: its 1-based ``position``, doc_id,
    source, size, 1-based ``epoch`` and virtual ``finish`` time.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def by_document(self) -> DataFrame:
        """Return each input row's source target, sampled word count (``taken``) and ``copies``.

        Copies are distributed evenly across duplicate rows, so none exceeds the epoch limit.
        """
        key_columns = ("doc_id", "source", "size")
        candidates = self.sizes.select(*key_columns, "n_rows", F.lit(0).alias("turns"))
        copy_counts = (
            candidates.union(self.schedule.select(*key_columns, F.lit(0), F.lit(1)))
            .groupBy(*key_columns)
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("turns").alias("turns"))
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)))
            .withColumn("copies", F.expr("(turns + repeat) div n_rows"))
        )
        return _join_on_source(copy_counts, self.targets).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "source",
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` unchanged, once per scheduled copy.

        ``docs`` must be the data the plan was built from. Rows with the same id, source and size
        are treated as duplicates, and one representative row is used for all of them.
        """
        copy_index = F.explode(F.sequence(F.lit(1), "copies"))
        return self._chosen(docs).select("row", copy_index).select("row.*")

    def interleave(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``take`` in schedule order, so that any prefix is balanced.

        This requires a global sort of the texts. Output file names follow the sort order.
        """
        join_key = F.struct("doc_id", "source", "size").alias("key")
        positions = materialize(self.schedule.select(join_key, "position"), "places")
        size = word_count(F.col("row.text")).alias("size")
        sampled = self._chosen(docs).select("row", "row.doc_id", "row.source", size)
        with_positions = sampled.select(join_key, "row").join(
            broadcast_if_small(positions), "key"
        )
        return with_positions.orderBy("position").select("row.*")

    def _chosen(self, docs: DataFrame) -> DataFrame:
        """Return each sampled ``row`` once, with its number of ``copies``."""
        rows_per_id = self.sizes.groupBy("doc_id").agg(F.sum("n_rows").alias("n_rows"))
        copy_counts = self.schedule.groupBy("doc_id", "source", "size").agg(
            F.count("*").alias("copies")
        )
        copy_counts = materialize(
            copy_counts.join(rows_per_id, "doc_id", "left"), "taken"
        )
        has_unique_id = F.col("n_rows").eqNullSafe(1)

        rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
        copies_by_id = broadcast_if_small(
            copy_counts.where(has_unique_id).select("doc_id", "copies")
        )
        sampled = rows.join(copies_by_id, "doc_id").select("row", "copies")
        if not (ambiguous_ids := copy_counts.where(~has_unique_id)).isEmpty():
            join_key = F.struct("doc_id", "source", "size").alias("key")
            matched = (
                rows.withColumn("size", word_count(F.col("text")))
                .select(join_key, "row")
                .join(
                    broadcast_if_small(ambiguous_ids.select(join_key, "copies")), "key"
                )
                .groupBy("key", "copies")
                .agg(F.min_by("row", F.md5(F.to_json("row"))).alias("row"))
            )
            sampled = sampled.union(matched.select("row", "copies"))
        return sampled


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the word count (``size``) of each (doc_id, source, text) row; 0 for null text.

    Rows are deduplicated on id, source and size, with the row count in ``n_rows``. Null ids and
    sources are treated as ordinary values. Other columns are ignored.
    """
    grouped = docs.groupBy("doc_id", "source", word_count(F.col("text")).alias("size"))
    return materialize(grouped.agg(F.count("*").alias("n_rows")), "sizes")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    ranked = with_running_values(
        sources, [], [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(pattern)), pattern_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total words in ``sizes``, given (source, weight).

    No document is sampled more than ``max_epochs`` times. An exhausted source's shortfall is
    redistributed to the others by weight. Documents are never split and the budget is never
    exceeded, so a source falls short of its target by less than one document. Documents without
    words and sources without a positive weight are excluded. Duplicate rows count separately. Ties
    are broken by source and id, so the result is deterministic regardless of input partitioning.
    Empty input gives an empty mix.
    """
    budget = budget_share * (
        sizes.agg(F.sum(F.col("size") * F.col("n_rows"))).first()[0] or 0
    )
    targets = materialize(
        _allocate_source_budgets(sizes, weights, budget, max_epochs), "targets"
    )

    copy_index = F.explode(F.sequence(F.lit(0), F.col("n_rows") * max_epochs - 1))
    candidates = (
        _join_on_source(sizes.where("size > 0"), targets.where("target > 0"))
        .withColumn("turn", copy_index)
        .withColumn("epoch", (F.floor(F.col("turn") / F.col("n_rows")) + 1).cast("int"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "turn"))
        .select("doc_id", "source", "size", "target", "epoch", "lot")
    )
    queue_order = [F.col(name) for name in ("epoch", "lot", "doc_id", "size")]
    queues = with_running_values(
        candidates, ["source"], queue_order, {"served": F.col("size")}
    )
    finish_time = (F.col("served") / F.col("target")).alias("finish")
    merged = with_running_values(
        queues.select("doc_id", "source", "size", "epoch", finish_time),
        key=[],
        order=[F.col("finish"), F.col("source")],
        totals={"position": F.lit(1), "spent": F.col("size")},
    )
    return MixPlan(sizes, targets, merged.where(F.col("spent") <= budget).drop("spent"))


def _allocate_source_budgets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate words by water-filling: each source gets min(capacity, water level * weight).

    Sources saturate in order of capacity per unit weight. Each source gives a candidate level by
    assuming that all earlier sources are saturated. No candidate exceeds the true level, and the
    candidate of the first unsaturated source equals it.
    """
    word_counts = sizes.select(
        "source", (F.col("size") * F.col("n_rows")).alias("words")
    )
    sources = materialize(
        word_counts.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        .dropna(subset="source_size"),
        "sources",
    )
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    running_totals = with_running_values(
        sources.where(weight > 0).withColumn("lasts", capacity / weight),
        key=[],
        order=[F.col("lasts"), F.col("source")],
        totals={"supplied": capacity, "weighed": weight},
    )
    total_weight = sources.agg(F.sum(weight)).first()[0] or 0.0
    remaining_budget = budget - (F.col("supplied") - capacity)
    remaining_weight = F.greatest(total_weight - (F.col("weighed") - weight), weight)
    water_level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source", "source_size", F.least(capacity, water_level * weight).alias("target")
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(per_source.withColumnRenamed("source", "listed"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("listed"))).drop("listed")
