"""An exact similarity self-join on texts within edit distance 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join
from tillhouse.session import materialize

# Rows that share a text are split into tiles of about this size to bound the pairs per task.
HOLDERS_PER_TILE = 500


def find_single_edit_pairs(texts_df: DataFrame) -> DataFrame:
    """Return the unique pairs text_a < text_b of distinct ``text`` values at edit distance 1.

    Two such texts become equal after deleting a character from one, or from both at the same
    position (Bocek, Hunt and Stiller, 2007). Joining on these deletion variants finds every pair
    with almost no false candidates. Variants hold the text's id instead of the text, and runs of
    equal characters add no duplicate matches, so the joins are linear in text length.
    """
    text, position = F.col("text"), F.col("position")
    keyed_df = texts_df.select(F.unhex(F.md5(text)).alias("id"), text)
    variant = F.concat(F.left(text, position - 1), F.substr(text, position + 1))
    deletions_df = (
        keyed_df.where(text != "")
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length(text))))
        .select(
            F.xxhash64(variant).alias("variant"), "position", F.col("id").alias("a")
        )
    )
    substitutions_df = deletions_df.join(
        deletions_df.toDF("variant", "position", "b"), ["variant", "position"]
    )
    originals_df = keyed_df.select(
        F.xxhash64(text).alias("variant"), F.col("id").alias("b")
    )
    insertions_df = (
        deletions_df.drop("position").distinct().join(originals_df, "variant")
    )
    return (
        substitutions_df.where("a < b")
        .select("a", "b")
        .union(insertions_df.select("a", "b"))
        .join(keyed_df.toDF("a", "text_a"), "a")
        .join(keyed_df.toDF("b", "text_b"), "b")
        .where(F.levenshtein("text_a", "text_b", 1) == 1)
        .selectExpr(
            "least(text_a, text_b) AS text_a", "greatest(text_a, text_b) AS text_b"
        )
        .distinct()
    )


def find_similar_text_pairs(counts_df: DataFrame) -> DataFrame:
    """Build the text pairs for ``find_similar_id_pairs`` from (text, count), with both counts.

    A text that occurs more than once pairs with itself. The result stays small however common a
    text is.
    """
    duplicates_df = counts_df.where("count > 1").selectExpr(
        "text AS text_a", "text AS text_b", "count AS count_a", "count AS count_b"
    )
    return duplicates_df.unionByName(
        find_single_edit_pairs(counts_df)
        .join(counts_df.toDF("text_a", "count_a"), "text_a")
        .join(counts_df.toDF("text_b", "count_b"), "text_b")
    )


def find_similar_id_pairs(holders: DataFrame) -> DataFrame:
    """Return (id_a, id_b, distance) for pairs of (id, text) rows within edit distance 1.

    Each distinct text is matched once, however many rows share it. Only the final step expands the
    matches into row pairs, and it does so tile by tile.
    """
    holders = materialize(holders.select("id", "text"), "holders")
    counts_df = materialize(holders.groupBy("text").count(), "texts")
    block_key = ["text_a", "tile_a", "text_b", "tile_b"]
    blocks_df = materialize(
        find_similar_text_pairs(counts_df)
        .withColumn("tile_a", _explode_tiles("count_a"))
        .repartition("text_a", "tile_a")
        .withColumn("tile_b", _explode_tiles("count_b"))
        .select(*block_key),
        "blocks",
    )

    tiled_df = lookup_join(holders, counts_df, "text", spread_by="id").select(
        "text", F.pmod(F.hash("id"), _tile_count("count")), "id"
    )
    left_df = blocks_df.join(
        tiled_df.toDF("text_a", "tile_a", "left_id"), ["text_a", "tile_a"]
    )
    right_df = blocks_df.join(
        tiled_df.toDF("text_b", "tile_b", "right_id"), ["text_b", "tile_b"]
    )
    # Each block has a small input but a large join output, so partitions must not be coalesced.
    num_partitions = int(holders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left_df.repartition(num_partitions, *block_key)
        .join(right_df, block_key)
        .where("text_a != text_b OR left_id < right_id")
        .select(
            F.least("left_id", "right_id").alias("id_a"),
            F.greatest("left_id", "right_id").alias("id_b"),
            (F.col("text_a") != F.col("text_b")).cast("int").alias("distance"),
        )
    )


def _tile_count(count_col: str) -> Column:
    return F.ceil(F.col(count_col) / HOLDERS_PER_TILE)


def _explode_tiles(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _tile_count(count_col) - 1))
