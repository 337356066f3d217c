"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

    python corpus_pipeline.py FOLDER OUTPUT

FOLDER contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the output of the
previous stage, and all but the last preserve the input columns, including any extra ones. Every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.frames import read_table
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.piece_vocabulary import load_vocabulary
from tillhouse.llm.pieces import encode
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import (
    train_quality_model,
    plan_standard_mix,
    train_toxicity_model,
)
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are more likely toxic than not. Null and blank texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are more likely low quality than not, including null and blank texts."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Null ids are dropped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to match the source weights. Documents with no words are dropped."""
    return plan_standard_mix(docs).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text yields null token ids."""
    return encode(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("folder", help="where documents.parquet and labels.parquet are")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
