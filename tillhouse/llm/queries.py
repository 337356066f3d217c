"""Predefined queries over a directory of corpus tables. Each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import format_chats
from tillhouse.llm.embedding_dedup import find_cosine_components
from tillhouse.llm.frames import read_table
from tillhouse.llm.jaccard import find_jaccard_components
from tillhouse.llm.main_text import extract_main_text, fit_extractor
from tillhouse.llm.masked_lm import score_documents, train_masked_model
from tillhouse.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from tillhouse.llm.ordinal import OrdinalModel
from tillhouse.llm.piece_vocabulary import load_vocabulary
from tillhouse.llm.pieces import encode
from tillhouse.llm.quality import fit_quality, score_quality
from tillhouse.llm.top_k import top_k_search
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_EVERY = 100


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 1.5x the corpus word count and at most 2 epochs per document."""
    sizes = compute_document_sizes(docs)
    return plan_mix(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def train_quality_model(spark: SparkSession, folder: str) -> OrdinalModel:
    """Train on ``labels`` with grades 0 (low quality), 1 (well-formed but toxic) and 2 (usable)."""
    grade = F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))
    ratings = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return fit_quality(read_table(spark, folder, "documents"), ratings)


def train_toxicity_model(spark: SparkSession, folder: str) -> OrdinalModel:
    """Train on the binary flags in ``labels``, expanded to 0 (clean), 1 (mild) and 2 (severe)."""
    ratings = read_table(spark, folder, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_toxicity(read_table(spark, folder, "documents"), ratings)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_jaccard_components(read_table(spark, folder, "documents")).drop(
        "n_rows"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, with its source's target."""
    return plan_standard_mix(read_table(spark, folder, "documents")).by_document()


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked LM trained on the corpus."""
    docs = _read_documents(spark, folder)
    return score_documents(docs, train_masked_model(docs)).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    return encode(_read_documents(spark, folder), load_vocabulary(), verify=True).drop(
        "text"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality and set ``keep`` where P(well-formed) is at least 0.5."""
    scored = score_quality(
        _read_documents(spark, folder), train_quality_model(spark, folder)
    ).drop("text")
    return scored.withColumn("keep", F.col("good_probability") >= 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity and set ``toxic`` where P(toxic) is at least 0.5."""
    scored = score_toxicity(
        _read_documents(spark, folder), train_toxicity_model(spark, folder)
    ).drop("text")
    return scored.withColumn("toxic", F.col("toxic_probability") >= 0.5)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_extractor(pages)).drop("html")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format chats as ChatML with training spans, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, folder, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.9."""
    return find_cosine_components(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_search(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
