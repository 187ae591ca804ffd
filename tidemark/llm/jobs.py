"""Ready-to-run corpus jobs: each reads its table below a base folder and returns one row per document, piece or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import centroids, fertility, graph_search, language, packing, page_text, pieces, quality_classifier, repeated_passages, similarity_join
from tidemark.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def _part(parts: int) -> F.Column:
    """A fixed part number of each document, for holding rows out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similarity_join.similarity_groups(documents(spark, base_dir))


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier one has."""
    cut = repeated_passages.without_repeats(documents(spark, base_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return packing.packed_sequences(documents(spark, base_dir), tokenizer_path("word_bpe_49k.json"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document by a model that has not seen a quarter of them."""
    docs = documents(spark, base_dir)
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def text_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts, vocabulary measures and the verdict for every document."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    return fertility.with_fertility(docs, tokenizer_path("piece_bpe_32k.model"), keep_text=False)


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    tokens = pieces.encoded(documents(spark, base_dir), tokenizer_path("piece_bpe_32k.model"), decode_as="decoded")
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return page_text.main_text(pages, page_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document by a model that has not seen a fifth of them."""
    docs = documents(spark, base_dir)
    held_out = F.coalesce(_part(5) == 0, F.lit(False))
    labels = read_table(spark, base_dir, "labels").where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    some = quality_classifier.some_labels(labels)
    model = quality_classifier.train(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"))
    scores = quality_classifier.scored(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return graph_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors in 16 clusters after three rounds, on a grid of 1/64, with the inertia of each cluster."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("x"))
    whole = (F.size("x") == 64) & F.forall("x", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    grid = vectors.where(whole).select("id", F.transform("x", lambda c: F.floor(c.cast("double") * 64)).alias("vector"))
    starts = grid.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256), "vector").limit(16).collect()
    if not starts:
        rows, found = grid.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    else:
        rows, found = centroids.clustered(grid, [r["vector"] for r in starts], rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return centroids.with_inertia(rows, found).select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest)
