"""A corpus made ready for training: good text in a known language, once each, without repeated passages, packed.

``run(spark, base_dir)`` reads ``documents`` below ``base_dir`` and returns the
packed pieces.  Every stage's result is written to the shared folder and read
back, so a lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import fertility, language, packing, repeated_passages, similarity_join
from tidemark.llm.jobs import documents, tokenizer_path
from tidemark.llm.shared import written


def _narrow(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that none has the name of a column that a stage adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(None).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest"))


def _whole(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_rest")[c].alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the base rules and whose tokens look like running text."""
    judged = fertility.with_fertility(_narrow(docs), tokenizer_path("piece_bpe_32k.model"))
    return _whole(judged.where("kept"), docs)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language is told clearly, by a model fitted on those that name theirs.

    If none does, no language can be told and all documents with a letter stay.
    """
    model = language.train(docs)
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(_narrow(docs), model)
    return _whole(judged.where("lang_pred <> 'und' and not ambiguous"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, and documents without an id.

    Different texts with one id both stay if theirs is the first id of a group.
    """
    groups = similarity_join.similarity_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.where("doc_id is null")).select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; the others keep their text as it is.

    ``n_chars``, if there is one, follows the text.
    """
    cut = repeated_passages.without_repeats(_narrow(docs))
    changed = F.col("n_removed") > 0
    size = F.when(changed, F.length("kept_text").cast("long"))
    cut = cut.select("doc_id", F.when(changed, F.col("kept_text")).otherwise(F.col("text")).alias("text"), "_rest", size.alias("_size"))
    if "n_chars" in docs.columns:
        size = F.coalesce(F.col("_size").cast(docs.schema["n_chars"].dataType), F.col("_rest.n_chars"))
        cut = cut.withColumn("_rest", F.col("_rest").withField("n_chars", size))
    return _whole(cut, docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return packing.packed_sequences(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
