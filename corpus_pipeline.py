"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder), reads the side tables it needs from the folder, and works
on all rows that the stage before kept. All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.llm import ordinal
from brokerlake.llm.common import written
from brokerlake.llm.contamination import contaminated
from brokerlake.llm.piece_tokens import encode_pieces
from brokerlake.llm.queries import grades, vocabulary
from brokerlake.llm.repeated_passages import cut_repeats
from brokerlake.llm.simhash import near_duplicate_groups
from brokerlake.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, longer by underscores until no column of `docs` begins with it."""
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    return name


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier poor than good by the graded ratings."""
    model = ordinal.train(docs, grades(spark, folder))
    prefix = free_name(docs, "quality")
    return ordinal.graded(docs, model, prefix=prefix).where(F.col(f"{prefix}_chance") >= 0.5).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and rows without an id."""
    others = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in earlier documents; documents of which nothing is left go."""
    name = free_name(docs, "cut")
    cut = cut_repeats(docs, result=name, whole_characters=True)
    kept, was_cut = F.col(f"{name}.kept"), F.size(f"{name}.spans") > 0
    left = cut.where((F.octet_length(kept) > 0) | (F.col(f"{name}.n_bytes") == 0))
    changed = left.withColumn("text", F.when(was_cut, kept.cast("string")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(was_cut, n_chars).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or with other values."""
    leaks = contaminated(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece token ids of the documents that are left."""
    return encode_pieces(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate groups", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark decontamination", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder, each result stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
