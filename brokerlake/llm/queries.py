"""The text operators over a folder of Parquet tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.llm import lattice_scores as lattice
from brokerlake.llm import ordinal, piece_tokens, toxic_spans
from brokerlake.llm.contamination import contaminated
from brokerlake.llm.html_text import main_text
from brokerlake.llm.quality_rules import COUNTS, quality_verdicts
from brokerlake.llm.ranked_search import best_documents
from brokerlake.llm.repeated_passages import cut_repeats
from brokerlake.llm.simhash import near_duplicate_groups
from brokerlake.llm.token_counts import token_counts
from brokerlake.llm.token_files import token_files, token_index
from brokerlake.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder is that of TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    return token_counts(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most 4 differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files of the corpus, with a checksum of its tokens."""
    return token_index(token_files(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_id=2))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    return lattice.lattice_scores(docs, toxic_spans.fold("doc_id", 7) != 2, vocabulary("piece_bpe_32k.model"), sort_col="lang")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), toxic_spans.fold("doc_id", 4) == 2
    model = toxic_spans.train(docs, read_table(spark, folder, "labels").where(~held_out))
    found = toxic_spans.toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece token ids of every document, and whether its text comes back from them."""
    return piece_tokens.encode_pieces(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), decode=True)


def grades(spark: SparkSession, folder: str) -> DataFrame:
    """Graded ratings from the labels: 0 poor, 1 good but toxic, 2 good."""
    good, toxic = F.col("quality") > 0, F.coalesce("toxic", F.lit(0)) > 0
    return read_table(spark, folder, "labels").select("doc_id", F.when(~good, 0).when(good & toxic, 1).when(good, 2).alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is likelier good than poor."""
    docs = read_table(spark, folder, "documents")
    found = ordinal.graded(docs.select("doc_id", "text"), ordinal.train(docs, grades(spark, folder)))
    return found.select("doc_id", "quality_grade", "quality_chance", (F.col("quality_chance") >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and quality verdict of every document.

    base_failed marks texts that no vote can save: under 50 words, or more than half of the words
    in repeated three-word windows.
    """
    found = quality_verdicts(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *COUNTS, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "good_probability")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by weighted terms."""
    return best_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, notices, forms and comments."""
    found = main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when 50-byte strings of earlier documents are removed."""
    found = cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.col("cut.n_bytes") - F.octet_length("cut.kept")
    return found.select("doc_id", "cut.n_bytes", removed.alias("n_removed"), F.size("cut.spans").cast("long").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))
