"""The operations of this package applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (fingerprints, jaccard_join, language_id, lexical_search, line_dedup, mixing,
                          nearest_neighbours, quality_rules, sentencepiece_fst, shards, token_counts, token_files,
                          whitening)
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table

#: Appended to every document in the token files.
END_OF_TEXT = 2


def _tokenizer(name: str) -> bytes:
    with open(token_files.tokenizer_file(name), "rb") as file:
        return file.read()


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of 50 words or more that stand earlier in the corpus, and which lines lost words."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_runs(docs, repeats_col="removed_lines")


def edited_document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, with their likeness."""
    return fingerprints.edited_fingerprints(read_table(spark, base_dir, "documents"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id files and return each one's place and checksum as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path,
                                  _tokenizer("word_bpe_49k.json").decode(), END_OF_TEXT)
    return token_files.token_file_checksums(spark, path)


def near_identical_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles have a Jaccard index of at least 0.9."""
    return jaccard_join.near_duplicate_classes(read_table(spark, base_dir, "documents"), width=3, threshold=(90, 100))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to its text."""
    return sentencepiece_fst.encode_pieces(read_table(spark, base_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def tokens_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_section_tokens(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = shards.shard_documents(read_table(spark, base_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's size and target."""
    planned = mixing.planned_copies(read_table(spark, base_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_neighbours.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings whitened over their first 32 principal components, one row for each component."""
    white = whitening.whiten(read_table(spark, base_dir, "embeddings"))
    return white.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained",
                        "identity_error").select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
                                                 "whitened", F.get("explained", "at").alias("explained"), "identity_error")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, base_dir, "documents"))
    base, current = quality_rules.rejected_by("base"), quality_rules.rejected_by("v1")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~(base | current)).alias("kept"), "failures")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
