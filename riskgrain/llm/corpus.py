"""Jobs over the tables of a text corpus: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskgrain.llm import byte_tokens, leaks, lines, packing, pages, phrases, quality, search, simhash, spans, substrings, warc
from riskgrain.sources.tables import read_table

#: The end-of-document id of training sequences, and the tokenizer's file in the folder TOKENIZER_DIR names.
END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the records of an archive of all pages say, read back from its bundles."""
    return warc.archive_and_read(read_table(spark, tables_dir, "pages"))


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark questions, word for word or with other values."""
    return leaks.leak_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one has."""
    return lines.remove_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(), END_ID)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are in passages of an earlier one, and a digest of the others."""
    return substrings.remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")


def compare_edited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return spans.edit_report(read_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return pages.extract(read_table(spark, tables_dir, "pages"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many byte-level tokens each document has, and digests of their ids and of the text decoded from them."""
    return byte_tokens.token_report(read_table(spark, tables_dir, "documents"), byte_tokens.ranks_file())


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
