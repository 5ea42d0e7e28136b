"""Ready-to-run jobs over a folder of tables: documents, pages and embeddings.

Each is a function of ``(spark, folder)``.  Vocabulary files are looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeel.llm.archives import read_archives, write_archives
from streamkeel.llm.extract import extract_pages
from streamkeel.llm.near_duplicates import find_near_duplicates
from streamkeel.llm.packing import pack_documents
from streamkeel.llm.passages import remove_repeated_passages
from streamkeel.llm.pieces import encode_pieces
from streamkeel.llm.quality import judge_documents
from streamkeel.llm.shards import shard_documents
from streamkeel.llm.token_counts import count_tokens
from streamkeel.llm.url_rules import judge_urls
from streamkeel.llm.vectors import nearest_vectors
from streamkeel.session import fresh_folder

SHARDS = 8
TOKEN_LIMIT = 1024
#: Parts of sites that are wanted or not; the longest rule that fits an address decides.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, and its length in characters."""
    return extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules for themselves and for their source."""
    return judge_documents(table(spark, folder, "documents"), keep=["doc_id"])


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return find_near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024."""
    counts = count_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    encoded = encode_pieces(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens, with checksums of their ids."""
    return sequence_digest(pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json")))


def sequence_digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size, equal texts together."""
    dealt = shard_documents(table(spark, folder, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, and what their records say when they are read back."""
    archives = fresh_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
