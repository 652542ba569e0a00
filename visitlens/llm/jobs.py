"""The corpus operators applied to the tables of a data folder.

Each job reads whole tables (``documents``, ``pages``, ``embeddings``,
``labels``, ``benchmark``) and returns one row per document, page, query, phrase or piece. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import byte_bpe, byte_cnn, host_rules, html_text, nearest, packing, ranked_search, simhash, toxicity, warc
from visitlens.llm.collocations import collocations
from visitlens.llm.licenses import licenses
from visitlens.llm.token_counts import token_count
from visitlens.llm.vocab_files import read_vocabulary, vocabulary_path
from visitlens.llm.word_tokens import token_pieces
from visitlens.workspace import new_run_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Documents with at least this score are called toxic, or good.
TOXIC_FROM, GOOD_FROM = 0.3, 0.5
#: Tokens that fit a context window.
CONTEXT_TOKENS = 512
WARC_DATE = "2025-01-01T00:00:00Z"


def send_few_rows(spark: SparkSession) -> None:
    """Lower Spark's usual 10,000 rows for each batch sent to Python, unless the user chose a number.

    Rows with whole texts, or with their tokens, are wide; fewer keep workers small.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, "1000")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    send_few_rows(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(key: str, by: int) -> Column:
    """A share of documents that depends on nothing but their id."""
    return F.crc32(F.col(key).cast("string")) % by


def packed(documents: DataFrame) -> DataFrame:
    """Pieces of all documents with their places in full sequences, and a checksum of their ids."""
    words = read_vocabulary(vocabulary_path("word_bpe_49k.json"))
    pieces = documents.select("doc_id", F.explode(token_pieces(F.col("text"), words, SEQUENCE_TOKENS, END_ID)).alias("p"))
    pieces = pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4096 tokens as best-fit finds."""
    return packed(_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the passages it rests on; a quarter is held out of learning."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(_remainder("doc_id", 4) != 2)
    model = toxicity.fit(documents.withColumnRenamed("doc_id", "id"), labels.withColumnRenamed("doc_id", "id"))
    scored = documents.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), toxicity.judged(F.col("text"), model).alias("j"))
    score = F.col("j.score")
    return scored.select("doc_id", "held_out", score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"), "j.passages")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document: its name, place, wording, and how exactly it was matched."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", "text", F.explode(licenses(F.col("text"))).alias("n"))
    wording = F.expr("substring(text, n.start + 1, n.end - n.start)")
    return found.select("doc_id", "n.license", "n.start", "n.end", wording.alias("wording"), "n.saved", "n.differences")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document and their round trip, as counts and digests."""
    ranks = read_vocabulary(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("tokens"))
    decoded = encoded.select("doc_id", F.col("tokens.ids").alias("ids"), byte_bpe.decode(F.col("tokens"), ranks).alias("bytes"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back."""
    records = warc.record_types(_table(spark, data_dir, "pages"))
    archives = warc.write_archives(records, new_run_dir(spark, "warc"), WARC_DATE)
    read = warc.read_archives(archives, payloads=False)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and the smallest document reachable over near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), nearest.scaled(F.col("embedding"), 256.0).alias("vector"))
    return nearest.top_products(vectors, F.col("id") % 50 == 0, 5)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it and its source pass."""
    return host_rules.judge(_table(spark, data_dir, "documents"), ["doc_id"], "text", "source")


def quality_network(documents: DataFrame, labels: DataFrame) -> byte_cnn.Network | float:
    """The quality network, learned from labelled documents but for the held-out third."""
    labels = labels.where(_remainder("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return byte_cnn.fit(documents.select(F.col("doc_id").alias("id"), "text"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a third is held out of learning."""
    documents = _table(spark, data_dir, "documents")
    network = quality_network(documents, _table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), byte_cnn.quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    items = _table(spark, data_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    found = ranked_search.top_documents(_table(spark, data_dir, "documents"), "doc_id", "text", items, 10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words keep company most."""
    found = collocations(_table(spark, data_dir, "documents"), "doc_id", "text", "lang", first=2000)
    return found.withColumnRenamed("group", "lang").withColumnRenamed("first_id", "first_doc_id")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens pass the limit of a context window."""
    vocabulary = read_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = _table(spark, data_dir, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
