"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lossbook.llm import (
    language_model,
    mixing,
    neighbours,
    packing,
    toxicity,
    url_filter,
    warc,
)
from lossbook.llm.fingerprints import fingerprint, to_hex
from lossbook.llm.near_duplicates import find_near_duplicates
from lossbook.llm.token_counts import count_tokens
from lossbook.sources.scratch import scratch_path
from lossbook.sources.tables import table_path

TOKEN_LIMIT = 2048
NEIGHBOURS = 20
QUERY_STRIDE = 20

# Label columns in classifier chain order, and the labels that cause a document to be rejected.
LABEL_CHAIN = ("quality", "toxic")
REJECTED_LABELS = ("toxic",)

SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and index the captures read back from them."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.capture_index(warc.read_captures(spark, archive_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    hex_fingerprint = to_hex(fingerprint(col("text"))).alias("fingerprint")
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", hex_fingerprint
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    blocks = language_model.encode(
        documents, language_model.is_default_holdout(col("doc_id"))
    )
    return language_model.score(blocks, language_model.train(blocks))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each embedding whose id is a multiple of 20."""
    vectors = neighbours.get_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    index = neighbours.build_index(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    num_candidates = neighbours.calibrate(index, queries, NEIGHBOURS)
    return neighbours.search(index, queries, NEIGHBOURS, num_candidates)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier chain on the labelled documents and classify every document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    chain = toxicity.train_chain(documents, labels, LABEL_CHAIN)
    return toxicity.classify(documents, chain, REJECTED_LABELS).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    sizes = mixing.measure_documents(read_corpus_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.rotating_weights(sizes))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.with_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's sequence assignment."""
    return packing.packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return the token ids of each sequence."""
    chunks = packing.chunk_documents(read_corpus_table(spark, data_dir, "documents"))
    return packing.assemble_sequences(packing.pack_chunks(chunks))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the site rules, falling back to the blocked patterns."""
    rules = url_filter.site_rules(url_filter.site_table(spark, SITE_RULES))
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, rules.unionByName(url_filter.pattern_rules(spark))
    )
    is_pattern = col("rule").isin(*url_filter.BLOCKED_PATTERNS)
    return classified.select(
        "page_id",
        "host",
        "path",
        when(~is_pattern, col("rule")).alias("rule"),
        "verdict",
        when(is_pattern, col("rule")).alias("blocked_pattern"),
    )
