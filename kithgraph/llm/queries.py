"""Predefined queries that run the corpus operators on a folder of Parquet tables with production settings."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm.decontamination import find_contamination
from kithgraph.llm.html_extraction import extract_main_text
from kithgraph.llm.jaccard_join import SimilarityThreshold, find_jaccard_components
from kithgraph.llm.language_id import LanguageModel
from kithgraph.llm.mixing import MixConfig, plan_mix
from kithgraph.llm.runtime.tasks import read_tokenizer
from kithgraph.llm.sharding import assign_shards
from kithgraph.llm.substring_dedup import remove_duplicate_substrings
from kithgraph.llm.token_counts import count_tokens
from kithgraph.llm.token_files import read_token_files, write_token_files
from kithgraph.llm.top_k_search import quantize, top_k_search
from kithgraph.llm.warc import read_warc, resolve_revisits, write_warc
from kithgraph.runtime.scratch import new_workspace

PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 4096
SHARDS = 24
MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a 3-word shingle Jaccard similarity >= 0.9."""
    return find_jaccard_components(
        load(spark, folder, "documents"),
        SimilarityThreshold(shingle_words=3, percent=90),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contaminated word count and matching benchmark items, based on 10-gram overlap."""
    contamination_df = find_contamination(
        load(spark, folder, "documents"), load(spark, folder, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of roughly equal byte size."""
    assigned_df = assign_shards(
        load(spark, folder, "documents"),
        SHARDS,
        {"text_crc32": "crc32(coalesce(text, ''))"},
    )
    return assigned_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines, paragraphs and passages that occur earlier in the corpus."""
    return remove_duplicate_substrings(load(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language ID model with 25% of the documents held out, then predict the language of every document."""
    documents = load(spark, folder, "documents").selectExpr(
        "doc_id", "text", "lang", f"{HELD_OUT} AS held_out"
    )
    model = LanguageModel.fit(
        documents.filter("NOT held_out"), read_tokenizer(PIECE_TOKENIZER)
    )
    return model.predict(documents, keep=["doc_id", "held_out"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding whose ID is divisible by 100."""
    vectors_df = quantize(load(spark, folder, "embeddings"))
    return top_k_search(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus word count, cycling weights 3, 1, 2, with at most two epochs per source."""
    return plan_mix(load(spark, folder, "documents"), MIX)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and return a checksum per document."""
    return write_and_digest(
        load(spark, folder, "documents"), new_workspace(spark, "tokens")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed a 4,096-token context window."""
    counts_df = count_tokens(
        load(spark, folder, "documents"), read_tokenizer(PIECE_TOKENIZER)
    )
    return counts_df.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata and payload digest."""
    path = new_workspace(spark, "archives")
    write_warc(load(spark, folder, "pages"), path)
    payload_exprs = (
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    records_df = read_warc(spark, path).selectExpr(
        "* EXCEPT (url, payload)", *payload_exprs
    )
    return resolve_revisits(records_df, ["payload_bytes", "payload_digest"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page AS refers_to",
        "problem",
    )


def write_and_digest(documents: DataFrame, path: str) -> DataFrame:
    """Write token files to ``path``, read them back and return ``(doc_id, start, n_tokens, ids_crc32)``."""
    write_token_files(documents, path, read_tokenizer(WORD_TOKENIZER), END_ID)
    tokens_df = read_token_files(documents.sparkSession, path)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
