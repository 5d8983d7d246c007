"""Predefined queries that run each corpus operator on a directory of tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` contains ``documents``, ``embeddings`` and ``pages`` as
``NAME.parquet``. Vocabularies are read from the directory set in the ``TOKENIZER_DIR`` environment variable.

Constants ending in ``_SQL`` are DuckDB reference queries for the columns expressible in SQL. Tests compare the results.
"""

import hashlib
import os
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from grandstand.llm.embedding_dedup import near_duplicate_vectors
from grandstand.llm.minhash_dedup import Similarity, near_duplicate_groups
from grandstand.llm.mixing import PLAN_COLUMNS, Mix, plan_mix
from grandstand.llm.passage_dedup import remove_repeated_passages
from grandstand.llm.pii_surrogates import replace_personal_data
from grandstand.llm.quality import evaluate_quality
from grandstand.llm.token_counts import UnigramModel, with_token_counts
from grandstand.llm.url_filter import (
    VERDICT_COLUMNS,
    Rule,
    classify_urls,
    looks_like_junk,
)
from grandstand.llm.web_archives import read_index, read_records, write_archives
from grandstand.session import new_scratch_path
from grandstand.sources.tables import table_path

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SOURCE_MIX = Mix(weights=(5, 2, 1), share=1.0, max_epochs=3)

# Spark redacts configs with "secret" in their name. The default key is public and only suitable for demos.
SURROGATE_KEY_SETTING = "spark.grandstand.surrogates.secret"
_DEMO_KEY = "trial key"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key for PII surrogates from the session config, or the demo key if unset."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)


def load_byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,256-token byte-level vocabulary from ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Vocabulary.read(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def load_unigram_model(folder: str | None = None) -> UnigramModel:
    """Load the 32,000 scored pieces from ``folder`` (default: ``TOKENIZER_DIR``) as a unigram model."""
    return UnigramModel.read(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_REACHABLE_CTE = """reachable(id, root) AS (
    SELECT id, id FROM nodes UNION SELECT b, root FROM reachable JOIN links ON a = id WHERE root < b
)"""

VECTOR_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), links AS (
    SELECT one.id AS a, other.id AS b FROM usable AS one, usable AS other
    WHERE a <> b AND list_cosine_similarity(one.v, other.v) >= 0.9
), {_REACHABLE_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(root) AS component_id,
       id = min(root) AS kept
FROM reachable GROUP BY id
"""


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9 and its near-duplicate group."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


URL_RULE_MATCHES_SQL = f"""
WITH parts AS (
    SELECT page_id,
           {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its path template's junk rate."""
    pages = _table(spark, sf_dir, "pages")
    return classify_urls(pages, looks_like_junk(F.col("html")), URL_RULES).select(
        "page_id", *VERDICT_COLUMNS
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and return per-document removal statistics."""
    deduplicated = remove_repeated_passages(
        _table(spark, sf_dir, "documents"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


ARCHIVED_RECORDS_SQL = """
SELECT page_id,
       strlen(coalesce(html, '')) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(sha1(coalesce(html, '')), 1 + i // 4 * 5, 5))::INTEGER >> (15 - i % 4 * 5)) % 32]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = max(page_id) OVER equal THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(max(page_id) OVER equal, page_id) AS refers_to
FROM pages
WINDOW equal AS (PARTITION BY coalesce(html, ''))
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages in ZIP packages with deduplicated payloads, then read the records back."""
    packages = write_archives(
        _table(spark, sf_dir, "pages"), new_scratch_path(spark, "web-archive")
    )
    records = read_records(read_index(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM placed
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and its verdict from fixed thresholds and per-group outlier detection."""
    verdicts = evaluate_quality(_table(spark, sf_dir, "documents"), carry=["doc_id"])
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return verdicts.select("doc_id", *base_columns, "kept", "distance")


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    return with_token_counts(
        _table(spark, sf_dir, "documents"), load_unigram_model()
    ).select("doc_id", "n_tokens")


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of mentions replaced."""
    return replace_personal_data(
        _table(spark, sf_dir, "documents").select("doc_id", "text"),
        get_surrogate_key(spark),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and checksum its token IDs (32-bit little-endian) and decoded bytes."""

    @F.arrow_udf("string")
    def ids_sha256(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in ids
            ],
            pa.string(),
        )

    vocabulary = load_byte_vocabulary()
    decoded = decode_ids(
        encode_texts(
            _table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary
        ),
        vocabulary,
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


DOCUMENT_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), nodes AS (
    SELECT id, list_distinct([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))
                              IF len(words) > 0]) AS shingles
    FROM split
), postings AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT one.id AS a, other.id AS b FROM postings AS one JOIN postings AS other USING (shingle)
    WHERE 5 * one.size >= 4 * other.size AND 5 * other.size >= 4 * one.size
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), {_REACHABLE_CTE}
SELECT id AS doc_id, max(len(shingles)) AS n_shingles, min(root) AS component_id, id = min(root) AS kept
FROM reachable JOIN nodes USING (id) GROUP BY id
"""


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose two-word shingles have Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        _table(spark, sf_dir, "documents"), Similarity(shingle_words=2, threshold=0.8)
    )


SOURCE_SIZES_SQL = r"""
SELECT doc_id,
       len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    return plan_mix(_table(spark, sf_dir, "documents"), SOURCE_MIX).select(
        "doc_id", *PLAN_COLUMNS, "source"
    )


QUERIES = {
    query.__name__: query
    for query in (
        archived_pages,
        url_verdicts,
        quality_verdicts,
        minhash_near_duplicates,
        embedding_near_duplicates,
        repeated_passages,
        surrogate_texts,
        unigram_token_counts,
        source_mix,
        bpe_round_trip,
    )
}
