"""Convert raw documents to token ids: filter, deduplicate, anonymise, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``. Each result is
written as Parquet to shared storage before the next stage reads it, so executor loss never recomputes a stage.

All columns are nullable, extra columns pass through, and empty input produces empty output. Run with
``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.llm.byte_bpe import encode_texts
from grandstand.llm.frames import materialize, materialize_result
from grandstand.llm.minhash_dedup import Similarity, drop_near_duplicates
from grandstand.llm.mixing import mix_sources
from grandstand.llm.pii_surrogates import replace_personal_data
from grandstand.llm.quality import drop_low_quality
from grandstand.llm.queries import SOURCE_MIX, load_byte_vocabulary, get_surrogate_key
from grandstand.session import build_session
from grandstand.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers within each language and source."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% similarity of their five-word shingles. Rows without an id are retained."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates. All rows are retained, and text without PII is unchanged."""
    return _refresh_char_counts(
        replace_personal_data(docs, get_surrogate_key(spark), count_col=None)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Repeated documents keep their id."""
    return _refresh_char_counts(mix_sources(docs, SOURCE_MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its byte-level BPE ``ids`` and ``n_tokens``. Null text produces no tokens."""
    return (
        encode_texts(docs, load_byte_vocabulary())
        .drop("text")
        .withColumn("n_tokens", F.size("ids").cast("long"))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", anonymise),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


@materialize_result("encoded-corpus")
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``. Only the final result is retained."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids for training."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
