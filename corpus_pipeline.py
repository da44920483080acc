"""From raw documents to token ids: filter by quality and language, remove duplicates and benchmark copies, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last filter rows and preserve the input schema,
regardless of column names. Null text is treated as empty, id-based stages keep or drop all rows with the
same id together, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from lapledger.llm.bpe import BytePairCodec
from lapledger.llm.decontamination import drop_contaminated
from lapledger.llm.jaccard import drop_near_duplicates
from lapledger.llm.language import fit_language_model
from lapledger.llm.pieces import read_tokenizer
from lapledger.llm.quality import fit_quality_model
from lapledger.llm.queries import BYTE_TOKENIZER, read_labels, read_table
from lapledger.scratch import new_scratch_path, scratch_scope
from lapledger.session import build_session

MIN_QUALITY = 0.5
MIN_LANGUAGE_SCORE = 0.5

# Text that none of the language models can compress is treated as an unknown language.
MAX_BITS_PER_BYTE = 8.0


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on their quality labels. Keep all rows if there are no labels."""
    model = fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return docs.where(model.score("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a language in the ``lang`` column.

    ``lang`` is used only as a training label and may be null. If it is null in every row, all rows are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    is_known = (col("found.score") >= MIN_LANGUAGE_SCORE) & (
        col("found.bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return model.identify(docs).where(is_known).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates (5-word shingles, Jaccard similarity >= 0.8), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag for each row."""
    codec = BytePairCodec(read_tokenizer(BYTE_TOKENIZER))
    encoded = docs.select("doc_id", "text", codec.round_trip("text").alias("coded"))
    return encoded.select(
        "doc_id",
        "coded.ids",
        array_size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


FILTER_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_scratch_path(spark, "workspace")
    for name, stage in FILTER_STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
