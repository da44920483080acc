"""Queries that run each corpus operator on a full table from a directory of ``<table>.parquet`` datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, regexp_extract, sha2

from lapledger.llm.bpe import BytePairCodec
from lapledger.llm.decontamination import build_contamination_report
from lapledger.llm.frames import in_fold
from lapledger.llm.jaccard import jaccard_components
from lapledger.llm.language import fit_language_model
from lapledger.llm.pieces import read_tokenizer
from lapledger.llm.quality import fit_quality_model
from lapledger.llm.search import quantize, top_inner_products
from lapledger.llm.token_store import TokenStore
from lapledger.llm.toxicity import fit_toxicity_model
from lapledger.llm.urls import ALLOW, BLOCK, Rule, classify_urls, extract_path
from lapledger.operators.joins import lookup_join
from lapledger.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and ``label_column``, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def _classify_documents(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as directly addressable codes, then read back one row per document."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(WORD_TOKENIZER),
        end_id=2,
    )
    return store.read(with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with boosted trees. A third of the labels are held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        documents, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return _classify_documents(documents, held_out, model.score("text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains an exact or edited copy of a benchmark item."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five others by inner product, after quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    queries = vectors.where(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(vectors, queries, k=5, exclude_self=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of the documents are held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_language_model(documents.where(~held_out))
    predictions = model.identify(
        documents.select("doc_id", held_out.alias("held_out"), "text")
    )
    return predictions.select(
        "row.doc_id", "row.held_out", "found.*"
    ).withColumnRenamed("lang", "lang_pred")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL as allowed or blocked using ``URL_RULES``, falling back to its path template.

    A page is labelled if the last number in its path is the id of a document with a quality label.
    """
    doc_id = regexp_extract(
        extract_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        read_labels(spark, data_dir, "quality")
        .groupBy("doc_id")
        .agg((F.max("label") == 0).alias("bad"))
    )
    return classify_urls(lookup_join(pages, labels, ["doc_id"], "left"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a recurrent network. A fifth of the labels are held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _classify_documents(documents, held_out, model.score("text"))


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through byte-level BPE and return digests of the token ids and decoded text."""
    codec = BytePairCodec(read_tokenizer(BYTE_TOKENIZER))
    round_trips = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_trips.select(
        "doc_id",
        array_size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
