"""Run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language,
    mixing,
    quality,
    token_counts,
    url_filter,
)
from tonewatch.llm.url_filter import ALLOW, BLOCK
from tonewatch.session import ship_library
from tonewatch.sources import storage, tables

URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY = 0.3


def read(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read all columns of a table and ship the library to the executors.

    Set ``spread`` to repartition a small scan before expensive per-row processing.
    """
    ship_library(spark)
    path = tables.table_path(data_dir, name)
    df = spark.read.parquet(path)
    return tables.repartition_small_scan(df, path) if spread else df


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL, allowing URLs that match no rule."""
    rules = storage.create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.apply_url_rules(read(spark, data_dir, "pages"), rules)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates at cosine similarity 0.95, keeping the first per connected component."""
    return embedding_dedup.find_near_duplicates(read(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contribution to a corpus-sized mix with source weights 1, 2, 3."""
    mixer = mixing.SourceMixer(read(spark, data_dir, "documents", spread=True))
    return mixer.report(mixer.plan(mixer.repeating_weights(SOURCE_WEIGHTS))).drop(
        "share"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join.similar_documents(
        read(spark, data_dir, "documents", spread=True)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read(spark, data_dir, "documents", spread=True)
    held_out = _in_fold(2, 4)
    prediction = language.fit(documents.filter(~held_out)).identify().alias("found")
    identified = documents.select("doc_id", held_out.alias("held_out"), prediction)
    return identified.select("doc_id", "held_out", "found.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, flag counts over 512, and report how many characters fit."""
    documents = read(spark, data_dir, "documents", spread=True)
    tokenizer = token_counts.read_tokenizer(TOKENIZER)
    return token_counts.count_tokens(documents, tokenizer, [TOKEN_LIMIT]).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("chars_within")[0].cast("long").alias("chars_within_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on labels derived from page markup."""
    model = html_extraction.fit(read(spark, data_dir, "pages"))
    pages = read(spark, data_dir, "pages", spread=True)
    extracted = pages.select(
        "page_id", "url", html_extraction.main_text(model).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, holding out one of five folds."""
    return quality.fit(
        documents, read(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag scores of at least 0.3."""
    model = fit_quality_model(spark, read(spark, data_dir, "documents"), data_dir)
    documents = read(spark, data_dir, "documents", spread=True)
    scored = documents.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares 11 of 13 consecutive words with a benchmark item."""
    documents = read(spark, data_dir, "documents", spread=True)
    overlaps = decontamination.find_overlaps(
        documents, read(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(
        read(spark, data_dir, "documents"), overlaps
    )
