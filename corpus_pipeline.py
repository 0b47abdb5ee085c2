"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate and resample.

Each stage reads the output of the previous one. Intermediate results are materialized as Parquet,
so losing an executor only requires recomputing part of the current stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tonewatch.llm import decontamination, jaccard_join, language, mixing, queries
from tonewatch.session import get_or_create_session, ship_library
from tonewatch.sources import storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3; null text is scored as an empty string."""
    return docs.filter(
        queries.fit_quality_model(spark, docs, sf_dir).score() >= queries.MIN_QUALITY
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a language labelled in the corpus.

    ``lang`` is only used as a training label, so documents without it are classified as usual.
    """
    ship_library(spark)
    return language.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster of exact and near duplicates; texts with no words are kept."""
    ship_library(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item; texts with no words are kept."""
    overlaps = decontamination.find_overlaps(
        docs, queries.read(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and add an ``epoch`` column."""
    mixer = mixing.SourceMixer(docs)
    return mixer.mix(mixer.plan(mixer.repeating_weights(queries.SOURCE_WEIGHTS)))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``; an empty corpus produces an empty mix."""
    docs = queries.read(spark, sf_dir, "documents", spread=True)
    *filter_stages, (_, last_stage) = STAGES
    with storage.ScratchSpace(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return storage.materialize(last_stage(spark, docs, sf_dir), "corpus-mix")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
