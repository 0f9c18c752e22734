"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Results are materialized as Parquet between stages. All
stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation, treats rows with duplicate or null ids as separate
records, and returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.mixing import mix
from footfall.llm.quality import drop_low_quality
from footfall.llm.queries import SOURCE_WEIGHTS, store_tokens
from footfall.llm.simhash import SimHashConfig, drop_near_duplicates
from footfall.llm.tables import BENCHMARK, DOCUMENTS
from footfall.plans.scratch import release_scratch, scratch_path, scratch_scope
from footfall.sources.files import HadoopPath, require_path_absent
from footfall.sources.tables import write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from mostly low-quality sources.

    Null and empty texts count as too short. A null source is never blocked. Duplicate rows are
    treated identically.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each group of exact and near duplicates.

    Identical rows count as duplicates, null and empty texts form one group, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts have no overlap and are kept. Duplicate rows are treated identically.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their id.

    Null is treated as a separate source. Null and empty texts are dropped. Duplicate rows each get
    the same number of copies.
    """
    return mix(docs, SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row's token ids to ``folder``, or to scratch space, and return their index.

    A null or empty text is encoded as just the end-of-text token. Duplicate rows are all written,
    and null ids sort last.
    """
    return store_tokens(docs, folder or scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages and return ``doc_id, start, n_tokens, ids_crc32`` per document copy."""
    *preprocessing_stages, (final_name, final_stage) = STAGES
    write_stage = partial(
        final_stage, folder=token_folder or scratch_path(spark, "tokens")
    )
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_output = None
    for name, stage in [*preprocessing_stages, (final_name, write_stage)]:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), output_path)
        if previous_output:
            previous_output.delete()
        previous_output = HadoopPath(spark, output_path)
    return docs


def main() -> None:
    """Write ``tokens`` and their ``index`` to a new output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    with builder.getOrCreate() as spark:
        require_path_absent(spark, args.output)
        try:
            index = run(spark, args.data_dir, f"{args.output}/tokens")
            write_parquet(index, f"{args.output}/index")
        finally:
            release_scratch(spark)


if __name__ == "__main__":
    main()
