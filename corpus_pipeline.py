"""Build a training mix from raw documents: language ID, line and near dedup, decontamination, mixing.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including extra columns of any name. Empty input produces empty output, texts are never
truncated, and nulls in columns that a stage does not mention have no effect on it.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.llm import queries as settings
from reelindex.llm.decontamination import drop_contaminated, find_contamination
from reelindex.llm.language_id import fit_language_model, identify_languages
from reelindex.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from reelindex.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from reelindex.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from reelindex.session import build_session
from reelindex.workspace import make_unique_path, scratch_scope

MIN_LANGUAGE_SCORE = 0.65

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches, since text sent to Python is copied off-heap several times."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the full row in ``row`` so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose language cannot be identified with enough confidence.

    This includes null texts, empty texts and texts with no letters. Rows without ``lang`` are scored
    but excluded from training, and duplicate rows are kept or dropped together. If there are no
    labeled training rows, only texts with no letters are dropped.
    """
    _limit_arrow_batch_size(spark)
    model = fit_language_model(docs.filter(f"NOT {settings.HOLDOUT_PREDICATE}"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_pack_rows(docs), model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and update ``n_chars`` for affected rows.

    All rows are kept, even if the text is null or ends up empty. Duplicate rows count once.
    """
    _limit_arrow_batch_size(spark)
    deduplicated = apply_bitmaps(
        _pack_rows(docs), build_keep_bitmaps(docs, **settings.LINE_DEDUP_PARAMS)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(n_dropped > 0, length(text), row.n_chars)")
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each near-duplicate group.

    Identical rows count as duplicates, as do all texts with no words, including null.
    """
    _limit_arrow_batch_size(spark)
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, **settings.NEAR_DEDUP_PARAMS)
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    benchmark = settings.read(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, find_contamination(docs, benchmark, **settings.CONTAMINATION_PARAMS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row 0 to 2 times, numbered in ``copy``.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    sampled identically.
    """
    _limit_arrow_batch_size(spark)
    weights = assign_round_robin_weights(docs, settings.SOURCE_WEIGHTS)
    return apply_mix(docs, plan_mix(docs, weights, **settings.MIX_PARAMS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared directory, and its scratch files are then removed.
    """
    docs = settings.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = make_unique_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the mix")
    args = parser.parse_args()
    run(SparkSession.getActiveSession() or build_session(), args.tables).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
