"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the document columns, with ``n_chars`` updated whenever the text changes. Every stage reads texts without
truncation, ignores extra columns regardless of their names, and returns an empty table for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import packing
from gridpulse.llm.language_id import identify_languages, train_language_model
from gridpulse.llm.line_dedup import remove_boilerplate
from gridpulse.llm.queries import PACKING_TOKENIZER
from gridpulse.llm.secret_scan import redact_secrets
from gridpulse.llm.simhash import drop_near_duplicates
from gridpulse.llm.tables import held_out, read_table, resolve_tokenizer_path
from gridpulse.session import build_session, get_scratch_root
from gridpulse.sources.files import ScratchDirectory, exists

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that language identification rejects: those without letters or in no clear language.

    Null and empty texts are dropped. The filter depends only on the text, so nulls in other columns have no effect
    and duplicate rows get the same result.
    """
    model = train_language_model(docs.filter(~held_out()))
    return (
        identify_languages(docs.select(*COLUMNS), model)
        .filter("NOT rejected")
        .select(*COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left blank as a result.

    The first document containing such a line keeps it; otherwise every copy of a widely duplicated text would be lost.
    Rows that tie for the smallest id all keep it. Null and empty texts are retained, and all null sources count as
    one source.
    """
    cleaned = remove_boilerplate(docs.select(*COLUMNS), keep_first=True)
    text_changed = F.size("removed_lines") > 0
    return _update_char_counts(
        cleaned.filter(~text_changed | F.col("text").rlike(r"\S")), text_changed
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the first document of each near-duplicate cluster.

    Exactly one row per cluster is kept, even with tied ids or duplicate rows. Null ids sort last; null and empty
    texts form a single cluster.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied example values. No document is dropped.

    Null and empty texts are unchanged. Duplicate rows are redacted identically, and all null sources count as one
    owner.
    """
    return _update_char_counts(
        redact_secrets(docs.select(*COLUMNS)), F.col("n_redacted") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, their checksum and its 2,048-token sequence position.

    A null or empty text yields only the end token. Every row is packed, including those with null or duplicate ids.
    """
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(pieces, docs.count()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_near_copy),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``sf_dir``.

    Each result is checkpointed as Parquet in the shared scratch directory, so losing an executor recomputes at most
    part of one stage. A stage's checkpoint is deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_dir = ScratchDirectory(spark, get_scratch_root(spark), name)
        result.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def _update_char_counts(docs: DataFrame, changed: Column) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    ).select(*COLUMNS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Clean a corpus and write it as training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder to write the sequences to")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    packing.assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
