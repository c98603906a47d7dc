"""Line-level deduplication: remove boilerplate lines that appear on many different sites.

Distinct sites per line are estimated with a HyperLogLog sketch (Flajolet et al. 2007), which stays small however often
the line occurs. Only lines whose estimate is too close to the threshold are counted exactly. Lines are shuffled as
128-bit hashes, and the texts are shuffled only once, to join them with the line numbers to remove.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.values import as_column
from gridpulse.llm.columns import bind_once, sanitize_text
from gridpulse.llm.row_keys import join_by_row_key, row_key
from gridpulse.operators.joins import skew_aware_join
from gridpulse.session import materialize

MIN_SITES = 10

# A sketch has 2 ** SKETCH_BITS registers. Estimates within this many standard errors of the threshold are recounted.
SKETCH_BITS = 12
SKETCH_ERROR_MULTIPLIER = 6

# Trimmed from both ends of a line before comparison: space, tab, vertical tab, form feed and carriage return.
TRIM_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text`` and add their indices as ``removed_lines``.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept, as are lines that repeat only within
    a few sites. All null sites count as one. Every row is returned: a text with no boilerplate is unchanged, including
    null, and one with only boilerplate becomes empty. With ``keep_first``, each line is kept in the document with the
    smallest ``doc_id`` that contains it, so one copy of a widely duplicated text is retained.
    """
    lines = materialize(explode_line_hashes(docs, site))
    frequent_lines = materialize(find_frequent_lines(lines, min_sites))
    occurrences = _find_occurrences(
        lines.drop("site"), frequent_lines, F.col("n_sites") >= min_sites
    )
    if keep_first:
        occurrences = occurrences.filter("NOT row_key.doc_id <=> first_doc_id")
    removals = occurrences.groupBy("row_key").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )
    removed_lines = F.col("removed_lines")
    return join_by_row_key(docs, removals.hint("merge"), "removed_lines").withColumns(
        {
            "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
                _remove_lines(removed_lines)
            ),
            "removed_lines": F.coalesce(removed_lines, F.array().cast("array<int>")),
        }
    )


def explode_line_hashes(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line, with ``row_key``, the hashed ``site``, ``line_no`` and ``line_hash``."""
    keyed_docs = docs.select(
        row_key().alias("row_key"), F.xxhash64(as_column(site)).alias("site"), "text"
    )
    lines = keyed_docs.select(
        "row_key", "site", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(TRIM_CHARS))
    return lines.filter(trimmed != "").select(
        "row_key", "site", "line_no", F.unhex(F.md5(trimmed)).alias("line_hash")
    )


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Aggregate each ``line_hash`` into a HyperLogLog ``sketch`` of its sites, ``n_lines`` and ``first_doc_id``.

    Sketches are partially aggregated before the shuffle, so a frequent line contributes only one row per task.
    """
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sketch"),
        F.count("*").alias("n_lines"),
        F.min("row_key.doc_id").alias("first_doc_id"),
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return lines that occur at least ``min_sites`` times, with their distinct site count as ``n_sites``.

    Estimates close to ``min_sites`` are replaced with exact counts and flagged with ``is_exact``.
    """
    error_margin = math.ceil(
        SKETCH_ERROR_MULTIPLIER * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    estimates = (
        build_site_sketches(lines, sketch_bits)
        .withColumn("n_sites", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
    frequent_lines = materialize(estimates.filter(F.col("n_lines") >= min_sites))
    is_near_threshold = F.abs(F.col("n_sites") - min_sites) <= error_margin
    exact_counts = (
        _find_occurrences(lines, frequent_lines, is_near_threshold)
        .groupBy("line_hash", "n_lines", "first_doc_id")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    approx_counts = frequent_lines.filter(~is_near_threshold).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))


def _find_occurrences(
    lines: DataFrame, frequent_lines: DataFrame, condition: Column
) -> DataFrame:
    """Join ``lines`` to ``frequent_lines`` and filter by ``condition``.

    The filter follows the join so that every hot key is salted, including those that fail the condition.
    """
    return skew_aware_join(
        lines, frequent_lines, "line_hash", size="n_lines", spread_by="row_key"
    ).filter(condition)


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _remove_lines(removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.concat_ws(
            "\n", F.transform(remaining_indices, lambda index: lines[index])
        )

    return bind_once(_split_lines(), join_remaining_lines)
