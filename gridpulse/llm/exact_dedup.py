"""Exact duplicates by content-defined chunk recipes (Muthitacharoen et al. 2001), in built-in functions alone.

Texts are cut into chunks, and the distinct chunks get identifiers that are verified against their bytes. A text's
recipe is the list of its identifiers, so two texts are equal exactly if their recipes are. Text crosses the network
once, as chunks that each task has already deduplicated. Everything after that moves only identifiers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.columns import bind_once, sanitize_text
from gridpulse.operators.joins import skew_aware_join
from gridpulse.session import materialize

# A phrase runs up to the next sentence mark, or for 1,024 characters. Phrases cover a text without gaps.
PHRASE_PATTERN = r"(?s).[^.!?。]{0,1023}+"

# A chunk begins at each phrase whose hash is divisible by the usual number, or when it has reached the largest.
USUAL_PHRASES, MOST_PHRASES = 8, 32

# Chunks that share their digest with another are broadcast up to this many bytes.
MAX_BROADCAST_BYTES = 32 << 20


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are after ``normalized``. Exactly one row of each group is kept, that with the smallest
    ``doc_id``, even if that row is repeated. A null id is kept only where the group has no other.
    """
    listed = materialize(build_chunk_manifests(docs, build_chunk_store(docs)))
    groups = listed.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    return (
        skew_aware_join(
            listed, materialize(groups), "recipe", size="group_size", spread_by="doc_id"
        )
        # Repeated rows are counted out in two steps, so that no array grows with their number.
        .withColumn("first_copy", F.expr("explode(sequence(1L, n_rows, 100000L))"))
        .withColumn(
            "copy",
            F.expr("explode(sequence(first_copy, least(first_copy + 99999, n_rows)))"),
        )
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AND copy = 1 AS kept",
            "text_sha256",
        )
    )


def normalize_whitespace() -> Column:
    """``text`` with each run of ASCII white space replaced by one space. Lone spaces need no replacing."""
    return F.regexp_replace(sanitize_text(), r"\s(?:\s+|(?<! ))", " ")


def content_defined_chunks(text: Column) -> Column:
    """Cut a text at places that depend only on what stands there, so an edit changes only the chunks around it.

    The chunks join to exactly the text. The empty text is one empty chunk.
    """

    def cut(phrases: Column) -> Column:
        def anchor(phrase: Column, at: Column) -> Column:
            return F.when((at > 0) & (F.hash(phrase) % USUAL_PHRASES == 0), at)

        def between(start: Column, end: Column) -> Column:
            firsts = F.sequence(start, F.greatest(start, end - 1), F.lit(MOST_PHRASES))
            return F.transform(
                firsts,
                lambda at: F.concat_ws(
                    "", F.slice(phrases, at + 1, F.least(end - at, F.lit(MOST_PHRASES)))
                ),
            )

        def at_anchors(anchors: Column) -> Column:
            return F.flatten(
                F.zip_with(
                    F.array_prepend(anchors, 0),
                    F.array_append(anchors, F.size(phrases)),
                    between,
                )
            )

        return bind_once(F.array_compact(F.transform(phrases, anchor)), at_anchors)

    return bind_once(F.regexp_extract_all(text, F.lit(PHRASE_PATTERN), 0), cut)


def chunk_digest(chunk: Column) -> Column:
    """A short hash of a chunk. Among billions of chunks some will collide, which ``chunk_store`` resolves."""
    return F.xxhash64(chunk)


def build_chunk_store(docs: DataFrame) -> DataFrame:
    """Every distinct ``chunk`` with its identifier: its ``digest`` and a ``variant``, 0 unless digests collide."""
    cut = docs.select(
        F.explode(content_defined_chunks(normalize_whitespace())).alias("chunk")
    )
    by_digest = cut.groupBy(chunk_digest(F.col("chunk")).alias("digest")).agg(
        F.collect_set("chunk").alias("spellings")
    )
    return by_digest.selectExpr(
        "digest", "posexplode(sort_array(spellings)) AS (variant, chunk)"
    )


def build_chunk_manifests(docs: DataFrame, store: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``recipe`` of each document, and the ``n_rows`` that repeat all three.

    ``store`` must hold all their chunks. Since a digest can be computed on the spot, only its few later variants
    are looked up.
    """
    variants = materialize(store.filter("variant > 0").select("chunk", "variant"))
    n_bytes = variants.agg(
        F.expr("coalesce(sum(octet_length(chunk) + 64), 0)")
    ).first()[0]
    cut = (
        docs.select("doc_id", normalize_whitespace().alias("text"))
        .select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"))
        .select(
            "doc_id",
            "text_sha256",
            F.posexplode(content_defined_chunks(F.col("text"))).alias("place", "chunk"),
        )
        .join(
            variants.hint("broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "merge"),
            "chunk",
            "left",
        )
    )
    identifier = F.struct(
        chunk_digest(F.col("chunk")).alias("digest"),
        F.expr("coalesce(variant, 0) AS variant"),
    )
    return (
        cut.select("doc_id", "text_sha256", "place", identifier.alias("identifier"))
        .groupBy("doc_id", "text_sha256")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(place, identifier))).identifier"
            ).alias("recipe"),
            F.expr("count_if(place = 0)").alias("n_rows"),
        )
    )
