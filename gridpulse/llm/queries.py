"""Predefined ``(spark, data_dir)`` queries, each of which runs one operator over a whole corpus table.

They return hashes instead of full texts and token lists, which is enough to compare or audit runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import byte_bpe, packing, quality
from gridpulse.llm.batches import apply_arrow_udf
from gridpulse.llm.exact_dedup import exact_duplicates
from gridpulse.llm.language_id import identify_languages, train_language_model
from gridpulse.llm.line_dedup import remove_boilerplate
from gridpulse.llm.neighbours import nearest_neighbours
from gridpulse.llm.secret_scan import BASE_RULES, scan_secrets
from gridpulse.llm.simhash import near_duplicates
from gridpulse.llm.tables import held_out, read_table, resolve_tokenizer_path
from gridpulse.llm.tokens import as_uint32_bytes
from gridpulse.session import materialize

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(apply_arrow_udf(as_uint32_bytes, "ids", "binary"), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decoded_bytes("ids", ranks_path), 256).alias("decoded_sha256"),
        F.expr("bigint(coalesce(try_element_at(ends, -1), 0))").alias("covered_chars"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalization."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind and verdict, all spans, and a hash of the base-rule spans."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_secrets("kind", kind) for kind in base_kinds],
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *[
            count_secrets("verdict", verdict)
            for verdict in ("live", "shared", "weak", "example")
        ],
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and count the lines removed from each document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("bigint").alias("n_removed")
    )


LINE_DEDUP_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT row_no, doc_id, source, text IS NULL AS is_null, unnest(parts) AS line,
                 generate_subscripts(parts, 1) AS line_no FROM numbered)
), boilerplate AS (
    SELECT content, true AS goes FROM lines WHERE content != '' GROUP BY content HAVING count(DISTINCT [source]) >= 10
)
SELECT doc_id,
       CASE WHEN NOT is_null
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') END AS text,
       count(goes) AS n_removed
FROM lines LEFT JOIN boilerplate USING (content)
GROUP BY row_no, doc_id, is_null
"""


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's position and a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    features = materialize(
        docs.select("doc_id", quality.text_statistics().alias("statistics"))
    )
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    model = quality.train_quality_model(features.join(labels.hint("merge"), "doc_id"))
    return quality.score_quality(features, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
