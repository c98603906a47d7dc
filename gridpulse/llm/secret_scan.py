"""Finding credentials, and telling an owner's own from the examples that everyone copies, in built-in functions alone.

Patterns propose candidates. Each candidate's value is hashed, and the hashes are counted over the whole corpus by
distinct repositories and owners. The values themselves never leave the task that read them. The verdicts are:

- ``example``: under many owners and in many repositories, like a key from a manual;
- ``weak``: not widely copied, but a placeholder or too monotonous to have been generated;
- ``live``: it looks generated and has a single owner;
- ``shared``: it looks generated and has a few owners, like a leak that was forked.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.values import as_column
from gridpulse.llm.columns import bind_once, prefix_scan, sanitize_text
from gridpulse.llm.row_keys import join_by_row_key, row_key
from gridpulse.operators.joins import is_broadcastable, skew_aware_join
from gridpulse.session import materialize


class DetectionRule(NamedTuple):
    """Matches are leftmost and do not overlap. The value is ``group``, which ends the match.

    A match with a value under ``min_chars`` is dropped. ``clues``, if any, are strings of which every match has one.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    clues: tuple[str, ...] = ()


class PrevalenceConfig(NamedTuple):
    """The columns that say where a document lives, and from how many of each on a value is an example."""

    owner: Column | str = "source"
    repository: Column | str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


# Matches of these rules are always reported: assigned passwords and keys, cloud access key ids, long hex strings.
BASE_RULES = (
    DetectionRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        clues=(":", "="),
    ),
    DetectionRule("access", r"AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    DetectionRule("hex", r"[0-9a-f]{24,}"),
)

# Any long run of key characters. It is reported only if it mixes both cases with digits and is judged live or shared.
OPAQUE_RULE = DetectionRule("opaque", r"[A-Za-z0-9+_-]{20,}")
RULES = (*BASE_RULES, OPAQUE_RULE)

# Words that give a placeholder away, and the fewest different characters in a generated value.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|password|your[_-]|xxxx"
)
MIN_DISTINCT_CHARS = 7

MASK = "[REDACTED]"


def scan_secrets(
    docs: DataFrame, spread: PrevalenceConfig = PrevalenceConfig()
) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``secrets``, by start and then in the order of ``RULES``.

    A secret has ``kind``, ``start``, ``end``, ``verdict``, ``n_owners`` and ``n_repositories``. A clean, empty or null
    text has an empty list. All null owners count as one, as do an owner's null repositories. Repeated rows get the
    same list and add to neither count.
    """
    secret = F.struct(
        "kind", "start", "end", "verdict", "n_owners", "n_repositories"
    ).alias("secret")
    in_order = F.sort_array(F.collect_set(F.struct("start", "rule_no", secret)))[
        "secret"
    ]
    notes = findings(docs, spread).groupBy("row_key").agg(in_order.alias("secrets"))
    reported = docs.select("doc_id", row_key().alias("row_key")).join(
        notes.hint("merge"), "row_key", "left"
    )
    return reported.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, spread: PrevalenceConfig = PrevalenceConfig(), mask: str = MASK
) -> DataFrame:
    """Replace in ``text`` the value of each secret that is no ``example``; add how many there were as ``n_redacted``.

    Overlapping values get one mask. Every row is returned, and a text without such secrets is unchanged, null
    included. The documents are not shuffled if the secrets are counted to be few enough to broadcast.
    """
    hidden = materialize(
        findings(docs, spread)
        .filter("verdict != 'example'")
        .select("row_key", "value_bytes")
    )
    notes = hidden.groupBy("row_key").agg(
        F.sort_array(F.collect_set("value_bytes")).alias("n_redacted")
    )
    spans = F.col("n_redacted")
    return join_by_row_key(
        docs,
        notes.hint("broadcast" if is_broadcastable(hidden) else "merge"),
        "n_redacted",
    ).withColumns(
        {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(
                _mask_spans(spans, mask)
            ),
            "n_redacted": F.coalesce(F.array_size(spans), F.lit(0)),
        }
    )


def findings(
    docs: DataFrame, spread: PrevalenceConfig = PrevalenceConfig()
) -> DataFrame:
    """One row per reported candidate, with the spread of its value and its ``verdict``."""
    found = materialize(candidates(docs, spread))
    judged = skew_aware_join(
        found,
        materialize(aggregate_prevalence(found)),
        "value_hash",
        size="n_mentions",
        spread_by="row_key",
    )
    is_example = F.expr(
        f"n_owners >= {spread.example_owners} AND n_repositories >= {spread.example_repositories}"
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_generated"), "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return judged.withColumn("verdict", verdict).filter(
        f"rule_no < {len(BASE_RULES)} OR verdict IN ('live', 'shared')"
    )


def aggregate_prevalence(found: DataFrame) -> DataFrame:
    """Per ``value_hash``: ``n_owners``, ``n_repositories`` and ``n_mentions``.

    Each level is aggregated before the next, so neither a famous example nor a huge owner gathers in one task.
    """
    by_repository = found.groupBy("value_hash", "owner", "repository").agg(
        F.count("*").alias("n_mentions")
    )
    mentions = F.sum("n_mentions").alias("n_mentions")
    by_owner = by_repository.groupBy("value_hash", "owner").agg(
        F.count("*").alias("n_repositories"), mentions
    )
    return by_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"),
        F.sum("n_repositories").alias("n_repositories"),
        mentions,
    )


def candidates(
    docs: DataFrame, spread: PrevalenceConfig = PrevalenceConfig()
) -> DataFrame:
    """One row per match: its document and place, its ``value_hash`` and whether the value ``looks_generated``."""
    places = docs.select(
        row_key().alias("row_key"),
        as_column(spread.owner).alias("owner"),
        as_column(spread.repository).alias("repository"),
        "text",
    )
    matches = places.select(
        "row_key",
        "owner",
        "repository",
        F.inline(bind_once(sanitize_text(), _match_all_rules)),
    )
    varied = F.size(F.array_distinct(F.split("value", ""))) >= MIN_DISTINCT_CHARS
    return matches.withColumns(
        {
            "value_hash": F.unhex(F.sha2("value", 256)),
            "looks_generated": varied & ~F.col("value").rlike(PLACEHOLDER_PATTERN),
        }
    ).drop("value")


def _match_all_rules(text: Column) -> Column:
    """Matches of all rules, but for opaque runs that are not mixed or that a base match touches."""

    def is_mixed(match: Column) -> Column:
        return reduce(
            operator.and_,
            [match["value"].rlike(kind) for kind in ("[0-9]", "[a-z]", "[A-Z]")],
        )

    def unexplained(matches: Column) -> Column:
        def stays(reach: Column, match: Column, at: Column) -> Column:
            touched = (F.get(reach, at - 1) > match["start"]) | (
                F.get(matches, at + 1)["start"] < match["end"]
            )
            return (match["rule_no"] < len(BASE_RULES)) | ~touched.eqNullSafe(True)

        reaches = prefix_scan(matches["end"], F.greatest)
        return bind_once(
            reaches,
            lambda reach: F.filter(matches, lambda match, at: stays(reach, match, at)),
        )

    opaque = F.filter(_match_rule(text, OPAQUE_RULE), is_mixed)
    return bind_once(
        F.sort_array(
            F.concat(*[_match_rule(text, rule) for rule in BASE_RULES], opaque)
        ),
        unexplained,
    )


def _match_rule(text: Column, rule: DetectionRule) -> Column:
    """A rule's matches with their places, which add up from the lengths of the matches and of the gaps between them."""

    def extracted(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), group)

    def located(matches: Column, gaps: Column) -> Column:
        def ends(measure) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda match, at: measure(gaps[at]) + measure(match)
                ),
                operator.add,
            )

        values = extracted(rule.group) if rule.group else matches
        named = "array<struct<match string, value string, end int, end_byte int>>"
        zipped = F.arrays_zip(
            matches, values, ends(F.length), ends(F.octet_length)
        ).cast(named)
        return F.transform(
            F.filter(zipped, lambda found: F.length(found["value"]) >= rule.min_chars),
            described,
        )

    def described(found: Column) -> Column:
        first_byte = found["end_byte"] - F.octet_length(found["value"])
        return F.struct(
            (found["end"] - F.length(found["match"])).alias("start"),
            F.lit(RULES.index(rule)).alias("rule_no"),
            F.lit(rule.kind).alias("kind"),
            found["end"].alias("end"),
            F.struct(first_byte.alias("start"), found["end_byte"].alias("end")).alias(
                "value_bytes"
            ),
            found["value"].alias("value"),
        )

    def if_any(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(F.split(text, rule.pattern), lambda gaps: located(matches, gaps)),
        )

    is_worth_a_search = reduce(
        operator.or_, [text.contains(clue) for clue in rule.clues or ("",)]
    )
    return F.coalesce(
        F.when(is_worth_a_search, bind_once(extracted(0), if_any)), F.array()
    )


def _mask_spans(spans: Column, mask: str) -> Column:
    """``text`` with its sorted byte ``spans`` masked. Cutting by code points would walk the text once for each span."""

    def pieces(data: Column, reach: Column) -> Column:
        def before(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reach, at - 1), F.lit(0))
            return F.when(
                span["start"] >= done,
                F.substr(data, done + 1, span["start"] - done).cast("string"),
            )

        return F.concat_ws(
            mask,
            F.transform(spans, before),
            F.substr(data, F.array_max(reach) + 1).cast("string"),
        )

    data = sanitize_text().cast("binary")
    return bind_once(
        data,
        lambda bound: bind_once(
            prefix_scan(spans["end"], F.greatest), lambda reach: pieces(bound, reach)
        ),
    )
