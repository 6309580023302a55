"""Detect personal data (PII) by bootstrapping from strict formats to the contexts they appear in.

Well-formed email addresses, IP addresses, card numbers and phone numbers serve as seeds, and their
surrounding words become context patterns. The pattern-instance graph is scored iteratively: a pattern gets
its confidence from its labeled instances and propagates it to identifiers that match no format, which then
support further patterns (based on Agichtein and Gravano, 2000). Only native DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.cluster import broadcast_or_salted_join, store
from latewatch.llm.matches import let, matches, prefix_scan
from latewatch.llm.texts import sanitize_text


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    return F.length(_extract_digits(value)).between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# Regex and validator for each seed kind. The possessive quantifiers and lookbehinds don't change
# what matches; they prevent quadratic backtracking and stack overflows on long runs of characters.
SEED_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
# Kind names indexed by id: the seed kinds, followed by the kind discovered from each one's contexts.
PII_KINDS = [*SEED_RULES, *(f"{kind}_like" for kind in SEED_RULES)]

# Candidate identifiers: six or more characters that mix letters with digits or an @, or six or more
# digits with optional separators.
CANDIDATE_PATTERN = (
    r"(?<![\w.%+@-])(?=[A-Za-z_.%+-]*+[0-9@])(?=[0-9_.%+@-]*+[A-Za-z])[\w.%+@-]{5,}\w"
    r"|[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for confidence propagation.

    A pattern's confidence for a kind is the total score of its instances of that kind, divided by its instance
    count plus `prior`; each unlabeled instance counts as only `unknown_weight`. Patterns that reach
    `min_confidence` assign their confidence as the score of their unlabeled instances. This repeats until
    no new instances are found, for at most `iterations` rounds to limit semantic drift.
    """

    min_confidence: float = 0.75
    unknown_weight: float = 0.5
    prior: float = 1.0
    iterations: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig | None = None
) -> DataFrame:
    """Return `doc_id` and `spans` for each input row, with spans sorted by start and then in `PII_KINDS` order.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `confidence`, which is 1 for
    seeds. Discovered spans never overlap a seed. Null and empty texts have no spans. Duplicate rows and null
    ids are preserved but add no extra evidence, as an instance counts once per pattern. Ties between kinds
    go to the one listed first. Empty input returns an empty DataFrame.
    """
    text = sanitize_text("text")
    doc_mentions = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        let(text, _extract_mentions).alias("mentions"),
    )
    doc_mentions = store(doc_mentions, "mentions")
    mentions = doc_mentions.select("doc_id", "text_hash", F.inline("mentions"))
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance", "kind"
    ).distinct()
    learned = discover_instances(
        store(edges, "pattern-graph"), config or BootstrapConfig()
    )

    learned_mentions = broadcast_or_salted_join(
        mentions.filter("kind IS NULL").drop("kind"), learned, "instance", "doc_id"
    )
    discovered = learned_mentions.groupBy(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")
    ).agg(F.collect_set(F.struct("start", "kind", "end", "score")).alias("discovered"))
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("text_hash") == F.col("found_hash")
    )
    seeds = F.transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda seed: F.struct(
            *(seed[key].alias(key) for key in ("start", "kind", "end")),
            F.lit(1.0).alias("score"),
        ),
    )
    spans = F.transform(
        F.sort_array(F.concat(seeds, F.coalesce("discovered", F.array()))),
        lambda span: F.struct(
            F.lit(PII_KINDS)[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            span.score.alias("confidence"),
        ),
    )
    return doc_mentions.join(discovered, join_condition, "left").select(
        "doc_id", spans.alias("spans")
    )


def discover_instances(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Score distinct (`pattern`, `instance`, seed `kind`) edges and return new instances with their kind and score."""
    learned = edges.select("instance", "kind", F.lit(1.0).alias("score")).filter(
        F.lit(False)
    )
    for _ in range(config.iterations):
        scored = broadcast_or_salted_join(
            edges,
            learned.withColumnRenamed("kind", "learnt_kind"),
            "instance",
            "pattern",
            "left",
        ).select(
            "pattern",
            "instance",
            F.coalesce("kind", F.col("learnt_kind") - len(SEED_RULES)).alias("kind"),
            F.coalesce("score", F.lit(1.0)).alias("score"),
        )
        confident_patterns = store(
            _select_confident_patterns(scored, config), "trusted-patterns"
        )
        candidates = broadcast_or_salted_join(
            scored.filter("kind IS NULL"), confident_patterns, "pattern", "instance"
        )
        best_matches = candidates.groupBy("instance").agg(F.max("best").alias("best"))
        new_instances = best_matches.select(
            "instance",
            (len(SEED_RULES) - F.col("best.rank")).alias("kind"),
            "best.score",
        )
        if (new_instances := store(new_instances, "learnt-instances")).isEmpty():
            break
        learned = learned.union(new_instances)
    return learned


def _select_confident_patterns(
    scored_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the confident patterns that still have unlabeled instances, each with its `best` kind."""
    n_unknown = F.count_if(F.isnull("kind"))
    smoothed_count = F.count("kind") + config.unknown_weight * n_unknown + config.prior
    support = [
        F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0))
        for kind in range(len(SEED_RULES))
    ]
    kind_scores = [
        F.struct((total / smoothed_count).alias("score"), F.lit(-kind).alias("rank"))
        for kind, total in enumerate(support)
    ]
    patterns = scored_edges.groupBy("pattern").agg(
        F.greatest(*kind_scores).alias("best"), n_unknown.alias("unknown")
    )
    return patterns.filter(
        (F.col("best.score") >= config.min_confidence) & (F.col("unknown") > 0)
    )


def _extract_mentions(text: Column) -> Column:
    """Extract a text's seeds and the candidates that overlap no seed. Candidates have a null kind."""

    def find_valid_matches(
        pattern: str, kind: int | None, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid_matches = F.filter(
            matches(text, pattern), lambda match: is_valid(match.value)
        )
        return F.transform(
            valid_matches,
            lambda match: match.withField("kind", F.lit(kind).cast("int")),
        )

    def drop_overlapping_candidates(sorted_mentions: Column) -> Column:
        def should_keep(mention: Column, i: Column, ends: Column) -> Column:
            starts_after_previous = F.coalesce(
                F.get(ends, i - 1) <= mention.start, F.lit(True)
            )
            ends_before_next = F.coalesce(
                F.get(sorted_mentions, i + 1).start >= mention.end, F.lit(True)
            )
            return mention.kind.isNotNull() | starts_after_previous & ends_before_next

        running_max_end = prefix_scan(sorted_mentions.end, F.greatest)
        return let(
            running_max_end,
            lambda ends: F.filter(
                sorted_mentions, lambda mention, i: should_keep(mention, i, ends)
            ),
        )

    def to_mention_struct(mention: Column) -> Column:
        span_fields = (mention[name].alias(name) for name in ("start", "end", "kind"))
        instance = F.unhex(F.md5(F.lower(mention.value))).alias("instance")
        return F.struct(
            *span_fields,
            instance,
            _extract_context_patterns(mention.before, mention.after).alias("patterns"),
        )

    seeds = [
        find_valid_matches(pattern, kind, is_valid)
        for kind, (pattern, is_valid) in enumerate(SEED_RULES.values())
    ]
    mentions = F.sort_array(
        F.concat(*seeds, find_valid_matches(CANDIDATE_PATTERN, None, F.isnotnull))
    )
    return F.when(
        text.rlike("[0-9@]"),
        F.transform(let(mentions, drop_overlapping_candidates), to_mention_struct),
    ).otherwise(F.array())


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns, such as `me at _`, `at _`, `at _ today` and `_ today please`."""
    left, right = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in (before, after)
    )
    two_before = F.try_element_at(left, F.lit(-2))
    one_before = F.try_element_at(left, F.lit(-1))
    one_after = F.get(right, 0)
    two_after = F.get(right, 1)
    space = F.lit(" ")
    placeholder = F.lit("_")
    return F.array_compact(
        F.array(
            F.concat(two_before, space, one_before, space, placeholder),
            F.concat(one_before, space, placeholder),
            F.concat(one_before, space, placeholder, space, one_after),
            F.concat(placeholder, space, one_after, space, two_after),
        )
    )
