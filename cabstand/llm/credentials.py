"""Detect secrets in text and classify them by how many repositories and owners share each value.

A value shared by many unrelated owners is assumed to come from documentation. A random-looking
value with a single owner is probably live. Only digests of the values are stored and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cabstand.llm.frames import with_row_id
from cabstand.llm.text import or_empty
from cabstand.operators.joins import lookup_join
from cabstand.scratch import materialize


class Detector(NamedTuple):
    """Regex rule for one kind of secret. `value_group` must match at least `min_length` characters.

    `cue` is a literal prefilter: every match must contain it, and texts without it are skipped.
    """

    kind: str
    pattern: str
    cue: str = ""
    value_group: int = 0
    min_length: int = 1


GENERAL_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", cue="AKIA"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Published formats of tokens, keys and connection strings.
FORMAT_DETECTORS = (
    Detector("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", cue="_"),
    Detector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", cue="xox"),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", cue="eyJ"),
    Detector(
        "url", r"://[^\s:/@]++:([^\s/@]++)@", cue="://", value_group=1, min_length=6
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]*PRIVATE KEY-----",
        cue="-----BEGIN",
        value_group=1,
    ),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|^password$"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    repository_column: str,
    owner_column: str,
    detectors: Sequence[Detector] = GENERAL_DETECTORS + FORMAT_DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and `findings` for each input row, with findings sorted by start and detector.

    Each detector yields its leftmost non-overlapping matches. A finding contains the match's
    `start` and `end` in code points, its `kind`, the value's `digest`, the number of distinct
    `repositories` and `owners` with that value across `docs`, and a `verdict`:

    - `example`: has at least `min_example_owners` owners and `min_example_repositories`
      repositories;
    - `placeholder`: matches a placeholder pattern or has too few distinct characters;
    - `live`: looks like a credential and has a single owner;
    - `shared`: looks like a credential and has several owners.

    Null counts as one owner, and as one repository per owner. Null and empty texts have no
    findings. Rows with null or duplicate ids each keep their own findings. Empty input returns an
    empty result.
    """
    text = or_empty(text_column)
    matches = [
        _matches(text, detector, index) for index, detector in enumerate(detectors)
    ]
    scanned = with_row_id(
        docs.select(
            col(id_column).alias("doc_id"),
            col(repository_column).alias("repository"),
            col(owner_column).alias("owner"),
            concat(*matches).alias("matches"),
        )
    )
    offset_window = Window.partitionBy("row", "detector").orderBy("nth")
    candidates = materialize(
        scanned.select("row", "repository", "owner", inline("matches"))
        .withColumn("end", F.sum(col("gap") + col("length")).over(offset_window))
        .filter("long_enough")
    )
    digest_counts = materialize(_count_repositories_and_owners(candidates))

    is_example = (col("owners") >= min_example_owners) & (
        col("repositories") >= min_example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("is_plain"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    finding = struct(
        (col("end") - col("length")).alias("start"),
        "detector",
        "end",
        lit([detector.kind for detector in detectors])[col("detector")].alias("kind"),
        "digest",
        "repositories",
        "owners",
        verdict.alias("verdict"),
    )
    findings = (
        lookup_join(candidates, digest_counts, ["digest"], spread_by=["row"])
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per digest, in stages to limit skew from hot keys."""
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").count()
    return by_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Extract a detector's matches, each with its `gap` from the previous one to derive offsets."""
    pattern = lit(detector.pattern)

    def annotate_match(pair: Column, match_index: Column) -> Column:
        value = pair["value"]
        distinct_chars = size(array_distinct(split(value, "")))
        return struct(
            lit(detector_index).alias("detector"),
            match_index.alias("nth"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            (length(value) >= detector.min_length).alias("long_enough"),
            sha2(value, 256).alias("digest"),
            (
                value.rlike(_PLACEHOLDER_PATTERN)
                | (distinct_chars < _MIN_DISTINCT_CHARACTERS)
            ).alias("is_plain"),
        )

    def build_pair(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, detector.pattern, detector.value_group)
        return struct(match.alias("match"), gap.alias("gap"), value.alias("value"))

    pairs = zip_with(
        regexp_extract_all(text, pattern, 0), split(text, pattern), build_pair
    )
    annotated = transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), annotate_match
    )
    has_match = text.contains(detector.cue) & text.rlike(detector.pattern)
    return when(has_match, annotated).otherwise(array())
