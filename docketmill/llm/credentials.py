"""Detect credentials by linking their components, using only DataFrame operations.

A credential consists of a secret and often an access identifier or an endpoint. Strong patterns are specific enough to
report on their own. Others, such as a short password or a username, are weak candidates. An interval join links each
secret to nearby identifiers and endpoints in the same scope (a paragraph or a configuration file section). A weak
candidate is reported only if it has such a link.

Offsets are zero-based code point positions with exclusive ends. Null text is treated as empty. Duplicate rows get the
same result, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.llm.copies import HotKeys
from docketmill.llm.corpus import (
    document_key,
    to_keyed_documents,
    or_empty,
    unpack_with_text,
)
from docketmill.runtime import materialize, spread

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"

# Maximum gap, in code points, between two components of the same credential.
MAX_LINK_DISTANCE = 200

_CHUNK_SIZE = 1024


class CredentialDetector(NamedTuple):
    """A regex detection rule.

    The only capture group in ``pattern`` is the candidate and must end the match. The candidate must also contain a
    match for the ``valid`` regex.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    valid: str = ""


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME = "(?:password|passwd|secret|token|api_?key)"
_USER_NAME = "(?:user(?:_?name)?|login|account|(?:client|key|user)_?id|access_?key)"
_KEY_CHARACTER = "[A-Za-z0-9+/_.=-]"

# This order breaks ties between spans with the same start offset.
DETECTORS = (
    CredentialDetector(
        "assign",
        SECRET,
        f"(?i){_SECRET_NAME}{_ASSIGNMENT}({_KEY_CHARACTER}+)",
        strong=True,
        valid=".{12}",
    ),
    CredentialDetector("access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})", strong=True),
    CredentialDetector("hex", SECRET, "([0-9a-f]{16,})", strong=True),
    CredentialDetector(
        "password",
        SECRET,
        rf"""(?i)(?:{_SECRET_NAME}{_ASSIGNMENT}(?!{_KEY_CHARACTER}{{12}})|(?:pwd|passphrase){_ASSIGNMENT})([^\s"',;]{{4,}})""",
    ),
    CredentialDetector("url_password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)"),
    CredentialDetector(
        "opaque",
        SECRET,
        "([A-Za-z0-9+/_-]{32,}={0,2})",
        valid=r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialDetector(
        "user",
        IDENTIFIER,
        f"(?i)(?<![a-z]){_USER_NAME}{_ASSIGNMENT}([A-Za-z0-9_.@-]{{2,}})",
        valid=r"\A(?!AKIA.{14})",
    ),
    CredentialDetector("url", ENDPOINT, r"""\b([a-z][a-z0-9+]{1,15}://[^\s"'<>]+)"""),
    CredentialDetector(
        "host",
        ENDPOINT,
        f"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}([A-Za-z0-9.:-]{{3,}}+)(?!/)",
    ),
    CredentialDetector(
        "address", ENDPOINT, r"\b([0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5})\b"
    ),
    CredentialDetector("scope", BOUNDARY, r"(\n[\t\r\x20]*+[\n\[])"),
)


def _extract_matches(
    text: Column, detector_id: int, detector: CredentialDetector
) -> Column:
    """Return the detector's matches in order, each with its end offset relative to the end of the previous match."""
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def to_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector_id).alias("detector"),
            index.alias("index"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["value"]).alias("length"),
            F.length(segment["match"]).alias("match_length"),
            segment["value"].rlike(detector.valid).alias("valid"),
        )

    return F.when(
        text.rlike(detector.pattern), F.transform(segments, to_match_struct)
    ).otherwise(F.array())


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return candidate spans as ``(key, detector, kind, role, strong, scope, start, end, match_start)``.

    Offsets are computed by shuffling only match lengths, not text.
    """
    text = F.col("text")
    prefilters = [
        text.rlike(detector.pattern)
        for detector in DETECTORS
        if detector.strong or detector.role == SECRET
    ]
    matches = F.concat(
        *(
            _extract_matches(text, detector_id, detector)
            for detector_id, detector in enumerate(DETECTORS)
        )
    )
    texts = spread(docs.select("doc_id", "text"))
    keyed = texts.select(
        document_key().alias("key"),
        F.when(reduce(or_, prefilters), matches).alias("matches"),
    )
    # A non-outer generator would add an inferred filter, running the regexes twice on every text.
    exploded = (
        keyed.select("key", F.inline_outer("matches"))
        .filter("advance IS NOT NULL")
        .distinct()
    )
    with_offsets = exploded.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("key", "detector").orderBy("index")),
    )
    candidates = with_offsets.filter("valid").select(
        "key",
        "detector",
        *(
            F.lit([getattr(detector, name) for detector in DETECTORS])[
                F.col("detector")
            ].alias(name)
            for name in ("kind", "role", "strong")
        ),
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("end") - F.col("match_length")).alias("match_start"),
    )
    is_boundary = F.col("role") == BOUNDARY
    scope = F.count_if(is_boundary).over(Window.partitionBy("key").orderBy("start"))
    return candidates.withColumn("scope", scope).filter(~is_boundary)


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return ``doc_id, kind, role, strong, start, end, partners`` for each detected span of each distinct document.

    ``partners`` lists the roles of the components linked to the span. It is followed by ``key`` and ``detector``, for
    joining and sorting, and ``match_start``, the start offset of the full match, including the name in an assignment.
    """
    candidates = materialize(_find_candidates(docs))
    # Spans within ``reach`` share a bin, so the join compares only nearby spans, however many the document has.
    bin_size = max(reach, 1)
    bins = F.sequence(
        F.floor(F.col("start") / bin_size), F.floor((F.col("end") + reach) / bin_size)
    )
    binned = candidates.withColumn("stretch", F.explode(bins))
    join_keys = ["key", "scope", "stretch"]
    other_spans = binned.select(
        *join_keys, F.struct("role", "start", "end").alias("other")
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    gap = F.greatest(
        F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end")
    )
    span_columns = [
        "key",
        "detector",
        "kind",
        "role",
        "strong",
        "start",
        "end",
        "match_start",
    ]
    linked = binned.join(other_spans, join_keys).filter(
        is_complementary & (gap <= reach)
    )
    detections = linked.select(
        *span_columns, F.col("other.role").alias("partner")
    ).unionByName(
        candidates.filter("strong").select(*span_columns), allowMissingColumns=True
    )
    spans = detections.groupBy(*span_columns).agg(
        F.array_sort(F.collect_set("partner")).alias("partners")
    )
    return spans.select(
        "key.doc_id",
        "kind",
        "role",
        "strong",
        "start",
        "end",
        "partners",
        "key",
        "detector",
        "match_start",
    )


def collect_credential_spans(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row of ``docs``, with spans sorted by start, then ``DETECTORS`` order."""
    span = F.struct(
        "start", "detector", "end", "kind", "role", "strong", "partners", "match_start"
    )
    spans_by_key = (
        find_credentials(docs, reach)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    joined = docs.select(document_key().alias("key")).join(spans_by_key, "key", "left")
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), func)[0]


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. ``substring`` on the full text would scan from the start on each call."""
    first_chunk = F.floor(start / _CHUNK_SIZE)
    span_chunks = F.slice(
        chunks,
        (first_chunk + 1).cast("int"),
        (F.floor(end / _CHUNK_SIZE) - first_chunk + 1).cast("int"),
    )
    return F.substring(
        F.array_join(span_chunks, ""),
        (start % _CHUNK_SIZE + 1).cast("int"),
        (end - start).cast("int"),
    )


def redact_credentials(
    docs: DataFrame, placeholder: str = "[REDACTED]", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each secret and identifier in ``docs`` with ``placeholder``, merging overlapping or adjacent spans.

    Endpoints are not redacted, since an address alone grants no access. All rows and columns are preserved.
    ``n_chars``, if present, is updated when the text changes.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = find_credentials(docs, reach).filter(F.col("role") != ENDPOINT)
    spans = spans.withColumn("covered", F.max("end").over(preceding_window))
    unredacted_span = F.struct(
        F.coalesce("covered", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    starts_redaction = F.col("covered").isNull() | (F.col("start") > F.col("covered"))
    redactions = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(starts_redaction, unredacted_span))).alias(
            "clear"
        ),
        F.max("end").alias("last_end"),
    )
    text = or_empty("document.text")
    tail_span = F.struct(
        F.col("last_end").alias("start"), F.length(text).cast("long").alias("end")
    )

    def redact_text(chunks: Column) -> Column:
        segments = F.transform(
            F.array_append("clear", tail_span),
            lambda span: _chunked_substring(chunks, span["start"], span["end"]),
        )
        return F.array_join(segments, placeholder)

    new_text = _evaluate_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0), redact_text
    )
    joined = HotKeys(docs).join(
        to_keyed_documents(docs), materialize(redactions), "left"
    )
    return unpack_with_text(joined, F.when(F.col("last_end").isNotNull(), new_text))
