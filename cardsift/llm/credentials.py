"""Detect secrets and the related credential components in text.

A credential has up to three components: an identifier, a secret and an endpoint. Matches of strong
(high-confidence) patterns are always reported. Weak matches, such as a user name, an address or a
random-looking token, are reported only near a complementary component in the same scope. A pair is
complementary if one is a secret and the other is an identifier or endpoint. Scopes are delimited by
blank lines, `[section]` headers and `---`.

Implemented entirely with Spark expressions and joins.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    floor,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cardsift.llm.expressions import extract_matches
from cardsift.llm.lookups import document_key
from cardsift.llm.tasks import select_texts
from cardsift.operators.shaping import select_without_inlining
from cardsift.sources.scratch import materialize


class CredentialPattern(NamedTuple):
    """A regex rule that detects one kind of credential component.

    The reported span is capture group `group`, which must end where the match ends and be at least
    `min_chars` long. `hint` is a cheaper prefilter regex that must match every text containing
    such a component.
    """

    name: str
    role: str
    hint: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    strong: bool = False


_ASSIGN_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;&<>]+)"""
_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{char_range}])" for char_range in ("A-Z", "a-z", "0-9")
)
_ASSIGN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_PASSPHRASE = rf"(?i)(?<![a-z])(?:pass(?:word|wd)?|pwd|pin){_ASSIGN_OPERATOR}{_VALUE}"
_RANDOM_TOKEN = (
    rf"(?<!{_BASE64})(?={_BASE64}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}+={{0,2}}"
)
_USER = rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id){_ASSIGN_OPERATOR}"
_HOST = (
    rf"(?i)(?<![a-z])(?:host(?:_?name)?|server|endpoint){_ASSIGN_OPERATOR}(?!\w+://)"
)
_URL_HOST = r"://(?:[^\s/@]*+@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?)"
_EMAIL = r"(?<![\w.+:/-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++"
_IP_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?(?!\.?\d)"
_DELIMITER_HINT = "[:=@]"
# Match 20 consecutive non-space characters by repeatedly skipping to the last space in the next 20.
_LONG_WORD_HINT = r"(?s)\A(?>.{0,19}\x20)*+.{20}"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign", "secret", _DELIMITER_HINT, _ASSIGN, group=2, min_chars=6, strong=True
    ),
    CredentialPattern(
        "access", "identifier", _LONG_WORD_HINT, "AKIA[A-Z0-9]{16,}", strong=True
    ),
    CredentialPattern("hex", "secret", _LONG_WORD_HINT, "[0-9a-f]{24,}", strong=True),
    CredentialPattern("passphrase", "secret", _DELIMITER_HINT, _PASSPHRASE, group=1),
    CredentialPattern("random", "secret", _LONG_WORD_HINT, _RANDOM_TOKEN),
    CredentialPattern(
        "url_password",
        "secret",
        _DELIMITER_HINT,
        r"://[^\s:/@]*+:([^\s/@]++)(?=@)",
        group=1,
    ),
    CredentialPattern(
        "url_user",
        "identifier",
        _DELIMITER_HINT,
        r"://([^\s:/@]++)(?=(?::[^\s/@]*+)?@)",
        group=1,
    ),
    CredentialPattern("user", "identifier", _DELIMITER_HINT, _USER + _VALUE, group=1),
    CredentialPattern("email", "identifier", _DELIMITER_HINT, _EMAIL),
    CredentialPattern("url_host", "endpoint", _DELIMITER_HINT, _URL_HOST, group=1),
    CredentialPattern("host", "endpoint", _DELIMITER_HINT, _HOST + _VALUE, group=1),
    CredentialPattern("address", "endpoint", r"\.\d", _IP_ADDRESS),
)
_SCOPE_END = CredentialPattern(
    "scope_end", "none", "", r"\n[\x20\t]*+(?:\[[^\]\n]*+\]|---)?[\x20\t\r]*+(?=\n)"
)
_SPANS_TYPE = (
    "array<struct<start:long,rank:int,end:long,kind:string,role:string,linked:boolean,"
    "match_start:long>>"
)


def find_credentials(
    docs: DataFrame,
    max_distance: int = 200,
    rules: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Return `doc_id` and credential `spans` for each row of `docs`.

    Spans are sorted by start offset, then by rule order. Each has `start` and `end` (zero-based
    code point offsets, end exclusive), `kind`, `rank` (its index in `rules`), `role`, and `linked`
    (whether a complementary component is within `max_distance` characters). `match_start` is the
    offset of the full match, which may include the key a value is assigned to. Matches of the same
    kind are leftmost and non-overlapping; different kinds may overlap. A weak span is dropped if
    it duplicates the span of an earlier rule.

    Null and empty texts have no spans. Rows with duplicate or null ids each get the spans of their
    own text.
    """
    texts = select_texts(docs).withColumn("document", document_key())
    candidates = materialize(_extract_candidates(texts, rules))
    reported = _mark_linked_candidates(candidates, max_distance).filter(
        "strong OR linked"
    )
    span = struct("start", "rank", "end", "kind", "role", "linked", "match_start")
    spans_by_doc = reported.groupBy("document").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    return texts.join(spans_by_doc, "document", "left").select(
        "doc_id", spans.alias("spans")
    )


def _extract_candidates(
    texts: DataFrame, rules: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per candidate match, with its span and scope index."""
    hints = list(dict.fromkeys(rule.hint for rule in rules))
    hint_flags = array(*(col("text").rlike(hint) for hint in hints))
    texts = select_without_inlining(
        texts, texts.columns, {"hinted": hint_flags}
    ).filter(array_max("hinted"))

    def find_matches(rule: CredentialPattern) -> Column:
        matches_hint = col("hinted")[hints.index(rule.hint)]
        return when(matches_hint, extract_matches("text", rule.pattern)).otherwise(
            array()
        )

    scanned = select_without_inlining(
        texts, ["document", "text"], {"found": array(*map(find_matches, rules))}
    )
    matched_docs = scanned.filter(exists("found", lambda matches: size(matches) > 0))
    measurements = [
        _measure_matches(rule, rank, col("found")[rank])
        for rank, rule in enumerate(rules)
    ]
    measurements.append(
        _measure_matches(
            _SCOPE_END, len(rules), extract_matches("text", _SCOPE_END.pattern)
        )
    )
    match_rows = matched_docs.select("document", inline(concat(*measurements)))

    end = F.sum("advance").over(
        Window.partitionBy("document", "rank").orderBy("serial")
    )
    is_scope_end = col("rank") == len(rules)
    scope = count_if(is_scope_end).over(Window.partitionBy("document").orderBy("start"))
    is_first = col("rank") == F.min("rank").over(
        Window.partitionBy("document", "start", "end")
    )
    return (
        match_rows.distinct()
        .repartition("document")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("chars"))
        .withColumn("match_start", col("end") - col("match_chars"))
        .filter("chars >= min_chars")
        .withColumns({"scope": scope, "is_first": is_first})
        .filter(~is_scope_end & (col("strong") | col("is_first")))
        .select(
            "document",
            "scope",
            "match_start",
            "start",
            "end",
            "rank",
            "kind",
            "role",
            "strong",
        )
    )


def _measure_matches(rule: CredentialPattern, rank: int, matches: Column) -> Column:
    """Return each match's length, span length and end offset from the previous match's end."""
    segments = arrays_zip(
        F.slice(split("text", rule.pattern), 1, size(matches)).alias("before"),
        matches.alias("hit"),
        extract_matches("text", rule.pattern, rule.group).alias("span"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return struct(
            index.alias("serial"),
            (length(segment["before"]) + length(segment["hit"])).alias("advance"),
            length(segment["hit"]).alias("match_chars"),
            length(segment["span"]).alias("chars"),
            lit(rule.min_chars).alias("min_chars"),
            lit(rank).alias("rank"),
            lit(rule.name).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.strong).alias("strong"),
        )

    return when(size(matches) > 0, transform(segments, measure_segment)).otherwise(
        array()
    )


def _mark_linked_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Flag candidates that have a complementary candidate within `max_distance` characters.

    Uses a binned range join. Candidates overlapping a bin are first aggregated into a bounding
    interval, which avoids a pairwise blowup on texts with many matches. The result is still exact:
    a bin is narrower than a candidate's search range, so that range cannot fall entirely in a gap
    between two candidates in the same bin.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (max_distance + 1)), floor(end / (max_distance + 1)))
        )

    is_secret = col("role") == "secret"
    join_keys = ["document", "scope", "bin", "of_secrets"]
    bin_bounds = (
        candidates.withColumn("bin", explode_bins(col("start"), col("end")))
        .withColumn("of_secrets", is_secret)
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    low = col("start") - max_distance
    high = col("end") + max_distance
    probes = candidates.withColumn("bin", explode_bins(low, high)).withColumn(
        "of_secrets", ~is_secret
    )
    in_range = (col("first") <= high) & (col("last") >= low)
    joined = probes.join(bin_bounds, join_keys, "left")
    return joined.groupBy(*candidates.columns).agg(
        (count_if(in_range) > 0).alias("linked")
    )
