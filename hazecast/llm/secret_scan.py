"""Finding credentials in text by linking their parts.

A working credential has up to three parts: who (an identifier), the proof (a secret) and where (an endpoint).
Some parts give themselves away and are always reported. Weak ones, such as a user name, a host or a random-looking
string, are everyday text on their own. They are reported only where an interval join finds a complementary part
anywhere in the same scope, which is a paragraph or a section of a configuration file.

Everything here is built from SQL functions, and only the candidates are shuffled, never the texts.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from hazecast.llm.columns import let, text_or_empty
from hazecast.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_BORDER = "border"


@dataclass(frozen=True)
class SecretPattern:
    """The leftmost, non-overlapping matches of ``pattern`` in which ``check`` is found.

    Every match contains one of the ``cues``, so a text without any need not be searched.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    check: str = ""
    cues: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START = r"(?i)(?<![a-z0-9])"
_ASSIGNMENT_CUES = (":", "=")

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        check=r"""^[^:=]*+[:=]\x20*+["']?+.{6}""",
        cues=_ASSIGNMENT_CUES,
    ),
    SecretPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    SecretPattern("hex", SECRET, r"[0-9a-f]{24,}"),
    SecretPattern(
        "account",
        IDENTIFIER,
        rf"{_NAME_START}(user(_?name|_?id)?|uid|login|account(_?name|_?s?id)?|(client|app|key)_?id){_ASSIGNMENT_OPERATOR}[\w@.-]{{3,}}",
        weak=True,
        cues=_ASSIGNMENT_CUES,
    ),
    SecretPattern(
        "passphrase",
        SECRET,
        rf"""{_NAME_START}(pass(word|wd|phrase)?|pwd|pin|auth|key){_ASSIGNMENT_OPERATOR}[^\s"',;]{{4,}}""",
        weak=True,
        cues=_ASSIGNMENT_CUES,
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"""{_NAME_START}(host(name)?|server|endpoint|url|dsn){_ASSIGNMENT_OPERATOR}[^\s"',;]{{4,}}""",
        weak=True,
        check=r"\w\.\w|localhost",
        cues=_ASSIGNMENT_CUES,
    ),
    SecretPattern(
        "service",
        ENDPOINT,
        r"""(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""",
        weak=True,
        # An ordinary web link is no service: it takes another scheme, a port, or the name of an interface.
        check=r"^(?!https?:)|:[0-9]{2}|\b(api|auth|oauth2?|login|s3|db)\b",
        cues=("://",),
    ),
    SecretPattern(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        weak=True,
        check=r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])",
    ),
    SecretPattern(_BORDER, _BORDER, r"\n[\x20\t\r]*+(?=[\n\[])"),
)


def _extract_matches(part: SecretPattern) -> Column:
    """For each match in the text: its length, how far its end is from the last one's, and whether it is valid."""
    text = text_or_empty()

    def describe(match: Column, gap: Column) -> Column:
        return struct(
            lit(SECRET_PATTERNS.index(part)).alias("part"),
            length(match).alias("length"),
            (length(gap) + length(match)).alias("advance"),
            match.rlike(part.check).alias("valid"),
        )

    def place(matches: Column) -> Column:
        gaps = F.slice(split(text, part.pattern), 1, size(matches))
        return when(
            exists(matches, lambda match: match.rlike(part.check)),
            zip_with(matches, gaps, describe),
        )

    has_cue = reduce(operator.or_, map(text.contains, part.cues))
    return when(has_cue, let(regexp_extract_all(text, lit(part.pattern), 0), place))


def _pattern_attribute(name: str) -> Column:
    return lit([getattr(part, name) for part in SECRET_PATTERNS])[col("part")].alias(
        name
    )


def _find_candidates(scanned: DataFrame) -> DataFrame:
    """The valid matches with their span and scope. A weak match that starts inside another match is none."""
    matches = (
        scanned.select("row", explode("matches").alias("of_one_part"))
        .select("row", posexplode("of_one_part").alias("place", "match"))
        .select("row", "place", "match.*")
        .repartition("row")
    )
    spans = (
        matches.withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("row", "part").orderBy("place")),
        )
        .filter("valid")
        .select("row", "part", (col("end") - col("length")).alias("start"), "end")
        .select(
            "*",
            _pattern_attribute("kind"),
            _pattern_attribute("role"),
            _pattern_attribute("weak"),
        )
    )
    earlier = (
        Window.partitionBy("row")
        .orderBy("start", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_border = col("role") == _BORDER
    placed = spans.withColumns(
        {
            "scope": count_if(is_border).over(earlier),
            "covered": col("start") < zeroifnull(F.max("end").over(earlier)),
        }
    )
    return placed.filter(~is_border & ~(col("weak") & col("covered")))


def _link_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``linked_to``, the complementary roles that lie wholly before or after a candidate in its scope.

    A scope is first reduced to each role's earliest end and latest start, so every candidate meets one row.
    """
    role = col("role")
    start = col("start")
    end = col("end")
    extents = candidates.groupBy("row", "scope", "role").agg(
        F.min(end).alias("first"), F.max(start).alias("last")
    )
    scopes = extents.groupBy("row", "scope").agg(
        collect_list(struct("role", "first", "last")).alias("roles")
    )

    def completes(other: Column) -> Column:
        is_beside = (other["first"] <= start) | (other["last"] >= end)
        return (
            (role != other.role)
            & ((role == SECRET) | (other.role == SECRET))
            & is_beside
        )

    linked_to = sort_array(F.filter("roles", completes)["role"])
    return (
        candidates.join(scopes, ["row", "scope"])
        .withColumn("linked_to", linked_to)
        .drop("roles")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row, ``doc_id`` and its ``secrets``: structs of ``kind, start, end, role, weak, scope, linked_to``.

    Spans count code points from 0 and exclude their end. They are ordered by start, and then as in ``PARTS``.
    A secret is complementary to an identifier and to an endpoint; those two alone make no credential. A null,
    empty or clean text has an empty list. The secret values themselves are never stored or returned.
    """
    matches = array_compact(array(*map(_extract_matches, SECRET_PATTERNS)))
    scanned = materialize(
        docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            matches.alias("matches"),
        )
    )
    reported = _link_candidates(_find_candidates(scanned)).filter(
        ~col("weak") | (size("linked_to") > 0)
    )

    finding = struct(
        "kind", "start", "end", "role", "weak", "scope", "linked_to"
    ).alias("finding")
    in_order = sort_array(collect_list(struct("start", "part", finding)))["finding"]
    found = reported.groupBy("row").agg(in_order.alias("secrets"))
    return scanned.join(found, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )
