"""Detect credentials and link their parts using only built-in SQL functions.

Strong matches are always reported. A weak match, such as a username, host or short password, is
reported only if there is a complementary match nearby in the same scope. Scopes end at blank lines
and at section headers like ``[default]``.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm.documents import join_findings, row_key, text_or_empty
from tallyhouse.runtime import materialize, scratch_tables


class CredentialPattern(NamedTuple):
    """A single-line regex whose only capture group holds the credential part and ends the match.

    Matches are leftmost and non-overlapping. Those with a group shorter than ``least`` are then
    dropped. ``cue`` is a cheap SQL prefilter that must hold for every ``line`` with a match. It
    avoids running the regexes on plain prose and does not affect results. With ``whole_match``, the
    reported span also includes the prefix before the group, such as the name in an assignment.
    """

    role: str
    pattern: str
    cue: str = "true"
    least: int = 1
    strong: bool = False
    whole_match: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_LOGIN_NAMES = "user(?:_?name)?|login|uid|(?:account|app|client|key|user)[_ ]?s?id"
_BASE64 = "[A-Za-z0-9+/]"
_HOST_NAMES = "host(?:name)?|server|endpoint"

_HAS_ASSIGNMENT = "contains(line, ':') OR contains(line, '=')"
_HAS_ACCESS_KEY_PREFIX = "contains(line, 'AKIA')"
# Match 32 consecutive non-space characters. Skipping between spaces scans each one about once.
_HAS_LONG_TOKEN = "line RLIKE '(?s)^(?:.{0,31} )*+[^ ]{32}'"

CREDENTIAL_PATTERNS = {
    "assign": CredentialPattern(
        "secret",
        f"(?i:{_SECRET_NAMES}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        _HAS_ASSIGNMENT,
        8,
        strong=True,
        whole_match=True,
    ),
    "access": CredentialPattern(
        "identifier", "(AKIA[A-Z0-9]{12}[A-Z0-9]*)", _HAS_ACCESS_KEY_PREFIX, strong=True
    ),
    "hex": CredentialPattern(
        "secret", "([0-9a-f]{32}[0-9a-f]*)", _HAS_LONG_TOKEN, strong=True
    ),
    "weak_password": CredentialPattern(
        "secret",
        rf"""(?i:{_SECRET_NAMES}|pwd){_ASSIGNMENT}([^\s"',;]+)""",
        _HAS_ASSIGNMENT,
        4,
    ),
    "url_password": CredentialPattern(
        "secret", r"://[^\s:/@]*+:([^\s/@]++)(?=@)", _HAS_ASSIGNMENT
    ),
    "bare_key": CredentialPattern(
        "key",
        f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))(?=.{{1,39}}[A-Z])(?=.{{0,39}}[a-z])"
        "(.{40})",
        _HAS_LONG_TOKEN,
    ),
    "login": CredentialPattern(
        "identifier",
        rf"(?<![A-Za-z])(?i:{_LOGIN_NAMES}){_ASSIGNMENT}([\w.@+-]+)",
        _HAS_ASSIGNMENT,
        2,
    ),
    "url_login": CredentialPattern(
        "identifier", r"://([^\s:/@]++)(?=:[^\s/@]++@)", _HAS_ASSIGNMENT
    ),
    "host": CredentialPattern(
        "endpoint",
        rf"(?i:{_HOST_NAMES}){_ASSIGNMENT}([\w.-]++(?::\d+)?)(?!:/)",
        _HAS_ASSIGNMENT,
    ),
    "url_host": CredentialPattern(
        "endpoint", r"://(?:[^\s/@]++@)?([\w.-]*\w(?::\d+)?)", _HAS_ASSIGNMENT
    ),
}
# Role pairs that form a credential. A bare key with only an endpoint nearby is too often just an id.
COMPLEMENTARY_ROLES = (
    ("identifier", "secret"),
    ("endpoint", "secret"),
    ("identifier", "key"),
)

_SCOPE_END = CredentialPattern(
    "scope_end", r"(\n)(?=[ \t]*+(?:\[[^\]\n]++\])?[ \t\r]*+\n)"
)


def _extract_matches(
    text: Column, rank: int, kind: str, spec: CredentialPattern
) -> Column:
    """Extract matches with their capture ``size`` and ``step``, the distance between match ends.

    ``lead`` is the number of characters before the capture group to include in the reported span.
    """
    pattern = F.lit(spec.pattern)
    segments = F.arrays_zip(
        F.split(text, spec.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )
    constants = {"rank": rank, "kind": kind, "role": spec.role, "strong": spec.strong}

    def build_match_struct(segment: Column, index: Column) -> Column:
        size = F.length(segment["value"])
        prefix_length = (
            F.length(segment["match"]) - size if spec.whole_match else F.lit(0)
        )
        return F.struct(
            *(F.lit(value).alias(name) for name, value in constants.items()),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("step"),
            F.when(size >= spec.least, size).alias("size"),
            prefix_length.alias("lead"),
        )

    return F.transform(segments, build_match_struct)


def _filter_matching_texts(
    docs: DataFrame, parts: Mapping[str, CredentialPattern]
) -> DataFrame:
    """Return texts that match any pattern, with an ``excerpt`` of the lines passing a prefilter."""
    prefilter_sql = " OR ".join(
        dict.fromkeys(f"({spec.cue})" for spec in parts.values())
    )
    excerpt_sql = (
        rf"array_join(filter(split(text, '\n'), line -> {prefilter_sql}), '\n')"
    )
    texts_df = docs.select(row_key(), text_or_empty().alias("text")).select(
        "*", *named_columns(excerpt=excerpt_sql)
    )
    combined_pattern = "|".join(f"(?:{spec.pattern})" for spec in parts.values())
    return texts_df.filter(F.col("excerpt").rlike(combined_pattern))


def _locate_matches(
    docs: DataFrame, parts: Mapping[str, CredentialPattern]
) -> DataFrame:
    """Return every match with its ``start``, ``end`` and ``scope``, without shuffling any text."""
    texts_df = _filter_matching_texts(docs, parts)
    text = F.col("text")
    matches_by_kind = [
        F.when(
            F.col("excerpt").rlike(spec.pattern),
            _extract_matches(text, rank, kind, spec),
        )
        for rank, (kind, spec) in enumerate(parts.items())
    ]
    scope_ends = _extract_matches(text, len(parts), "scope_end", _SCOPE_END)
    all_matches = F.flatten(F.array_compact(F.array(*matches_by_kind, scope_ends)))
    matches_df = (
        texts_df.select("row_key", F.inline(all_matches))
        .distinct()
        .repartition("row_key")
    )
    end_offsets_df = matches_df.selectExpr(
        "*", "sum(step) OVER (PARTITION BY row_key, rank ORDER BY number) AS end"
    )
    spans_df = end_offsets_df.filter("size IS NOT NULL").selectExpr(
        "*", "end - size AS start"
    )
    scoped_df = spans_df.select(
        *("row_key", "start", "end", "lead", "rank", "kind", "role", "strong"),
        *named_columns(
            scope="count_if(role = 'scope_end') OVER (PARTITION BY row_key ORDER BY start)",
            known="bool_or(strong) OVER (PARTITION BY row_key, start, end)",
        ),
    )
    return scoped_df.filter("role != 'scope_end' AND (strong OR NOT known)").drop(
        "known"
    )


def _link_weak_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return weak matches with a complementary match within ``reach`` characters in the same scope.

    This is an interval join on bins of width ``reach``. Each bin keeps only the minimum start and
    maximum end of its matches, which gives an exact result without a pairwise comparison.
    """

    def explode_bins(start: str, end: str) -> Column:
        return F.expr(
            f"explode(sequence(({start}) DIV {reach}, ({end}) DIV {reach})) AS bin"
        )

    role_pairs = [*COMPLEMENTARY_ROLES, *(pair[::-1] for pair in COMPLEMENTARY_ROLES)]
    target_roles = F.array_compact(
        F.array(*(F.when(F.col("role") == role, target) for role, target in role_pairs))
    )
    complements_df = matches_df.select(
        "row_key", "scope", "start", "end", F.explode(target_roles).alias("role")
    )
    join_keys = ["row_key", "scope", "role", "bin"]
    bin_bounds = complements_df.select("*", explode_bins("start", "end")).groupBy(
        join_keys
    )
    bin_bounds = bin_bounds.agg(
        *named_columns(first_start="min(start)", last_end="max(end)")
    )
    weak_df = matches_df.filter("NOT strong").select(
        "*", explode_bins(f"start - {reach}", f"end + {reach}")
    )
    in_range = f"first_start <= end + {reach} AND last_end >= start - {reach}"
    return (
        weak_df.join(bin_bounds, join_keys)
        .filter(in_range)
        .select(matches_df.columns)
        .distinct()
    )


def find_secrets(
    docs: DataFrame,
    reach: int = 200,
    parts: Mapping[str, CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, strong)`` that is empty if none are found.

    Offsets are zero-based code point indices, and ends are exclusive. Spans are sorted by start,
    then by the order of kinds in ``parts``. Different kinds may overlap, but a weak span identical
    to a strong one is dropped.
    """
    with scratch_tables(docs.sparkSession) as store:
        matches_df = store(_locate_matches(docs, parts))
        secrets_df = matches_df.filter("strong").union(
            _link_weak_matches(matches_df, reach)
        )
        secrets_df = secrets_df.withColumn("start", F.col("start") - F.col("lead"))
        spans_sql = """transform(
            sort_array(collect_list(struct(start, rank, kind, end, strong))),
            s -> struct(s.kind AS kind, s.start AS start, s.end AS end, s.strong AS strong)
        )"""
        findings_df = materialize(
            secrets_df.groupBy("row_key").agg(*named_columns(spans=spans_sql))
        )
    return join_findings(
        docs,
        findings_df,
        lambda finding: {"secrets": F.coalesce(finding["spans"], F.array())},
    )
