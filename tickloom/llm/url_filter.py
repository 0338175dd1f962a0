"""Filter page captures against the URL rules that were in effect at fetch time.

The rules are a change log with `pattern`, `action`, `category`, `effective_at` and `expires_at`. A pattern is
a host with an optional path. It matches that host and its subdomains, and that path and its subpaths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    contains,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    translate,
    trim,
    unix_micros,
    url_decode,
    when,
)

from tickloom.llm.corpus import unwrap_rows, wrap_rows
from tickloom.operators.asof import join_as_of
from tickloom.operators.ordered import with_balanced_running_aggregates
from tickloom.operators.rows import (
    evaluate_once,
    max_row_per_key,
    join_aggregate_skew_safe,
)
from tickloom.workspace import materialize

# Sentinel for an unbounded interval end (negated for an unbounded start), in microseconds beyond any timestamp.
_NO_EXPIRY_MICROS = 2**62

# Characters browsers strip from a URL: leading and trailing controls and spaces, and all tabs and line breaks.
_IGNORED_CHARS_PATTERN = r"\A[\x00- ]++|(?<![\x00- ])[\x00- ]++\z|[\t\n\r]"
# Browsers treat any number of slashes after `http:` or `https:` as two.
_SCHEME_PATTERN = r"^(?i:https?:/*+|([a-z][a-z0-9+.-]*+:)?//)"
# The ideographic, full-width and half-width full stops, which also separate the labels of a host.
_UNICODE_DOTS = "。．｡"


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return the [`valid_from`, `valid_to`) intervals of each canonical `pattern`, with `action` and `category`.

    A rule is valid until it expires or its pattern changes again, so a pattern's intervals never overlap. Null
    bounds mean unbounded in both input and output. The action `remove` only closes the previous interval,
    `allow` exempts the pattern, and anything else, including null, means `block`. Ties on effective time are
    broken by action (`block` > `allow` > `remove`), then by latest expiry. Patterns without a host are ignored.
    """
    action = lower(trim("action"))
    normalized = changes.select(
        col("pattern").alias("url"),
        _to_micros("effective_at", -_NO_EXPIRY_MICROS).alias("start"),
        when(action == "remove", 0)
        .when(action == "allow", 1)
        .otherwise(2)
        .alias("severity"),
        _to_micros("expires_at", _NO_EXPIRY_MICROS).alias("expiry"),
        "category",
    )
    with_pattern = _with_url_parts(normalized).withColumn(
        "pattern", _build_pattern(col("labels"), col("segments"))
    )
    deduplicated = max_row_per_key(
        with_pattern, ["pattern", "start"], ["severity", "expiry", "category"]
    )
    # In reverse chronological order, the minimum start over the preceding rows is the pattern's next change.
    with_sort_key = deduplicated.withColumn("age", -col("start"))
    with_next_change = with_balanced_running_aggregates(
        with_sort_key, ["pattern"], ["age"], F.min, change=col("start")
    )
    end = least("change_before", "expiry")
    return with_next_change.filter((col("severity") > 0) & (col("start") < end)).select(
        "pattern",
        when(col("severity") == 1, "allow").otherwise("block").alias("action"),
        "category",
        timestamp_micros(nullif("start", lit(-_NO_EXPIRY_MICROS))).alias("valid_from"),
        timestamp_micros(nullif(end, lit(_NO_EXPIRY_MICROS))).alias("valid_to"),
    )


def apply_url_rules(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a `kept` flag and the matching rule's columns, if any, to captures with `url` and `fetched_at`.

    Among the rules valid at fetch time, the longest host takes precedence, then the longest path. Matching is
    unaffected by scheme, user, port, query, host case, percent escapes, backslashes, line breaks and dot
    segments. An internationalized host and its `xn--` form are different hosts, so list both.

    A capture with no host or a null URL matches nothing and is kept. A null fetch time matches only open-ended
    rules. URLs of any length are matched in full. Duplicate rows are preserved, and empty input gives empty
    output. Input columns are passed through unless an added column has the same name.
    """
    intervals = materialize(build_validity_intervals(changes))
    wrapped = wrap_rows(
        captures, url=col("url"), time=_to_micros("fetched_at", _NO_EXPIRY_MICROS - 1)
    )
    matches = _match_url_patterns(wrapped.select("url", "time").distinct(), intervals)
    rules = intervals.select(
        "pattern",
        _to_micros("valid_from", -_NO_EXPIRY_MICROS).alias("time"),
        struct("*").alias("entry"),
    )
    active_matches = (
        join_as_of(matches, rules, "pattern", "time")
        .filter(
            col("latest").isNotNull()
            & (col("time") < _to_micros("latest.entry.valid_to", _NO_EXPIRY_MICROS))
        )
        .select("url", "time", *_pattern_depths("pattern"), "latest.entry")
    )
    best_matches = max_row_per_key(
        active_matches, ["url", "time"], ["host_depth", "path_depth", "entry"]
    )
    return unwrap_rows(
        join_aggregate_skew_safe(wrapped, best_matches, ["url", "time"], "left"),
        kept=~col("entry.action").eqNullSafe("block"),
        **{name: col("entry")[name] for name in intervals.columns},
    )


def _match_url_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and rule pattern matching its URL, regardless of when the rule was valid."""
    max_host_depth, max_path_depth = (
        intervals.select(*_pattern_depths("pattern")).groupBy().max().first()
    )
    labels = col("labels")
    segments = col("segments")
    # Skip candidate patterns deeper than the deepest rule, since they can't match.
    host_depths = sequence(lit(1), least(size(labels), lit(max_host_depth or 1)))
    path_depths = sequence(lit(0), least(size(segments), lit(max_path_depth or 0)))

    def build_candidate_patterns(host_depth: Column) -> Column:
        host = F.slice(labels, -host_depth, host_depth)
        return transform(
            path_depths,
            lambda path_depth: _build_pattern(host, F.slice(segments, 1, path_depth)),
        )

    pattern = explode(flatten(transform(host_depths, build_candidate_patterns)))
    candidates = _with_url_parts(captures).select(
        "url", "time", pattern.alias("pattern")
    )
    return materialize(
        join_aggregate_skew_safe(
            candidates, intervals.select("pattern").distinct(), ["pattern"], "left_semi"
        )
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Parse `url` into host `labels` and path `segments`, dropping rows without a host."""
    schemeless_url = regexp_replace(
        translate(regexp_replace("url", _IGNORED_CHARS_PATTERN, ""), "\\", "/"),
        _SCHEME_PATTERN,
        "",
    )
    host = regexp_replace(
        substring_index(regexp_extract(schemeless_url, "^[^/?#]*", 0), "@", -1),
        r":\d*$",
        "",
    )
    path = regexp_extract(schemeless_url, "^[^/?#]*([^?#]*)", 1)
    parsed = evaluate_once(
        evaluate_once(df, host=host, path=path),
        labels=array_remove(
            split(lower(_percent_decode("host")), f"[.{_UNICODE_DOTS}]"), ""
        ),
        steps=F.filter(
            split(_percent_decode("path"), "/"), lambda segment: ~segment.isin("", ".")
        ),
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate("steps", array().cast("array<string>"), resolve_segment)
    segments = when(array_contains("steps", ".."), resolved).otherwise(col("steps"))
    return evaluate_once(parsed.filter(size("labels") > 0), segments=segments)


def _percent_decode(column: str) -> Column:
    """Decode percent escapes. A `%` that starts no valid escape is preserved and doesn't affect other escapes."""
    escaped = replace(
        regexp_replace(column, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
    )
    return when(contains(column, lit("%")), url_decode(escaped)).otherwise(col(column))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _pattern_depths(pattern_col: str) -> tuple[Column, Column]:
    n_labels = size(split(substring_index(pattern_col, "/", 1), r"\."))
    return n_labels.alias("host_depth"), (size(split(pattern_col, "/")) - 1).alias(
        "path_depth"
    )


def _to_micros(time_col: str, default: int) -> Column:
    return coalesce(unix_micros(col(time_col).cast("timestamp")), lit(default))
