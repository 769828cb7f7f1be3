"""Point-in-time URL filtering: evaluate each capture against the lists as of its fetch time.

A list entry is a timestamped row ``(list_name, pattern, action, listed_at, expires_at)``. Its
pattern is a host, which also matches subdomains, and an optional path, which also matches subpaths.
Its action is ``block``, ``allow`` or ``remove``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    struct,
    trim,
)

from changewake.operators.skew import salted_join
from changewake.session import materialize

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_RULE_KEYS = ["pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to intervals ``(pattern, list_name, action, valid_from, valid_to)``.

    An entry is valid from ``listed_at`` until it expires or is superseded by a later entry for the
    same list and pattern; a null ``valid_to`` is open-ended. An undated entry is treated as valid
    from the beginning, and a null list name defaults to ``''``. Entries without a host or a known
    action are ignored. Entries are deduplicated, with ties broken by `ACTIONS` precedence and then
    by latest expiry.
    """
    actions = array(*map(lit, ACTIONS))
    normalized = entries.select(
        expr(_key(_host_labels_expr("pattern"), _path_segments_expr("pattern"))).alias(
            "pattern"
        ),
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        expr(
            "coalesce(cast(listed_at AS timestamp), TIMESTAMP '1900-01-01') AS valid_from"
        ),
        array_position(actions, lower(trim("action"))).cast("int").alias("strength"),
        col("expires_at").cast("timestamp"),
    )
    changes = (
        normalized.filter("strength > 0 AND NOT startswith(pattern, '/')")
        .groupBy(*_RULE_KEYS, "valid_from")
        .agg(expr("max(struct(strength, expires_at IS NULL, expires_at)) AS winner"))
        .selectExpr("*", "to_date(valid_from) AS day")
    )
    # To limit skew from hot patterns, window within each day and then over distinct days only.
    next_days = (
        changes.groupBy(*_RULE_KEYS, "day")
        .agg(F.min("valid_from").alias("first"))
        .withColumn(
            "next_day",
            lead("first").over(Window.partitionBy(_RULE_KEYS).orderBy("day")),
        )
    )
    next_in_day = lead("valid_from").over(
        Window.partitionBy(*_RULE_KEYS, "day").orderBy("valid_from")
    )
    return (
        changes.join(next_days, [*_RULE_KEYS, "day"])
        .select(
            *_RULE_KEYS,
            element_at(actions, col("winner.strength")).alias("action"),
            "valid_from",
            least("winner.expires_at", coalesce(next_in_day, "next_day")).alias(
                "valid_to"
            ),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Evaluate rows ``(id_column, url, fetched_at)`` against the entries active at fetch time.

    Returns those columns, ``blocked``, the number of matching entries ``n_active``, and the
    interval of the best match. Matches are ranked by longest host, then deepest path; ties go to
    ``block``, then to the greater list name. Intervals are start-inclusive and end-exclusive. Hosts
    are case-insensitive, and the URL's scheme, port, query and fragment are ignored.

    A capture with a null URL, no host or a null fetch time matches no entries. All rows are
    returned, including duplicates and rows with a null id. Other columns are not read.
    """
    intervals = materialize(build_validity_intervals(entries))
    capture = struct(
        id_column, "url", col("fetched_at").cast("timestamp").alias("fetched_at")
    )
    captures = materialize(
        captures.select(
            capture.alias("capture"), monotonically_increasing_id().alias("row")
        )
    )
    candidates = _generate_candidate_patterns(captures, intervals)
    rank = f"size({_host_labels_expr('pattern')}), size({_path_segments_expr('pattern')}), action = 'block', list_name"
    best_matches = (
        salted_join(
            candidates,
            _get_active_intervals_by_day(intervals, candidates),
            ["pattern", "day"],
            ["row"],
        )
        .filter(
            "fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)"
        )
        .groupBy("row")
        .agg(
            expr("count(*) AS n_active"),
            max_by(struct(*intervals.columns), expr(f"struct({rank})")).alias("entry"),
        )
    )
    return captures.join(best_matches, "row", "left").selectExpr(
        "capture.*",
        "entry.action <=> 'block' AS blocked",
        "coalesce(n_active, 0) AS n_active",
        "entry.*",
    )


def _host_labels_expr(url: str) -> str:
    host = f"lower(regexp_extract({url}, r'{_URL_PATTERN}', 1))"
    return f"array_remove(array_remove(split({host}, '[.]'), ''), '*')"


def _path_segments_expr(url: str) -> str:
    return f"array_remove(split(trim(regexp_extract({url}, r'{_URL_PATTERN}', 2)), '/'), '')"


def _key(labels: str, segments: str) -> str:
    return f"concat(array_join({labels}, '.'), '/', array_join({segments}, '/'))"


def _generate_candidate_patterns(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Generate all patterns that could match a capture, up to the longest listed host and path."""
    max_labels, max_segments = intervals.selectExpr(
        f"coalesce(max(size({_host_labels_expr('pattern')})), 1)",
        f"coalesce(max(size({_path_segments_expr('pattern')})), 0)",
    ).first()
    return (
        captures.selectExpr(
            "row",
            "capture.fetched_at",
            f"{_host_labels_expr('capture.url')} AS labels",
            f"{_path_segments_expr('capture.url')} AS segments",
        )
        .filter("fetched_at IS NOT NULL AND size(labels) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS width"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_segments}))) AS depth"
        )
        .selectExpr(
            "row",
            "fetched_at",
            "to_date(fetched_at) AS day",
            f"{_key('slice(labels, -width, width)', 'slice(segments, 1, depth)')} AS pattern",
        )
    )


def _get_active_intervals_by_day(
    intervals: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the interval as of midnight and any starting that day, per pattern, list and ``day``.

    The as-of lookup runs over a pattern's distinct days, regardless of its capture and entry counts.
    """
    new_intervals = intervals.selectExpr("*", "to_date(valid_from) AS day")
    interval = struct("valid_from", "valid_to", "action")
    last_of_day = new_intervals.groupBy(*_RULE_KEYS, "day").agg(
        F.max(interval).alias("last")
    )
    rules = intervals.select(_RULE_KEYS).distinct()
    lookup_keys = candidates.select("pattern", "day").distinct().join(rules, "pattern")
    as_of_window = Window.partitionBy(_RULE_KEYS).orderBy(
        "day", col("last").isNotNull()
    )
    forward_filled = (
        last_of_day.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("latest", last("last", ignorenulls=True).over(as_of_window))
        .filter("last IS NULL AND latest IS NOT NULL")
        .select(*_RULE_KEYS, "day", "latest.*")
    )
    return new_intervals.unionByName(forward_filled)
