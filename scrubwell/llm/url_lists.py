"""Evaluate URL captures against the blocklist and allowlist as of their fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    unix_seconds,
)

from scrubwell.llm.steps import staged
from scrubwell.operators.lookup import KEY, Lookup

# In ascending order of precedence, for breaking ties between entries with the same target and day.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_SECONDS_PER_DAY = 86_400


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a list's history into rows of ``target``, ``action``, ``valid_from`` and ``valid_to``.

    An entry has a ``target`` (a domain, or a host with a path), one of the ``ACTIONS``, a
    ``listed_on`` date and a nullable ``expires_on`` date. It is valid until it expires or the
    target's next entry supersedes it; ``valid_to`` is that day, or null if open-ended. Entries
    without a host, a listing date or a known action are ignored. Ties are broken by the stricter
    action, then the later expiry.

    Entries are deduplicated to one per target and day before the window function, so each window
    partition is bounded by the number of days, however often a target was listed.
    """
    host, segments = _split_url(col("target"))
    precedence = array_position(lit(list(ACTIONS)), col("action"))
    ranked_entry = struct(precedence, isnull("expires_on"), "expires_on", "action")
    daily_entries = (
        entries.filter((host != "") & (precedence > 0) & isnotnull("listed_on"))
        .groupBy(concat_ws("/", host, segments).alias("target"), "listed_on")
        .agg(F.max(ranked_entry).alias("entry"))
    )
    next_listed_on = lead("listed_on").over(
        Window.partitionBy("target").orderBy("listed_on")
    )
    intervals = daily_entries.select(
        "target",
        "entry.action",
        col("listed_on").alias("valid_from"),
        least(next_listed_on, "entry.expires_on").alias("valid_to"),
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the list entry in effect at fetch time and a ``kept`` flag to each capture.

    A capture has a ``url`` and a ``fetched_at`` timestamp; list dates start at midnight UTC. A
    domain matches its subdomains, and a path matches everything below it on that host. Scheme,
    port, query, a leading ``www.`` and host case are ignored. The most specific entry valid at
    fetch time applies, and is added with the columns of ``build_validity_intervals``.

    Each input row is returned exactly once, including duplicates. If there is no valid entry, URL
    or fetch time, the entry columns are null and the capture is kept.
    """
    fetch_seconds = unix_seconds(col("fetched_at").cast("timestamp"))
    fetch_date = date_from_unix_date(
        floor(fetch_seconds / _SECONDS_PER_DAY).cast("int")
    )
    keyed_captures = captures.select(
        struct("*").alias("row"), struct("url", fetch_date.alias("day")).alias("visit")
    )
    entry_lookup = Lookup(
        _join_entries_as_of(keyed_captures.select("visit"), entries), selective=True
    )
    row = col("row")
    for name in ("target", "action", "valid_from", "valid_to"):
        row = row.withField(name, col("entry")[name])
    row = row.withField("kept", ~col("entry.action").eqNullSafe("block"))
    return (
        entry_lookup.attach(keyed_captures, col("visit"))
        .select(row.alias("row"))
        .select("row.*")
    )


@staged
def _join_entries_as_of(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """As-of join visits to entries, collecting each target's intervals into one row to avoid fan-out."""
    intervals = collect_list(struct("action", "valid_from", "valid_to")).alias(
        "intervals"
    )
    interval_lookup = Lookup(
        build_validity_intervals(entries)
        .groupBy(col("target").alias(KEY))
        .agg(intervals),
        selective=True,
        depth=F.max(size(split(KEY, "[./]"))),
    )
    targets = _candidate_targets(
        col("visit.url"), interval_lookup.figures["depth"] or 1
    )
    fetch_date = col("visit.day")
    started_intervals = F.filter("intervals", lambda x: x.valid_from <= fetch_date)
    valid_intervals = F.filter(
        started_intervals, lambda x: isnull(x.valid_to) | (fetch_date < x.valid_to)
    )
    entry = struct("target", "action", "valid_from", "valid_to")
    visit_targets = visits.select("visit", explode(targets).alias("target"))
    return (
        interval_lookup.attach(visit_targets, col("target"), "inner")
        .select("visit", "target", inline(valid_intervals))
        .groupBy(col("visit").alias(KEY))
        .agg(max_by(entry, length("target")).alias("entry"))
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    host = regexp_replace(
        lower(regexp_extract(url, _URL_PATTERN, 1)), r"^www\.|\.$", ""
    )
    return host, array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _candidate_targets(url: Column, max_depth: int) -> Column:
    """Return a URL's domain suffixes and path prefixes; no listed target exceeds ``max_depth`` parts."""
    host, segments = _split_url(url)

    def get_domain_suffix(_: Column, level: Column) -> Column:
        return call_function("substring_index", host, lit("."), -level - 1)

    def get_path_prefix(_: Column, level: Column) -> Column:
        return concat_ws("/", host, F.slice(segments, 1, level + 1))

    labels = F.slice(split(host, r"\."), 1, max_depth)
    return concat(
        transform(labels, get_domain_suffix),
        transform(F.slice(segments, 1, max_depth), get_path_prefix),
    )
