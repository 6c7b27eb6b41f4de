"""Column expressions for '/'-separated file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leaves headroom below the 255-byte filesystem limit on file names.
MAX_NAME_LENGTH = 200


def is_unsafe_path(path: Column | str) -> Column:
    """Checks for empty, '.' or '..' segments, which could escape the run's directory or alias another file."""
    return F.concat(F.lit("/"), path, F.lit("/")).rlike(r"/\.{0,2}/")


def join_path(root: Column | str, *segments: Column | str) -> Column:
    """Strips trailing slashes from `root` and joins `segments` to it with '/'. Returns null if any part is null."""
    parts = [part for segment in segments for part in (F.lit("/"), segment)]
    return F.concat(F.rtrim(root, F.lit("/")), *parts)


def segment_count(path: Column | str) -> Column:
    """Returns the number of path segments, which is 1 for a top-level file."""
    return F.size(F.split(path, "/"))


def leading_segments(path: Column | str, count: Column | int) -> Column:
    """Returns the first `count` path segments, or an empty string if `count` is 0."""
    return F.call_function("substring_index", path, F.lit("/"), F.lit(count))


def parent_directory(path: Column | str) -> Column:
    """Returns the parent directory, or an empty string for a top-level file."""
    return leading_segments(path, segment_count(path) - 1)


def escape_name(name: Column | str) -> Column:
    """Escapes any string as a safe relative path: URL-encoded, '%'-prefixed and split into directories if too long."""
    return F.concat(
        F.lit("%"),
        F.regexp_replace(F.url_encode(name), f"(.{{{MAX_NAME_LENGTH}}})(?=.)", "$1=/%"),
    )


def unescape_name(path: Column) -> Column:
    """Reverses `escape_name`. Paths without the '%' prefix are returned unchanged."""
    return F.when(
        path.startswith("%"), F.url_decode(F.regexp_replace(path, "^%|=/%", ""))
    ).otherwise(path)


def is_path_safe_name(name: Column) -> Column:
    """Checks whether `name` can be used as a relative path without escaping."""
    return (
        name.rlike(r"\A[\p{L}\p{N}_. /-]+\z")
        & (F.octet_length(name) <= MAX_NAME_LENGTH)
        & ~is_unsafe_path(name)
    )
