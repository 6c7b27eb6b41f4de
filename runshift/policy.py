"""Migration rules (`Policy`) and batch identity (`Batch`)."""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from runshift.model import Tables

# Tags under the store's reserved prefix. The three STORE_TAGS are only meaningful in the store that wrote them.
RESERVED_PREFIX = "sys."
PARENT_TAG = "sys.parentRunId"
USER_TAG = "sys.user"
RUN_URL_TAG = "sys.workspace.runURL"
RUN_NAME_TAG = "sys.runName"
STORE_TAGS = (PARENT_TAG, USER_TAG, RUN_URL_TAG)
# Tags used to detect a store's reserved prefix.
MARKER_TAGS = (PARENT_TAG, RUN_NAME_TAG)


@dataclass(frozen=True)
class Policy:
    """Rules that control what is copied and which errors fail a run.

    Attributes:
        dropped_tags: Tag keys to exclude, matched exactly.
        keep_start_time: Whether to preserve the source run's start time instead of using the migration time.
        tolerate_file_errors: Whether a run whose files cannot be copied is still migrated, without any of its files.
        keep_history: Whether to preserve every metric point, the start and end times and the lifecycle stage exactly.
        relink_parents: Whether to point `parent_tag` at the parent's copy, if the same batch copies the parent.
        parent_tag: The tag that identifies a run's parent.
        reserved_prefix: The prefix of the store's system tags, as set by `with_reserved_prefix`. If unset, migration
            and verification infer it from the source.
        presume_prefix: Whether to fall back to the default prefix when none is detected. If False, such a store is
            treated as having no reserved tags to drop.
    """

    dropped_tags: tuple[str, ...] = STORE_TAGS
    keep_start_time: bool = True
    tolerate_file_errors: bool = True
    keep_history: bool = False
    relink_parents: bool = False
    parent_tag: str = PARENT_TAG
    reserved_prefix: str | None = None
    presume_prefix: bool = True

    @property
    def uncopied_tags(self) -> tuple[str, ...]:
        """The tags that are not copied verbatim: the dropped tags, plus the parent tag if it is relinked."""
        return (
            (*self.dropped_tags, self.parent_tag)
            if self.relink_parents
            else self.dropped_tags
        )

    def tag(self, key: str) -> str:
        """Return a reserved tag key with the default prefix replaced by the store's prefix."""
        return _replace_prefix(
            key, RESERVED_PREFIX, self.reserved_prefix or RESERVED_PREFIX
        )

    def with_reserved_prefix(self, prefix: str) -> Policy:
        """Return a copy of this policy that uses the given reserved tag prefix."""
        rename_tag = partial(
            _replace_prefix, old=self.reserved_prefix or RESERVED_PREFIX, new=prefix
        )
        dropped_tags = tuple(map(rename_tag, self.dropped_tags))
        return replace(
            self,
            dropped_tags=dropped_tags,
            parent_tag=rename_tag(self.parent_tag),
            reserved_prefix=prefix,
        )

    def fitted_to(self, *views: Tables) -> Policy:
        """Return this policy with its configured prefix, or else the first prefix detected in a store's `views`."""
        if prefix := self.reserved_prefix or next(
            filter(None, map(find_reserved_prefix, views)), None
        ):
            return self.with_reserved_prefix(prefix)
        if self.presume_prefix:
            return self
        return replace(
            self,
            dropped_tags=tuple(
                key for key in self.dropped_tags if key not in STORE_TAGS
            ),
        )


def find_reserved_prefix(store: Tables) -> str | None:
    """Return the dot-terminated prefix that the most runs use for their parent or run name tag.

    Ties go to the lexicographically smallest prefix. Runs are counted rather than tags, so duplicate rows, orphaned
    tags and a few imported tags do not distort the result.
    """
    marker_pattern = "|".join(
        marker.removeprefix(RESERVED_PREFIX) for marker in MARKER_TAGS
    )
    prefix = F.regexp_extract("key", rf"(?s)\A(.*\.)(?:{marker_pattern})\z", 1).alias(
        "prefix"
    )
    run_prefixes = (
        store.tags.select("run_id", prefix)
        .where("prefix != ''")
        .join(store.runs, "run_id", "left_semi")
    )
    most_common = (
        run_prefixes.distinct()
        .groupBy("prefix")
        .count()
        .orderBy(F.desc("count"), "prefix")
        .first()
    )
    return most_common.prefix if most_common else None


def _replace_prefix(key: str, old: str, new: str) -> str:
    return new + key.removeprefix(old) if key.startswith(old) else key


TOLERANT = Policy()
STRICT = Policy(
    dropped_tags=(PARENT_TAG,), keep_start_time=False, tolerate_file_errors=False
)
FULL_HISTORY = Policy(keep_history=True)
NESTED = Policy(relink_parents=True)


@dataclass(frozen=True)
class Batch:
    """A single migration from one source store.

    Target IDs are deterministic hashes of the batch ID and the source identifier, so retried tasks and restarted jobs
    produce the same IDs and no table needs a join to an ID mapping. Rerunning a batch resumes it; a new batch copies
    every run again.

    Attributes:
        id: May contain letters, digits, dots, dashes and underscores. Defaults to a new unique ID.
        time_ms: The migration timestamp, used for copies without their own start time. A resumed batch keeps the
            timestamp of its first attempt.
    """

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    time_ms: int = field(default_factory=lambda: time.time_ns() // 1_000_000)

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.id):
            raise ValueError(
                f"A batch id holds only letters, digits, dots, dashes and underscores: {self.id!r}"
            )

    def run_id(self, source_run_id: Column | str) -> Column:
        """Return the target run ID that this batch assigns to a source run."""
        return F.md5(F.concat(F.lit(f"run:{self.id}:"), source_run_id))

    def experiment_id(self, name: Column | str) -> Column:
        """Return the ID that this batch assigns to an experiment missing from the target."""
        return F.md5(F.concat(F.lit(f"experiment:{self.id}:"), name))
