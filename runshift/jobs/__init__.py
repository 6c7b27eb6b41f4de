"""Ready-made jobs over a migration dump (see `runshift.sources.dump`).

Each takes a session and the dump's folder, and returns its report as a DataFrame. A job that writes takes an
`output_dir`, by default a new folder in shared storage; the dump itself is never changed. The statements in `sql/` say
in plain SQL what the jobs return, and the tests hold the two against each other.
"""

__all__ = [
    "migrate",
    "steps",
    "browse",
    "reports",
    "intake",
    "audit",
    "repair",
    "lineage",
    "sizing",
    "predictions",
]
