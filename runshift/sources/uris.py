"""Resolve a URI to the matching store implementation."""

from __future__ import annotations

from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from runshift.sources.base import Store, StoreError
from runshift.sources.documents import DocumentStore, is_document_store
from runshift.sources.folder import FolderStore
from runshift.sources.http import ServerClient
from runshift.sources.key_tree import KeyTreeStore, is_key_tree
from runshift.sources.server import ServerStore
from runshift.sources.server_database import ServerDatabase, has_server_tables
from runshift.sources.sql import SQL_SCHEMES, SqlStore, jdbc_connection

FILE_SCHEMES = ("", "file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")
LAYOUT_PREFIXES = {"tree:": KeyTreeStore, "json:": DocumentStore, "": FolderStore}
SERVER_DATABASE_PREFIX = "native:"
_SERVER_OPTIONS = ("token", "files_scheme", "files_url")


def open_store(
    spark: SparkSession, uri: str, *, create: bool = False, **options: Any
) -> Store:
    """Open the store at `uri`, which is one of:

    * a directory of Parquet tables, on any filesystem: `/data/store`, `s3a://bucket/store`
    * a directory prefixed with `tree:` for a tree of key files, or with `json:` for JSON Lines
    * a database: `postgresql://...`, `mysql://...`, `sqlite:///...` or any `jdbc:` URL
    * a database prefixed with `native:`, if it uses a tracking server's native schema
    * the base URL of a server's REST API: `https://...`

    The layout of an existing store is auto-detected, so a prefix is only required when creating a new one.

    Args:
        create: Whether to allow creating the store if it does not exist.
        options: Passed to the store class. For a server, `ServerClient` options are also accepted.

    Raises:
        StoreError: If the URI is empty or unsupported, or its directory is missing or has unexpected contents.
    """
    if uri.startswith(SERVER_DATABASE_PREFIX):
        return ServerDatabase(
            spark,
            **_build_jdbc_options(uri.removeprefix(SERVER_DATABASE_PREFIX), options),
        )
    if _parse_scheme(uri) in ("http", "https"):
        client_options = {
            name: options.pop(name) for name in _SERVER_OPTIONS if name in options
        }
        return ServerStore(
            spark, ServerClient(uri.rstrip("/"), **client_options), **options
        )
    if _parse_scheme(uri) in ("jdbc", *SQL_SCHEMES):
        jdbc_options = _build_jdbc_options(uri, options)
        if "layout" not in jdbc_options and has_server_tables(
            spark, jdbc_options["url"], jdbc_options.get("properties")
        ):
            return ServerDatabase(spark, **jdbc_options)
        return SqlStore(spark, create=create, **jdbc_options)
    prefix = next(prefix for prefix in LAYOUT_PREFIXES if uri.startswith(prefix))
    path = uri.removeprefix(prefix)
    if not path or urlsplit(path).scheme not in FILE_SCHEMES:
        raise StoreError(
            f"Unsupported kind of store: {urlsplit(path).scheme or 'an empty URI'}"
        )
    if prefix != "tree:" and is_key_tree(spark, path):
        if prefix:
            raise StoreError(
                f"The folder {path} holds something else: a tree of key files, which opens as tree:{path}"
            )
        prefix = "tree:"
    elif not prefix and is_document_store(spark, path):
        prefix = "json:"
    return LAYOUT_PREFIXES[prefix](spark, path, create=create, **options)


def _parse_scheme(uri: str) -> str:
    return urlsplit(uri).scheme.partition("+")[0]


def _build_jdbc_options(uri: str, options: dict[str, Any]) -> dict[str, Any]:
    """Return `options` with the JDBC `url` added and any credentials in the URI moved to `properties`."""
    if _parse_scheme(uri) == "jdbc":
        return options | {"url": uri}
    if _parse_scheme(uri) not in SQL_SCHEMES:
        raise StoreError(
            f"Unsupported kind of database: {_parse_scheme(uri) or 'a URI without a scheme'}"
        )
    url, credentials = jdbc_connection(uri)
    return options | {
        "url": url,
        "properties": credentials | dict(options.get("properties", {})),
    }
