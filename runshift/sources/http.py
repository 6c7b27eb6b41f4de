"""Talking to a tracking server's REST API from inside a task."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Any, BinaryIO
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from runshift.sources.filesystem import CHUNK_BYTES, FileClient

TIMEOUT_SECONDS = 120
RETRY_DELAYS_SECONDS = (0.5, 2, 8, 30)
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class ServerClient:
    """Where a server is and how to sign in. A token goes only to its own server, and not along redirects.

    Attributes:
        api_url: The root of the REST API, under which `experiments/search` and `runs/search` lie.
        token: A bearer token.
        files_scheme: The scheme of the artifact URIs whose files the server holds itself, if it does.
        files_url: Where it serves those files.
        send: Sends one request and returns the response body; by default over the network.
    """

    api_url: str
    token: str | None = field(default=None, repr=False)
    files_scheme: str | None = None
    files_url: str | None = None
    send: Callable[[Request], BinaryIO] = field(
        default=partial(urlopen, timeout=TIMEOUT_SECONDS), repr=False
    )

    def open(
        self, method: str, url: str, body: bytes | Iterable[bytes] | None = None
    ) -> BinaryIO:
        content_type = (
            "application/json"
            if isinstance(body, bytes)
            else "application/octet-stream"
        )
        request = Request(
            url, data=body, method=method, headers={"Content-Type": content_type}
        )
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        return self.send(request)

    def post_once(self, endpoint: str, **payload: Any) -> dict:
        """One call, without the fields that are None."""
        body = json.dumps(
            {name: value for name, value in payload.items() if value is not None}
        )
        with self.open("POST", f"{self.api_url}/{endpoint}", body.encode()) as response:
            return json.load(response)

    def post(self, endpoint: str, **payload: Any) -> dict:
        """A call that is safe to repeat, with retries."""
        return call_with_retries(partial(self.post_once, endpoint, **payload))

    def get(self, endpoint: str, **query: Any) -> dict:
        return self.fetch(f"{self.api_url}/{endpoint}", **query)

    def fetch(self, url: str, **query: Any) -> dict:
        """The JSON at any of the server's URLs, with retries."""

        def fetch_once() -> dict:
            with self.open("GET", f"{url}?{urlencode(query)}") as response:
                return json.load(response)

        return call_with_retries(fetch_once)


class ServerFileClient(FileClient):
    """File access that goes through a server for the files which it holds itself, and directly for all others."""

    def __init__(self, server: ServerClient):
        super().__init__()
        self._server = server

    def children(self, location: str) -> Iterator[tuple[str, int | None]]:
        if (path := self._served_path(location)) is None:
            return super().children(location)
        listed = self._server.fetch(self._server.files_url, path=path.rstrip("/")).get(
            "files", []
        )
        return (
            (
                entry["path"],
                None if entry.get("is_dir") else int(entry.get("file_size", 0)),
            )
            for entry in listed
        )

    def size(self, location: str) -> int | None:
        return super().size(location) if self._served_path(location) is None else None

    def check_room(self, location: str) -> None:
        if self._served_path(location) is None:
            super().check_room(location)

    def chunks(self, location: str) -> Iterator[bytes]:
        if (path := self._served_path(location)) is None:
            yield from super().chunks(location)
            return
        with call_with_retries(
            partial(self._server.open, "GET", self._url(path))
        ) as response:
            yield from iter(partial(response.read, CHUNK_BYTES), b"")
            if getattr(response, "length", None):
                raise ConnectionError(f"The download of {path} broke off")

    def publish(self, staged: str, location: str) -> None:
        if (path := self._served_path(location)) is None:
            super().publish(staged, location)
        else:
            call_with_retries(
                lambda: self._server.open(
                    "PUT", self._url(path), self.chunks(staged)
                ).close()
            )

    def _served_path(self, location: str) -> str | None:
        scheme, _, rest = location.partition(":")
        if scheme != self._server.files_scheme:
            return None
        return rest[2:].partition("/")[2] if rest.startswith("//") else rest.lstrip("/")

    def _url(self, path: str) -> str:
        return f"{self._server.files_url}/{quote(path)}"


def paginate(
    call: Callable[..., dict], endpoint: str, **arguments: Any
) -> Iterator[dict]:
    """Every page of an answer, where `call` is a server's `get` or `post`."""
    page = call(endpoint, **arguments)
    yield page
    while token := page.get("next_page_token"):
        page = call(endpoint, **arguments, page_token=token)
        yield page


def call_with_retries(call: Callable[[], Any]) -> Any:
    """Repeats a call after growing pauses while the server is busy or out of reach. A refusal is raised at once."""
    for delay in RETRY_DELAYS_SECONDS:
        try:
            return call()
        except OSError as error:
            if isinstance(error, HTTPError) and error.code not in RETRYABLE_STATUSES:
                raise
        time.sleep(delay)
    return call()
