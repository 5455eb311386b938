"""HTTP transport and authentication for a hosted service."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

import requests

from bipush.errors import ServiceError
from bipush.service.protocol import (
    DEFAULT_TIMEOUT_SECONDS,
    JSON_MEDIA_TYPE,
    Request,
    Response,
    Send,
)


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to the API at ``uri``, reusing one connection per task.

    Pass ``new_session`` to set up proxies, certificates or adapters.
    """

    uri: str
    new_session: Callable[[], requests.Session] = requests.Session

    @contextmanager
    def open(self, timeout: float) -> Iterator[Send]:
        with self.new_session() as session:
            yield partial(self._send, session, timeout)

    def _send(
        self, session: requests.Session, timeout: float, request: Request
    ) -> Response:
        headers = {"Authorization": f"Bearer {request.token}"}
        if request.body is not None:
            headers["Content-Type"] = f"{JSON_MEDIA_TYPE}; charset=utf-8"
        try:
            # Following a redirect would turn a POST into a GET and report lost rows as accepted.
            response = session.request(
                request.method,
                f"{self.uri.rstrip('/')}/{request.path.removeprefix('/')}",
                data=request.body,
                headers=headers,
                timeout=timeout,
                allow_redirects=False,
            )
        except requests.RequestException as error:
            # Report only the exception type: its message can leak the request headers.
            return Response(None, f"no answer ({type(error).__name__})")
        retry_after = response.headers.get("Retry-After", "")
        return Response(
            status=response.status_code,
            status_text=response.reason or "",
            media_type=response.headers.get("Content-Type"),
            body=response.content.decode("utf-8-sig", errors="replace"),
            retry_after=float(retry_after) if retry_after.isdecimal() else None,
        )


@dataclass(frozen=True)
class PasswordLogin:
    """A token provider that uses the OAuth 2.0 password grant (RFC 6749, section 4.3)."""

    token_uri: str
    client_id: str
    username: str
    password: str = field(repr=False)
    resource: str | None = None
    timeout: float = DEFAULT_TIMEOUT_SECONDS
    new_session: Callable[[], requests.Session] = requests.Session

    def __call__(self) -> str:
        form = {
            "grant_type": "password",
            "client_id": self.client_id,
            "username": self.username,
            "password": self.password,
            "resource": self.resource,
        }
        try:
            with self.new_session() as session:
                response = session.post(
                    self.token_uri,
                    data=form,
                    timeout=self.timeout,
                    allow_redirects=False,
                )
        except requests.RequestException as error:
            raise ServiceError(
                f"sign-in got no answer ({type(error).__name__})"
            ) from None
        try:
            return response.json()["access_token"]
        except (ValueError, LookupError, TypeError):
            status = response.status_code
            raise ServiceError(
                f"sign-in gave no token (status {status})", status
            ) from None
