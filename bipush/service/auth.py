"""Access token caching and refresh."""

from __future__ import annotations

import time
from collections.abc import Callable

TokenSource = Callable[[], str]


class Credentials:
    """Caches the access token from ``source``, which returns a fresh token on every call.

    The token is serialized to the writers along with its source, so a write authenticates once
    and each writer can still refresh the token independently when it expires.
    """

    def __init__(self, source: TokenSource, max_age_seconds: float = 1800):
        self._source = source
        self._max_age_seconds = max_age_seconds
        self._token: str | None = None
        self.issued_at = 0.0

    def token(self) -> str:
        if self._token is None or time.time() - self.issued_at > self._max_age_seconds:
            self._token, self.issued_at = self._source(), time.time()
        return self._token

    def forget(self) -> None:
        """Invalidate the cached token so that the next use fetches a new one."""
        self._token = None
