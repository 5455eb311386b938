"""Service connection and write configuration."""

from __future__ import annotations

import os
import re
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from bipush.errors import OptionError
from bipush.service import protocol
from bipush.service.auth import Credentials, TokenSource
from bipush.service.client import Client, RetryPolicy
from bipush.service.journal import Journal, new_id
from bipush.service.offline import OfflineTransport
from bipush.storage import Folder, new_temp_folder

SETTINGS_PREFIX = "spark.bipush."
ENVIRONMENT_PREFIX = "BIPUSH_"

_COUNT_SETTINGS = ("batch_size", "max_partitions", "timeout")
_MAX_COUNT = 2**31 - 1


@dataclass(frozen=True)
class Service:
    """Configuration a task needs to call the service. Holds no connection, so it is picklable."""

    transport: protocol.Transport
    credentials: Credentials
    journal: Journal | None = None
    batch_size: int = protocol.MAX_ROWS_PER_REQUEST
    max_partitions: int = protocol.MAX_CONCURRENT_REQUESTS
    timeout: int = protocol.DEFAULT_TIMEOUT_SECONDS
    time_zone: str = "UTC"
    retries: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        for name in _COUNT_SETTINGS:
            object.__setattr__(
                self, name, parse_positive_int(name, getattr(self, name))
            )
        try:
            ZoneInfo(self.time_zone)
        except (KeyError, ValueError, OSError):
            raise OptionError(
                f"'time_zone' must be an IANA name: {self.time_zone!r}"
            ) from None

    @classmethod
    def from_session(
        cls, spark: SparkSession, tokens: TokenSource | None = None
    ) -> Service:
        """The hosted service that the ``spark.bipush.*`` settings describe.

        Without ``tokens``, the settings must also hold an account to sign in with.
        """
        # Import lazily: the HTTP library would increase every Python task's startup time by a third.
        from bipush.service.http import HttpTransport, PasswordLogin

        journal_path = get_setting(spark, "journal")
        return cls(
            HttpTransport(_get_required_setting(spark, "uri")),
            Credentials(tokens or PasswordLogin(**_get_account_settings(spark))),
            Journal(Folder.at(spark, journal_path)) if journal_path else None,
            **_get_tuning_settings(spark),
        )

    @classmethod
    def offline(cls, spark: SparkSession) -> Service:
        """Create an empty fake service with a journal. No data sent to it leaves the cluster."""
        folder = new_temp_folder(spark, "offline")
        return cls(
            OfflineTransport(folder / "listings"),
            Credentials(secrets.token_hex),
            Journal(folder / "journal"),
            **_get_tuning_settings(spark),
        )

    def with_settings(self, **overrides: object) -> Service:
        """Return a copy with the given fields overridden. ``None`` values are ignored."""
        return replace(
            self,
            **{key: value for key, value in overrides.items() if value is not None},
        )

    def tuned_by(self, spark: SparkSession) -> Service:
        """Return a copy with the session's current size, timeout and time zone settings applied."""
        return self.with_settings(**_get_tuning_settings(spark))

    @contextmanager
    def connect(self, run_id: int | None = None) -> Iterator[Client]:
        """Open a connection whose requests are journaled under ``run_id``, a new id by default."""
        with self.transport.open(self.timeout) as send:
            yield Client(
                send, self.credentials, self.retries, self.journal, run_id or new_id()
            )


def get_setting(spark: SparkSession, key: str) -> str | None:
    return spark.conf.get(SETTINGS_PREFIX + key, None)


def parse_positive_int(name: str, value: object) -> int:
    """Parse ``value`` as a positive integer. Options and settings are passed as strings."""
    if not re.fullmatch(r"\+?[0-9]+", str(value)) or not 1 <= int(value) <= _MAX_COUNT:
        raise OptionError(
            f"'{name}' must be a whole number from 1 to {_MAX_COUNT}: {value!r}"
        )
    return int(value)


def _get_required_setting(spark: SparkSession, key: str) -> str:
    value = get_setting(spark, key)
    if not value:
        raise OptionError(f"'{SETTINGS_PREFIX}{key}' must be specified")
    return value


def _get_tuning_settings(spark: SparkSession) -> dict[str, str]:
    settings = {key: get_setting(spark, key) for key in (*_COUNT_SETTINGS, "time_zone")}
    return {key: value for key, value in settings.items() if value is not None}


def _get_account_settings(spark: SparkSession) -> dict[str, object]:
    def get_secret(key: str) -> str:
        return os.environ.get(
            ENVIRONMENT_PREFIX + key.upper()
        ) or _get_required_setting(spark, key)

    timeout = get_setting(spark, "timeout") or protocol.DEFAULT_TIMEOUT_SECONDS
    return {
        "token_uri": _get_required_setting(spark, "token.uri"),
        "client_id": get_secret("clientid"),
        "username": get_secret("username"),
        "password": get_secret("password"),
        "resource": get_setting(spark, "token.resource"),
        "timeout": parse_positive_int("timeout", timeout),
    }
