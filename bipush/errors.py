"""Exceptions raised when a write fails."""

from __future__ import annotations


class PublishError(Exception):
    """Base class of every error this library raises."""


class OptionError(PublishError, ValueError):
    """An option or setting is missing or invalid."""


class SchemaError(PublishError):
    """A DataFrame or record type cannot be mapped to a dashboard table schema."""


class TargetError(PublishError):
    """The group, dataset or table is not in the state that the write requires."""


class ServiceError(PublishError):
    """The service rejected a request, or did not respond (``status`` is then ``None``)."""

    def __init__(self, message: str, status: int | None = None):
        super().__init__(message)
        self.status = status

    @property
    def transient(self) -> bool:
        """Whether the failure is server-side (5xx or no response), so a retry may succeed."""
        return self.status is None or self.status >= 500
