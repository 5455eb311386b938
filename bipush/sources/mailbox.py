"""File-based RPC from a Python data source to the driver that registered it.

Spark plans and commits Python data sources in worker processes that have no session. They cannot
read the current settings or start a job, so they delegate to the driver. Each request and response
is a small file in the shared folder; row data is never sent this way.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from bipush.errors import PublishError
from bipush.storage import Folder, ScratchFolder

_CALL, _ANSWER = "call", "answer"
_MIN_POLL_SECONDS = 0.01
_MAX_POLL_SECONDS = 1.0


@dataclass(frozen=True)
class Mailbox:
    folder: Folder

    def call(self, method: str, **kwargs: object) -> Any:
        """Invoke a handler method on the driver and return the result."""
        with ScratchFolder(self.folder, method) as call_dir:
            call_dir.write(_CALL, json.dumps([method, kwargs]).encode())
            content = next(
                filter(None, (call_dir.read(_ANSWER) for _ in _poll_with_backoff()))
            )
        result, error = json.loads(content)
        if error is not None:
            raise PublishError(error)
        return result

    def attend(self, handler: object, should_continue: Callable[[], bool]) -> None:
        """Serve calls in the background, one thread per call, while ``should_continue()`` is true."""

        def poll_for_calls() -> None:
            dispatched, backoff = set(), _poll_with_backoff()
            while threading.main_thread().is_alive() and should_continue():
                next(backoff)
                # If a folder is temporarily unreadable or being deleted, retry on the next poll.
                with suppress(OSError):
                    call_dirs = {
                        self.folder / entry.base_name for entry in self.folder.entries()
                    }
                    dispatched &= call_dirs
                    for call_dir in call_dirs - dispatched:
                        if request := call_dir.read(_CALL):
                            dispatched, backoff = (
                                dispatched | {call_dir},
                                _poll_with_backoff(),
                            )
                            threading.Thread(
                                target=_answer, args=(handler, call_dir, request)
                            ).start()

        threading.Thread(target=poll_for_calls, name="bipush-format").start()


def _answer(handler: object, call_dir: Folder, content: bytes) -> None:
    method, kwargs = json.loads(content)
    try:
        response = [getattr(handler, method)(**kwargs), None]
    except Exception as error:
        response = [None, str(error)]
    call_dir.write(_ANSWER, json.dumps(response).encode())


def _poll_with_backoff() -> Iterator[None]:
    """Sleep for 5% of the elapsed time per iteration, clamped to the poll interval limits."""
    start_time = time.monotonic()
    while True:
        delay = (time.monotonic() - start_time) / 20
        yield time.sleep(min(max(delay, _MIN_POLL_SECONDS), _MAX_POLL_SECONDS))
