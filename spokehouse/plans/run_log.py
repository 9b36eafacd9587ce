"""Persistent log of a run's completed tasks, used to skip them on restart."""

import json
import logging
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from spokehouse.filesystem import Folder
from spokehouse.session import temporary_checkpoints
from spokehouse.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed task and the delay between attempts."""

    retries: int = 2
    delay: timedelta = timedelta(minutes=5)


RETRY_AT_ONCE = RetryPolicy(delay=timedelta(0))


class TaskFailed(RuntimeError):
    """Raised when a task exhausts its retries. Rerun with the same run id to resume from it."""


def announce(task: str) -> None:
    log.info("Starting %s", task)


class RunLog:
    """Records each completed task as a JSON file under ``<warehouse>/runs/<run id>``.

    When a task exhausts its retries, its exception type is recorded in the ``failed`` subdirectory.
    ``on_attempt`` is called with the task name before each attempt. If it raises, that attempt
    fails.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str,
        retry: RetryPolicy = RetryPolicy(),
        on_attempt: Callable[[str], None] = announce,
    ):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
            raise ValueError(f"Not a usable run id: {run_id!r}")
        self.run_id = run_id
        self.spark = warehouse.spark
        self._retry = retry
        self._on_attempt = on_attempt
        self.folder = Folder(warehouse.spark, f"{warehouse.root}/runs/{run_id}")

    def finished(self, task: str) -> bool:
        return self.folder.exists(f"{task}.json")

    def record(self, task: str, n_rows: int | None = None) -> None:
        entry = {"run_id": self.run_id, "task": task, "n_rows": n_rows}
        self.folder.write_text(f"{task}.json", json.dumps(entry))

    def once(self, task: str, action: Callable[[], int]) -> int:
        """Run ``action`` unless ``task`` already completed in this run; return its row count."""
        if not self.finished(task):
            self.record(task, self._with_retries(task, action))
        return json.loads(self.folder.read_text(f"{task}.json"))["n_rows"]

    def _with_retries(self, task: str, action: Callable[[], int]) -> int:
        for retries_left in range(self._retry.retries, -1, -1):
            try:
                self._on_attempt(task)
                with temporary_checkpoints(self.spark):
                    return action()
            except Exception as exc:
                if not retries_left:
                    entry = {
                        "run_id": self.run_id,
                        "task": task,
                        "error": type(exc).__name__,
                    }
                    self.folder.write_text(
                        f"failed/{uuid.uuid4().hex}.json", json.dumps(entry)
                    )
                    raise TaskFailed(
                        f"Task {task} of run {self.run_id} failed"
                    ) from exc
                log.warning(
                    "Task %s failed with %s; trying again", task, type(exc).__name__
                )
                time.sleep(self._retry.delay.total_seconds())
