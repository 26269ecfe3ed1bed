"""Lease-based locking that allows one writer per directory across processes.

Each writer creates its own lease file and then checks for others. If two start concurrently, at
least one detects the other, so no atomic file operation is needed. A heartbeat renews the lease
while the writer is running; a killed writer's lease expires after ``LEASE_SECONDS``.
"""

import threading
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from highstreet.sources.files import list_entries, resolve_hadoop_path

LEASE_SECONDS = 120

_RENEWALS_PER_LEASE = 8


class FolderBusyError(RuntimeError):
    """Raised when another run holds a lease on the directory."""


@contextmanager
def sole_writer(spark: SparkSession, folder: str) -> Iterator[None]:
    """Lock ``folder`` for a ``with`` block, or raise :class:`FolderBusyError` on entry."""
    lease_dir = f"{folder}/_leases"
    lease_id = uuid.uuid4().hex
    fs, lease_path = resolve_hadoop_path(spark, f"{lease_dir}/{lease_id}")
    stop_event = threading.Event()

    def run_heartbeat() -> None:
        while not stop_event.wait(LEASE_SECONDS / _RENEWALS_PER_LEASE):
            fs.create(lease_path).close()

    fs.create(lease_path).close()
    try:
        leases = list_entries(spark, lease_dir)
        expiry_cutoff_ms = (
            leases.pop(lease_id).getModificationTime() - 1000 * LEASE_SECONDS
        )
        if any(
            lease.getModificationTime() > expiry_cutoff_ms for lease in leases.values()
        ):
            raise FolderBusyError(f"another run is writing to {folder}")
        with ThreadPoolExecutor(1) as pool:
            heartbeat_future = pool.submit(run_heartbeat)
            try:
                yield
            finally:
                stop_event.set()
        heartbeat_future.result()
    finally:
        fs.delete(lease_path, False)
