"""Lease-based distributed locking that requires only a shared folder."""

import logging
import random
import threading
import time
import uuid

from stampwatch.state.folders import Folder

log = logging.getLogger(__name__)

# Lease TTL: how long a killed job blocks other jobs. Clock skew must stay within a third of this.
LEASE_SECONDS = 90.0
RETRY_SECONDS = 0.5


class LeaseLostError(RuntimeError):
    """Raised when a lease was not renewed in time, so another job may have acquired it."""


class Lease:
    """A context manager that blocks until the lease is acquired, then renews it in the background.

    A job writes a claim file and then checks for competing claims. If two jobs race, at least one
    sees the other, removes its own claim and retries. Each file name includes the claim's expiry
    time, so claims left by killed jobs need no cleanup.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._holder = uuid.uuid4().hex
        self._seconds = LEASE_SECONDS
        self._claims: list[Folder] = []
        self._until = 0.0
        self._ended = threading.Event()
        self._renewal = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> "Lease":
        while True:
            self._claim()
            if not self._contested():
                self._renewal.start()
                return self
            self._withdraw()
            while True:
                time.sleep(random.uniform(0, RETRY_SECONDS))
                if not self._contested():
                    break

    def __exit__(self, *_) -> None:
        self._ended.set()
        self._renewal.join()
        self._withdraw()

    def check(self) -> None:
        """Raise `LeaseLostError` if the lease may have expired. Call this before each write."""
        if time.time() > self._until - self._seconds / 3:
            raise LeaseLostError(
                f"the claim in {self._folder.path} was not renewed in time"
            )

    def _claim(self) -> None:
        expires_at = time.time() + self._seconds
        claim = self._folder.fresh(f"{int(expires_at * 1000)}-{self._holder}")
        self._folder.publish(claim.name, b"")
        self._claims.append(claim)
        self._until = expires_at

    def _contested(self) -> bool:
        now_ms = time.time() * 1000
        claims = (name.split("-") for name in self._folder.names())
        return any(
            int(expiry_ms) > now_ms and holder != self._holder
            for expiry_ms, holder, _ in claims
        )

    def _withdraw(self, keep: int = 0) -> None:
        while len(self._claims) > keep:
            self._claims.pop(0).discard()

    def _keep_renewing(self) -> None:
        while not self._ended.wait(self._seconds / 6):
            try:
                self.check()
                self._claim()
                # A concurrent listing may miss the newest claim, so keep the previous one too.
                self._withdraw(keep=2)
            except LeaseLostError:
                return
            except Exception:
                log.exception("could not renew the claim in %s", self._folder.path)
