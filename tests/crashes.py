"""Commit hooks and fault injection for crash recovery tests."""

from reeltally.sources.warehouse import Warehouse
from tests.support import reopen_warehouse


class SimulatedCrash(BaseException):
    """Simulates process termination by bypassing ``except Exception`` handlers."""


def install_commit_hooks(monkeypatch, hook):
    """Call ``hook(warehouse, step, committed)`` immediately before and after every commit."""
    original_commit = Warehouse.commit

    def commit_with_hooks(warehouse, step, draft):
        hook(warehouse, step, False)
        original_commit(warehouse, step, draft)
        hook(warehouse, step, True)

    monkeypatch.setattr(Warehouse, "commit", commit_with_hooks)


def run_with_injected_crashes(monkeypatch, warehouse, job, steps):
    """Crash ``job`` once before and once after each step's commit, restarting it from storage."""
    pending_crashes = {
        (step, committed) for step in steps for committed in (False, True)
    }

    def inject_crash(_, *crash_point):
        if crash_point in pending_crashes:
            pending_crashes.remove(crash_point)
            raise SimulatedCrash

    install_commit_hooks(monkeypatch, inject_crash)
    while True:
        try:
            job(reopen_warehouse(warehouse))
        except SimulatedCrash:
            continue
        assert not pending_crashes
        return reopen_warehouse(warehouse)
