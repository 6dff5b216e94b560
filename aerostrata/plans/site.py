"""Data directory layout for a deployment."""

from __future__ import annotations


class Site:
    """The data directories of one deployment, all under ``root`` unless the ``clean_csv`` path is overridden."""

    def __init__(self, root: str, clean_csv: str | None = None):
        self.calls = f"{root}/calls"
        self.raw = f"{root}/raw"
        self.clean_csv = clean_csv or f"{root}/clean"
        self.exports = f"{root}/exports"
        self.quarantine = f"{root}/quarantine"
        self.warehouse = f"{root}/warehouse"
        self.reports = f"{root}/reports"
        self.sync_state = f"{root}/sync"
        self.streams = f"{root}/streams"
        self.watch = f"{root}/watch"
