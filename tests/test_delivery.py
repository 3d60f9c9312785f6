"""Delivery of index payloads through injected transports: headers,
rotation, retries, failures and empty input."""

import os
import tempfile

import pytest
from revcell.plans import index, steps, store


class _Flaky:
    """Made-up loader for the test: fails every first attempt of a batch."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, headers, body):
        mark = os.path.join(self.folder, f"{url.replace('/', '_').replace(':', '_')}-{headers['X-Batch']}")
        if not os.path.exists(mark):
            open(mark, "w").close()
            return 503
        return 200


class _Down:
    def __call__(self, url, headers, body):
        return 500


class _BreaksHalfWay:
    """Made-up loader for the test: logs accepted batches, and refuses one of
    them while a file says so."""

    def __init__(self, folder, refused):
        self.folder, self.refused = folder, refused

    def __call__(self, url, headers, body):
        batch = headers["X-Batch"]
        if batch == self.refused and os.path.exists(os.path.join(self.folder, "broken")):
            return 503
        with open(os.path.join(self.folder, "accepted"), "a") as f:
            f.write(f"{batch}\n")
        return 200


def _lines_of(folder):
    with open(os.path.join(folder, "accepted")) as f:
        return f.read().split()


class _Recorder:
    """Made-up loader for the test: appends the size of every body to a file per endpoint."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, headers, body):
        with open(os.path.join(self.folder, url.split("/")[-1]), "a") as f:
            f.write(f"{len(body)}\n")
        return 200


class _CellLog:
    """Made-up external store for the test: one line per cell."""

    def __init__(self, folder):
        self.file = open(os.path.join(folder, os.urandom(8).hex()), "w")

    def put(self, row_key, family, cells):
        for _, version, _ in cells:
            self.file.write(f"{family} {version}\n")

    def flush(self):
        self.file.flush()

    def close(self):
        self.file.close()


def _lines(folder):
    found = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            found += f.read().splitlines()
    return found


def _exchanges(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_the_width_filter_drops_keys(spark, sf0001, monkeypatch):
    kept = steps.canonical_width_keys(spark, sf0001).count()
    monkeypatch.setattr(steps, "filter_key_width", lambda rows, *_: rows)
    assert steps.canonical_width_keys(spark, sf0001).count() > kept
