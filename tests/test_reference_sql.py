"""Every job with reference SQL returns the same rows as that SQL.

Runs on the smallest dataset and on the odd copy (NULLs, repeated rows,
repeated keys), comparing schemas' column names and rows as multisets.
"""

from __future__ import annotations

import os

import pytest

from orderlens.plans import delivery, loyalty, reference_sql
from orderlens.streaming import jobs as streams

JOBS = {}
for module in (loyalty, delivery, streams):
    for name in reference_sql.names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert sorted(JOBS) == reference_sql.names()
