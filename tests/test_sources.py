"""Readers of exports and copies of them."""

from __future__ import annotations

import csv
import random

import pytest

from postlens.plans import posts
from postlens.sources.export import read_export_text
from postlens.session import table_path


def test_staged_export_equals_the_export(spark, sf001):
    staged = posts.stage_post_export(spark, sf001)
    raw = read_export_text(spark, table_path(sf001, "post_export"))
    assert staged.exceptAll(raw).isEmpty() and raw.exceptAll(staged).isEmpty()


def _plain_records(folder, names):
    """The records of all files, one file after the other, as the csv module reads them."""
    for name in names:
        with open(folder / name, newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                yield tuple(row.get(c) or None for c in ("post_id", "media_type", "likes"))
