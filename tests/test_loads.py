"""Load pipelines on file sources: marks, increments, evolution, idempotence and spec rules."""

import datetime as dt
import tempfile

import pytest

from quayside.operators.ledger import INITIAL_MARK, Mark, high_water_mark


def _folder():
    return tempfile.mkdtemp(prefix="quayside-load-")


def test_mark_defaults(spark):
    assert high_water_mark(None) == Mark(INITIAL_MARK, "initial")


def test_mark_hint_gives_the_same_mark(spark, sf_dir):
    bronze = spark.read.parquet(f"{sf_dir}/ledger_bronze.parquet")
    full = high_water_mark(bronze)
    assert high_water_mark(bronze, at_least=full.value - dt.timedelta(days=2)) == full
    # A hint above every value (the target was replaced since) falls back to the whole table.
    assert high_water_mark(bronze, at_least=full.value + dt.timedelta(days=365)) == full
