"""Early stopping tests on synthetic data: per-round evaluation should be cheap and leave the trees unchanged."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from riskpanel.session import with_settings


def test_with_settings_preserves_runtime_conf(scattered_spark):
    overrides = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    assert (
        with_settings(scattered_spark, overrides).conf.getAll
        == scattered_spark.conf.getAll | overrides
    )
