"""Test the cache capacity that limits concurrent model fits, whose training data must fit in memory together."""

import numpy as np
import pytest

from shelfcast.operators import scaling
from shelfcast.sources.sinks import write_parquet
from tests.support import day, make_df

N_ROWS = 400
SINGLE_FIT_MEMORY_BUDGET = 520 * N_ROWS


@pytest.fixture(scope="module")
def features_path(spark, tmp_path_factory):
    signals = np.random.default_rng(1).random(N_ROWS).tolist()
    rows = [
        (day(day_index), 1, 0.0, signal, np.log1p(signal), signal)
        for day_index, signal in enumerate(signals)
    ]
    schema = "date DATE, store_nbr BIGINT, family DOUBLE, sales DOUBLE, sales_log1p DOUBLE, signal DOUBLE"
    path = str(tmp_path_factory.mktemp("fits") / "features")
    write_parquet(make_df(spark, rows, schema), path)
    return path


def test_local_session_cache_capacity_is_fraction_of_heap(spark):
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert max_heap_bytes / 3 < scaling.get_cache_capacity_bytes(spark) < max_heap_bytes
