import pytest

from flightdeck.operators.reports import delay_correlations
from flightdeck.session import checkpoint_root


class _Unset:
    """A session without settings."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return default


def test_jobs_stop_without_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir is not set"):
        checkpoint_root(_Unset)


def test_proportional_delays_correlate_at_one_at_most(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/ontime_monthly.parquet")
    raw = raw.withColumns({c: raw["ARR_DELAY_NEW"] * k for k, c in enumerate(("CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "DEP_DELAY_NEW"), 3)})
    for row in delay_correlations(raw).collect():
        assert all(v is None or -1 <= v <= 1 for v in row if isinstance(v, float))
