"""Shared fixtures and Hypothesis settings for the corpus operator tests."""

import pytest
from hypothesis import HealthCheck, settings

from poolflow.llm import lookup

settings.register_profile(
    "corpus",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("corpus")


@pytest.fixture
def nothing_is_broadcast(set_conf, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcasts to exercise the code paths used for large intermediate tables."""
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
