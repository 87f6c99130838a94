import pytest

from shoalkit.llm import components, kneser_ney, shared_keys, suffix_dedup, tables


@pytest.fixture
def low_limits(monkeypatch):
    """Force large-scale code paths on small inputs: no broadcasts, salted keys, multiple shards and passes."""
    for module, name, value in [
        (tables, "BROADCAST_ROWS", -1),
        (shared_keys, "SHARD_RECORDS", 2000),
        (shared_keys, "HOT_RECORDS", 8),
        (shared_keys, "SCOUTING_RATE", 2),
        (components, "TASK_LINKS", 16),
        (suffix_dedup, "CROWDED_BYTES", 1500),
        (kneser_ney, "SHARD_TRIGRAMS", 700),
        (kneser_ney, "TASK_REQUESTS", 3000),
    ]:
        monkeypatch.setattr(module, name, value)


@pytest.fixture(params=["usual limits", "low limits"])
def any_limits(request):
    if request.param == "low limits":
        request.getfixturevalue("low_limits")
