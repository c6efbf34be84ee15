from __future__ import annotations

import pytest

from tests.llm.samples import without_broadcasts


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: once with broadcast joins enabled, and once with them disabled to force shuffle joins."""
    if request.param == "broadcast":
        yield
    else:
        with without_broadcasts(spark):
            yield
