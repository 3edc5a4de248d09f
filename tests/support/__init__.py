"""Shared test data builders, brute-force reference implementations and assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.brute_force", "tests.support.comparison")
