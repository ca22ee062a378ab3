"""Test data builders and slow but simple reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
