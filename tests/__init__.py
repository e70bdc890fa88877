"""Library tests. All people, addresses and keys in the test data are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.compare")
