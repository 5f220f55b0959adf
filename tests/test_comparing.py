"""Tests that ``assert_same_rows`` detects differences, since most other tests rely on it."""

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows

EXPECTED = {
    "id": ["a", "b", "b"],
    "value": [1.0, None, 2.0],
    "series": [[1.0], [], [None, 2.0]],
}


def test_ignores_row_order_and_float_noise():
    noisy_table = pa.table(EXPECTED | {"value": [1.0 + 1e-12, None, 2.0]})
    assert_same_rows(noisy_table.take([2, 0, 1]), pa.table(EXPECTED))


@pytest.mark.parametrize(
    "change",
    [
        {"id": ["a", "b", "c"]},
        {"id": ["a", "b", None]},
        {"value": [1.000001, None, 2.0]},
        {"value": [1.0, float("nan"), 2.0]},
        {"value": [1, None, 2]},
        {"series": [[1.0], [], [2.0, None]]},
        {"series": [[], [1.0], [None, 2.0]]},
        {"extra": [1, 2, 3]},
    ],
)
def test_detects_value_and_schema_differences(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(EXPECTED | change), pa.table(EXPECTED))
