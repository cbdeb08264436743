"""Run every query on recorded, edge-case and empty data and compare it to its SQL spec, if any."""

from __future__ import annotations

import pytest

from tests.odd_capture import write_capture
from tests.support import assert_matches_spec, get_capture_dir, collect
from tickloom.queries import QUERIES
from tickloom.specifications import has_specification

EXPECTED_ROWS_FOR_EMPTY_INPUT = {"approx_distinct_ticks": [("ALL", 0, 0, 0)]}


@pytest.fixture(scope="module")
def folders(odd_capture, tmp_path_factory):
    empty_capture = write_capture(tmp_path_factory.mktemp("empty_capture"), {})
    return {
        "recorded": get_capture_dir("sf0.01"),
        "odd": odd_capture,
        "empty": empty_capture,
    }


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("capture", ["recorded", "odd", "empty"])
def test_query(side_by_side, folders, capture, name):
    def check(spark, capture: str, name: str) -> None:
        result_df = QUERIES[name](spark, folders[capture])
        if has_specification(name):
            assert_matches_spec(result_df, name, folders[capture])
        elif capture == "empty":
            assert collect(result_df) == EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, [])
        else:
            assert collect(result_df)

    side_by_side(check)
