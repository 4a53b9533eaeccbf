"""These tests stub the API with a dictionary of fake responses and a dummy token."""

from __future__ import annotations

import io
import json
import time
import urllib.error
from email.utils import formatdate

import pytest

from docketmill.jobs import load
from docketmill.sources.api import Response
from docketmill.sources.lookups import read_slug_list
from tests.helpers import cases, day, listed, table

DECEMBER = ("2015-12-15", "2015-12-31")
JANUARY = ("2016-01-01", "2016-01-31")
WINTER_DATE_RANGE = (day("2015-12-15"), day("2016-02-01"))


def make_page_response(*results, next_url=None) -> Response:
    return Response(200, json.dumps({"next": next_url, "results": results}))


def test_retry_after_handles_http_dates_and_invalid_values():
    retry_date = formatdate(time.time() + 60, usegmt=True)
    assert Response(503, retry_after=retry_date).requested_wait() == pytest.approx(
        60, abs=5
    )
    assert Response(503, retry_after="soon").requested_wait() == 0
