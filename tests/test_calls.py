"""Paced calls to a resolver, with its log: restarts, retries and odd cases. All cases are made up."""

import json
import os
import time

import pytest

from spotlight.operators.calls import Pace, call_with_log, is_json_list

CASES = "id long, brand_raw string, advertiser_raw string, hint string"


def counted(folder, answer):
    """A resolver that leaves a file for each call, as workers share no memory."""

    def resolver(request, attempt):
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{time.monotonic_ns()}-{os.getpid()}", "w") as file:
            file.write(json.dumps([request, attempt]))
        return answer(json.loads(request), attempt)

    return resolver


def calls_made(folder):
    return sorted(json.loads(open(f"{folder}/{name}").read()) for name in os.listdir(folder)) if os.path.isdir(folder) else []


def test_equal_requests_are_asked_once(spark, tmp_path):
    requests = spark.createDataFrame([("[1]",), ("[1]",), (None,), ("[2]",)], "request string")
    rows = call_with_log(requests, counted(f"{tmp_path}/calls", lambda request, attempt: "[]"), f"file://{tmp_path}/log").collect()
    assert len(rows) == 2 and len(calls_made(f"{tmp_path}/calls")) == 2


def test_pace_and_usable_replies():
    pace, began = Pace(6000), time.monotonic()
    for _ in range(11):
        pace.wait()
    assert 0.1 <= time.monotonic() - began < 1
    assert [is_json_list(r) for r in ("[]", " [1] ", "so: [1], ok", '{"a": [1]}', "none", "", None)] == [True, True, True, False, False, False, False]
