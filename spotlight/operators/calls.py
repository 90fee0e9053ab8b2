"""Calls to an outside service, one per request, paced and logged on shared storage.

A call costs money and time, so none that succeeded is ever repeated: each reply is written to
the log by the task that got it, as a file of its own named by the request's content. Tasks look
there before they call. A stopped or failed run therefore goes on where it was, and a request
whose content changed is a new one.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL = "request_id string, attempt int, ok boolean, reply string, error string"

#: Longest pause before a failed call is repeated, in seconds.
LONGEST_PAUSE = 30.0


def is_json_list(reply: str | None) -> bool:
    """True for a reply that is a JSON list, or text around one."""
    text = (reply or "").strip()
    for part in (text, text[text.find("[") : text.rfind("]") + 1]):
        try:
            return isinstance(json.loads(part), list)
        except ValueError:
            continue
    return False


class CallLog:
    """The files of a log folder: one for each call, complete once it has its name."""

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)

    def _path(self, request_id: str, attempt: int) -> str:
        return f"{self.root}/{request_id}-{attempt:03d}.json"

    def calls(self, request_id: str, attempts: int) -> list[dict]:
        """The calls made so far for a request, in order."""
        files = self.store.get_file_info([self._path(request_id, k) for k in range(1, attempts + 1)])
        made = []
        for file in files:
            if file.type == fs.FileType.File:
                with self.store.open_input_file(file.path) as source:
                    made.append(json.loads(source.read()))
        return made

    def add(self, call: dict) -> None:
        path = self._path(call["request_id"], call["attempt"])
        folder, name = path.rsplit("/", 1)
        with self.store.open_output_stream(f"{folder}/_{name}") as sink:
            sink.write(json.dumps(call).encode())
        self.store.move(f"{folder}/_{name}", path)


class Pace:
    """Lets a call start only when its turn has come."""

    def __init__(self, per_minute: float | None):
        self.gap, self.next = 60 / per_minute if per_minute else 0.0, time.monotonic()

    def wait(self) -> None:
        now = time.monotonic()
        time.sleep(max(0.0, self.next - now))
        self.next = max(self.next, now) + self.gap


def call_with_log(
    requests: DataFrame,
    resolver: Callable[[str, int], str],
    folder: str,
    usable: Callable[[str | None], bool] = is_json_list,
    attempts: int = 6,
    per_minute: float | None = None,
    tasks: int = 8,
    pause: float = 1.0,
) -> DataFrame:
    """Ask ``resolver`` for every distinct ``request`` text until a reply is ``usable``.

    ``resolver(request, attempt)`` returns a reply or raises an error; an error may name its own
    pause in seconds as ``retry_after``. Otherwise pauses double from ``pause`` on. ``per_minute``
    bounds the calls of all ``tasks`` together. A request that fails waits for the others of its
    batch of rows before its next attempt, ``attempts`` at most.

    The calls are made before this returns. Returns request_id, attempts (calls made) and reply
    (null if none was usable) of every request, read from the log below ``folder``.
    """
    spark = requests.sparkSession
    CallLog(folder).store.create_dir(CallLog(folder).root, recursive=True)
    asked = requests.where(F.col("request").isNotNull()).select(F.sha2("request", 256).alias("request_id"), "request").dropDuplicates(["request_id"])

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log, pace, made = CallLog(folder), Pace(per_minute and per_minute / tasks), 0
        for batch in batches:
            todo = []
            for request_id, request in zip(*(column.to_pylist() for column in batch.columns)):
                before = log.calls(request_id, attempts)
                if not any(c["ok"] for c in before):
                    todo.append((request_id, request, len(before) + 1))
            while todo:
                again, longest = [], 0.0
                for request_id, request, attempt in todo:
                    if attempt > attempts:
                        continue
                    pace.wait()
                    reply = error = None
                    wait = min(LONGEST_PAUSE, pause * 2 ** (attempt - 1))
                    try:
                        reply = resolver(request, attempt)
                    except Exception as failure:  # whatever the caller's service raises is a failed attempt
                        error, wait = f"{type(failure).__name__}: {failure}", getattr(failure, "retry_after", None) or wait
                    ok = error is None and usable(reply)
                    log.add({"request_id": request_id, "attempt": attempt, "ok": ok, "reply": reply, "error": error})
                    made += 1
                    if not ok:
                        again.append((request_id, request, attempt + 1))
                        longest = max(longest, wait)
                todo = [t for t in again if t[2] <= attempts]
                if todo:
                    time.sleep(longest)
        yield pa.RecordBatch.from_pydict({"made": pa.array([made], pa.int64())})

    asked.repartition(tasks, "request_id").mapInArrow(call, "made long").agg(F.sum("made")).collect()
    log = spark.read.schema(CALL).json(folder)
    return (
        log.join(asked.select("request_id"), "request_id", "left_semi")
        .groupBy("request_id")
        .agg(F.max("attempt").alias("attempts"), F.min_by(F.when(F.col("ok"), F.col("reply")), F.when(F.col("ok"), F.col("attempt"))).alias("reply"))
    )
