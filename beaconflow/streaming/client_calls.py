"""The tracker script's calls from a stream of browser actions in any order.

Spark keeps the actions of each client, the ids it started with and the ids
that identify calls gave it. An action that arrives late may change the ids of
calls after it; those are then posted again, and the last posting of a call
counts. So the outcome doesn't depend on how actions are split into
micro-batches or in which order they come.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from ..functions import web
from ..operators import capture
from .jobs import _run, _write_keyed, read_output

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What is kept of an action to post its call, again if need be.
KEPT = "micros bigint, action string, url string, referrer string, user_agent string, event_type string, properties string, new_user_id string"
#: Numbers that a block of kept actions spans, and groups that clients are dealt to.
BLOCK, GROUPS = 256, 4096
FIELDS = [column.split()[0] for column in KEPT.split(", ")]
POSTED = f"client_id string, seq bigint, {KEPT}, user_id string, session_id string"
CALLS = "client_id string, seq bigint, route string, rejected string, payload map<string,string>, batch_id bigint"


class ClientIds(StatefulProcessor):
    """Gives every action of a client the ids in force at it, and corrects earlier ones.

    Most clients have a few actions alone, and calling Python costs more than
    they do. So Spark hands over the clients of a whole group at once, and each
    client's actions are kept in blocks of neighbouring ``seq``.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clients = handle.getMapState("clients", "client_id string", (
            "first bigint, last bigint, user_id string, session_id string, identified array<struct<seq:bigint,user_id:string>>, blocks array<bigint>"))
        self.blocks = handle.getMapState("blocks", "client_id string, block bigint", f"actions array<struct<seq bigint, {KEPT}>>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = defaultdict(list)
        for frame in rows:
            columns = (frame[c].astype(object).where(frame[c].notna(), None) for c in ("client_id", "seq", "start_user", "start_session", *FIELDS))
            for client, *action in zip(*columns):
                arrived[client].append(action)
        out = [(client, *call) for client, actions in arrived.items() for call in self.calls(client, actions)]
        if out:
            yield pd.DataFrame(out, columns=["client_id", "seq", *FIELDS, "user_id", "session_id"])

    def kept(self, client: str, number: int) -> dict[int, tuple]:
        found = self.blocks.getValue((client, number))
        return {seq: tuple(fields) for seq, *fields in found[0]} if found else {}

    def calls(self, client: str, actions: list) -> Iterator[tuple]:
        """What a client's new actions post, and earlier calls whose ids they change."""
        known = self.clients.getValue((client,))
        first, last, *ids, marks, numbers = known or (None, None, None, None, [], [])
        identified, numbers = {seq: user_id for seq, user_id in marks}, set(numbers)
        blocks: dict[int, dict[int, tuple]] = {}
        changed, new, all_changed = [], {}, False
        for seq, user_id, session_id, *fields in actions:
            if (number := seq // BLOCK) not in blocks:
                blocks[number] = self.kept(client, number) if number in numbers else {}
            if seq in blocks[number]:
                continue  # a copy
            new[seq] = blocks[number][seq] = tuple(fields)
            if first is None or seq < first:
                all_changed = known is not None
                first, ids = seq, [user_id, session_id]
            if fields[FIELDS.index("action")] == "identify":
                identified[seq] = fields[FIELDS.index("new_user_id")]
                changed.append(seq)
        if not new:
            return
        for number in {seq // BLOCK for seq in new}:
            self.blocks.updateValue((client, number), ([(seq, *fields) for seq, fields in blocks[number].items()],))
        marks = sorted(identified.items())
        places = [seq for seq, _ in marks]
        again = new
        if all_changed or (last is not None and changed and min(changed) < last):
            # calls up to the next identify after a new one, or all when the client began earlier than known
            spans = [(s, places[k + 1] if (k := places.index(s)) + 1 < len(places) else float("inf")) for s in changed]
            every = (item for number in numbers | set(blocks) for item in (blocks.get(number) or self.kept(client, number)).items())
            again = {seq: fields for seq, fields in every if all_changed or seq in new or any(low < seq <= high for low, high in spans)}
        self.clients.updateValue((client,), (first, max([*new] if last is None else [last, *new]), *ids, marks, sorted(numbers | set(blocks))))
        for seq, fields in again.items():
            before = bisect_left(places, seq)
            yield (seq, *fields, marks[before - 1][1] if before else ids[0], ids[1])

    def close(self) -> None:
        pass


def stream_client_calls(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the calls of ``stream`` (browser actions) to ``output`` as they come, with corrections of earlier ones."""
    actions = stream.select(
        "*", F.unix_micros("action_time").alias("micros"),
        capture.cookie_or_generated(web.extract_cookie("cookie", "userId"), "userId").alias("start_user"),
        capture.cookie_or_generated(web.extract_cookie("cookie", "sessionId"), "sessionId").alias("start_session"),
    ).select(F.pmod(F.xxhash64("client_id"), F.lit(GROUPS)).alias("group"), "client_id", "seq", "start_user", "start_session", *FIELDS)
    posted = actions.groupBy("group").transformWithStateInPandas(ClientIds(), POSTED, "Update", "None")

    def publish(batch: DataFrame, batch_id: int) -> None:
        known = batch.withColumn("action_time", F.timestamp_micros("micros")).where(F.col("action").isin(*capture.POSTING_ACTIONS))
        _write_keyed(capture.build_calls(known).select("client_id", "seq", "route", "rejected", "payload"), output, batch_id)

    return _run(posted, publish, checkpoint, available_now, "update")


def latest_client_calls(spark: SparkSession, output: str) -> DataFrame:
    """The last posting of every call that :func:`stream_client_calls` wrote."""
    calls = read_output(spark, output, CALLS)
    last = F.max_by(F.struct("route", "rejected", "payload"), "batch_id").alias("call")
    return calls.groupBy("client_id", "seq").agg(last).select("client_id", "seq", "call.*")
