"""A synthetic dataset that covers the boundary conditions of every job.

Timestamps fall on or a microsecond off quarter hours, to hit window, gap and deadline boundaries.
Stations lie at the date line, at a pole and at identical coordinates, and one hot key accounts for
a third of all rows. Some response bodies and messages are deliberately malformed.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from isotherm.functions.clock import LOCAL_ZONE
from tests.building import (
    TICK,
    at,
    message,
    poll,
    reading,
    record,
    snapshot,
    station,
    with_ids,
)

# IDs that differ only in case, padding or Unicode form, and two that sort differently in UTF-16.
SITES = {
    "S1": (0.01, 120.0),
    "s1": (0.01, 120.0),
    "S1 ": (0.01, 120.0),
    "": (-0.01, 120.05),
    "\u00e9": (0.1, 120.1),
    "e\u0301": (0.2, 120.15),
    "\U0001f321": (0.01, 120.0),
    "\uff33": (0.01, 120.0),
    "east": (-16.5, 179.98),
    "edge": (-16.55, 180.0),
    "west": (-16.52, -179.97),
    "far west": (-16.5, -179.9),
    "nowhere": (120.0, 0.01),
}
TEMPERATURES = [24.0, 30.0, 30.1, 31.9, 32.0, 35.1, 37.0, -50.0, 60.0]
INVALID_TEMPERATURES = [None, math.nan, math.inf, -50.1, 60.1, -999.0]
LAGS = [
    timedelta(0),
    -TICK,
    timedelta(hours=2),
    timedelta(hours=2) + TICK,
    timedelta(hours=1.5),
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "{}",
    '{"metadata": {"stations": [',
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"\xff\xfe",
    "{}",
    "null",
    "[1]",
    '{"station_id": "S1"',
    "{} {}",
]


class EdgeCaseData:
    """Generates the edge-case tables from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        polls = self._polls()
        return {
            "api_responses": polls,
            "topic_messages": self._messages(polls),
            "stored_readings": self._stored(),
            "fault_labels": self._labels(),
        }

    def _rarely(self, default, *alternatives, chance: float = 0.1):
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def _station_id(self) -> str:
        return self._rarely(self.random.choice(list(SITES)), "S1", chance=0.3)

    def _instant(self, start_hour: int, end_hour: int) -> datetime:
        quarter_hour = at(self.random.randrange(4 * start_hour, 4 * end_hour) / 4)
        return quarter_hour + self._rarely(0, -1, 1, 1000, chance=0.3) * TICK

    def _record(self, start_hour: int, end_hour: int) -> dict:
        station_id = self._station_id()
        site_id = self._rarely(station_id, "S1", "east", chance=0.05)
        latitude, longitude = self._rarely(SITES[site_id], (0.0, -0.0), (math.nan, 1.0))
        row = record(
            station_id,
            self._instant(start_hour, end_hour),
            self._rarely(self.random.choice(TEMPERATURES), *INVALID_TEMPERATURES),
            name=f'"{site_id}",\n\\',
            latitude=latitude,
            longitude=longitude,
        )
        return {
            key: self._rarely(value, None, chance=0.02) for key, value in row.items()
        }

    def _stored(self) -> list[dict]:
        rows = [self._record(-48, 80) for _ in range(2500)]
        rows += self.random.sample(rows, 800) + [dict.fromkeys(rows[0])] * 3
        before_epoch = datetime(1969, 12, 31, 15, tzinfo=UTC)
        for hours in (4.5, 5.5, 7.5, 8.5, 30, 50):
            rows.append(record("stuck", at(hours), 28.0 if hours < 9 else 29.0))
            rows.append(record("S1", before_epoch + timedelta(hours=hours)))
        rows += [
            record("flat", at(h), 0.3, latitude=0.02, longitude=120.0)
            for h in range(60)
        ]
        rows.append(record("pole", at(3), 33.0, latitude=90.0, longitude=0.0))
        rows.append(record("near pole", at(3), 32.0, latitude=89.95, longitude=-135.0))
        self.random.shuffle(rows)
        return with_ids(rows)

    def _polls(self) -> list[dict]:
        polls = []
        for poll_id in self.random.sample(range(1000), 400):
            polled_at = self._instant(70, 110)
            feed_id = self.random.choice([1, 1, 2, 3])
            body = self._rarely(self._snapshot(polled_at), *MALFORMED_BODIES)
            if polls and self.random.random() < 0.4:
                body = polls[-1]["body"]
                feed_id = polls[-1]["feed_id"]
                polled_at = polls[-1]["polled_at"] + timedelta(
                    seconds=self.random.choice([0, 5])
                )
            polls.append(
                poll(
                    poll_id, body, self._rarely(200, None, 201, 503), feed_id, polled_at
                )
            )
        stale = snapshot([station("S1")], [reading("S1")], at(80).isoformat())
        for poll_id, delay in enumerate(
            [0 * TICK, TICK, timedelta(hours=3)], start=1000
        ):
            polls.append(
                poll(poll_id, stale, feed_id=4, polled_at=at(80, minutes=10) + delay)
            )
        return polls

    def _snapshot(self, polled_at: datetime) -> dict:
        def make_station(station_id):
            site = self._rarely(
                SITES.get(station_id, (5.0, 5.0)), (5.0, 5.0), chance=0.01
            )
            entry = station(
                station_id, self._rarely(f'"{station_id}",\n\\', "Renamed"), *site
            )
            malformed = (
                {**entry, "name": None},
                {"id": station_id},
                {"name": "No id"},
                None,
                7,
            )
            return self._rarely(
                entry, station(station_id, latitude="1.5"), *malformed, chance=0.04
            )

        def make_readings():
            values = [
                self._rarely(31.5, None, "n/a", 30)
                for _ in range(self.random.randrange(5))
            ]
            entries = [
                reading(self.random.choice([*ids, "unlisted"]), value)
                for value in values
            ]
            return [
                self._rarely(entry, {"value": 1}, None, chance=0.02)
                for entry in entries
            ]

        ids = self._rarely(
            ["S1", "s1", "", "east", None, "S1"], ["west", "S1"], [], chance=0.3
        )
        ts = polled_at.replace(second=0, microsecond=0)
        ts_text = ts.astimezone(LOCAL_ZONE).isoformat()
        ts_text = self._rarely(
            ts_text, None, "unknown", ts.replace(tzinfo=None).isoformat()
        )
        older = {
            "timestamp": (ts - timedelta(minutes=15)).isoformat(),
            "readings": make_readings(),
        }
        extra_items = self._rarely([], [older], [{}, 3, older], chance=0.4)
        return snapshot(
            [make_station(sid) for sid in ids], make_readings(), ts_text, extra_items
        )

    def _messages(self, polls: list[dict]) -> list[dict]:
        events = []
        for _ in range(1500):
            row = self._record(66, 110)
            sent_at = (row["timestamp"] or at(90)) + self.random.choice(LAGS)
            events.append(
                (self._rarely(row, *MALFORMED_MESSAGES, chance=0.04), sent_at)
            )
        for polled_at in (response["polled_at"] for response in polls):
            row = record(self._station_id(), polled_at.replace(second=0, microsecond=0))
            delay = self.random.choice([0, -1, 60_000_000, 60_000_001, 7]) * TICK
            events.append(
                (json.dumps(row, default=datetime.isoformat), polled_at + delay)
            )
        events += self.random.sample(events, 400)
        offsets = self.random.sample(range(2**33, 2**33 + 500_000), len(events))
        return [
            message(offset, value, sent_at, partition_id=offset % 5 // 2)
            for offset, (value, sent_at) in zip(offsets, events)
        ]

    def _labels(self) -> list[dict]:
        return [
            {
                "label_id": label_id,
                "station_id": self._rarely(self._station_id(), "unseen"),
                "local_day": self._instant(-60, 90).date(),
                "faulty": self.random.random() < 0.3,
            }
            for label_id in range(60)
        ]
