"""A small synthetic dataset dominated by edge cases: ties, boundary values, nulls, duplicates and malformed JSON."""

import json
import random
from pathlib import Path

from grandstand.schemas import LISTED_TYPES
from tests.rows import (
    datetime_at,
    window_bound_at,
    make_connection_event,
    message,
    client_time_at,
    submission,
    to_payload,
    make_count_message,
    write_table,
)

USERS = [None, 0, -1, 2, 3, 4, 5, 6, *[1] * 4]
EMOJI_TYPES = [
    *LISTED_TYPES * 3,
    None,
    "",
    "null",
    " Sad ",
    "ſad",
    "sad\n",
    "🔥",
    "ｗ",
    'a"b\\',
]


class _EdgeCaseGenerator(random.Random):
    def second(self) -> float:
        """Return a time offset in seconds, usually on or near a window boundary, clustered around the quarter breaks."""
        burst_start = self.choice([-1830, -65, -20, 0, 0, 45, 1790])
        return (
            burst_start
            + self.randrange(0, 40, 5)
            + self.choice([0, 0, 0, 0.001, 0.5, 1, 4.999, 0.000_5])
        )

    def client_time(self, second: float) -> str | None:
        if self.random() < 0.1:
            return self.choice(
                [
                    None,
                    "",
                    "junk",
                    window_bound_at(0),
                    "2025-05-18 00:00:01",
                    "2025-02-30T00:00:00.000Z",
                ]
            )
        return client_time_at(
            second
            + self.choice([0, 0, 0, 0, -0.2, -5, -10, -70, 5, 5.001, 20, -86_400 * 400])
        )

    def event(self, second: float) -> dict:
        event = {
            "user_id": self.choice([*USERS, "1", 1.5, 3_000_000_000, []]),
            "emoji_type": self.choice(
                [*EMOJI_TYPES, 5, True, False, {"z": 1, "a": [None]}]
            ),
            "timestamp": self.client_time(second),
            "app": self.choice(["tv", 1, None]),
        }
        return {
            key: value
            for key, value in event.items()
            if self.random() < (0.2 if key == "app" else 0.97)
        }

    def wire(self, value) -> str | None:
        payload = (
            json.dumps(value, indent=self.choice([None, 2]))
            if self.random() < 0.3
            else to_payload(value)
        )
        return (
            payload
            if self.random() < 0.9
            else self.choice(
                [None, "", "null", "7", "[]", "{}", payload[:-2], payload + "x"]
            )
        )

    def log(self, entries) -> list[tuple]:
        offsets = {0: 2**31 - 40, 1: 0, 5: 2**20 - 9}
        messages = []
        for second, value in entries:
            partition = self.choice([0, 0, 1, 5])
            offsets[partition] += self.choice([1] * 8 + [2, 70_000])
            messages.append(
                message(self.wire(value), second, offsets[partition], partition)
            )
        return messages

    def times(self, count: int) -> list[float]:
        return [self.second() for _ in range(count)]

    def files(self) -> list[tuple]:
        """Generate export files of varying size, some duplicated with different line endings."""
        files = [
            (f"{n}.json", self.wire([self.event(t) for t in self.times(n)]) or "")
            for n in range(30)
        ]
        return files + [
            (f"again-{name}", text.replace("\n", "\r\n") + "\n")
            for name, text in files[::4]
        ]

    def flush(self, second: float, event: dict) -> tuple[float, list]:
        """Wrap ``event`` in a batch envelope with an early, on-time or late log timestamp."""
        extra_items = self.choice([[], [], [None], [3], [self.event(second)]])
        return second + self.choice([-1, 0, 0.5, 60, 61]), [event, *extra_items]

    def count_log(self) -> list[tuple]:
        starts = [-65, -10, 0, 5]
        types = ["sad", "happy", None, 7]
        counts = [*range(9), "3"]
        entries = [
            (second, make_count_message(*map(self.choice, (starts, types, counts))))
            for second in self.times(300)
        ]
        invalid_messages = [
            {"count": 1},
            make_count_message(0, "sad", None),
            make_count_message(0, "sad", 2) | {"window_end": "soon"},
        ]
        return self.log(entries + [(0, value) for value in invalid_messages])

    def commits(self, count_log: list[tuple]) -> list[tuple]:
        consumer_groups = ["emoji_group", "1", "Emoji_group"]
        commits = [
            (
                self.choice(consumer_groups),
                partition,
                offset + self.choice([0, 1]),
                datetime_at(self.randrange(3)),
            )
            for partition, offset, *_ in self.sample(count_log, 25)
            if partition != 5
        ]
        return [
            *commits,
            *commits[:3],
            ("elsewhere", 77, 1, datetime_at(0)),
            ("1", 5, 2**40, datetime_at(0)),
        ]

    def reactions(self) -> list[tuple]:
        rows = [
            (
                n,
                self.choice(USERS),
                self.choice(EMOJI_TYPES),
                self.client_time(second),
                datetime_at(second),
            )
            for n, second in enumerate(self.times(900))
        ]
        rows += [
            (1000 + 10 * user + n, user, "sad", client_time_at(n), datetime_at(n))
            for user in (7, 8, 9)
            for n in range(user - 2)
        ]
        return rows + rows[::9]

    def connection_log(self) -> list[tuple]:
        """Generate out-of-order connection events, including one server restart."""
        event_types = ["connect", "connect", "close", "error", "Close"]
        users = [None, None, *range(25)]
        events = [
            make_connection_event(
                f"c{self.randrange(70)}",
                self.choice(event_types),
                second,
                self.choice([1, 2, 9]),
                self.choice(users),
            )
            for second in self.times(600)
        ]
        for n in range(30):
            user, closed_at = self.choice(users), self.choice([50, 50, 54.999, 55])
            before_restart = [("connect", 10), ("close", closed_at)]
            events += [
                make_connection_event(f"before{n}", event_type, second, 2, user)
                for event_type, second in before_restart
            ]
            events.append(
                make_connection_event(
                    f"after{n}",
                    "connect",
                    self.choice([50, 60, 114.999, 115, 500]),
                    2,
                    user,
                )
            )
        return events + events[::11]

    def heartbeats(self) -> list[tuple]:
        heartbeats = [
            (self.choice(["ping", "ping", "pong", "Pong"]), second)
            for second in self.times(900)
        ]
        sockets = [(f"c{n}", cluster) for n in range(20) for cluster in (1, 2, 9)]
        return [
            (*self.choice(sockets), event_type, datetime_at(second))
            for event_type, second in heartbeats
        ]

    def frame(self, frame_id: int) -> tuple:
        return (
            frame_id,
            self.choice([1, 2, 4]),
            datetime_at(self.second()),
            self.wire({"n": 1}),
        )

    def moments(self) -> list[tuple]:
        seconds = [*self.times(12), 0, 0, 9000]
        return [
            (n, datetime_at(second), self.choice(["score", "save", None]))
            for n, second in enumerate(seconds)
        ]

    def activity(self, index: int) -> tuple:
        timestamp = self.choice(
            [None, datetime_at(self.second()), datetime_at(self.second() * 900)]
        )
        return (
            index // 2,
            timestamp,
            self.choice(USERS),
            self.choice(["view", "click", "", None]),
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    submitted = [(second, generator.event(second)) for second in generator.times(400)]
    submitted += submitted[:40]
    flushed = [
        generator.flush(second, event)
        for second, event in generator.choices(submitted, k=400)
    ]
    count_log = generator.count_log()
    return {
        "submissions": [
            submission(generator.wire(event), second, generator.choice([1, 2]))
            for second, event in submitted
        ],
        "event_log": generator.log(flushed + submitted[:60]),
        "event_files": generator.files(),
        "reactions": generator.reactions(),
        "count_log": count_log,
        "offset_commits": generator.commits(count_log),
        "delivery_clusters": [
            (1, datetime_at(-5000)),
            (2, datetime_at(0)),
            (4, datetime_at(45)),
        ],
        "connection_log": generator.connection_log(),
        "socket_frames": [generator.frame(index) for index in range(60)],
        "match_moments": generator.moments(),
        "user_labels": [(1, 0), (2, 1), (3, 0), (5, 1), (99, 1)],
        "events": [generator.activity(index) for index in range(400)],
        "heartbeat_log": generator.heartbeats(),
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)
