"""Synthetic edge-case tables with ties, duplicates, placeholder values and adversarial strings."""

from datetime import timedelta
from random import Random

from shoptally.functions.clock import utc
from tests.builders import (
    ABSENT,
    make_archive_row,
    as_json,
    commit,
    make_event,
    make_message,
    state,
)

# Deliberately corrupted payloads.
BROKEN_JSON = [
    "",
    "{bad",
    "[1]",
    "7",
    "null",
    "{'event_time': '2026-04-03'}",
    '{"event_time": "2026-04-03", "amount": NaN}',
    '{"event_time": "2026-04-03", "amount": 1, "amount": 2}',
    '{"event_time": "2026-04-03", "amount": 1,}',
    as_json(make_event()) + " and more",
    as_json(make_event()) * 2,
    as_json(make_event()) + "]",
    as_json(make_event()) + "," + as_json(make_event()),
]

_TIMESTAMPS = [
    "2026-02-28 23:59",
    "2026-03-08 05:29",
    "2026-03-31 22:59",
    "2026-03-31 23:59",
    "2026-04-01 00:59",
    "2026-04-02 11:59",
    "2026-04-02 23:59",
]
_CHANNELS = [
    "Web",
    "Web",
    "Web",
    "web",
    "Web ",
    "",
    "*",
    "None",
    "自助機",
    "😀",
    "Kiosk d'été",
]
_EVENT_TYPES = (
    ["order"] * 4 + ["payment"] * 3 + ["payment_refund"] * 3 + ["Order", "*", "None"]
)
_USER_IDS = ["pooled"] * 6 + [
    "",
    "None",
    "O'Neil",
    " 7",
    "7",
    "é",
    "￮",
    "😀",
    'a"b\\',
    "a\nb",
]
_ORDER_IDS = ["", "None", "x" * 280, *(f"o{i}" for i in range(25))]
_AMOUNTS = [12.5, 7.25, 100, 0, -3.75, 2.0**20, "12.5", None, True, [1], ABSENT]
_SOURCES = ["LowLoadTest", "HighLoadTest"] * 3 + ["lowloadtest", None, 5, ABSENT]
_TOPICS = ["order_topic", "payment_topic"]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return rows keyed by table name, sampling from small value pools so keys collide often."""
    choice = Random(seed).choice

    def random_timestamp():
        return utc(choice(_TIMESTAMPS)) + timedelta(
            seconds=choice([0, 59, 60, 1860, 1861])
        )

    def random_event_fields():
        details = {
            "amount": choice(_AMOUNTS[:-1]),
            "items_count": choice([1, 3.0, 2.5, "2", None, 2**70]),
            "duration_ms": choice([50, 50, 120.5, 900, -1, 0, "80", None]),
            "status": choice(["success", "failed", "pending", "FAILED", None, 1]),
        }
        return {
            "event_id": choice([None, "", *(f"e{i}" for i in range(9))]),
            "event_time": random_timestamp(),
            "event_type": choice(_EVENT_TYPES),
            "dimension_channel": choice(_CHANNELS),
            "user_id": choice(_USER_IDS),
            "order_id": choice(_ORDER_IDS),
            "amount": choice(_AMOUNTS),
            "source": choice(_SOURCES),
            "data": choice([details] * 5 + [None, "text", [details], {}, ABSENT]),
            "region": choice(["north", "N/A", "", None, 3, ABSENT]),
            "shipping_fee": choice([4.5, 0, "4.5", None, ABSENT]),
            choice(["note", "Amount", "a.b", "", "é\t"]): choice(
                [{"deep": 1}, False, "x"]
            ),
        }

    def random_archive_row():
        fields = random_event_fields()
        delay = timedelta(seconds=choice([-7200, 0, 4, 5, 64, 65, 65, 86400]))
        payload = choice([None] * 100 + BROKEN_JSON)
        return make_archive_row(
            fields["event_time"] + delay, choice(_TOPICS), payload, **fields
        )

    def random_message(topic, offset):
        overrides = {
            choice(["user_id", "order_id", "dimension_channel"]): choice(
                [7, None, ABSENT]
            )
        }
        event = make_event(**{**random_event_fields(), **choice([{}, {}, overrides])})
        broker_time = utc("2026-04-03") + timedelta(
            seconds=choice([-86400, -0.001, 0, 0.5, 90.25])
        )
        value = choice(
            [event] * 100
            + BROKEN_JSON
            + [None, b"\xc3\x28", make_event(event_time="soon")]
        )
        return make_message(
            value, offset, topic=topic, partition_id=offset % 3, broker_time=broker_time
        )

    def random_state_row():
        return state(
            random_timestamp().replace(second=0),
            choice(_CHANNELS),
            events=choice([0, 1, 1, 2, 90]),
            gmv=choice([0.0, 12.5, -12.5, 100.25]),
            users=[choice([*_USER_IDS, None]) for _ in range(choice([0, 1, 4]))],
            event_source=choice(_TOPICS),
            event_type=choice(_EVENT_TYPES),
            unique_orders_state=[
                choice([*_ORDER_IDS, None]) for _ in range(choice([0, 1, 6]))
            ],
            refund_sum_state=choice([0.0, 25.0, -1.5]),
            refunded_order_count_state=choice([0, 1, 2]),
        )

    def random_commit_row():
        return commit(
            choice([0, 90, 201, 10_000]),
            utc(choice(_TIMESTAMPS[:3])),
            group_id=choice(["metrics-processor", "Metrics-Processor"]),
            topic=choice([*_TOPICS, "retired_topic"]),
            partition_id=choice([0, 1, 9]),
        )

    archive_rows = [random_archive_row() for _ in range(500)]
    state_rows = [random_state_row() for _ in range(250)]
    return {
        "raw_events": archive_rows + archive_rows[:60],
        "metrics_minutely": state_rows + state_rows[:30],
        "offset_commits": [random_commit_row() for _ in range(60)]
        + [commit(3, group_id="tail")],
        **{
            topic: [random_message(topic, 2 * index) for index in range(200)]
            for topic in _TOPICS
        },
    }
