import json
import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoptally import schemas
from shoptally.functions import payload
from shoptally.operators.messages import (
    decode,
    decode_records,
    encode_records,
    parse_valid_events,
)
from shoptally.plans.ingestion import publish_events_to_topics
from shoptally.rules import MoneyRules
from shoptally.sources.dataset import Dataset
from tests.builders import (
    ABSENT,
    as_json,
    time_at,
    make_event,
    create_df,
    create_messages_df,
    make_messages,
)
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import BROKEN_JSON

# Synthetic, deliberately malformed messages and their expected rejection reasons (None if accepted).
VALIDATION_CASES = [
    *[(text, "bad_json") for text in BROKEN_JSON],
    (None, "bad_json"),
    (as_json(make_event()) + ',{"end_of_payload":0}] junk', "bad_json"),
    (b"\xc3\x28", "bad_json"),
    (as_json(make_event(note="@")).encode().replace(b"@", b"\xff"), "bad_json"),
    ("﻿" + as_json(make_event()), "bad_json"),
    ('{"event_time": "2026-04-03", "data": {"a": 1, "a": 2}}', "bad_json"),
    ("{}", "missing_time"),
    (make_event(event_time=None), "missing_time"),
    (make_event(event_time="", amount="12.5"), "missing_time"),
    (make_event(event_time=ABSENT, Event_Time="2026-04-03"), "missing_time"),
    (make_event(event_time=1760522730), "bad_time"),
    (make_event(event_time=False), "bad_time"),
    (make_event(event_time=["2026-04-03"]), "bad_time"),
    (make_event(event_time="2025-02-30T00:00:00Z", amount=None), "bad_time"),
    (make_event(amount=None), "bad_amount"),
    (make_event(amount="12.5"), "bad_amount"),
    (make_event(amount=True), "bad_amount"),
    (make_event(event_type="payment_refund", source=ABSENT, amount={}), "bad_amount"),
    (make_event(event_type="payment", amount="12.5"), None),
    (make_event(source="Other", amount=None), None),
    (make_event(amount=ABSENT), None),
    (make_event(amount=-5), None),
    (make_event(user_id="O'Neil", note="x" * 100_000), None),
    (f"\r\n\t {as_json(make_event())} \n", None),
]


def decode_values(spark, values, *columns):
    decoded_df = decode(create_messages_df(spark, make_messages(values))).orderBy(
        "msg_offset"
    )
    return collect_rows(decoded_df, *columns)


def test_decode_assigns_first_matching_rejection_reason(spark):
    values, reasons = zip(*VALIDATION_CASES)
    assert decode_values(spark, values, "reason") == [(reason,) for reason in reasons]


def test_amount_validation_follows_money_rules(spark):
    messages = create_messages_df(
        spark, make_messages([make_event(source="Other", amount="1")])
    )
    assert parse_valid_events(messages, MoneyRules(gmv_sources=None)).isEmpty()


def test_absent_and_null_fields_have_different_placeholders(spark):
    columns = ["event_id", "event_type", "order_id", "user_id", "dimension_channel"]
    values = [
        make_event(**dict.fromkeys(columns, value)) for value in (ABSENT, None, "")
    ]
    assert decode_values(spark, values, *columns) == [
        (None, "None", "", "", "Unknown"),
        (None, "None", "None", "None", "None"),
        ("", "", "", "", ""),
    ]


def test_integer_ids_decode_without_precision_loss(spark):
    ids = [100, -3, 2**53 + 1, 2**64 + 1, 2**128 - 1, 10**20]
    values = [make_event(user_id=user_id) for user_id in ids]
    assert decode_values(spark, values, "user_id") == [
        (str(user_id),) for user_id in ids
    ]


def test_get_long_accepts_only_integral_numbers_in_range(spark):
    expected = {
        "3": 3,
        "3.0": 3,
        "30e-1": 3,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "9.223372036854775808e18": None,
        "1e400": None,
        "2.5": None,
        "25e-1": None,
        '"3"': None,
        "true": None,
    }
    rows = [{"n": text, "payload_json": f'{{"n": {text}}}'} for text in expected]
    schema = schemas.struct_of(n=schemas.STRING, payload_json=schemas.STRING)
    parsed_df = payload.with_payload(create_df(spark, rows, schema))
    assert dict(collect_rows(parsed_df.select("n", payload.get_long("n")))) == expected


TIMEZONES = st.none() | st.integers(-1439, 1439).map(
    lambda m: timezone(timedelta(minutes=m))
)
IDS = st.none() | st.integers() | st.text(max_size=8)
EVENTS = st.fixed_dictionaries(
    {
        "event_time": st.datetimes(
            datetime(2, 1, 1), datetime(9998, 1, 1), timezones=TIMEZONES
        )
    },
    optional={"user_id": IDS, "dimension_channel": IDS},
)


@given(st.lists(EVENTS, min_size=40, max_size=40), st.booleans())
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_decode_matches_python_reference(spark, events, ensure_ascii):
    def build_expected_row(event, text):
        time = event["event_time"].replace(microsecond=0)
        time = (
            time.astimezone(timezone.utc)
            if time.tzinfo
            else time.replace(tzinfo=timezone.utc)
        )
        fields = {"user_id": "", "dimension_channel": "Unknown"} | event
        return time, str(fields["user_id"]), str(fields["dimension_channel"]), text

    payloads = [
        json.dumps(event, default=datetime.isoformat, ensure_ascii=ensure_ascii)
        for event in events
    ]
    columns = ("event_time", "user_id", "dimension_channel", "payload_json")
    assert decode_values(spark, payloads, *columns) == list(
        map(build_expected_row, events, payloads)
    )


def make_expected_record(**overrides):
    event_data = {
        "amount": 1e-7,
        "items_count": 2,
        "duration_ms": None,
        "status": 'é"\n',
    }
    defaults = {
        "event_id": "007",
        "event_time": time_at(0.000001),
        "user_id": 2**63 - 1,
        "amount": 0.1,
    }
    return {
        **defaults,
        "event_type": "order",
        "event_data": event_data,
        "source_tag": "",
        **overrides,
    }


def test_encode_decode_round_trip(spark):
    rows = [
        make_expected_record(),
        make_expected_record(),
        {},
        make_expected_record(event_data={}),
        make_expected_record(event_type="payment_refund"),
    ]
    records = create_df(spark, rows, schemas.PRODUCER_RECORDS)
    assert_same_rows(
        decode_records(encode_records(records)).select(records.columns), records
    )


def test_nulls_and_non_finite_numbers_are_written_as_null(spark):
    rows = [
        {
            "amount": math.nan,
            "event_data": {"amount": -math.inf},
            "event_time": time_at(0.25),
        }
    ]
    [(text,)] = collect_rows(
        encode_records(create_df(spark, rows, schemas.PRODUCER_RECORDS)), "msg_value"
    )
    null_fields = [
        "event_id",
        "user_id",
        "order_id",
        "event_type",
        "dimension_channel",
        "amount",
    ]
    assert json.loads(text) == {
        **dict.fromkeys([*null_fields, "source"]),
        "event_time": "2026-03-31T12:00:00.250000Z",
        "data": dict.fromkeys(["amount", "items_count", "duration_ms", "status"]),
    }


def test_payment_event_types_route_to_payment_topic(spark):
    event_types = ["payment", "payment_chargeback", "Payment", "order", None]
    records = create_df(
        spark,
        [make_expected_record(event_type=name) for name in event_types],
        schemas.PRODUCER_RECORDS,
    )
    topics = [topic for (topic,) in collect_rows(encode_records(records), "topic")]
    assert topics == ["payment_topic"] * 2 + ["order_topic"] * 3


def test_published_sample_records_round_trip(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    common_columns = ["event_id", "event_time", "user_id", "amount"]
    assert_same_rows(
        publish_events_to_topics(spark, data_dir).select(
            *common_columns, "data_amount"
        ),
        Dataset(spark, data_dir)
        .producer_records()
        .select(*common_columns, "event_data.amount"),
    )
