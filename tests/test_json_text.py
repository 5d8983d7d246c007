"""Compare the JSON column expressions with Python's JSON parser. All inputs, valid or malformed, are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grandstand.analytics.gateways import EXPECTED_TYPES
from grandstand.functions import json_text
from grandstand.functions.messages import parse_envelope, decode_utf8_lossy
from grandstand.operators.gateway import accepted_event_json, validate_submissions
from grandstand.operators.published import forwarded_messages, validate_counts
from grandstand.schemas import EVENT_FIELDS
from grandstand.session import create_local_df
from tests.rows import (
    message,
    submission,
    make_table_df,
    to_payload,
    make_count_message,
    values,
)

INVALID = object()
VALID_EVENT_JSON = '{"user_id":7,"emoji_type":"sad","timestamp":"t"}'
SEED_DOCUMENTS = [
    VALID_EVENT_JSON,
    '{"user_id": 7, "emoji_type": null, "timestamp": ""}',
    ' {\r\n"timestamp" : "a\\"b\\\\" ,\t"user_id" : "7", "emoji_type" : "\\u2764 null"} ',
    '{"user_id":0.0,"emoji_type":{"z":1,"a":[true,null,"s"]},"timestamp":false,"User_ID":3}',
    '{"user_id":3000000000,"emoji_type":"x","emoji_type":5,"meta":{"user_id":1}}',
    '{"user_\\u0069d":-12,"emoji_type":[],"timestamp":12.5,"":"🔥","fault":"none"}',
    f"[{VALID_EVENT_JSON},{VALID_EVENT_JSON}]",
    f'[{VALID_EVENT_JSON}, null, {{}}, {{"user_id":[1]}}]',
    f"[{VALID_EVENT_JSON},3]",
    f"[{json.dumps(VALID_EVENT_JSON)},[{VALID_EVENT_JSON}]]",
]
EDGE_CASES = [
    *(
        "",
        " ",
        "null",
        "true",
        "17",
        "-0",
        '""',
        '"heart"',
        "[]",
        "{}",
        "[null]",
        '[""]',
        "[[]]",
        "NaN",
        "01",
        "1.",
    ),
    *(
        VALID_EVENT_JSON + suffix
        for suffix in (
            " x",
            "}",
            ",",
            "]",
            VALID_EVENT_JSON,
            "," + VALID_EVENT_JSON,
            "],[" + VALID_EVENT_JSON,
            "]]}",
            ']],"x":[[1',
            "\n",
        )
    ),
    *(
        "﻿" + VALID_EVENT_JSON,
        VALID_EVENT_JSON.replace('"', "'"),
        VALID_EVENT_JSON.replace("7", "NaN"),
        VALID_EVENT_JSON.replace("}", ",}"),
    ),
    *(
        "[1.5]",
        "{1.5}",
        "{1.5:2}",
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1e}',
        '{"a":"b"1.5}',
        '{"a":1.5.5}',
        '{"a":-.5}',
    ),
    *(
        f"[{VALID_EVENT_JSON}] []",
        f"[{VALID_EVENT_JSON}],[{VALID_EVENT_JSON}]",
        '{"emoji_type":"sad\n,"user_id":1}',
        '{"a":1 /* note */}',
    ),
]


def load(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def corrupt_text(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text))
    return (
        text[:index]
        + rng.choice(['"', "\\", ",", "}", "]", "{", "[", ":", " ", "\t", "1", ""])
        + text[index + 1 :]
    )


@pytest.fixture(scope="module")
def evaluate(spark):
    rng = random.Random(1)
    texts = {*SEED_DOCUMENTS, *EDGE_CASES}
    texts.update(
        seed[:length] for seed in SEED_DOCUMENTS for length in range(len(seed))
    )
    texts.update(corrupt_text(seed, rng) for seed in SEED_DOCUMENTS for _ in range(400))
    df = create_local_df(
        spark, [(text,) for text in sorted(texts)], "text string"
    ).repartition(4)

    def evaluate_expression(expression):
        rows = df.select("text", expression(F.col("text"))).collect()
        return [(text, load(text), result) for text, result in rows]

    return evaluate_expression


def json_equals(token: str, value) -> bool:
    return json.dumps(json.loads(token)) == json.dumps(value)


def test_is_json_requires_exactly_one_valid_value(evaluate):
    for text, value, is_valid in evaluate(json_text.is_json):
        assert is_valid == (value is not INVALID), text


def test_object_tokens_preserve_type_value_and_presence(evaluate):
    for text, value, tokens in evaluate(
        lambda text: json_text.extract_object_tokens(text, EVENT_FIELDS)
    ):
        assert (tokens is not None) == isinstance(value, dict), text
        for name, token in zip(EVENT_FIELDS, tokens or ()):
            assert (
                json_equals(token, value[name]) if name in value else token is None
            ), text


def test_gateway_and_relay_preserve_values_not_representable_as_double_or_utf8(spark):
    edge_values = [
        "1e400",
        "12345678901234567890.5",
        "1e-400",
        '"\\ud83d"',
        '"\\\\ud83d\\ude00"',
    ]
    edge_values += ['[-1E+999,{"\\udc00":0.10}]']
    events = [VALID_EVENT_JSON.replace('"sad"', f" {value} ") for value in edge_values]
    counts = [
        to_payload(make_count_message(0, "sad", 2)).replace('"sad"', value)
        for value in edge_values
    ]
    accepted_df = validate_submissions(
        make_table_df(spark, "submissions", map(submission, events))
    ).select(accepted_event_json())
    relayed_df = forwarded_messages(
        validate_counts(make_table_df(spark, "count_log", map(message, counts)))
    ).select("msg_value")
    for input_json, (output_json,) in zip(
        events + counts, values(accepted_df) + values(relayed_df), strict=True
    ):
        assert json.loads(output_json, parse_float=Decimal) == json.loads(
            input_json, parse_float=Decimal
        )


def test_array_tokens_preserve_all_elements(evaluate):
    for text, value, tokens in evaluate(json_text.array_tokens):
        assert (tokens is not None) == isinstance(value, list), text
        assert tokens is None or json_equals(f"[{','.join(tokens)}]", value), text


def test_parse_envelope_accepts_only_object_or_array_of_objects_and_nulls(evaluate):
    for text, value, events in evaluate(parse_envelope):
        items = [value] if isinstance(value, dict) else value
        is_parseable = isinstance(items, list) and all(
            isinstance(item, dict | None) for item in items
        )
        assert (events is not None) == is_parseable, text
        for event, item in zip(events, items, strict=True) if is_parseable else ():
            user = (item or {}).get("user_id")
            emoji_type = (item or {}).get("emoji_type")
            assert (event and event.user_id) == (
                user if type(user) is int and -(2**31) <= user < 2**31 else None
            ), text
            expected_emoji = (
                emoji_type
                if isinstance(emoji_type, str | None)
                else json.dumps(emoji_type, separators=(",", ":"))
            )
            assert (event and event.emoji_type) == expected_emoji, text


def test_parse_envelope_preserves_numeric_literals(spark):
    emoji_types = [
        "1e400",
        "1.5",
        "1.50",
        "1E+2",
        "12345678901234567890.5",
        '[0.10,"0.10,",{"a\\"1.0]":-2e-400}]',
    ]
    events = [
        VALID_EVENT_JSON.replace('"sad"', f" {emoji_type} ")
        for emoji_type in emoji_types
    ] + ["null", '{"user_id":7.0,"emoji_type":"1.0]"}']
    df = create_local_df(spark, [(f"[{','.join(events * 500)}]",)], "text string")
    (envelope,) = df.select(parse_envelope(df.text)).first()
    actual = [event and (event.user_id, event.emoji_type) for event in envelope]
    assert (
        actual
        == [*((7, emoji_type) for emoji_type in emoji_types), None, (None, "1.0]")]
        * 500
    )


@pytest.mark.parametrize("usual", [None, EXPECTED_TYPES])
def test_infer_key_types_uses_last_value_for_duplicate_keys(evaluate, usual):
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    for text, value, members in evaluate(
        lambda text: json_text.infer_key_types(text, usual)
    ):
        assert (members is not None) == isinstance(value, dict), text
        if members is not None:
            expected = [
                (key, type_names.get(type(member), "null"))
                for key, member in value.items()
            ]
            assert sorted(map(tuple, members)) == sorted(expected), text


def test_token_conversion_follows_json_type(spark):
    cases = {
        '"a\\tb"': ("a\tb", "a\tb", None, True),
        '"7"': ("7", "7", None, True),
        '""': ("", "", None, False),
        "7": (None, "7", 7, True),
        "7.0": (None, "7.0", None, True),
        "9223372036854775808": (None, "9223372036854775808", None, True),
        "-0.0": (None, "-0.0", None, False),
        "[]": (None, "[]", None, True),
        None: (None, None, None, False),
    }
    token = F.col("token")
    converted_df = create_local_df(
        spark, [(case,) for case in cases], "token string"
    ).select(
        token,
        json_text.as_string(token),
        json_text.as_text(token),
        json_text.as_integer(token),
        json_text.is_truthy(token),
    )
    assert {row[0]: tuple(row[1:]) for row in converted_df.collect()} == cases


def test_invalid_utf8_fails_json_validation_and_decodes_with_replacement_characters(
    spark,
):
    rng = random.Random(2)
    alphabet = b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    payloads = {
        b'"' + bytes(rng.choices(alphabet, k=rng.randint(1, 5))) + b'"'
        for _ in range(3000)
    }
    df = create_local_df(spark, [(payload,) for payload in payloads], "payload binary")
    decoded_df = df.select(
        "payload",
        decode_utf8_lossy("payload"),
        json_text.is_json(json_text.decode_utf8("payload")),
    )
    for payload, decoded, is_valid in decoded_df.collect():
        assert decoded == payload.decode(errors="replace"), payload
        assert is_valid == ("�" not in decoded), payload
