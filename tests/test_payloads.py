"""Tests for decoding and updating JSON payloads. All malformed payloads here are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import rows_of
from tests.shop import START, serialize_payload, at, make_cart, item
from tillflow.functions.payloads import with_updated_json_fields
from tillflow.operators.cleaning import decode, serialize_items
from tillflow.schemas import CART, DELIVERY, ORDER
from tillflow.sources.topics import CARTS

ALL_NULL_CART = dict.fromkeys(CART.names)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
    | st.sampled_from(["1", "true", "null", "[]", '{"a":1}']),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)
json_objects = st.dictionaries(st.text() | st.just("status"), json_values, max_size=5)


def decoded(shop, *payloads) -> list[dict]:
    shop.send(CARTS, *payloads)
    decoded_df = decode(shop.table(CARTS.archive), CARTS).orderBy("msg_offset")
    return rows_of(decoded_df.select("readable", *CART.names))


def assert_only_status_changes(spark, json_strings: list[str]) -> None:
    input_df = spark.range(1).select(F.explode(F.lit(json_strings)).alias("text"))
    updated_df = with_updated_json_fields(
        input_df, "payload", F.col("text"), status=F.lit("Delivered")
    )
    for original, (_, payload) in zip(json_strings, updated_df.collect(), strict=True):
        other_fields = {
            name: value
            for name, value in json.loads(original).items()
            if name != "status"
        }
        assert json.dumps(json.loads(payload)) == json.dumps(
            other_fields | {"status": "Delivered"}
        )
        assert len(json.loads(payload, object_pairs_hook=list)) == len(other_fields) + 1


def test_record_schemas_have_expected_field_counts():
    assert [len(schema) for schema in (CART, ORDER, DELIVERY)] == [9, 13, 14]


def test_malformed_payloads_are_unreadable(shop):
    valid_payload = b'{"cart_id": "c1", "cart_total": 5}'
    malformed = [
        None,
        b"",
        b"timed out",
        b"null",
        b'"text"',
        valid_payload[:-1],
        valid_payload + b"}",
        valid_payload + b" junk",
        valid_payload + valid_payload,
        valid_payload + b"," + valid_payload,
        valid_payload + b', "more": {}',
        b"[" + valid_payload + b"]",
        valid_payload.replace(b'"', b"'"),
        b'{"cart_id": "c1", "cart_total": NaN}',
        b'{"cart_total": 5, "items": [{"quantity": two}], "cart_id": "c1"}',
        b"\xff\xfe",
        b'{"cart_id": "\xff"}',
        valid_payload + b'],"y":[1',
        valid_payload + b'],"body":[' + valid_payload,
        valid_payload + b"]}",
        b'{"cart_total": {"a": [1}], "cart_id": "c1"}',
    ]
    assert decoded(shop, *malformed) == [{"readable": False} | ALL_NULL_CART] * len(
        malformed
    )


def test_empty_object_is_readable(shop):
    assert decoded(shop, b" {}\n") == [{"readable": True} | ALL_NULL_CART]


def test_type_mismatch_nulls_only_the_affected_field(shop):
    invalid_fields = [
        ("cart_total", "n/a"),
        ("cart_total", "12.5"),
        ("cart_total", [1]),
        ("timestamp", "unset"),
        ("timestamp", "2025"),
        ("timestamp", 1741000000),
        ("user_id", 42),
        ("user_id", True),
        ("location", {"town": "Town"}),
        ("items", "unavailable"),
        ("items", json.dumps([item()])),
        ("items", item()),
    ]
    records = decoded(
        shop, *(make_cart() | {name: value} for name, value in invalid_fields)
    )
    assert records == [
        {"readable": True} | ALL_NULL_CART | make_cart() | {name: None}
        for name, _ in invalid_fields
    ]


def test_items_preserve_order_nulls_and_valid_fields(shop):
    items = [item() | {"quantity": "two"}, None, item() | {"category": 7}, item("Saw")]
    [record] = decoded(shop, make_cart(items=items))
    assert record["items"] == [
        items[0] | {"quantity": None},
        None,
        item(category=None),
        items[3],
    ]


def test_non_object_item_is_null_and_other_items_are_preserved(shop):
    invalid_items = ["n/a", 7, [item()], json.dumps(item())]
    records = decoded(
        shop,
        *(make_cart(items=[item(), value, item("Saw")]) for value in invalid_items),
    )
    expected = (
        {"readable": True}
        | ALL_NULL_CART
        | make_cart(items=[item(), None, item("Saw")])
    )
    assert records == [expected] * len(invalid_items)


def test_duplicate_json_keys_use_last_value(shop):
    payload_template = b'{"cart_id": "a", "cart_id": "b", "cart_total": %s}'
    records = decoded(shop, payload_template % b"1", payload_template % b'"n/a"')
    assert [(record["cart_id"], record["cart_total"]) for record in records] == [
        ("b", 1),
        ("b", None),
    ]


def test_readable_flag_matches_python_json_parser_on_fuzzed_payloads(shop):
    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    seed_carts = [
        make_cart(),
        make_cart(total={"a": [1, {}]}, items=[item(quantity=2), [3], None], more=[{}]),
    ]
    payloads = []
    for _ in range(20_000):
        payload = bytearray(serialize_payload(rng.choice(seed_carts)))
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            payload[offset : offset + rng.randrange(3)] = rng.sample(
                b'{}[]",:\\ 0e-.', rng.randrange(3)
            )
        payloads.append(bytes(payload))
    readable_flags = [record["readable"] for record in decoded(shop, *payloads)]
    assert [
        text
        for text, readable in zip(payloads, readable_flags)
        if readable != is_json_object(text)
    ] == []
    assert 2000 < sum(readable_flags) < 18_000


def test_strings_resembling_other_types_are_preserved(shop):
    user_ids = ["42", "true", "[1]", '{"user_id": 5}', ""]
    records = decoded(shop, *(make_cart(user_id=user_id) for user_id in user_ids))
    assert [record["user_id"] for record in records] == user_ids


def test_field_lookup_is_case_sensitive_and_ignores_nested_fields(shop):
    [record] = decoded(shop, {"Location": "Town", "device": {"location": "indoors"}})
    assert record["location"] is None


def test_timestamps_parse_as_utc_with_optional_fractional_seconds(shop):
    timestamps = [START, at(microseconds=123456)]
    records = decoded(shop, *(make_cart(time=timestamp) for timestamp in timestamps))
    assert [record["timestamp"] for record in records] == timestamps


def test_timestamps_accept_zone_offsets_and_require_valid_dates(shop):
    valid = ["2025-03-03T10:00:00Z", "2025-03-03T11:30:00+01:30", "2025-03-03 10:00:00"]
    invalid = [
        "2025-02-30T10:00:00",
        "2025-03-03T25:00:00",
        "10:00:00.000000",
        "now",
        "",
    ]
    records = decoded(shop, *(make_cart(time=text) for text in valid + invalid))
    assert [record["timestamp"] for record in records] == [START] * len(valid) + [
        None
    ] * len(invalid)


def test_serialized_items_are_compact_and_omit_null_fields(shop):
    item_lists = [None, [], [None, {"item_name": 'Café "A"', "subtotal": 9.0}]]
    shop.store("lake_orders", *(make_cart(items=items) for items in item_lists))
    serialized = [
        row["items"] for row in rows_of(serialize_items(shop.table("lake_orders")))
    ]
    assert serialized == [
        None,
        "[]",
        r'[null,{"item_name":"Café \"A\"","subtotal":9.0}]',
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(documents=st.lists(json_objects, min_size=5, max_size=20))
def test_field_update_preserves_other_fields(spark, documents):
    assert_only_status_changes(spark, [json.dumps(document) for document in documents])


def test_field_update_matches_only_top_level_keys(spark):
    json_strings = [
        " { } ",
        '{"status":"old"}',
        '\n{ "status" : "old" , "status": "older", "é": "🎁"\n}\n',
        '{"a": {"status": "inner", "b": 1}}',
        '{"status": "old", "a": [{"status": "inner"}]}',
        '{"status": "old", "a": "}"}',
        '{"a": "status", "b": "c"}',
        r'{"say \"status": "kept", "b": "c"}',
        r'{"a": "\"status\": \"kept\",", "status": null}',
        r'{"status": "old"}',
    ]
    assert_only_status_changes(spark, json_strings)
