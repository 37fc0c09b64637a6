"""Test parsing of API responses and feed payloads. The malformed payloads are synthetic."""

from isotherm.functions.strict_json import infer_json_schema
from isotherm.streaming.feeds import parse_events
from tests.builders import at, make_df, record_json

TIME = "2023-01-10 08:00:00"
XML = f"<timestamp>{TIME}</timestamp><temp>2</temp>"


def test_each_event_is_parsed_or_has_rejection_reason(spark):
    cases = {
        ("json", record_json(city=" Alba ")): "Alba",
        ("csv", f'{TIME},2,n/a,,1,2,"Camp ""E"", Old\nTown"'): 'Camp "E", Old\nTown',
        ("csv", f'"{TIME}","2",,,,,Alba\u00a0\r\n'): "Alba\u00a0",
        ("xml", f"<obs>{XML}<city> D&#250;n &amp; Co </city></obs>"): "Dún & Co",
        (
            "xml",
            f'<?xml version="1.0"?>\n<obs id="1">\n {XML}\n <city><![CDATA[</obs>]]></city><wind/></obs>\n',
        ): "</obs>",
        ("json", record_json() + ","): "malformed",
        ("json", f"{record_json()},{record_json()}]}}"): "malformed",
        ("csv", f"{TIME},2,,,,Alba"): "malformed",
        ("csv", f"{TIME},2,,,,,Alba,"): "malformed",
        ("csv", f'{TIME},2,,,,,"Alba'): "malformed",
        ("csv", '"' + 'word "" ' * 20_000): "malformed",
        ("xml", f"<obs>{XML}<city>A & B</city></obs>"): "malformed",
        ("xml", f"<other>{XML}<city>Alba</city></other>"): "malformed",
        ("xml", f"<obs>{XML}<city>Alba</city></obs>" * 2): "malformed",
        ("xml", "<obs>" + "<a>1</a>" * 20_000): "malformed",
        ("csv", "10/01/2023 08:00,2,,,,,Alba"): "bad_timestamp",
        ("csv", f"{TIME},NaN,,,,,Alba"): "bad_temp",
        ("csv", f"{TIME},2d,,,,,Alba"): "bad_temp",
        ("json", record_json(temp="2")): "bad_temp",
        ("xml", f"<obs>{XML}<city> </city></obs>"): "no_city",
        ("json", None): "no_payload",
        ("text", "ping"): "unknown_format",
        (None, record_json()): "unknown_format",
    }
    events_df = make_df(
        spark,
        "feed_events",
        [{"payload_format": fmt, "payload": payload} for fmt, payload in cases],
    )
    assert [
        row.reason or row.record.city for row in parse_events(events_df).collect()
    ] == list(cases.values())


def test_inferred_schemas_match_only_when_field_names_and_types_match(spark):
    same_schema = [
        '{"a": 1, "b": {"c": "x"}}',
        '{"b": {"c": ""}, "a": -2.75}',
        '{"a": 1e3, "b": {"c": "1"}}',
    ]
    different_schemas = [
        '{"a": "1", "b": {"c": "x"}}',
        '{"a": null}',
        '{"a": 1}',
        '{" BIGINT,": 1}',
        '{" DOUBLE,": 1}',
    ]
    bodies_df = make_df(
        spark,
        "body string",
        [{"body": body} for body in same_schema + different_schemas],
    )
    inferred = [
        row[0] for row in bodies_df.select(infer_json_schema(bodies_df.body)).collect()
    ]
    assert None not in inferred
    assert len(set(inferred[: len(same_schema)])) == 1 and len(
        set(inferred)
    ) == 1 + len(different_schemas)
