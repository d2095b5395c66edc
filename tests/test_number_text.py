"""Numbers in answers keep the spelling that the model gave them."""

import pytest

from missive.operators.answers import flatten_response
from missive.operators.gold import build_sender_analysis


@pytest.mark.parametrize("response, value_type, value", [
    ('{"zip": 1.50}', "number", "1.50"),
    ('{"zip": 1e5}', "number", "1e5"),
    ('{"zip" : -0.0 }', "number", "-0.0"),
    ('{"a9": [1, 2], "zip":12345678901234567890123}', "number", "12345678901234567890123"),
    (r'{"note": "say \"7\", or 8 \\", "zip": 7.0}', "number", "7.0"),
    ('{"zip": "1.50"}', "string", "1.50"),
    ('{"zip": 01}', None, None),
    ('{"zip": 1.}', None, None),
    ('{"zip": null, "other": true}', "null", None)])
def test_number_text(spark, response, value_type, value):
    answers = spark.createDataFrame([("d", "sender", response, None)],
                                    "document_id string, task string, response string, updated_at timestamp")
    found = [(r.value_type, r.value) for r in flatten_response(answers).collect() if r.path == "zip"]
    assert found == ([(value_type, value)] if value_type else [])


def test_sender_fields_keep_number_text(spark):
    # An invented sender answer.
    answers = spark.createDataFrame([("d", "sender", '{"zip": 30.10, "name": "Ada"}', None)],
                                    "document_id string, task string, response string, updated_at timestamp")
    assert build_sender_analysis(answers).first().zip_code == "30.10"


def test_long_answers_are_read(spark):
    text = '{"note": "' + r'a\n\"1\" ' * 50_000 + '", "n": 2.0}'
    answers = spark.createDataFrame([("d", "sender", text, None)],
                                    "document_id string, task string, response string, updated_at timestamp")
    assert [r.value for r in flatten_response(answers).collect() if r.path == "n"] == ["2.0"]
