"""Tests for ingesting page and record files into staging. The malformed inputs are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from strongroom.ingest.pages import parse_envelopes
from strongroom.ingest.records import detect_schema_drift
from tests.samples import character, landed, page, record, staging


def write_pages(output_dir, *bodies):
    output_dir.mkdir()
    for number, body in enumerate(bodies):
        (output_dir / f"page-{number}.json").write_text(body, encoding="utf-8")
    return str(output_dir)


def test_parse_envelopes_classifies_each_validation_error(spark):
    expected = {
        None: "no_body",
        page(None)[:-1]: "not_json",
        "[]": "not_object",
        '{"info": {"next": null}, "results": "[]"}': "no_results",
        '{"info": {}, "results": []}': "no_next",
        page(""): "ok",
    }
    parsed_df = parse_envelopes(landed(spark, *expected))
    assert dict(parsed_df.select("body", "verdict").collect()) == expected


@pytest.mark.parametrize(("depth", "length"), [(1, 21_000_000), (1500, 1)])
def test_valid_page_exceeding_parser_limits_raises_descriptive_error(
    spark, depth, length
):
    def get_verdict(suffix):
        prefix = F.lit('{"info": {"next": null}, "results": ' + "[" * depth + '"')
        body = F.concat(
            prefix, F.repeat(F.col("id").cast("string"), length), F.lit(suffix)
        )
        return (
            parse_envelopes(spark.range(1).select(body.alias("body")))
            .select("verdict")
            .first()
        )

    assert get_verdict('"') == ("not_json",)
    with pytest.raises(PySparkException, match="well-formed JSON of .* exceeds"):
        get_verdict('"' + "]" * depth + "}")
