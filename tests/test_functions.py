"""Edge-case tests for column expressions."""

import json
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groupmix.functions.colors import color_index, color_ramp, share_of_total
from groupmix.functions.dates import parse_compact_date
from groupmix.functions.geojson import parse_feature, parse_geometry
from groupmix.functions.sql import quote_literal
from groupmix.functions.urls import resolve_url
from groupmix.sources.pages import extract_anchors
from tests.support import plain_web
from tests.support.awkward import INVALID_DATES, INVALID_GEOMETRIES
from tests.support.tables import assert_same_rows, to_tuples

# Examples from RFC 3986, section 5.4, all resolved against the base URL http://a/b/c/d;p?q
RFC_EXAMPLES = """
    g:h g:h  g http://a/b/c/g  ./g http://a/b/c/g  g/ http://a/b/c/g/  /g http://a/g  //g http://g
    ?y http://a/b/c/d;p?y  g?y http://a/b/c/g?y  #s http://a/b/c/d;p?q#s  g#s http://a/b/c/g#s
    ;x http://a/b/c/;x  g;x?y#s http://a/b/c/g;x?y#s  . http://a/b/c/  ./ http://a/b/c/
    .. http://a/b/  ../ http://a/b/  ../g http://a/b/g  ../.. http://a/  ../../g http://a/g
    ../../../../g http://a/g  /./g http://a/g  /../g http://a/g  g. http://a/b/c/g.
    .g http://a/b/c/.g  g.. http://a/b/c/g..  ..g http://a/b/c/..g  ./../g http://a/b/g
    ./g/. http://a/b/c/g/  g/./h http://a/b/c/g/h  g/../h http://a/b/c/h  g;x=1/../y http://a/b/c/y
    g?y/../x http://a/b/c/g?y/../x  g#s/../x http://a/b/c/g#s/../x  http:g http:g
""".split()


def test_resolve_url_follows_rfc_3986(spark):
    cases = [
        ("http://a/b/c/d;p?q", *pair)
        for pair in zip(RFC_EXAMPLES[::2], RFC_EXAMPLES[1::2])
    ]
    cases += [
        ("HTTP://A.example", "x//%7e y?#", "HTTP://A.example/x//%7e y?#"),
        ("http://a?x=/y/", "g", "http://a/g"),
        ("http://a/b#f", "", "http://a/b#f"),
        ("http://a/b", "//[::1]:80/x[1]", "http://[::1]:80/x[1]"),
        ("http://a/b", "http://[broken/", None),
        ("http://a/b", None, None),
        ("https://u.example/a/", " https://v.example/x", "https://v.example/x"),
        ("https://u.example/a/", "\n/y\t/z\r\n", "https://u.example/y/z"),
        ("not absolute", "g", None),
        ("not absolute", "http://a/./g", "http://a/g"),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "base string, href string")
    assert_same_rows(df.withColumn("target", resolve_url("base", "href")), cases)


def test_extract_anchors_matches_reference_parser_on_generated_pages(spark):
    # The markup is synthetic and deliberately malformed.
    rng = random.Random(7)
    names = ["href", "HREF", "class", "Class", "data-href", "hreflang", "title"]
    values = ["", '=""', "=x", "= 'a  b\tc'", '="<a href=no>"']
    values += ["='it\"s'", "=a=b&amp;c/", '="&#60;"']
    texts = [
        "",
        " a < b ",
        "&amp;amp; &copy &nope; &#x1F3E5;",
        "<br/>",
        "\n",
        "<i title='>'>é</i>",
    ]
    texts += ["<!-- <a>x</a> -->", "<style>a>b{} <a></style>", "<abbr>c</abbr>"]
    texts += ["<script></script>"]

    def generate_anchor():
        attributes = "".join(
            f" {rng.choice(names)}{rng.choice(values)}" for _ in range(3)
        )
        content = "".join(rng.choices(texts, k=3))
        return rng.choice(
            [f"<a{attributes}>{content}</a>", f"<A\n{attributes} >{content}</A >"]
        )

    def generate_page():
        fragments = (
            rng.choice([generate_anchor(), rng.choice(texts), "<p>", "<a></a>"])
            for _ in range(8)
        )
        return "<!DOCTYPE html>" + "".join(fragments)

    long_page = (
        "<p class='x'>" * 30_000
        + "<a>"
        + "<b>y</b>" * 30_000
        + "</a><!--"
        + "-" * 10**6
    )
    pages = list(enumerate([long_page, *(generate_page() for _ in range(400))]))
    expected = [
        (page_id, pos, anchor.href, anchor.classes, anchor.text)
        for page_id, html in pages
        for pos, anchor in enumerate(plain_web.parse_anchors(html), 1)
    ]
    assert_same_rows(
        extract_anchors(spark.createDataFrame(pages, "id int, html string")), expected
    )


def test_parse_geometry_reports_first_validation_error(spark):
    valid_geometries = [
        ' { "coordinates" : [ 3, 49, 100 ], "type" : "Point" }\n',
        '{"type":"Polygon","coordinates":[[[-0.0,50,1],[1,50],[1,5.1e1],[0,50.0,2]]]}',
    ]
    cases = INVALID_GEOMETRIES | dict.fromkeys(valid_geometries)
    cases['{"type":"Point","coordinates":[0,50]},{}] junk'] = "not_json"
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed_df = df.withColumn("parsed", parse_geometry("text"))
    assert_same_rows(parsed_df.select("text", "parsed.fault"), cases.items())
    assert parsed_df.filter("parsed.shape IS NOT NULL").count() == len(valid_geometries)


def test_double_encoded_geojson_is_rejected(spark):
    point = {"type": "Point", "coordinates": [0, 50]}
    valid_feature = {"properties": {"name": "Côte"}, "geometry": point}
    double_encoded = {name: json.dumps(value) for name, value in valid_feature.items()}
    features = [
        valid_feature,
        double_encoded,
        json.dumps(valid_feature),
        valid_feature | {"geometry": None},
    ]
    df = spark.createDataFrame(
        [(json.dumps(feature),) for feature in features], "text string"
    )
    parsed_df = df.select(parse_feature("text").alias("feature")).select("feature.*")
    actual = to_tuples(
        parsed_df.select("properties.name", parse_geometry("geometry")["fault"])
    )
    assert actual == [
        ("Côte", None),
        (None, "not_json"),
        (None, "missing"),
        ("Côte", "missing"),
    ]


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    cases = dict.fromkeys([*INVALID_DATES, None, "2023041", "+2023041", "20231301"])
    cases |= {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_same_rows(df.withColumn("day", parse_compact_date("text")), cases.items())


def test_color_ramp_maps_shares_blue_to_red_and_null_to_transparent(spark):
    counts_df = spark.createDataFrame([(0, 4), (2, 2), (3, 0), (0, 0)], "a int, b int")
    indexed_df = counts_df.withColumn("share", share_of_total("a", "b")).withColumn(
        "i", color_index("share")
    )
    colors_df = indexed_df.withColumn("color", color_ramp("i")).select("i", "color.*")
    assert to_tuples(colors_df) == [
        pytest.approx((0, 0x3B / 255, 0x4C / 255, 0xC0 / 255, 1)),
        pytest.approx((128, 0xDD / 255, 0xDD / 255, 0xDD / 255, 1), abs=0.005),
        pytest.approx((255, 0xB4 / 255, 0x04 / 255, 0x26 / 255, 1)),
        (None, 0, 0, 0, 0),
    ]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.text("a'\"\\\n%_${}é"))
def test_quote_literal_round_trips_special_characters(spark, text):
    assert spark.range(1).selectExpr(quote_literal(text)).first()[0] == text
