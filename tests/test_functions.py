"""Tests for column expressions and byte helpers, using hand-computed expected values."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from boxframe.functions import paths, plain_yaml
from boxframe.functions.geometry import Box, CenterBox, ImageSize, iou
from boxframe.functions.numbers import (
    format_count_with_percentage,
    precision_recall_f1,
    rounded_percentage,
)
from boxframe.functions.picture_bytes import is_complete, read_header
from boxframe.functions.strict_json import parse_json_strict
from tests.tiny_dataset import make_solid_png, make_grey_jpeg


def box(*corners) -> Box:
    return Box(*(lit(corner).cast("double") for corner in corners))


def values(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def test_iou_matches_hand_computed_values(spark):
    square = box(0, 0, 10, 10)
    cases = [
        (square, 1),
        (box(5, 0, 15, 10), 1 / 3),
        (box(2, 2, 4, 4), 0.04),
        (box(0, 0, 10, 5), 0.5),
        (box(10, 0, 20, 10), 0),
        (box(20, 20, 30, 30), 0),
        (box(5, 5, 5, 5), 0),
        (box(10, 10, 0, 0), 0),
        (box(0, 0, None, 10), 0),
    ]
    assert values(spark, *(iou(square, other) for other, _ in cases)) == tuple(
        expected for _, expected in cases
    )


def test_box_normalisation_round_trips(spark):
    image_size = ImageSize(1280, 720)
    normalised = box(576, 288, 704, 432).normalised(image_size)
    assert values(spark, *normalised) == (0.5, 0.5, 0.1, 0.2)
    assert values(spark, *normalised.in_pixels(image_size)) == (576, 288, 704, 432)
    assert values(spark, *normalised.as_drawn(image_size)) == pytest.approx(
        (576, 288, 704, 432)
    )


def test_normalising_by_zero_image_dimension_returns_null(spark):
    assert CenterBox(*values(spark, *box(0, 0, 4, 4).normalised(ImageSize(0, 8)))) == (
        None,
        0.25,
        None,
        0.5,
    )


def test_whole_pixels_truncates_toward_zero(spark):
    assert values(spark, *box(3.9, -0.5, -1.5, 1e30).whole_pixels()) == (3, 0, -1, None)


def test_size_classes_use_signed_area(spark):
    boxes = [
        box(0, 0, 31, 33),
        box(0, 0, 32, 32),
        box(0, 0, 96, 96),
        box(200, 0, 0, 200),
    ]
    assert values(spark, *(b.size_class for b in boxes)) == (
        "small",
        "medium",
        "large",
        "small",
    )


def test_percentages_round_half_to_even(spark):
    def make_count_literals(count, total):
        return lit(count).cast("bigint"), lit(total).cast("bigint")

    labels = [
        format_count_with_percentage(*make_count_literals(count, 20_000))
        for count in (25, 27, 201, 20_000)
    ]
    assert values(spark, *labels) == (
        "25 (0.12%)",
        "27 (0.14%)",
        "201 (1.00%)",
        "20000 (100.00%)",
    )
    assert values(spark, rounded_percentage(*make_count_literals(1, 1600), 3)) == (
        0.062,
    )


def test_scores_are_zero_when_denominator_is_zero(spark):
    counts_df = spark.createDataFrame(
        [(0, 0, 0), (1, 1, 3)], "tp BIGINT, fp BIGINT, fn BIGINT"
    )
    assert counts_df.select(*precision_recall_f1()).collect() == [
        (0, 0, 0),
        (0.5, 0.25, 1 / 3),
    ]


def test_path_helpers_replace_every_occurrence(spark):
    assert values(
        spark,
        paths.label_file_path(lit("set/images/key_images/val"), lit("a.jpg.jpg")),
        paths.label_file_path(lit("images"), lit("a.JPG")),
        paths.image_name_from_box_file(lit("x.txt/a.txt.txt")),
        paths.stem(lit("a.b.jpg")),
        paths.stem(lit("plain")),
        paths.parent_folder(lit("plain")),
    ) == (
        "set/labels/key_labels/val/a.txt.txt",
        "labels/a.JPG",
        "a.jpg.jpg",
        "a.b",
        "plain",
        "",
    )


def test_strict_json_accepts_only_one_complete_value_matching_schema(spark):
    # Synthetic inputs, each invalid in a different way.
    invalid_texts = [
        '[{"n": 1}] x',
        '[{"n": 1}][]',
        '[{"n": 1}],[]',
        '[{"n": 1}',
        '{"n": 1}',
        "[{'n': 1}]",
        '[{"n": NaN}]',
    ]
    texts = [' [{"n": 1}, null]\n', *invalid_texts, '[{"n": true}]', "null", ""]
    parsed = values(
        spark,
        *(parse_json_strict(lit(text), "ARRAY<STRUCT<n: DOUBLE>>") for text in texts),
    )
    assert parsed == ([(1.0,), None], *[None] * (len(texts) - 1))


def test_read_header_returns_main_image_size():
    assert read_header(make_grey_jpeg(640, 360, preview=make_grey_jpeg(16, 9))) == (
        "jpeg",
        640,
        360,
    )
    assert read_header(make_solid_png(7, 5)) == ("png", 7, 5)


@pytest.mark.parametrize(
    "picture",
    [make_grey_jpeg(24, 16, preview=make_grey_jpeg(8, 8)), make_solid_png(24, 16)],
    ids=["jpeg", "png"],
)
def test_truncated_image_reports_size_but_is_incomplete(picture):
    size_end_offset = (
        24 if picture.startswith(b"\x89") else picture.rindex(b"\xff\xc0") + 9
    )
    assert is_complete(picture) and is_complete(picture + b"trailer")
    for length in range(len(picture)):
        assert not is_complete(picture[:length])
        assert (read_header(picture[:length]) is not None) == (
            length >= size_end_offset
        )


@given(
    st.sampled_from([b"", b"\xff\xd8\xff", make_solid_png(1, 1)[:16]]),
    st.binary(max_size=80),
)
def test_arbitrary_bytes_never_raise(prefix, payload):
    assert read_header(prefix + payload) is not None or not is_complete(
        prefix + payload
    )


@pytest.mark.parametrize(
    "parser", [plain_yaml.yaml, None], ids=["with PyYAML", "without"]
)
@given(
    names=st.lists(
        st.text() | st.sampled_from(["no", "1.0", " truck ", "a: b # c", "\x85 "]),
        min_size=1,
    )
)
def test_arbitrary_class_names_round_trip_through_yaml(parser, names):
    config = {"path": "data", "test": None, "names": dict(enumerate(names))}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(plain_yaml, "yaml", parser)
        assert plain_yaml.load_yaml(plain_yaml.dump_yaml(config)) == config
