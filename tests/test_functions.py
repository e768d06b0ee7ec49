import datetime as dt


from matchmart.functions import (
    array_slot,
    json_path_or_default,
    null_placeholder,
    parse_id,
    parse_iso_timestamp,
    stamp_ingested_at,
    winner_flag,
    zero_fill,
)


def test_parse_id_reads_numbers_and_digit_strings(spark):
    df = spark.createDataFrame([("7",), ("1000015",), ("-3",), ("x",), ("12.5",), (" 7",), (None,), ("99999999999999999999",)], "t string")
    got = [r[0] for r in df.select(parse_id("t")).collect()]
    assert got == [7, 1000015, -3, None, None, None, None, None]


def test_iso_timestamps_drop_suffix_without_shifting(spark):
    rows = [
        ("2024-06-01T18:00:00Z",),
        ("2024-06-01T18:00:00+00:00",),
        ("2024-06-01T18:00:00.123456Z",),
        ("2024-06-01T18:00:00",),
        ("2024-06-01 18:00:00",),
        ("2024-06-01T18:00:00+02:00",),
        ("2024-02-30T00:00:00Z",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp("t")).collect()]
    assert got == [
        dt.datetime(2024, 6, 1, 18),
        dt.datetime(2024, 6, 1, 18),
        dt.datetime(2024, 6, 1, 18, 0, 0, 123456),
        dt.datetime(2024, 6, 1, 18),
        None,
        None,
        None,
        None,
    ]


def test_json_path_or_default(spark):
    rows = [
        ('{"winner": {"id": 5}}',),
        ('{"winner": {"id": "6"}}',),
        ('{"winner": {"id": null}}',),
        ('{"winner": {}}',),
        ('{"winner": null}',),
        ('{"winner": "x"}',),
        ('{}',),
        ('{"Winner": {"id": 5}}',),
        ('5',),
        ('{"winner": {"id": 7, "id": 8}, "name": 1, "name": 2}',),
        ('{"winner": "{\\"id\\": 5}"}',),
        ('{"winner": [{"id": 5}]}',),
        ('{"winner": {"id": "x"}}',),
    ]
    df = spark.createDataFrame(rows, "j string")
    got = [r[0] for r in df.select(json_path_or_default("j", "winner.id", -1)).collect()]
    assert got == [5, 6, None, -1, -1, -1, -1, -1, -1, 8, -1, -1, None]
    names = df.select(json_path_or_default("j", "name", "none", "string")).collect()
    assert [r[0] for r in names] == [*["none"] * 9, "2", *["none"] * 3]


def test_array_slot_never_raises_on_short_arrays(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([1],), ([],), (None,)], "a array<int>")
    got = [tuple(r) for r in df.select(array_slot("a", 0), array_slot("a", 1)).collect()]
    assert got == [(1, 2), (1, None), (None, None), (None, None)]


def test_winner_flag_is_never_null(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (1, None), (None, None)], "w long, t long")
    got = [r[0] for r in df.select(winner_flag("w", "t")).collect()]
    assert got == [True, False, False, False, False]


def test_zero_fill_and_typed_nulls(spark):
    df = spark.createDataFrame([(None,), (3,)], "c long")
    out = df.select(zero_fill("c").alias("z"), null_placeholder("bigint").alias("p"))
    assert [tuple(r) for r in out.collect()] == [(0, None), (3, None)]
    assert dict(out.dtypes)["p"] == "bigint"


def test_stamp_is_one_value_per_run(spark):
    df = spark.range(5).select(stamp_ingested_at("2026-01-01 00:00:00").alias("s"))
    assert {r.s for r in df.collect()} == {dt.datetime(2026, 1, 1)}
    assert dict(df.dtypes)["s"] == "timestamp_ntz"
    tz = dt.datetime(2026, 1, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert spark.range(1).select(stamp_ingested_at(tz)).first()[0] == dt.datetime(2026, 1, 1)


def test_zone_less_constants_ignore_the_session_time_zone(spark):
    from matchmart.functions import timestamp_ntz_literal

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(
            stamp_ingested_at("2026-01-01 00:00:00").alias("a"),
            stamp_ingested_at(dt.datetime(2026, 1, 1)).alias("b"),
            timestamp_ntz_literal("2025-01-01T00:00:00.000001").alias("c"),
        ).first()
        assert row.a == dt.datetime(2026, 1, 1) and row.b == dt.datetime(2026, 1, 1)
        assert row.c == dt.datetime(2025, 1, 1, 0, 0, 0, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
