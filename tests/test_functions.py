"""Column functions on odd hand-made rows: log lines, adjacency lines, tokenizers,
money, dates and the distributed row index."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from rillet.functions.adjacency import adjacency_tokens, all_integer_tokens
from rillet.functions.logs import parse_access_line
from rillet.functions.numeric import exact_mean, safe_ratio, to_cents, to_fahrenheit
from rillet.functions.text import ascii_words, strip_non_ascii, unicode_words, whitespace_tokens
from rillet.operators.ranking import top_k_per_group, with_row_index
from rillet.sources.ingest import observation_date, parse_adjacency


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_access_lines_parse_whole_or_not_at_all(spark):
    # Made-up log lines: well-formed ones in several shapes, then broken ones.
    lines = [
        '10.1.2.3 - - [01/Mar/2026:10:00:00 +0530] "GET /a?q=1 HTTP/1.1" 200 1234',
        'host.example - bob [01/Mar/2026:10:00:00 -0700] "POST /b HTTP/1.0" 404 - "http://ref/" "agent x"',
        'localhost - - [31/Dec/2025:23:59:59 -0000] "GET /c" 304 -',
        '10.1.2.3 - - [01/mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 1',
        '10.1.2.3 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 99999999999999999999',
        '10.1.2.3 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 2000 1',
        '10.1.2.3 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1"',
        '"GET /a HTTP/1.1"',
        '\x00\x01\x02',
        '',
        None,
    ]
    df = _one_col(spark, lines).select("v", parse_access_line("v").alias("p"))
    got = [r.p for r in df.collect()]
    assert got[0].host == "10.1.2.3" and got[0].endpoint == "/a?q=1" and got[0].protocol == "HTTP/1.1"
    assert got[0].event_time.astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 1, 4, 30, tzinfo=dt.timezone.utc)
    assert got[0].status == 200 and got[0].content_size == 1234
    assert got[1].method == "POST" and got[1].content_size is None and got[1].status == 404
    assert got[1].event_time.astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 1, 17, 0, tzinfo=dt.timezone.utc)
    assert got[2].protocol is None and got[2].endpoint == "/c"
    assert all(p is None for p in got[3:])


def test_adjacency_lines_tokenise_on_any_white_space(spark):
    # Made-up adjacency lines: tabs, doubled and trailing spaces, bad tokens, a bare vertex.
    rows = [(1, "5 6  7 \t8 "), (2, "9"), (3, "  "), (4, "10 x 11"), (5, "12 12 13"),
            (6, "99999999999999999999 1"), (7, "\t14\t15"), (8, "16 17\u2028"), (9, "18\u0085"),
            (10, "9223372036854775807 1"), (11, "-9223372036854775809 1"), (12, "+19 -20\n")]
    lines = spark.createDataFrame(rows, "line_id bigint, line string")
    tokens = lines.select("line_id", adjacency_tokens("line").alias("t"),
                          all_integer_tokens(adjacency_tokens("line")).alias("exact"),
                          all_integer_tokens(adjacency_tokens("line"), "line").alias("ok"))
    got = tokens.collect()
    assert all(r.ok == r.exact for r in got)
    ok = {r.line_id: r.ok for r in got}
    assert ok == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: True, 8: False, 9: False,
                  10: True, 11: False, 12: True}
    edges, quarantine = parse_adjacency(lines)
    got = sorted((r.src, r.dst, r.line_id) for r in edges.collect() if r.dst is not None)
    assert got == [(5, 6, 1), (5, 7, 1), (5, 8, 1), (12, 12, 5), (12, 13, 5), (14, 15, 7), (19, -20, 12),
                   (9223372036854775807, 1, 10)]
    assert [(r.src, r.dst) for r in edges.collect() if r.dst is None] == [(9, None)]
    assert sorted(r.line_id for r in quarantine.collect()) == [3, 4, 6, 8, 9, 11]


def test_tokenizers_follow_their_character_classes(spark):
    # Made-up text with a decomposed diaeresis, a superscript, a no-break space,
    # an apostrophe, a hyphen and an underscore.
    text = "Naïve x² Café BAR don't well-known snake_case  \t"
    df = _one_col(spark, [text])
    row = df.select(whitespace_tokens("v").alias("w"), unicode_words("v").alias("u"),
                    ascii_words("v").alias("a")).first()
    assert row.w == ["Naïve", "x²", "Café", "BAR", "don't", "well-known", "snake_case"]
    assert row.u == ["nai", "ve", "x²", "café", "bar", "don", "t", "well", "known", "snake_case"]
    assert row.a == ["nai", "ve", "x", "caf", "bar", "don", "t", "well", "known", "snake_case"]
    assert df.select(strip_non_ascii(F.lit("café æon")).alias("s")).first().s == "caf on"


def test_cents_round_the_stored_float_half_away_from_zero(spark):
    values = [2.675, 0.125, -0.125, 19.99, -3.5, 1e7 + 0.5]
    df = spark.createDataFrame([(v,) for v in values], "v float")
    got = [r.c for r in df.select(to_cents("v").alias("c")).collect()]
    # 2.675 is stored as 2.67499995...; 1e7 + 0.5 is stored as 1e7, the nearest 32-bit float.
    assert got == [decimal.Decimal(x) for x in ["2.67", "0.13", "-0.13", "19.99", "-3.50", "10000000.00"]]


def test_means_ratios_and_fahrenheit(spark):
    df = spark.createDataFrame([(5, 2, 3.0, 0.0, -178)], "s long, c long, a double, b double, t int")
    row = df.select(exact_mean("s", "c").alias("m"), exact_mean("s", F.lit(0)).alias("z"),
                    safe_ratio("a", "b").alias("r"), safe_ratio("a", F.lit(None)).alias("rn"),
                    to_fahrenheit("t").alias("f")).first()
    assert row.m == decimal.Decimal("2.50") and row.z is None
    assert row.r == 0.0 and row.rn == 0.0
    assert row.f == round(-178 * 0.1 * 9 / 5 + 32, 2)


def test_observation_dates_must_be_real_calendar_days(spark):
    df = _one_col(spark, [20240229, 20230229, 20231301, 2023131, 19991231, None], "v int")
    got = [r.d for r in df.select(observation_date("v").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(1999, 12, 31), None]


def test_row_index_numbers_a_total_order_across_partitions(spark):
    rows = [(i % 7, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(9)
    out = with_row_index(df, [F.col("v"), F.col("g")], "i", total="n", partitions=5)
    got = sorted((r.i, r.v, r.g, r.n) for r in out.collect())
    expected = sorted(rows, key=lambda t: (t[1], t[0]))
    assert [r[0] for r in got] == list(range(500))
    assert [(r[2], r[1]) for r in got] == expected
    assert {r[3] for r in got} == {500}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_row_index_is_distinct_with_columns_outside_the_order(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(300_000).select((F.col("id") % 1_000).alias("g"), F.xxhash64("id").alias("other"), F.rand(3).alias("r"))
        got = with_row_index(rows, [F.col("g")], "i").agg(F.countDistinct("i"), F.min("i"), F.max("i")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(got) == (300_000, 0, 299_999)


def test_top_k_per_group_keeps_k_rows_with_ties_broken(spark):
    rows = [("a", 5, "x"), ("a", 5, "w"), ("a", 3, "z"), ("a", 1, "y"), ("b", 2, "q")]
    df = spark.createDataFrame(rows, "g string, n int, e string")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("e")], 2).collect())
    assert got == [("a", 5, "w", 1), ("a", 5, "x", 2), ("b", 2, "q", 1)]


def test_records_split_on_a_literal_separator_and_cast_by_position(spark):
    from rillet.sources.files import parse_records
    # Made-up "::"-separated lines: a short one, a bad number and an extra field.
    lines = _one_col(spark, ["1::2::3.5", "4::x", "5::6::7::extra", ""], "value string")
    got = [tuple(r) for r in parse_records(lines, "::", "a bigint, b int, c double").collect()]
    assert got == [(1, 2, 3.5), (4, None, None), (5, 6, 7.0), (None, None, None)]


def test_ascii_words_split_before_lower_casing(spark):
    # Made-up text: a Kelvin sign, a dotted capital I and a line with no word at all.
    df = _one_col(spark, ["Kelvin İstanbul MIXED_Case 42", "", "--- ...", None])
    got = [r.a for r in df.select(ascii_words("v").alias("a")).collect()]
    assert got == [["elvin", "stanbul", "mixed_case", "42"], [], [], None]


def test_a_log_line_must_end_where_it_ends(spark):
    from rillet.functions.logs import parse_access_line
    # A made-up request line.
    line = '10.0.0.1 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 12'
    df = _one_col(spark, [line, line + "\n"], "v string")
    assert [r.p is None for r in df.select(parse_access_line("v").alias("p")).collect()] == [False, True]
