"""Delimited readers on hand-written files: line ends, separators inside fields, rows
longer or shorter than the schema, empty files and Latin-1 text."""

import os
import tempfile

from rillet.sources.files import scan_delimited


def _write(name, data: bytes):
    folder = tempfile.mkdtemp(prefix="rillet-files-")
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)
    return folder


def test_double_colon_fields_keep_a_single_colon_and_pad_short_rows(spark):
    # Made-up "::" records: a ':' inside a field, an extra field, a short row, CRLF ends.
    folder = _write("r.dat", b"1::a:b::3\r\n2::c::4::extra\r\n3::d\r\n")
    rows = [tuple(r) for r in scan_delimited(spark, folder, "id bigint, name string, n int", sep="::",
                                             quote=None).collect()]
    assert rows == [(1, "a:b", 3), (2, "c", 4), (3, "d", None)]


def test_empty_file_reads_as_no_rows(spark):
    folder = _write("empty.csv", b"")
    assert scan_delimited(spark, folder, "a int, b string").collect() == []


def test_latin1_text_and_leading_spaces_survive(spark):
    # Made-up pipe-separated Latin-1 line with an accented letter and surrounding spaces.
    folder = _write("m.txt", "7|  Café Noir (1999)  |x\n".encode("iso-8859-1"))
    rows = scan_delimited(spark, folder, "id bigint, title string", sep="|", encoding="ISO-8859-1",
                          quote=None).collect()
    assert [tuple(r) for r in rows] == [(7, "  Café Noir (1999)  ")]


def test_header_names_and_inferred_types_with_quoted_names(spark):
    # Made-up CSV with a header, CRLF ends, a quoted name holding a comma and an empty field.
    folder = _write("p.csv", b'person_id,name,age\r\n1,"Doe, Jane ",30\r\n2,Bo,\r\n')
    df = scan_delimited(spark, folder, header=True, infer=True)
    assert [f.name for f in df.schema.fields] == ["person_id", "name", "age"]
    assert [tuple(r) for r in df.orderBy("person_id").collect()] == [(1, "Doe, Jane ", 30), (2, "Bo", None)]


def test_catalogue_round_trip_sets_aside_what_latin1_cannot_carry(spark):
    import datetime as dt

    from rillet.sources.roundtrip import read_catalogue_latin1, write_catalogue_latin1
    # Made-up catalogue rows: accents, a comma, a ", The" suffix, trailing double spaces,
    # a pipe and a character outside Latin-1.
    rows = [(1, "Café, The (1999)  ", dt.date(1999, 1, 2), None, ["Drama", "Noir"]),
            (2, "Pipe | Dream (2001)", None, "http://x", []),
            (3, "Łódź Story (2003)", None, None, ["Comedy"]),
            (4, "Ordinary (2004)", dt.date(2004, 12, 31), "http://y", ["unknown"]),
            (5, 'Two\nlines, "quoted" (2005)', None, None, [])]
    movies = spark.createDataFrame(rows, "movie_id bigint, title string, released date, url string, genres array<string>")
    out = os.path.join(tempfile.mkdtemp(prefix="rillet-files-"), "items")
    write_catalogue_latin1(movies, out)
    got = sorted(tuple(r) for r in read_catalogue_latin1(spark, out).collect())
    assert got == [(1, "Café, The (1999)  "), (4, "Ordinary (2004)"), (5, 'Two\nlines, "quoted" (2005)')]
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in os.listdir(out) if f.startswith("part-"))
    assert "Café".encode("iso-8859-1") in raw and b"02-Jan-1999" in raw


def test_people_csv_round_trip_keeps_spaces_quotes_and_nulls(spark):
    from rillet.sources.roundtrip import read_people_csv, write_people_csv
    # Made-up people: spaces around names, a quote, a comma and a line break in a name, Latin-1 letters,
    # an empty name and nulls.
    rows = [(1, "  Ann  ", 30, 5), (2, 'Bo "B", Jr', None, 7), (3, "Zoë", 41, None), (3, "Zoë", 41, None),
            (4, "", 50, 1), (5, None, 51, 2), (6, "two\nlines", 52, 3), (7, '"', None, None)]
    people = spark.createDataFrame(rows, "person_id bigint, name string, age int, friends int")
    out = os.path.join(tempfile.mkdtemp(prefix="rillet-files-"), "people")
    write_people_csv(people, out)
    got = sorted((tuple(r) for r in read_people_csv(spark, out).collect()), key=repr)
    assert got == sorted(rows, key=repr)
    text = b"".join(open(os.path.join(out, f), "rb").read() for f in os.listdir(out) if f.startswith("part-"))
    # Only names are quoted, a null is an empty field, and lines end in CRLF.
    assert text.startswith(b"person_id,name,age,friends\r\n")
    assert b'4,"",50,1\r\n' in text and b"5,,51,2\r\n" in text
