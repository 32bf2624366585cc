import math
import os
import tempfile

from snapcast.sources.csv_files import read_csv_inferred, read_csv_strings, read_headerless, write_csv

# Made-up book rows with awkward text: commas, doubled quotes, a line break, edge spaces, accents.
BOOKS = [
    ("1", "7", 'Fantastic Beasts, and "Where" to Find Them', "11/18/2016", "http://example.com/1"),
    ("2", None, "  leading and trailing  ", "1/1/90", ""),
    ("3", "", "Le Petit Prince — édition spéciale", "4/6/5", None),
    ("4", "9", "two\nlines", "", "http://example.com/4"),
    ("5", "3", "", None, "http://example.com/5"),
]


def test_text_round_trip_keeps_every_value(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snapcast-csv-"), "books")
    df = spark.createDataFrame(BOOKS, "id string, authorId string, title string, releaseDate string, link string")
    write_csv(df.repartition(3), path)
    back = {r.id: tuple(r) for r in read_csv_strings(spark, path).collect()}
    for row in BOOKS:
        want = tuple(None if v == "" else v for v in row)
        assert back[row[0]] == want


def test_headerless_with_carriage_returns(spark):
    folder = tempfile.mkdtemp(prefix="snapcast-cr-")
    with open(os.path.join(folder, "checks.csv"), "w", newline="") as fh:
        fh.write("2,19.99\r14,500\r,50\r5,\r20,NaN\r3,21.5")
    df = read_headerless(spark, folder, ["guest", "price"])
    assert dict(df.dtypes) == {"guest": "int", "price": "double"}
    rows = [(r.guest, r.price) for r in df.collect()]
    assert rows[:4] == [(2, 19.99), (14, 500.0), (None, 50.0), (5, None)]
    assert rows[4][0] == 20 and math.isnan(rows[4][1]) and rows[5] == (3, 21.5)


def test_inferred_read(spark):
    folder = tempfile.mkdtemp(prefix="snapcast-inf-")
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        fh.write('FIPS,Admin2,Country_Region,Confirmed,Lat\n1001,"A, B",US,5,1.5\n,,Italy,7,\n')
    df = read_csv_inferred(spark, folder)
    types = dict(df.dtypes)
    assert types["FIPS"] == "int" and types["Confirmed"] == "int" and types["Lat"] == "double"
    assert [r.Admin2 for r in df.collect()] == ["A, B", None]
