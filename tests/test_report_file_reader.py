import datetime as dt
import os
import tempfile

from snapcast.operators.quality import enforce_rules, enforce_with_sql

H2 = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude"
H3 = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key"

# Made-up report files: a byte-order mark, CR-only line ends, an upper-case suffix, a space in a
# name, an unknown header, a header-only file, an empty file and a non-CSV file.
FILES = {
    "02-15-2020.csv": "\ufeff" + H2 + "\n" + ",South Korea,2020-02-14T06:08:27,85,0,0,11.5,-165.8\n",
    "04-15-2020.csv": H3 + "\r" + '1002,Ormi,Losol,US,4/14/20 5:08,8.2,118.1,49,0,0,49,"Ormi, Losol, US"\r',
    "04-16-2020.CSV": H3 + "\n" + ",,,Saint-Élise,4/15/20 9:47,-45.1,-128.9,395,14,86,295,Saint-Élise\n",
    "04-16-2020 (1).csv": H3 + "\n" + ",,,Italy ,4/15/20 9:47,,,7,,,,\n",
    "04-17-2020_extra.csv": "a,b,c\n1,2,3\n",
    "04-18-2020.csv": H3 + "\n",
    "04-19-2020.csv": "",
    "notes.txt": H2 + "\n",
}


def _write_folder():
    folder = tempfile.mkdtemp(prefix="snapcast-files-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_rules_through_sql_equal_column_rules(spark, medium_dir):
    checks = spark.read.parquet(os.path.join(medium_dir, "restaurant_checks.parquet"))
    via_sql = sorted(tuple(r) for r in enforce_with_sql(spark, checks).collect())
    via_columns = sorted(tuple(r) for r in enforce_rules(checks).collect())
    assert via_sql == via_columns
