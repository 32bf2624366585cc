"""Schemas of the report data and the four header layouts of the daily report files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The common typed schema every layout is read into, in table order.
REPORT_FIELDS: tuple[tuple[str, str], ...] = (
    ("fips", "int"),
    ("admin", "string"),
    ("state", "string"),
    ("country", "string"),
    ("lastUpdate", "timestamp"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("confirmed", "int"),
    ("deaths", "int"),
    ("recovered", "int"),
    ("active", "int"),
    ("combinedKey", "string"),
    ("incidenceRate", "double"),
    ("caseFatalityRatio", "double"),
)

# Columns ingest adds: the layout that read the row and the date in the file name.
LINEAGE_FIELDS: tuple[tuple[str, str], ...] = (("ingester", "int"), ("reportedDate", "date"))

# Column cleaning adds: the calendar date of lastUpdate.
CLEAN_EXTRA_FIELDS: tuple[tuple[str, str], ...] = (("date", "date"),)

INGESTED_FIELDS = REPORT_FIELDS + LINEAGE_FIELDS
CLEAN_FIELDS = INGESTED_FIELDS + CLEAN_EXTRA_FIELDS

REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]
INGESTED_COLUMNS = [name for name, _ in INGESTED_FIELDS]
CLEAN_COLUMNS = [name for name, _ in CLEAN_FIELDS]

MEASURES = ("confirmed", "deaths", "recovered", "active")

# Raw report lines: one row per text line of one version of one file.
LINES_DDL = "path string, line_no int, line string, arrived timestamp"

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def struct_of(fields) -> T.StructType:
    """A nullable StructType from (name, sql type) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


def ddl_of(fields) -> str:
    return ", ".join(f"{n} {t}" for n, t in fields)


@dataclass(frozen=True)
class Layout:
    """One header layout of the daily report files.

    ``columns`` names, in file order, the common-schema column each CSV field is bound to;
    common columns it does not list are NULL for this layout.
    """

    number: int
    header: str
    columns: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.columns)


# The exact header lines of the four layouts, in layout order, and the columns they supply.
LAYOUTS: tuple[Layout, ...] = (
    Layout(
        1,
        "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered",
        ("state", "country", "lastUpdate", "confirmed", "deaths", "recovered"),
    ),
    Layout(
        2,
        "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude",
        ("state", "country", "lastUpdate", "confirmed", "deaths", "recovered", "latitude", "longitude"),
    ),
    Layout(
        3,
        "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key",
        ("fips", "admin", "state", "country", "lastUpdate", "latitude", "longitude",
         "confirmed", "deaths", "recovered", "active", "combinedKey"),
    ),
    Layout(
        4,
        "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,"
        "Combined_Key,Incidence_Rate,Case-Fatality_Ratio",
        ("fips", "admin", "state", "country", "lastUpdate", "latitude", "longitude",
         "confirmed", "deaths", "recovered", "active", "combinedKey", "incidenceRate", "caseFatalityRatio"),
    ),
)

MAX_LAYOUT_WIDTH = max(layout.width for layout in LAYOUTS)
