"""Layouts of the raw extracts and of the published tables.

Raw extracts arrive with one column per field of the source system.  Column
names are lower case with ``_`` for separators; numbers are typed while
dates and clock times are kept as the raw text.  The published tables fix
narrower types (the source system's) and fold date and time texts into
wall-clock timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw incident extract, 28 columns in file order.
RAW_CRIME_DDL = (
    "dr_no bigint, date_rptd string, date_occ string, time_occ string, "
    "area int, area_name string, rpt_dist_no int, part_1_2 int, crm_cd int, "
    "crm_cd_desc string, mocodes string, vict_age int, vict_sex string, "
    "vict_descent string, premis_cd int, premis_desc string, "
    "weapon_used_cd int, weapon_desc string, status string, status_desc string, "
    "crm_cd_1 int, crm_cd_2 int, crm_cd_3 int, crm_cd_4 int, location string, "
    "cross_street string, lat double, lon double"
)

# Raw arrest extract, 25 columns in file order.
RAW_ARREST_DDL = (
    "report_id bigint, report_type string, arrest_date string, "
    "arrest_time string, area_id int, area_name string, "
    "reporting_district int, age int, sex_code string, descent_code string, "
    "charge_group_code int, charge_group_description string, "
    "arrest_type_code string, charge string, charge_description string, "
    "disposition_description string, address string, cross_street string, "
    "lat double, lon double, location string, booking_date string, "
    "booking_time string, booking_location string, booking_location_code bigint"
)

# Published crime table: the kept raw columns with the source system's
# types, then the occurrence timestamp (27 columns).
CLEAN_CRIME_DDL = (
    "dr_no bigint, date_rptd date, area smallint, area_name string, "
    "rpt_dist_no smallint, part_1_2 smallint, crm_cd smallint, "
    "crm_cd_desc string, mocodes string, vict_age smallint, vict_sex string, "
    "vict_descent string, premis_cd smallint, premis_desc string, "
    "weapon_used_cd int, weapon_desc string, status string, status_desc string, "
    "crm_cd_1 smallint, crm_cd_2 smallint, crm_cd_3 smallint, "
    "crm_cd_4 smallint, location string, cross_street string, lat float, "
    "lon float, DATETIMEOCC timestamp_ntz"
)

# Published arrest table: the kept raw columns, then the arrest and booking
# timestamps (23 columns).
CLEAN_ARREST_DDL = (
    "report_id bigint, report_type string, area_id smallint, area_name string, "
    "reporting_district smallint, age bigint, sex_code string, "
    "descent_code string, charge_group_code smallint, "
    "charge_group_description string, arrest_type_code string, charge string, "
    "charge_description string, disposition_description string, "
    "address string, cross_street string, lat double, lon double, "
    "location string, booking_location string, booking_location_code bigint, "
    "ArrestDateTime timestamp_ntz, BookingDateTime timestamp_ntz"
)

# Published per-area scorecard.
SCORECARD_DDL = (
    "neighborhood string, total_crimes bigint, total_arrests bigint, "
    "clearance_rate double, safety_score double, unique_crime_types bigint, "
    "unique_charge_types bigint, avg_victim_age double, avg_arrestee_age double"
)


# Type names used in the layouts above.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "double": DoubleType(),
    "float": FloatType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}


def struct(layout: str) -> StructType:
    """A ``StructType`` from a ``name type, name type, ...`` layout above."""
    fields = []
    for item in layout.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


RAW_CRIME = struct(RAW_CRIME_DDL)
RAW_ARREST = struct(RAW_ARREST_DDL)
CLEAN_CRIME = struct(CLEAN_CRIME_DDL)
CLEAN_ARREST = struct(CLEAN_ARREST_DDL)
SCORECARD = struct(SCORECARD_DDL)

# File names of the two extracts of each kind, older first.
CRIME_FILES: tuple[str, str] = ("crime_2010", "crime_2020")
ARREST_FILES: tuple[str, str] = ("arrest_2010", "arrest_2020")
