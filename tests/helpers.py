"""Building extract rows in the raw layouts and comparing results."""

from __future__ import annotations

import math

from blotter.schemas import RAW_ARREST, RAW_CRIME

# Field values for rows the tests build; all are made up for the tests.
CRIME_DEFAULTS = {
    "dr_no": 1, "date_rptd": "2020-01-02", "date_occ": "2020-01-01", "time_occ": "1200",
    "area": 1, "area_name": "North", "rpt_dist_no": 101, "part_1_2": 1, "crm_cd": 310,
    "crm_cd_desc": "THEFT", "mocodes": None, "vict_age": 30, "vict_sex": "M",
    "vict_descent": "H", "premis_cd": 101, "premis_desc": "STREET", "weapon_used_cd": None,
    "weapon_desc": None, "status": "IC", "status_desc": "Invest Cont", "crm_cd_1": 310,
    "crm_cd_2": None, "crm_cd_3": None, "crm_cd_4": None, "location": "100 MAIN ST",
    "cross_street": None, "lat": 34.0522, "lon": -118.2437,
}

ARREST_DEFAULTS = {
    "report_id": 1, "report_type": "BOOKING", "arrest_date": "2020-01-05", "arrest_time": "1000",
    "area_id": 1, "area_name": "North", "reporting_district": 101, "age": 30, "sex_code": "M",
    "descent_code": "H", "charge_group_code": 6, "charge_group_description": "Larceny",
    "arrest_type_code": "M", "charge": "484(A)PC", "charge_description": "PETTY THEFT",
    "disposition_description": None, "address": "100 MAIN ST", "cross_street": None,
    "lat": 34.0522, "lon": -118.2437, "location": "POINT (-118.2437 34.0522)",
    "booking_date": "2020-01-05", "booking_time": "1100", "booking_location": "CENTRAL",
    "booking_location_code": 4200,
}


def crime_rows(spark, rows: list[dict]):
    """Crime extract rows: each dict overrides the defaults above."""
    data = [tuple({**CRIME_DEFAULTS, **r}[f.name] for f in RAW_CRIME.fields) for r in rows]
    return spark.createDataFrame(data, RAW_CRIME)


def arrest_rows(spark, rows: list[dict]):
    """Arrest extract rows: each dict overrides the defaults above."""
    data = [tuple({**ARREST_DEFAULTS, **r}[f.name] for f in RAW_ARREST.fields) for r in rows]
    return spark.createDataFrame(data, RAW_ARREST)


def normalized(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def as_multiset(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, floats rounded, for order-insensitive checks."""
    out = [tuple(normalized(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
