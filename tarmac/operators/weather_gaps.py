"""Weather for every airport and day, borrowed from the nearest airport that reports it where its own is missing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("tavg", "prcp", "wspd")
EARTH_RADIUS_KM = 6371.0
#: Distances computed at once; bounds the memory of a day with many gaps.
BLOCK = 1 << 22


def distance_km(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Great-circle distance in km, to the millimetre, so that equally distant airports compare as equal."""
    lat_a, lon_a, lat_b, lon_b = (np.radians(x) for x in (lat_a, lon_a, lat_b, lon_b))
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1))), 6)


def fill_day(day: pd.DataFrame) -> pd.DataFrame:
    """One day of all airports: each missing measure is taken from the nearest placed airport that has it."""
    day = day.sort_values("airport_id", ignore_index=True)
    ids = day["airport_id"].to_numpy(object)
    lat, lon = day["latitude"].to_numpy(float), day["longitude"].to_numpy(float)
    placed = (np.abs(lat) <= 90) & (np.abs(lon) <= 180)
    out = day[["airport_id", "date"]].copy()
    sources = {}
    for measure in MEASURES:
        values = day[measure].to_numpy(float)
        own = ~np.isnan(values)
        lenders, gaps = np.flatnonzero(own & placed), np.flatnonzero(~own & placed)
        source = np.where(own, np.arange(len(day)), -1)
        for part in np.array_split(gaps, max(1, gaps.size * lenders.size // BLOCK)) if lenders.size else ():
            away = distance_km(lat[part, None], lon[part, None], lat[lenders], lon[lenders])
            source[part] = lenders[away.argmin(axis=1)]  # the first of equals has the smallest id
        found = source >= 0
        out[measure] = np.where(found, values[source], np.nan)
        sources[f"{measure}_from"] = np.where(found, ids[source], None)
    return out.assign(**sources)


def fill_weather_gaps(airports: DataFrame, weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """Temperature, precipitation and wind for every airport and calendar day, and the airport each value comes from.

    An airport without a valid position neither borrows nor lends.  A measure
    that no airport has on a day stays NULL.  Days are filled apart from each
    other; a task holds one day of all airports.
    """
    first, last = (calendar.agg(f("full_date")).scalar() for f in (F.min, F.max))
    grid = airports.select("airport_id", "latitude", "longitude", F.explode(F.sequence(first, last)).alias("date"))
    days = grid.join(weather.select("airport_id", "date", *MEASURES), ["airport_id", "date"], "left")
    filled = days.groupBy("date").applyInPandas(
        fill_day, "airport_id string, date date, " + ", ".join(f"{m} double" for m in MEASURES) + ", "
        + ", ".join(f"{m}_from string" for m in MEASURES))
    return filled.withColumns({m: F.when(F.col(f"{m}_from").isNotNull(), F.col(m)) for m in MEASURES})
