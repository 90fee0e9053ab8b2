"""The standardised feed and the mapping's drift, against the brand rules in plain Python."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spotlight.plans import brands

BASES = ["sf0001", "odd"]


def tables(base):
    return (pd.read_parquet(os.path.join(base, f"{name}.parquet")) for name in ("ad_observations", "brand_master"))


def resolved(row):
    master = row["master"] or {}
    return master.get("advertiser"), None if row["tier"] is None else "brand" if row["tier"] <= 3 else "advertiser", row["n"]


def test_drift_names_each_kind_of_change(spark):
    # made-up brands for the test: what the early rows say about the advertiser is corrected later
    master = spark.createDataFrame([(1, "Other", "Other", "Alfa"), (2, "More", "More", "Beta")], "row_ord long, alias string, clean_brand string, advertiser string")
    master.createOrReplaceTempView("made_up_master")
    names = {"Zeb": ("Nobody", "Alfa"), "Qui": ("Alfa", "Nobody"), "Wok": ("Alfa", "Beta"), "Yam": ("Alfa", "Alfa")}
    rows = []
    for k, (brand, (before, after)) in enumerate(names.items()):
        rows += [(10 + k, dt.datetime(2025, 1, 2), brand, before), (k, dt.datetime(2025, 9, 2), brand, after)]
    f = spark.createDataFrame(rows, "obs_id long, loaded_at timestamp, source_brand string, source_advertiser string")
    for name in ("raw_brand", "curated_brand", "legal_name", "curated_advertiser"):
        f = f.selectExpr("*", f"cast(null as string) as {name}")
    f = f.selectExpr("*", "cast(null as double) as brand_id", "cast(null as double) as advertiser_id")
    keyed = "row_ord, alias, clean_brand, advertiser"
    indexes = spark.sql(f"select 'alias' index, upper(alias) key, {keyed} from made_up_master union all select 'advertiser', upper(advertiser), {keyed} from made_up_master")
    got = brands.mapping_drift(f, indexes, dt.datetime(2025, 7, 1)).collect()
    assert {(r.brand_key, r.change, r.n_before, r.n_after) for r in got} == {("ZEB", "gained", 1, 2), ("QUI", "lost", 1, 2), ("WOK", "switched", 1, 2)}
