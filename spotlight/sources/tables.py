"""Declared schemas of the input tables and a reader that conforms to them.

Each table lives as Parquet at ``{base_dir}/{name}.parquet`` (a file or a folder of part
files). Reading with a declared schema, instead of trusting whatever the files carry,
fixes the column types at the boundary: a file whose column cannot be read as the
declared type fails the read instead of leaking a wrong type into the joins.
Column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # media and marketing tables
    "ad_observations": (
        "obs_id bigint, observed_at timestamp, loaded_at timestamp, media string, "
        "source_advertiser string, source_brand string, brand_id double, raw_brand string, "
        "curated_brand string, legal_name string, advertiser_id double, curated_advertiser string, "
        "spend double, spots int"
    ),
    "brand_master": "row_ord bigint, alias string, clean_brand string, advertiser string",
    "titles": (
        "title_id string, remapped_to string, title_type string, original_title string, year int, "
        "episode_info string, cast_members string, genres string, countries string"
    ),
    "people": "name_id string, name string",
    "program_catalog": (
        "program_id string, series_id string, content_class string, program_title string, "
        "series_title string, release_year int, main_actor string, season_number int, "
        "episode_number int, is_animated boolean, original_language string, country string, "
        "program_xref bigint, season_xref bigint, series_xref bigint"
    ),
    "xref_ids": (
        "source string, ref_id string, product_id bigint, group_number bigint, "
        "product_number bigint, title_id string"
    ),
    "platform_titles": (
        "title_id string, title string, season int, release_year double, title_type string, "
        "platform string, aired_date date, regional_release_date date, data_date date"
    ),
    "film_lists": (
        "row_ord bigint, list_name string, title string, distributor string, genre string, studio string"
    ),
    "release_snapshots": (
        "snapshot_date date, title string, earliest_release_date string, distributor string, "
        "weeks int, gross double, admissions bigint"
    ),
    "report_rows": (
        "file_name string, file_modified timestamp, sheet string, row_no int, cells array<string>, "
        "read_error string"
    ),
    "fx_payloads": (
        "payload_id bigint, received_at timestamp, success boolean, timestamp bigint, source string, "
        "quotes map<string,double>, error struct<code:int,info:string>"
    ),
    "resolver_calls": (
        "call_id bigint, service string, case_key string, batch_id bigint, attempt int, "
        "sent_at timestamp, status int, query_rank int, hit_rank int, request string, body string"
    ),
    # retail (TPC-H style) tables behind the dashboard
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the files.
    """
    ddl = schema or SCHEMAS.get(name)
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(base_dir, name))
