"""Every query with expected-result SQL agrees with DuckDB on the same Parquet tables.

Checked on sf0.01 and on the small table copy with NULLs, repeated rows and
repeated keys.
"""

import pytest

import oracle
from conftest import scale_dir
from strata.plans import loads
from strata.plans.sales import jobs as sales
from strata.plans.sales import drift, prices, release, sheet, star
from strata.plans.tournament import jobs as tournament
from strata.plans.tournament import history, layers, matches, players, progress

CASES = [
    (tournament, matches, ["team_label_parse", "parse_score", "played_matches", "team_match_results",
                           "team_performance", "group_stage_standings", "tournament_summary", "match_details"]),
    (tournament, tournament, ["squad_summary", "venue_attendance", "referee_summary", "inline_lookup",
                              "conditional_counts", "filter_nulls", "union_by_name", "row_count"]),
    (tournament, layers, ["duplicate_player_ids", "bronze_ingest", "silver_transform", "gold_load",
                          "tournament_refresh"]),
    (tournament, players, ["fact_player_statistics", "typed_players", "top_scorers", "top_assists",
                           "player_offensive_ranking", "player_defensive_discipline", "typed_goalkeepers",
                           "goalkeeper_ranking"]),
    (release, release, ["quarantine_release"]),
    (prices, prices, ["sale_price_fill"]),
    (drift, drift, ["sales_drift"]),
    (history, history, ["player_history"]),
    (progress, progress, ["knockout_results", "standings_by_day", "player_feed_gaps"]),
    (loads, loads, ["load_log_gated_load", "rule_valid_date", "rule_country_code", "rule_file_suffix", "rule_positive",
                    "rule_allowed_status", "load_log_validation", "gate_first_failure", "schema_contract",
                    "loads_enriched", "loads_by_country", "loads_by_status", "loads_by_day",
                    "high_volume_countries", "open_load_failures", "null_column_names", "table_overwrite"]),
    (sheet, sheet, ["seller_report_publish", "price_stats_by_category", "price_global_stats", "sale_records_describe",
                    "exact_quartiles",
                    "daily_seller_products", "category_countries", "distinct_products_per_seller",
                    "category_sales_totals", "selected_regions_totals", "sales_by_selected_region",
                    "seller_sales_report", "value_domains", "project_columns", "literal_column",
                    "filter_compare", "filter_parameter", "filter_in_list", "filter_conjunction", "group_sum",
                    "group_count", "group_avg", "group_min_max", "sort_single_key", "sort_multi_key",
                    "limit_rows"]),
    (sales, star, ["customer_master", "sales_validation_run", "accepted_sales", "quarantined_sales", "split_overlap",
                   "reconcile_counts", "foreign_key_quality", "sales_star_inner", "sales_star_left",
                   "customer_orphans", "product_orphans", "discarded_sales", "sales_with_region",
                   "regions_without_sales", "regional_report", "sales_by_customer", "sales_by_product",
                   "top_customer", "buyer_labels", "first_nonpositive_sale", "join_inner", "join_left",
                   "top_k"]),
]
PARAMS = [(job_mod, sql_mod, name) for job_mod, sql_mod, names in CASES for name in names]
ORDERED = {"loads_by_day", "high_volume_countries", "sort_single_key", "sort_multi_key", "limit_rows", "top_k"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    root = scale_dir(data_dir, request.param)
    return root, oracle.duck(root)


@pytest.mark.parametrize("job_mod,sql_mod,name", PARAMS, ids=[p[2] for p in PARAMS])
def test_query_matches_sql(spark, scale, job_mod, sql_mod, name):
    root, con = scale
    df = getattr(job_mod, f"run_{name}")(spark, root)
    oracle.check(df, con, getattr(sql_mod, f"{name.upper()}_SQL"), ordered=name in ORDERED)
