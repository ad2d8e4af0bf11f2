"""Jobs against their SQL statements, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from fieldpay.plans import audit, explore, exports, reports, settlement
from tests.support import assert_same_rows, duckdb_rows

CASES = {
    "clean_closures": (settlement.clean_closures, settlement.CLEAN_CLOSURES_SQL),
    "null_token_cleaning": (settlement.null_token_cleaning, settlement.NULL_TOKEN_CLEANING_SQL),
    "billable_movements": (settlement.billable_movements, settlement.BILLABLE_MOVEMENTS_SQL),
    "classified_movements": (settlement.classified_movements, settlement.CLASSIFIED_MOVEMENTS_SQL),
    "material_totals": (settlement.material_totals, settlement.MATERIAL_TOTALS_SQL),
    "prepared_orders": (settlement.prepared_orders, settlement.PREPARED_ORDERS_SQL),
    "segment_rule_results": (settlement.segment_rule_results, settlement.SEGMENT_RULE_RESULTS_SQL),
    "settlement_run": (settlement.settlement_run, settlement.SETTLEMENT_RUN_SQL),
    "settle_altas_cobre": (settlement.settle_altas_cobre, settlement.SETTLE_ALTAS_COBRE_SQL),
    "settlement_with_smart_tv": (settlement.settlement_with_smart_tv,
                                 settlement.SETTLEMENT_WITH_SMART_TV_SQL),
    "unmapped_items": (audit.unmapped_items, audit.UNMAPPED_ITEMS_SQL),
    "dropped_orders_audit": (audit.dropped_orders_audit, audit.DROPPED_ORDERS_AUDIT_SQL),
    "summary_metrics": (reports.summary_metrics, reports.SUMMARY_METRICS_SQL),
    "top_technicians": (reports.top_technicians, reports.TOP_TECHNICIANS_SQL),
    "city_distribution": (reports.city_distribution, reports.CITY_DISTRIBUTION_SQL),
    "daily_series": (reports.daily_series, reports.DAILY_SERIES_SQL),
    "top_concepts": (reports.top_concepts, reports.TOP_CONCEPTS_SQL),
    "top_city_segment_matrix": (reports.top_city_segment_matrix,
                                reports.TOP_CITY_SEGMENT_MATRIX_SQL),
    "technician_performance": (reports.technician_performance, reports.TECHNICIAN_PERFORMANCE_SQL),
    "segment_comparison": (reports.segment_comparison, reports.SEGMENT_COMPARISON_SQL),
    "technician_monthly_statement": (reports.technician_monthly_statement,
                                     reports.TECHNICIAN_MONTHLY_STATEMENT_SQL),
    "concept_totals_by_segment": (reports.concept_totals_by_segment,
                                  reports.CONCEPT_TOTALS_BY_SEGMENT_SQL),
    "tariff_gaps": (reports.tariff_gaps, reports.TARIFF_GAPS_SQL),
    "filter_options": (explore.filter_options, explore.FILTER_OPTIONS_SQL),
    "filtered_statistics": (explore.filtered_statistics, explore.FILTERED_STATISTICS_SQL),
    "preview_rows": (explore.preview_rows, explore.PREVIEW_ROWS_SQL),
    "settlement_bundle_export": (exports.settlement_bundle_export,
                                 exports.SETTLEMENT_BUNDLE_EXPORT_SQL),
    "segment_partitioned_export": (exports.segment_partitioned_export,
                                   exports.SEGMENT_PARTITIONED_EXPORT_SQL),
    "department_totals": (reports.department_totals, reports.DEPARTMENT_TOTALS_SQL),
    "technician_materials": (reports.technician_materials, reports.TECHNICIAN_MATERIALS_SQL),
    "reclosed_orders": (audit.reclosed_orders, audit.RECLOSED_ORDERS_SQL),
    "order_totals": (reports.order_totals, reports.ORDER_TOTALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_dir, name):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, "sf0.001")
    got = job(spark, folder).toPandas()
    expected = duckdb_rows(sql, folder)
    assert_same_rows(got, expected, ordered=(name == "preview_rows"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_settlement_matches_statement_on_larger_and_odd_tables(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = settlement.settlement_lines(spark, folder).toPandas()
    assert_same_rows(got, duckdb_rows(settlement.SETTLEMENT_RUN_SQL, folder))
