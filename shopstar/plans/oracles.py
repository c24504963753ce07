"""DuckDB SQL that states the result of some queries over the raw tables, for tests."""

from __future__ import annotations

from shopstar.plans import cleaning, reports


def oracle_queries() -> dict[str, str]:
    return {
        "line_pair_alignment": reports.LINE_PAIR_ALIGNMENT_SQL,
        "order_cleaning_audit": reports.ORDER_CLEANING_AUDIT_SQL,
        "late_export_rows": reports.LATE_EXPORT_ROWS_SQL,
        "earliest_order_date": reports.EARLIEST_ORDER_DATE_SQL,
        "clean_assignments": cleaning.CLEAN_ASSIGNMENTS_SQL,
        "clean_campaign_orders": cleaning.CLEAN_CAMPAIGN_ORDERS_SQL,
    }
