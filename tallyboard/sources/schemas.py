"""Input schemas. Manually entered and exported values remain strings until they are cleaned.

Timestamps are in local time. Flags are 'y' or 'n'; any other value fails every flag predicate.
Where a table has an `id` (or `ord`), it is unique; the four feeds may contain duplicate rows.
"""

SCHEMAS = {
    "franchisee": "id BIGINT, display_name STRING, active STRING, exclude_from_reports STRING",
    "location_code": "ord BIGINT, city STRING, code STRING",
    "kpi_target": """
        id BIGINT, franchisee_id BIGINT, metric STRING, period_start DATE, period_end DATE,
        target_value DOUBLE, min85 DOUBLE, max115 DOUBLE, lower_is_better BOOLEAN,
        cumulative BOOLEAN""",
    "siteuser": "id BIGINT, firstname STRING, lastname STRING, active STRING",
    "appointment": """
        id BIGINT, franchisee_id BIGINT, siteuser_id BIGINT, customer_id BIGINT,
        appointment_type_id INT, cancelled STRING, active STRING,
        date_and_time_starts TIMESTAMP_NTZ, date_added TIMESTAMP_NTZ""",
    "job": """
        id BIGINT, franchisee_id BIGINT, customer_id BIGINT, job_type_id INT,
        current_status_id INT, active STRING, order_total DECIMAL(18,2),
        date_added TIMESTAMP_NTZ""",
    "customer_payment": """
        id BIGINT, job_id BIGINT, amount DECIMAL(18,2), date_added TIMESTAMP_NTZ,
        entered_at TIMESTAMP_NTZ, active STRING, include_flag STRING""",
    "job_line": "id BIGINT, job_id BIGINT, product_kind STRING, quantity INT",
    "lead_time_feed": """
        job_id BIGINT, install_date DATE, days_deposit_to_install STRING, under_10_weeks STRING""",
    "refacing_feed": "export_id BIGINT, job_id STRING, sold_at STRING, revenue STRING",
    "mfg_sheet": """
        order_no BIGINT, parent_order_no BIGINT, job_id BIGINT, manufacturer STRING,
        order_type STRING, order_date STRING, ship_date STRING, line_items_count STRING,
        notes STRING""",
    "shipment": """
        tracking_no STRING, invoice_no BIGINT, invoice_date DATE, job_id BIGINT, ship_date STRING,
        weight DOUBLE, base_freight DOUBLE, total DOUBLE, is_pallet BOOLEAN,
        surcharges ARRAY<STRUCT<charge_type: STRING, amount: DOUBLE>>""",
    "bonus_weight": "id BIGINT, period_start DATE, metric STRING, bucket STRING, weight_pct DOUBLE",
    "pnl_close": "id BIGINT, franchisee_id BIGINT, month_start DATE, closed_on DATE",
    "pnl_line": """
        id BIGINT, franchisee_id BIGINT, booked_on DATE, category STRING, amount DECIMAL(18,2)""",
}
