"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyboard.models.forecast import period_end_sales_forecast
from tallyboard.models.freight import freight_cost_model, freight_overcharge_review
from tallyboard.models.peers import location_peer_groups
from tallyboard.models.risks import (
    appointment_cancellation_risk,
    expected_appointment_outlook,
    late_install_risk,
)
from tallyboard.plans.appointments.designers import (
    designer_home_locations,
    designer_name_collisions,
    shared_designer_markets,
    top_designers,
    top_designers_per_location,
)
from tallyboard.plans.appointments.outlook import (
    appointment_to_sale_conversion,
    approx_rolling_customers,
    design_appointment_counts,
    top_locations,
    top_locations_history,
)
from tallyboard.plans.bonus.history import (
    bonus_tier_spells,
    pace_backtest,
    sales_pace_history,
)
from tallyboard.plans.bonus.payout import weighted_bonus_payout
from tallyboard.plans.bonus.tiers import (
    bonus_pace_tiers,
    bonus_tier_gaps,
    location_bonus_tiers,
)
from tallyboard.plans.finance.ebitda import monthly_ebitda_margin
from tallyboard.plans.installs.audit import (
    lead_time_reconciliation,
    lead_time_row_quality,
)
from tallyboard.plans.installs.backlog import job_milestones, open_install_backlog
from tallyboard.plans.installs.export import lead_time_export
from tallyboard.plans.installs.lead_time import (
    approx_lead_time_percentiles,
    install_trend_five_windows,
    rolling_lead_time_by_location,
    sold_to_install_summary,
)
from tallyboard.plans.loading.feed_folders import feed_folder_load
from tallyboard.plans.locations.codes import location_code_lookup
from tallyboard.plans.manufacturing.claims import (
    claim_rate_windows,
    manufacturer_claim_history,
    manufacturer_claim_ranking,
)
from tallyboard.plans.manufacturing.remakes import remake_chain_roots
from tallyboard.plans.manufacturing.sheet import mfg_sheet_load, order_date_quality
from tallyboard.plans.manufacturing.turnaround import order_to_ship_turnaround
from tallyboard.plans.quality.inputs import (
    orphan_references,
    source_health_report,
    standard_filter_audit,
)
from tallyboard.plans.quality.repeats import double_entry_audit
from tallyboard.plans.refacing.exports import (
    formatted_amount_cleaning,
    refacing_summary,
    refacing_trailer_check,
)
from tallyboard.plans.refacing.orders import (
    refacing_feed_reconciliation,
    refacing_qualifying_jobs,
)
from tallyboard.plans.sales.board import board_publish_if_changed
from tallyboard.plans.sales.extract import cached_sales_extract
from tallyboard.plans.sales.history import (
    rolling_sales_by_location,
    sales_restatements,
    weekly_trend_report,
)
from tallyboard.plans.sales.incremental import (
    daily_sales_incremental,
    first_deposit_merge,
)
from tallyboard.plans.sales.totals import (
    location_change_indicators,
    monthly_revenue_by_location,
    payment_totals,
    sales_anchor_comparison,
    sales_by_location_code,
    system_sales_windows,
)
from tallyboard.plans.scorecard.cards import dashboard_card_text
from tallyboard.plans.scorecard.pages import dashboard_pages, wall_screen_refresh
from tallyboard.plans.scorecard.period import kpis_for_period
from tallyboard.plans.scorecard.refresh import (
    daily_kpi_refresh,
    location_scorecard,
    scorecard_backfill,
)
from tallyboard.plans.shipping.costs import (
    approx_cost_per_lb_percentiles,
    freight_cost_by_weight_band,
    shipment_surcharge_split,
    surcharge_type_breakdown,
)
from tallyboard.plans.shipping.invoices import (
    invoice_lag_profile,
    invoice_total_reconciliation,
    repeated_freight_billing,
)
from tallyboard.plans.shipping.kpis import (
    kpi_window_calendar,
    shipping_history_as_invoiced,
    shipping_summary,
)
from tallyboard.plans.shipping.latest_billing import shipment_invoice_upsert
from tallyboard.plans.shipping.workbook_load import load_invoice_workbooks
from tallyboard.streaming.appointments import (
    stream_appointment_outlook,
    stream_top_designers,
)
from tallyboard.streaming.feeds import stream_claim_rate, stream_lead_time_median
from tallyboard.streaming.payments import stream_deposit_watch, stream_system_sales
from tallyboard.streaming.shipments import (
    stream_anchored_shipping,
    stream_invoice_dedup,
)

_JOBS = (
    daily_kpi_refresh,
    scorecard_backfill,
    location_scorecard,
    dashboard_card_text,
    dashboard_pages,
    wall_screen_refresh,
    kpis_for_period,
    system_sales_windows,
    monthly_revenue_by_location,
    location_change_indicators,
    sales_anchor_comparison,
    payment_totals,
    sales_by_location_code,
    cached_sales_extract,
    board_publish_if_changed,
    first_deposit_merge,
    daily_sales_incremental,
    rolling_sales_by_location,
    sales_restatements,
    weekly_trend_report,
    design_appointment_counts,
    top_locations,
    top_locations_history,
    appointment_to_sale_conversion,
    approx_rolling_customers,
    top_designers,
    designer_home_locations,
    designer_name_collisions,
    top_designers_per_location,
    shared_designer_markets,
    location_code_lookup,
    sold_to_install_summary,
    install_trend_five_windows,
    rolling_lead_time_by_location,
    approx_lead_time_percentiles,
    lead_time_row_quality,
    lead_time_reconciliation,
    lead_time_export,
    open_install_backlog,
    job_milestones,
    refacing_summary,
    formatted_amount_cleaning,
    refacing_trailer_check,
    refacing_qualifying_jobs,
    refacing_feed_reconciliation,
    claim_rate_windows,
    manufacturer_claim_history,
    manufacturer_claim_ranking,
    mfg_sheet_load,
    order_date_quality,
    order_to_ship_turnaround,
    remake_chain_roots,
    shipping_summary,
    kpi_window_calendar,
    shipping_history_as_invoiced,
    shipment_invoice_upsert,
    shipment_surcharge_split,
    surcharge_type_breakdown,
    freight_cost_by_weight_band,
    approx_cost_per_lb_percentiles,
    invoice_total_reconciliation,
    repeated_freight_billing,
    invoice_lag_profile,
    load_invoice_workbooks,
    feed_folder_load,
    bonus_pace_tiers,
    location_bonus_tiers,
    bonus_tier_gaps,
    monthly_ebitda_margin,
    weighted_bonus_payout,
    sales_pace_history,
    bonus_tier_spells,
    pace_backtest,
    standard_filter_audit,
    source_health_report,
    orphan_references,
    double_entry_audit,
    stream_system_sales,
    stream_deposit_watch,
    stream_appointment_outlook,
    stream_top_designers,
    stream_lead_time_median,
    stream_claim_rate,
    stream_invoice_dedup,
    stream_anchored_shipping,
    period_end_sales_forecast,
    appointment_cancellation_risk,
    expected_appointment_outlook,
    late_install_risk,
    freight_cost_model,
    freight_overcharge_review,
    location_peer_groups,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
