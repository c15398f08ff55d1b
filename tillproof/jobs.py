"""Registry of jobs by name, used by the CLI and schedulers."""

from tillproof.models import fees, forecast, linkage, risk, segments
from tillproof.plans import (
    cards,
    clearing,
    close,
    controls,
    corrected_lists,
    daily,
    deliveries,
    differences,
    evidence,
    file_days,
    history,
    loads,
    matching,
    monitoring,
    patterns,
    payment_tables,
    quarantine,
    sampling,
    stores,
    terminals,
    tills,
    totals,
    vouchers,
)
from tillproof.streaming import alerts, intake, live_totals, repeats

_JOBS = (
    daily.daily_reconciliation,
    daily.reconcile_landed_files,
    daily.reconcile_till_exports,
    daily.discrepancies,
    daily.report_csv_export,
    totals.card_net_totals,
    totals.card_split_totals,
    totals.finance_totals,
    totals.wallet_totals,
    totals.pos_totals,
    totals.journal_totals,
    totals.pos_export_totals,
    totals.pos_database_extract,
    deliveries.audit_feed_files,
    file_days.assign_file_days,
    deliveries.missing_deliveries,
    deliveries.duplicate_deliveries,
    deliveries.delivery_lag,
    loads.load_card_net_files,
    loads.load_card_split_files,
    loads.load_wallet_files,
    loads.load_journal_files,
    loads.load_finance_workbooks,
    loads.load_pos_export_workbooks,
    loads.load_master_workbooks,
    history.reconcile_all_days,
    history.late_data_restatement,
    payment_tables.payment_ledger,
    payment_tables.merge_resent_payments,
    close.daily_close_status,
    close.period_close,
    close.running_store_balance,
    close.receivable_aging,
    clearing.post_clearing_entries,
    differences.discrepancy_streaks,
    differences.timing_reversals,
    differences.worst_discrepancies,
    differences.hidden_gaps,
    differences.difference_breakdown,
    patterns.discrepancy_pattern_discovery,
    controls.control_totals,
    controls.report_drilldown,
    controls.unmapped_money,
    controls.misread_amounts,
    controls.booking_label_coverage,
    controls.pos_source_comparison,
    quarantine.quarantine_bad_values,
    terminals.master_conflicts,
    terminals.terminal_activity,
    terminals.terminal_id_repairs,
    evidence.terminal_store_evidence,
    corrected_lists.rebuild_terminal_master,
    stores.store_name_suggestions,
    stores.linked_store_groups,
    stores.site_hierarchy_totals,
    matching.match_tenders_by_reference,
    matching.open_items_by_amount,
    matching.closest_time_matching,
    cards.split_payment_matches,
    cards.double_charges,
    cards.refund_origins,
    vouchers.voucher_payment_allocation,
    tills.double_posted_tenders,
    tills.mislabelled_tenders,
    tills.mistyped_references,
    tills.till_clock_drift,
    sampling.monetary_unit_sample,
    monitoring.approx_payment_quantiles,
    monitoring.approx_active_counts,
    monitoring.approx_busiest_terminals,
    monitoring.unusual_store_days,
    intake.stream_file_intake,
    live_totals.stream_reconciliation,
    live_totals.stream_hourly_tenders,
    repeats.stream_drop_repeated_payments,
    alerts.stream_unsettled_tenders,
    alerts.stream_terminal_silences,
    forecast.receipts_forecast,
    risk.unsettled_tender_risk,
    linkage.learned_tender_linkage,
    segments.store_payment_segments,
    fees.terminal_fee_fit,
)

JOBS = {job.__name__: job for job in _JOBS}
