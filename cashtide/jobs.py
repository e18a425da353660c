"""Registry of jobs that can be run by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from cashtide.learning.anomalies import payment_anomaly_scores
from cashtide.learning.daily import learn_daily_collections
from cashtide.learning.invoices import (
    learn_late_risk,
    learn_payment_delay,
    learn_payment_week,
)
from cashtide.learning.realisation import learn_plan_realisation
from cashtide.learning.segments import customer_payment_segments
from cashtide.plans.calendars.days import (
    align_due_dates,
    business_day_calendar,
    holiday_calendar,
    payment_day_classes,
)
from cashtide.plans.evaluation.outcomes import forecast_vs_actual, plan_vs_invoiced
from cashtide.plans.evaluation.plan_replay import plan_cash_backtest
from cashtide.plans.evaluation.replay import (
    forecast_parameter_sweep,
    receivables_backtest,
)
from cashtide.plans.evaluation.scorecard import prediction_rule_scorecard
from cashtide.plans.forecast.receivables import (
    predict_open_invoices,
    receivables_dashboard,
    receivables_forecast,
)
from cashtide.plans.forecast.revenue import (
    plan_cash_forecast,
    plan_forecast_records,
    plan_invoice_schedule,
)
from cashtide.plans.forecast.run import (
    cash_forecast_from_files,
    cash_forecast_run,
    dashboard_release,
)
from cashtide.plans.forecast.uncertainty import expected_weekly_cash, weekly_cash_range
from cashtide.plans.forecast.variants import (
    company_stats_fallback,
    due_date_fallback,
    extended_candidates_prediction,
    following_business_day,
    forecast_with_closures,
    near_cutoff_prediction,
    predict_by_customer_name,
    predict_by_identity_group,
    strict_plan_records,
)
from cashtide.plans.ingest.inputs import (
    clean_ledger,
    map_plan_customers,
    prepare_inputs,
)
from cashtide.plans.ingest.loads import (
    export_file_check,
    ledger_csv_ingest,
    mapping_csv_ingest,
    plan_csv_ingest,
)
from cashtide.plans.maintenance.ledger_store import dso_profile_refresh, ledger_upsert
from cashtide.plans.maintenance.snapshots import ledger_snapshot_diff
from cashtide.plans.maintenance.versions import invoice_version_history
from cashtide.plans.maintenance.weekly_runs import (
    forecast_change_bridge,
    forecast_roll_forward,
)
from cashtide.plans.profiles.diagnostics import (
    customer_dso_trend,
    dso_known_at_invoice,
    dso_mode_frequency,
    dso_outliers,
    payment_run_cadence,
)
from cashtide.plans.profiles.habits import (
    agent_delay_profile,
    candidate_delays,
    candidate_delays_by_ratio,
    dso_profiles_all_grains,
    trailing_invoice_day,
    trailing_mean_dso,
    weekday_profile,
)
from cashtide.plans.quality.customers import (
    customer_identity_groups,
    mapping_audit,
    suggest_customer_matches,
)
from cashtide.plans.quality.ledger import duplicate_invoices, ledger_quality_report
from cashtide.plans.quality.organisation import org_mapping_repair
from cashtide.plans.reports.collectors import (
    collection_effectiveness,
    collector_worklist,
    net_open_credits,
    net_receivables_forecast,
    receivables_aging,
)
from cashtide.plans.reports.history import (
    aging_roll_rates,
    collection_cohorts,
    daily_open_balance,
    payment_survival_curve,
    roll_rate_recovery,
)
from cashtide.plans.reports.movement import receivables_movement
from cashtide.plans.reports.overview import (
    approx_active_customers,
    approx_heavy_customers,
    approx_ledger_percentiles,
)
from cashtide.plans.reports.reconciliation import (
    plan_ledger_overlap,
    plan_reconciliation,
    receivables_reconciliation,
)
from cashtide.plans.reports.risk import (
    billing_gaps,
    late_customer_stress,
    peak_exposure,
)
from cashtide.plans.reports.treasury import (
    cash_by_organisation,
    combined_dashboard,
    forecast_dashboard_mapped,
    week_weekday_pivot,
    weekly_cash_outlook,
)
from cashtide.streaming.exports import stream_export_ingest
from cashtide.streaming.feed import stream_feed_monitor, stream_settlement_match
from cashtide.streaming.predictions import (
    stream_missed_payments,
    stream_predict_new_invoices,
)
from cashtide.streaming.totals import stream_open_balances, stream_weekly_collections
from cashtide.streaming.weekdays import stream_weekday_profile

JOBS = {
    job.__name__: job
    for job in (
        cash_forecast_run,
        cash_forecast_from_files,
        dashboard_release,
        receivables_forecast,
        predict_open_invoices,
        receivables_dashboard,
        plan_cash_forecast,
        plan_invoice_schedule,
        plan_forecast_records,
        expected_weekly_cash,
        weekly_cash_range,
        following_business_day,
        company_stats_fallback,
        due_date_fallback,
        extended_candidates_prediction,
        near_cutoff_prediction,
        predict_by_customer_name,
        predict_by_identity_group,
        forecast_with_closures,
        strict_plan_records,
        prepare_inputs,
        clean_ledger,
        map_plan_customers,
        export_file_check,
        ledger_csv_ingest,
        plan_csv_ingest,
        mapping_csv_ingest,
        dso_mode_frequency,
        dso_outliers,
        dso_known_at_invoice,
        customer_dso_trend,
        payment_run_cadence,
        weekday_profile,
        dso_profiles_all_grains,
        agent_delay_profile,
        candidate_delays,
        candidate_delays_by_ratio,
        trailing_mean_dso,
        trailing_invoice_day,
        holiday_calendar,
        business_day_calendar,
        align_due_dates,
        payment_day_classes,
        receivables_aging,
        collector_worklist,
        net_open_credits,
        net_receivables_forecast,
        collection_effectiveness,
        daily_open_balance,
        collection_cohorts,
        payment_survival_curve,
        aging_roll_rates,
        roll_rate_recovery,
        approx_ledger_percentiles,
        approx_active_customers,
        approx_heavy_customers,
        receivables_reconciliation,
        plan_reconciliation,
        receivables_movement,
        plan_ledger_overlap,
        late_customer_stress,
        peak_exposure,
        billing_gaps,
        forecast_dashboard_mapped,
        combined_dashboard,
        week_weekday_pivot,
        weekly_cash_outlook,
        cash_by_organisation,
        mapping_audit,
        org_mapping_repair,
        suggest_customer_matches,
        customer_identity_groups,
        ledger_quality_report,
        duplicate_invoices,
        forecast_vs_actual,
        plan_vs_invoiced,
        receivables_backtest,
        plan_cash_backtest,
        forecast_parameter_sweep,
        prediction_rule_scorecard,
        ledger_upsert,
        ledger_snapshot_diff,
        dso_profile_refresh,
        invoice_version_history,
        forecast_roll_forward,
        forecast_change_bridge,
        stream_export_ingest,
        stream_feed_monitor,
        stream_settlement_match,
        stream_predict_new_invoices,
        stream_missed_payments,
        stream_open_balances,
        stream_weekly_collections,
        stream_weekday_profile,
        payment_anomaly_scores,
        learn_daily_collections,
        learn_payment_delay,
        learn_late_risk,
        learn_payment_week,
        learn_plan_realisation,
        customer_payment_segments,
    )
}
