"""Job registry. Each job takes a SparkSession and its data directories, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from jazida.governance import (
    access,
    audit,
    classification,
    correction,
    coverage,
    erasure,
    lineage,
    masking,
    retention,
    subject_requests,
)
from jazida.learning import churn, segments, value
from jazida.marts import (
    audience,
    cash_flow,
    customers,
    funnel,
    inventory,
    product_dimension,
    products,
    revenue,
    star_schema,
    suppliers,
)
from jazida.matching import entities, learned, near_duplicates
from jazida.monitoring import (
    alerts,
    freshness,
    health,
    latency,
    maintenance,
    stalls,
    storage,
    timeliness,
)
from jazida.plans import (
    bronze,
    change_log,
    customer_history,
    daily_batch,
    data_vault,
    gold,
    operations,
    seeds,
    silver,
    staging,
)
from jazida.quality import (
    assertions,
    cpf_checks,
    expectations,
    file_schemas,
    keys,
    payloads,
    profile,
    quarantine,
    reconciliation,
    scorecard,
    suites,
    transitions,
)
from jazida.streaming import (
    current_state,
    landing,
    live_totals,
    offsets,
    order_events,
    payments,
    topic_log,
)

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "Batch models": (
        daily_batch.daily_batch_build,
        operations.daily_operations,
        operations.daily_operations_cycle,
        bronze.bronze_orders_load,
        staging.stage_orders,
        staging.stage_customers,
        seeds.load_price_list,
        silver.silver_orders_full_refresh,
        silver.silver_orders_incremental,
        silver.silver_time_travel,
        gold.gold_monthly_revenue,
        gold.gold_revenue_incremental,
        gold.gold_month_backfill,
        gold.gold_refresh_differences,
        customer_history.customer_history_snapshot,
        change_log.cdc_order_history,
        data_vault.load_data_vault,
    ),
    "Topics and streams": (
        topic_log.topic_publish,
        offsets.topic_poll,
        offsets.consumer_lag,
        offsets.topic_offset_gaps,
        offsets.topic_retention_cleanup,
        landing.stream_bronze_landing,
        landing.stream_event_validation,
        landing.resume_from_commits,
        landing.landing_hour_counts,
        order_events.order_event_fields,
        order_events.landing_to_silver_orders,
        current_state.stream_cdc_apply,
        current_state.stream_customer_upsert,
        current_state.stream_product_state,
        live_totals.stream_orders_autoingest,
        live_totals.stream_hourly_category_sales,
        payments.stream_payment_matching,
    ),
    "Data quality": (
        suites.staging_test_suite,
        suites.silver_test_suite,
        suites.gold_test_suite,
        assertions.future_orders,
        assertions.negative_net_revenue,
        assertions.gold_recency_check,
        assertions.late_data_gap,
        keys.duplicate_order_keys,
        keys.orphan_orders,
        cpf_checks.cpf_mask_audit,
        cpf_checks.cpf_check_digits,
        quarantine.orders_quarantine,
        scorecard.quality_scorecard,
        reconciliation.source_reconciliation,
        file_schemas.schema_contract_check,
        file_schemas.schema_drift,
        payloads.payload_field_drift,
        profile.approx_order_profile,
        expectations.learned_quality_expectations,
        transitions.order_status_transitions,
    ),
    "Monitoring": (
        freshness.bronze_freshness_gate,
        health.health_report,
        health.batch_health_report,
        alerts.failing_tests_with_alerts,
        alerts.alert_rule_coverage,
        alerts.quality_incident_durations,
        latency.late_arrival_profile,
        latency.ingest_latency_quantiles,
        stalls.consumer_stalls,
        timeliness.sla_error_budget,
        storage.compaction_plan,
        maintenance.compact_table,
        storage.table_version_expiry,
        storage.storage_tier_report,
    ),
    "Governance": (
        masking.customer_role_masking,
        coverage.pii_policy_coverage,
        masking.customer_pseudonymization,
        classification.pii_column_scan,
        access.access_rights_audit,
        access.access_rights_review,
        access.warehouse_usage,
        audit.personal_data_access,
        audit.bulk_read_alerts,
        audit.access_log_integrity,
        lineage.lineage_gold_sources,
        lineage.lineage_coverage,
        retention.bronze_retention_archive,
        retention.long_term_retention,
        subject_requests.subject_access_export,
        erasure.subject_erasure,
        correction.subject_correction,
        subject_requests.subject_request_deadlines,
    ),
    "Marts and features": (
        revenue.gold_top_revenue,
        revenue.revenue_dashboard_totals,
        revenue.daily_revenue_outliers,
        revenue.net_revenue_daily,
        cash_flow.daily_cash_flow,
        star_schema.date_dimension,
        product_dimension.product_dimension,
        star_schema.order_fact_customer_asof,
        customers.customer_360,
        audience.marketing_audience,
        customers.churn_features,
        customers.cohort_lifetime_value,
        customers.approx_active_customers,
        products.product_feature_table,
        products.product_sql_functions,
        products.product_price_percentile,
        funnel.order_funnel,
        inventory.stockout_periods,
        inventory.stock_cover,
        inventory.stock_turnover,
        suppliers.supplier_scorecard,
    ),
    "Matching and learning": (
        entities.customer_entity_resolution,
        entities.customer_golden_records,
        near_duplicates.customer_name_matches,
        near_duplicates.product_near_duplicates,
        near_duplicates.product_entity_resolution,
        learned.learned_customer_matching,
        churn.churn_model,
        segments.customer_segments,
        value.customer_value_model,
    ),
}

JOBS = {job.__name__: job for area_jobs in JOBS_BY_AREA.values() for job in area_jobs}

# Jobs whose errors make the CLI exit with a failure status by default.
GATES = (
    daily_batch.daily_batch_build,
    assertions.late_data_gap,
    freshness.bronze_freshness_gate,
    alerts.alert_rule_coverage,
    audit.access_log_integrity,
    erasure.subject_erasure,
    operations.daily_operations,
)
