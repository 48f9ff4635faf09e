"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from stridekit.plans import customers, diagnosis, loading, marketing, operations, products, sqlpack
from stridekit.plans import streams, studies

JOBS = {
    "daily_traffic": operations.daily_traffic,
    "approx_daily_uv": operations.approx_daily_uv,
    "daily_pay_rate": operations.daily_pay_rate,
    "hourly_activity": operations.hourly_activity,
    "calendar_uplift": operations.calendar_uplift,
    "user_action_matrix": operations.user_action_matrix,
    "conversion_funnel": operations.conversion_funnel,
    "chained_funnel": operations.chained_funnel,
    "orders_from_events": operations.orders_from_events,
    "session_metrics": operations.session_metrics,
    "assign_surrogate_ids": operations.assign_surrogate_ids,
    "repurchase_rate": operations.repurchase_rate,
    "repeat_buyer_profile": operations.repeat_buyer_profile,
    "rfm_scores": operations.rfm_scores,
    "rfm_segments": operations.rfm_segments,
    "approx_order_amount_quantiles": operations.approx_order_amount_quantiles,
    "paid_orders": sqlpack.paid_orders,
    "orders_in_range": sqlpack.orders_in_range,
    "products_name_match": sqlpack.products_name_match,
    "inventory_with_products": sqlpack.inventory_with_products,
    "units_sold_with_default": sqlpack.units_sold_with_default,
    "co_purchased_pairs": sqlpack.co_purchased_pairs,
    "order_details": sqlpack.order_details,
    "users_without_paid_orders": sqlpack.users_without_paid_orders,
    "orders_above_average": sqlpack.orders_above_average,
    "carted_never_paid": sqlpack.carted_never_paid,
    "spend_tiers": sqlpack.spend_tiers,
    "monthly_gmv_growth": sqlpack.monthly_gmv_growth,
    "sales_by_product": sqlpack.sales_by_product,
    "frequent_buyers": sqlpack.frequent_buyers,
    "median_order_amount": sqlpack.median_order_amount,
    "monthly_platform_pivot": sqlpack.monthly_platform_pivot,
    "order_sequence": sqlpack.order_sequence,
    "cumulative_user_spend": sqlpack.cumulative_user_spend,
    "next_order_gap": sqlpack.next_order_gap,
    "product_rank_in_category": sqlpack.product_rank_in_category,
    "product_codes": sqlpack.product_codes,
    "order_totals": sqlpack.order_totals,
    "tenured_users": sqlpack.tenured_users,
    "constraint_report": sqlpack.constraint_report,
    "user_wide_table": customers.user_wide_table,
    "category_growth_score": customers.category_growth_score,
    "rfmg_segments": customers.rfmg_segments,
    "rfmg_ntile_segments": customers.rfmg_ntile_segments,
    "segment_profile": customers.segment_profile,
    "assign_strategy": customers.assign_strategy,
    "tenured_gmv_share": customers.tenured_gmv_share,
    "participation_by_tier": customers.participation_by_tier,
    "category_expansion": customers.category_expansion,
    "status_mix_by_age": customers.status_mix_by_age,
    "promotion_chi_square": customers.promotion_chi_square,
    "promotion_ztest": customers.promotion_ztest,
    "overall_roi": marketing.overall_roi,
    "channel_metrics": marketing.channel_metrics,
    "channel_quadrants": marketing.channel_quadrants,
    "quadratic_response": marketing.quadratic_response,
    "marginal_roi": marketing.marginal_roi,
    "log_response": marketing.log_response,
    "last_click_attribution": marketing.last_click_attribution,
    "time_decay_attribution": marketing.time_decay_attribution,
    "attribution_comparison": marketing.attribution_comparison,
    "reallocate_budget": marketing.reallocate_budget,
    "projected_roi_uplift": marketing.projected_roi_uplift,
    "cross_platform_paths": marketing.cross_platform_paths,
    "conversion_lag": marketing.conversion_lag,
    "monthly_spend": marketing.monthly_spend,
    "optimal_ad_budget": marketing.optimal_ad_budget,
    "removal_effect_attribution": marketing.removal_effect_attribution,
    "revenue_attribution": marketing.revenue_attribution,
    "experiment_report": marketing.experiment_report,
    "current_stock": products.current_stock,
    "safety_stock": products.safety_stock,
    "stock_value": products.stock_value,
    "product_health": products.product_health,
    "product_quadrants": products.product_quadrants,
    "sales_trend": products.sales_trend,
    "trend_class": products.trend_class,
    "replenishment_list": products.replenishment_list,
    "clearance_channels": products.clearance_channels,
    "new_products": products.new_products,
    "platform_mix": products.platform_mix,
    "lifecycle_curves": products.lifecycle_curves,
    "sales_moving_average": products.sales_moving_average,
    "top_products_per_platform": products.top_products_per_platform,
    "kpi_cockpit": diagnosis.kpi_cockpit,
    "gmv_trend": diagnosis.gmv_trend,
    "kpi_anomalies": diagnosis.kpi_anomalies,
    "kpi_breakdown": diagnosis.kpi_breakdown,
    "category_channel_cross": diagnosis.category_channel_cross,
    "root_cause": diagnosis.root_cause,
    "load_store_operations": loading.load_store_operations,
    "load_customer_tables": loading.load_customer_tables,
    "load_ad_tables": loading.load_ad_tables,
    "load_product_tables": loading.load_product_tables,
    "setup_all_subjects": loading.setup_all_subjects,
    "migrate_tables": loading.migrate_tables,
    "upsert_order_state": loading.upsert_order_state,
    "ingest_behavior_stream": streams.ingest_behavior_stream,
    "stream_order_state": streams.stream_order_state,
    "stream_daily_traffic": streams.stream_daily_traffic,
    "stream_new_product_monitor": streams.stream_new_product_monitor,
    "stream_stockouts": streams.stream_stockouts,
    "operations_analysis": studies.operations_analysis,
    "customer_analysis": studies.customer_analysis,
    "advertising_analysis": studies.advertising_analysis,
    "product_analysis": studies.product_analysis,
    "refresh_dashboard_tables": studies.refresh_dashboard_tables,
    "export_bi_datasets": studies.export_bi_datasets,
    "write_clustered_events": studies.write_clustered_events,
    "write_lookup_layout": studies.write_lookup_layout,
    "operations_summary": operations.operations_summary,
    "visitor_retention_summaries": operations.visitor_retention_summaries,
    "customer_summary": customers.customer_summary,
    "sales_summary": products.sales_summary,
    "co_purchase_lift": sqlpack.co_purchase_lift,
    "cohort_retention": customers.cohort_retention,
    "stock_cover_days": products.stock_cover_days,
    "promotion_uplift_by_segment": customers.promotion_uplift_by_segment,
    "basket_size_trend": sqlpack.basket_size_trend,
    "category_coupon_offers": sqlpack.category_coupon_offers,
    "campaign_type_metrics": marketing.campaign_type_metrics,
    "return_rate_by_product": products.return_rate_by_product,
    "forecast_backtest": products.forecast_backtest,
    "segment_migration": customers.segment_migration,
    "gmv_growth_sources": customers.gmv_growth_sources,
    "repurchase_timing": customers.repurchase_timing,
    "kpi_breakdown_by_segment": diagnosis.kpi_breakdown_by_segment,
    "revenue_change_causes": diagnosis.revenue_change_causes,
}
