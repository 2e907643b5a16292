"""Registry of jobs by name. Each job takes a session and the input table directory, and returns a DataFrame."""

from doortally.models.anomalies import unusual_door_days
from doortally.models.fault_scores import classify_sensor_faults
from doortally.models.forecasts import forecast_hourly_visits, forecast_store_days
from doortally.models.profiles import robust_door_profiles
from doortally.models.shapes import cluster_door_shapes
from doortally.models.similarity import similar_stores
from doortally.models.traffic_index import territory_traffic_index
from doortally.plans.catalog import (
    door_catalog,
    door_catalog_history,
    door_lookup,
    merge_door_changes,
)
from doortally.plans.consolidation import consolidate_sources
from doortally.plans.extracts import export_monthly_extracts
from doortally.plans.faults import (
    apply_breakdown,
    apply_dysfunction,
    fault_days,
    fault_hour,
    inject_faults,
    sensor_readings_with_faults,
)
from doortally.plans.feed import (
    feed_quarantine,
    publish_day_feed,
    read_feed,
    store_daily_report,
)
from doortally.plans.loads import incremental_passage_load, upsert_feed_readings
from doortally.plans.series import (
    closed_days,
    daypart_weight,
    hourly_counts,
    measured_readings,
    nest_day,
    opening_hours,
    round_counts,
    sensor_readings,
    slot_grid,
)
from doortally.plans.service import (
    get_visits,
    parse_dates,
    reject_log,
    response_json,
    serve_visit_requests,
    validate_requests,
)
from doortally.quality.completeness import (
    backfill_requests,
    reconcile_readings_passages,
    restated_store_days,
)
from doortally.quality.copies import mirrored_door_groups, replayed_days
from doortally.quality.deliveries import (
    delivery_delay_quantiles,
    fast_sensor_clocks,
    passage_delivery_audit,
)
from doortally.quality.drift import door_level_shifts, profile_deviation
from doortally.quality.faults import (
    detect_reading_faults,
    fault_detection_scorecard,
    fault_rate_audit,
    shared_fault_slots,
)
from doortally.quality.feed import (
    feed_availability,
    feed_contract_audit,
    feed_restatements,
)
from doortally.quality.inspections import inspection_agreement, inspection_sample
from doortally.quality.repair import repair_readings
from doortally.quality.runs import outage_runs, stuck_sensor_runs
from doortally.quality.schema_drift import feed_schema_drift
from doortally.reports.callers import (
    answer_completeness,
    distinct_callers,
    most_requested_doors,
    request_retry_chains,
    unknown_door_suggestions,
)
from doortally.reports.flow import after_hours_activity, door_peak_flow, visitor_groups
from doortally.reports.traffic import (
    calibrate_daypart_weights,
    store_peak_hours,
    top_stores_by_territory,
    visit_quantiles,
    visits_rollup,
    weekday_hour_profile,
)
from doortally.reports.trends import (
    door_shares,
    like_for_like_growth,
    same_weekday_alerts,
)
from doortally.streaming.feed import stream_feed_latest_days
from doortally.streaming.passages import (
    stream_door_silences,
    stream_hourly_readings,
    stream_store_flow,
)
from doortally.streaming.requests import (
    stream_get_visits,
    stream_pending_requests,
    stream_request_health,
)

JOBS = {
    job.__name__: job
    for job in (
        door_catalog,
        door_lookup,
        merge_door_changes,
        door_catalog_history,
        hourly_counts,
        sensor_readings,
        measured_readings,
        opening_hours,
        closed_days,
        round_counts,
        daypart_weight,
        slot_grid,
        nest_day,
        consolidate_sources,
        export_monthly_extracts,
        sensor_readings_with_faults,
        fault_days,
        fault_hour,
        inject_faults,
        apply_dysfunction,
        apply_breakdown,
        parse_dates,
        validate_requests,
        reject_log,
        get_visits,
        response_json,
        serve_visit_requests,
        publish_day_feed,
        read_feed,
        feed_quarantine,
        store_daily_report,
        incremental_passage_load,
        upsert_feed_readings,
        feed_contract_audit,
        feed_restatements,
        feed_availability,
        feed_schema_drift,
        backfill_requests,
        reconcile_readings_passages,
        restated_store_days,
        passage_delivery_audit,
        fast_sensor_clocks,
        delivery_delay_quantiles,
        detect_reading_faults,
        fault_detection_scorecard,
        fault_rate_audit,
        shared_fault_slots,
        outage_runs,
        stuck_sensor_runs,
        replayed_days,
        mirrored_door_groups,
        profile_deviation,
        door_level_shifts,
        repair_readings,
        inspection_sample,
        inspection_agreement,
        visits_rollup,
        weekday_hour_profile,
        store_peak_hours,
        top_stores_by_territory,
        visit_quantiles,
        calibrate_daypart_weights,
        door_shares,
        same_weekday_alerts,
        like_for_like_growth,
        door_peak_flow,
        visitor_groups,
        after_hours_activity,
        unknown_door_suggestions,
        most_requested_doors,
        request_retry_chains,
        distinct_callers,
        answer_completeness,
        robust_door_profiles,
        territory_traffic_index,
        cluster_door_shapes,
        similar_stores,
        forecast_hourly_visits,
        forecast_store_days,
        classify_sensor_faults,
        unusual_door_days,
        stream_hourly_readings,
        stream_door_silences,
        stream_store_flow,
        stream_feed_latest_days,
        stream_get_visits,
        stream_pending_requests,
        stream_request_health,
    )
}
