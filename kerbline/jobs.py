"""Registry of the jobs exposed by the CLI, grouped by pipeline stage."""

from kerbline import workflows
from kerbline.learning import features, models
from kerbline.plans import (
    attractions,
    businesses,
    cleaning,
    dictionary,
    enrichment,
    events,
    hotspots,
    ingest,
    locations,
    quality,
    schools,
    side_reports,
    ticket_reports,
    ticket_streets,
    weather,
)
from kerbline.streaming import arrival_labels, clusters, counts, messages, producer

JOBS_BY_STAGE = {
    "Whole runs": (
        workflows.delivered_files_to_reports,
        workflows.delivered_files_to_features,
    ),
    "Ingest and clean": (
        ingest.ingest_ticket_files,
        ingest.ingest_tickets,
        ingest.group_files_by_header,
        ingest.ticket_line_outcomes,
        cleaning.clean_tickets,
        cleaning.collapse_rare_makes,
    ),
    "Check data quality": (
        quality.max_text_lengths,
        quality.non_null_counts,
        quality.distinct_value_counts,
        quality.null_rate_change,
        quality.violation_location_counts,
        quality.location_precinct_mismatches,
        quality.county_spelling_audit,
        quality.approx_distinct_by_year,
        quality.approx_street_day_quantiles,
        quality.sample_tickets_exact,
    ),
    "Match streets": (
        dictionary.load_street_dictionary,
        dictionary.standardize_street_names,
        ticket_streets.recover_street_codes,
        ticket_streets.unmatched_ticket_streets,
        ticket_streets.fuzzy_match_ticket_streets,
        ticket_streets.street_code_agreement,
        locations.build_street_locations,
        locations.geocode_tickets,
        locations.repeated_street_names,
    ),
    "Build side tables": (
        businesses.build_businesses,
        businesses.businesses_per_street,
        businesses.unmatched_business_streets,
        attractions.parse_attraction_addresses,
        attractions.build_attractions,
        attractions.attractions_per_street,
        attractions.unmatched_attractions,
        attractions.search_address_candidates,
        schools.build_schools,
        schools.schools_per_street,
        schools.school_match_audit,
        events.build_park_events,
        events.build_permitted_events,
        events.match_event_venues,
        events.earliest_events,
        weather.build_weather,
        weather.weather_local_hours,
        weather.weather_measure_counts,
    ),
    "Enrich": (
        enrichment.enrich_tickets,
        enrichment.enrich_with_businesses,
        enrichment.enrich_with_attractions,
        enrichment.enrich_with_schools,
        enrichment.enrich_with_events,
        enrichment.enrich_with_weather,
        enrichment.enrich_all_sides,
        enrichment.enrich_by_street_fallback,
        enrichment.sample_enriched_tickets,
    ),
    "Report": (
        workflows.analysis_reports,
        ticket_reports.ticket_overview_report,
        ticket_reports.tickets_per_year,
        ticket_reports.top_vehicle_makes,
        ticket_reports.top_violation_types,
        ticket_reports.top_streets,
        ticket_reports.top_cross_streets,
        ticket_reports.tickets_by_clock_hour,
        side_reports.top_industries,
        side_reports.top_event_types,
        side_reports.top_precinct_spans,
        side_reports.top_tourist_spots,
        side_reports.tickets_vs_students,
        side_reports.enrichment_coverage,
        side_reports.street_context,
        hotspots.ticket_hotspots_by_year,
    ),
    "Stream": (
        producer.stream_publish_tickets,
        producer.stream_delivered_files,
        producer.stream_deduplicate_tickets,
        producer.stream_intake_counts,
        messages.stream_decode_messages,
        counts.stream_period_counts,
        counts.stream_running_totals,
        counts.stream_top_streets,
        counts.stream_monthly_report,
        counts.stream_yearly_report,
        counts.stream_overall_report,
        counts.stream_files_to_report,
        clusters.stream_micro_clusters,
        clusters.stream_hotspots,
        clusters.stream_assign_hotspots,
        arrival_labels.stream_label_on_arrival,
    ),
    "Learn": (
        features.daily_context,
        features.high_ticket_features,
        features.citywide_high_ticket_features,
        features.violation_code_features,
        features.violation_context_features,
        features.category_vocabularies,
        features.split_train_test,
        models.compare_models,
        models.compare_high_ticket_models,
        models.compare_citywide_models,
        models.compare_violation_code_models,
        models.compare_violation_context_models,
        models.predict_high_ticket_days,
        models.predict_violation_codes,
        models.violation_code_errors,
    ),
}
