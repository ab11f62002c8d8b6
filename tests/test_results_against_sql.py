"""Check that each deterministic job returns the same rows as its reference DuckDB query."""

import pytest

from kerbline import workflows, workflows_sql
from kerbline.plans import (
    attractions,
    attractions_sql,
    businesses,
    businesses_sql,
    cleaning,
    cleaning_sql,
    dictionary,
    dictionary_sql,
    enrichment,
    enrichment_sql,
    events,
    events_sql,
    hotspots,
    hotspots_sql,
    ingest,
    ingest_sql,
    locations,
    locations_sql,
    quality,
    quality_sql,
    schools,
    schools_sql,
    side_reports,
    side_reports_sql,
    ticket_reports,
    ticket_reports_sql,
    ticket_streets,
    ticket_streets_sql,
    weather,
    weather_sql,
)
from kerbline.streaming import (
    clusters,
    clusters_sql,
    counts,
    counts_sql,
    messages,
    messages_sql,
    producer,
    producer_sql,
)
from tests.comparison import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.ingest_ticket_files: ingest_sql.ACCEPTED_TICKET_LINES,
    ingest.ingest_tickets: ingest_sql.TYPED_TICKETS,
    ingest.group_files_by_header: ingest_sql.FILES_BY_HEADER,
    ingest.ticket_line_outcomes: ingest_sql.TICKET_LINE_OUTCOMES,
    cleaning.clean_tickets: cleaning_sql.CLEANED_TICKETS,
    cleaning.collapse_rare_makes: cleaning_sql.COLLAPSED_MAKES,
    dictionary.load_street_dictionary: dictionary_sql.DICTIONARY_ENTRIES,
    dictionary.standardize_street_names: dictionary_sql.STANDARD_STREET_NAMES,
    businesses.build_businesses: businesses_sql.LOCATED_BUSINESSES,
    businesses.businesses_per_street: businesses_sql.BUSINESSES_PER_STREET,
    businesses.unmatched_business_streets: businesses_sql.UNMATCHED_BUSINESS_STREETS,
    attractions.parse_attraction_addresses: attractions_sql.ATTRACTION_ADDRESSES,
    attractions.build_attractions: attractions_sql.LOCATED_ATTRACTIONS,
    attractions.attractions_per_street: attractions_sql.ATTRACTIONS_PER_STREET,
    attractions.unmatched_attractions: attractions_sql.UNMATCHED_ATTRACTIONS,
    attractions.search_address_candidates: attractions_sql.ADDRESS_CANDIDATES,
    schools.build_schools: schools_sql.LOCATED_SCHOOLS,
    schools.schools_per_street: schools_sql.SCHOOLS_PER_STREET,
    schools.school_match_audit: schools_sql.SCHOOL_MATCHES_PER_YEAR,
    events.build_park_events: events_sql.LOCATED_PARK_EVENTS,
    events.build_permitted_events: events_sql.LOCATED_EVENTS,
    events.match_event_venues: events_sql.EVENTS_ON_PARK_FIELDS,
    events.earliest_events: events_sql.EARLIEST_EVENTS,
    weather.build_weather: weather_sql.HOURLY_WEATHER,
    weather.weather_local_hours: weather_sql.WEATHER_IN_LOCAL_HOURS,
    weather.weather_measure_counts: weather_sql.SPARSE_MEASURE_COUNTS,
    locations.build_street_locations: locations_sql.STREET_LOCATIONS,
    locations.geocode_tickets: locations_sql.GEOCODED_TICKETS,
    locations.repeated_street_names: locations_sql.LINES_WITH_REPEATED_NAMES,
    ticket_streets.recover_street_codes: ticket_streets_sql.RECOVERED_STREET_CODES,
    ticket_streets.unmatched_ticket_streets: ticket_streets_sql.UNMATCHED_TICKET_STREETS,
    ticket_streets.fuzzy_match_ticket_streets: ticket_streets_sql.SIMILAR_TICKET_STREETS,
    ticket_streets.street_code_agreement: ticket_streets_sql.STREET_CODE_AGREEMENT,
    enrichment.enrich_with_businesses: enrichment_sql.TICKETS_WITH_BUSINESSES,
    enrichment.enrich_with_attractions: enrichment_sql.TICKETS_WITH_ATTRACTIONS,
    enrichment.enrich_with_schools: enrichment_sql.TICKETS_WITH_SCHOOLS,
    enrichment.enrich_with_events: enrichment_sql.TICKETS_WITH_EVENTS,
    enrichment.enrich_with_weather: enrichment_sql.TICKETS_WITH_WEATHER,
    enrichment.enrich_all_sides: enrichment_sql.TICKETS_WITH_ALL_SIDES,
    enrichment.enrich_by_street_fallback: enrichment_sql.RAW_TICKETS_WITH_BUSINESSES,
    side_reports.top_industries: side_reports_sql.TOP_INDUSTRIES,
    side_reports.top_event_types: side_reports_sql.TOP_EVENT_TYPES,
    side_reports.top_precinct_spans: side_reports_sql.TOP_PRECINCT_SPANS,
    side_reports.top_tourist_spots: side_reports_sql.TOP_TOURIST_SPOTS,
    side_reports.tickets_vs_students: side_reports_sql.TICKETS_AND_STUDENTS,
    side_reports.enrichment_coverage: side_reports_sql.ENRICHMENT_COVERAGE,
    side_reports.street_context: side_reports_sql.STREET_CONTEXT,
    ticket_reports.ticket_overview_report: ticket_reports_sql.TICKET_OVERVIEW,
    ticket_reports.tickets_per_year: ticket_reports_sql.TICKETS_PER_YEAR,
    ticket_reports.top_vehicle_makes: ticket_reports_sql.TOP_VEHICLE_MAKES,
    ticket_reports.top_violation_types: ticket_reports_sql.TOP_VIOLATION_TYPES,
    ticket_reports.top_streets: ticket_reports_sql.TOP_STREETS,
    ticket_reports.top_cross_streets: ticket_reports_sql.TOP_CROSS_STREETS,
    ticket_reports.tickets_by_clock_hour: ticket_reports_sql.TICKETS_BY_CLOCK_HOUR,
    quality.max_text_lengths: quality_sql.MAX_TEXT_LENGTHS,
    quality.non_null_counts: quality_sql.NON_NULL_COUNTS,
    quality.distinct_value_counts: quality_sql.DISTINCT_VALUE_COUNTS,
    quality.null_rate_change: quality_sql.NULL_RATE_CHANGE,
    quality.violation_location_counts: quality_sql.VIOLATION_LOCATION_COUNTS,
    quality.location_precinct_mismatches: quality_sql.LOCATION_PRECINCT_MISMATCHES,
    quality.county_spelling_audit: quality_sql.COUNTY_SPELLING_AUDIT,
    hotspots.ticket_hotspots_by_year: hotspots_sql.HOTSPOTS_BY_YEAR,
    producer.stream_publish_tickets: producer_sql.PUBLISHED_TICKETS,
    producer.stream_deduplicate_tickets: producer_sql.DISTINCT_TICKETS,
    producer.stream_intake_counts: producer_sql.VALIDATION_OUTCOME_COUNTS,
    messages.stream_decode_messages: messages_sql.DECODED_MESSAGES,
    counts.stream_period_counts: counts_sql.PERIOD_COUNTS,
    counts.stream_running_totals: counts_sql.RUNNING_TOTALS,
    counts.stream_top_streets: counts_sql.TOP_SCOPES,
    counts.stream_monthly_report: counts_sql.MONTHLY_REPORT,
    counts.stream_yearly_report: counts_sql.YEARLY_REPORT,
    counts.stream_overall_report: counts_sql.OVERALL_REPORT,
    counts.stream_files_to_report: counts_sql.MONTHLY_REPORT_OF_SENT_TICKETS,
    clusters.stream_micro_clusters: clusters_sql.MICRO_CLUSTERS,
    clusters.stream_hotspots: clusters_sql.HOTSPOT_CELLS,
    clusters.stream_assign_hotspots: clusters_sql.LATEST_POINTS_WITH_HOTSPOTS,
    workflows.delivered_files_to_reports: workflows_sql.REPORTS_OF_DELIVERED_TICKETS,
    workflows.delivered_files_to_features: workflows_sql.HIGH_TICKET_FEATURES_OF_DELIVERED_TICKETS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["awkward_dir", "city_dir"])
def test_job_matches_reference_sql(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)
