"""Every report checked against its SQL statement on real feeds.

Each plan module states its reports in plain SQL next to the DataFrame
code; these tests run both on the sf0.01 tables and on the small tables
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tallyflow.plans import cabs, numbers, people, persons, profits, series, visits, words
from tallyflow.streaming import jobs
from tests.oracle import assert_same_rows

CASES = [
    (cabs.cab_batch_report, cabs.BATCH_REPORT_SQL),
    (cabs.trips_top_destination, cabs.TOP_DESTINATION_SQL),
    (cabs.trips_avg_by_pickup, cabs.AVG_BY_PICKUP_SQL),
    (cabs.trips_avg_by_driver, cabs.AVG_BY_DRIVER_SQL),
    (cabs.trips_passengers_by_destination, cabs.PASSENGERS_BY_DESTINATION_SQL),
    (cabs.route_passenger_totals, cabs.ROUTE_TOTALS_SQL),
    (cabs.cab_type_passenger_share, cabs.CAB_TYPE_SHARE_SQL),
    (cabs.driver_trip_summary, cabs.DRIVER_SUMMARY_SQL),
    (cabs.cab_idle_share, cabs.IDLE_SHARE_SQL),
    (cabs.pickup_zone_normalized_totals, cabs.NORMALIZED_PICKUP_TOTALS_SQL),
    (cabs.cab_type_normalized_share, cabs.NORMALIZED_CAB_TYPE_SHARE_SQL),
    (cabs.trip_lines_ingest, cabs.TYPED_TRIPS_SQL),
    (cabs.trips_running_peak_by_pickup, cabs.RUNNING_PEAK_BY_PICKUP_SQL),
    (cabs.trips_running_avg_by_pickup, cabs.RUNNING_AVG_BY_PICKUP_SQL),
    (cabs.trips_running_avg_by_driver, cabs.RUNNING_AVG_BY_DRIVER_SQL),
    (cabs.trips_running_top_destination, cabs.RUNNING_TOP_DESTINATION_SQL),
    (cabs.trips_running_distinct_pickups_by_driver, cabs.RUNNING_DISTINCT_PICKUPS_SQL),
    (cabs.trips_event_time_window_passengers, cabs.HOURLY_PICKUP_PASSENGERS_SQL),
    (jobs.cab_stream_report, cabs.STREAM_REPORT_SQL),
    (jobs.trips_event_time_window_passengers, cabs.HOURLY_PICKUP_PASSENGERS_SQL),
    (cabs.cab_idle_waits_by_zone, cabs.IDLE_WAITS_SQL),
    (visits.site_audience_overlap, visits.AUDIENCE_OVERLAP_SQL),
    (visits.site_next_click_flows, visits.NEXT_CLICK_FLOWS_SQL),
    (jobs.visit_user_sessions, visits.USER_SESSIONS_SQL),
    (persons.person_place_inner_join, persons.INNER_JOIN_SQL),
    (persons.person_place_left_join, persons.LEFT_JOIN_SQL),
    (persons.person_place_right_join, persons.RIGHT_JOIN_SQL),
    (persons.person_place_full_join, persons.FULL_JOIN_SQL),
    (persons.person_place_counts, persons.PLACE_COUNTS_SQL),
    (words.prefix_line_count, words.LINE_COUNTS_SQL),
    (words.prefix_token_count, words.TOKEN_COUNTS_SQL),
    (profits.profit_lines_ingest, profits.TYPED_SALES_SQL),
    (profits.profit_monthly_totals, profits.MONTHLY_TOTALS_SQL),
    (profits.profit_month_leader, profits.MONTH_LEADERS_SQL),
    (profits.profit_running_sum, profits.RUNNING_SUM_SQL),
    (profits.profit_running_min, profits.RUNNING_MIN_SQL),
    (profits.profit_running_min_by, profits.RUNNING_MIN_BY_SQL),
    (profits.profit_running_max, profits.RUNNING_MAX_SQL),
    (profits.profit_running_max_by, profits.RUNNING_MAX_BY_SQL),
    (profits.profit_running_avg, profits.RUNNING_AVG_SQL),
    (profits.profit_projection, profits.PROJECTION_SQL),
    (jobs.profit_rolling_report, profits.ROLLING_REPORT_SQL),
    (jobs.profit_running_reduce, profits.RUNNING_REDUCE_SQL),
    (jobs.profit_projection, profits.PROJECTION_SQL),
    (people.people_male, people.MALE_SQL),
    (people.people_female, people.FEMALE_SQL),
    (people.people_gender_counts, people.GENDER_COUNTS_SQL),
    (people.first_name_totals, people.NAME_TOTALS_SQL),
    (people.running_name_count, people.RUNNING_NAME_COUNT_SQL),
    (people.name_count_sliding_max, people.SLIDING_NAME_MAX_SQL),
    (jobs.people_running_name_count, people.RUNNING_NAME_COUNT_SQL),
    (series.series_block_sum, series.BLOCK_SUMS_SQL),
    (series.series_sliding_block_sum, series.SLIDING_SUMS_SQL),
    (series.series_key_totals, series.KEY_TOTALS_SQL),
    (jobs.series_block_sum_stream, series.BLOCK_SUMS_SQL),
    (numbers.number_parity_split, numbers.PARITY_SQL),
    (numbers.numbers_even, numbers.EVEN_SQL),
    (numbers.numbers_odd, numbers.ODD_SQL),
    (jobs.number_parity_split, numbers.PARITY_SQL),
    (visits.visits_per_site_window, visits.PER_SITE_WINDOW_SQL),
    (visits.visits_per_site_window_us, visits.PER_SITE_WINDOW_US_SQL),
    (visits.visits_site_window_max, visits.SITE_WINDOW_MAX_SQL),
    (visits.visits_site_window_min, visits.SITE_WINDOW_MIN_SQL),
    (visits.visits_top_site_window, visits.TOP_SITE_WINDOW_SQL),
    (visits.visits_bottom_site_window, visits.BOTTOM_SITE_WINDOW_SQL),
    (visits.visits_avg_time_window, visits.AVG_TIME_WINDOW_SQL),
    (visits.visits_country_window_counts, visits.COUNTRY_WINDOW_SQL),
    (visits.visits_window_distinct_users, visits.WINDOW_DISTINCT_USERS_SQL),
    (visits.visits_site_time_totals, visits.SITE_TIME_TOTALS_SQL),
    (visits.visits_running_distinct_lines, visits.RUNNING_DISTINCT_LINES_SQL),
    (visits.visits_running_distinct_users, visits.RUNNING_DISTINCT_USERS_SQL),
    (visits.visits_event_time_window_counts, visits.EVENT_TIME_COUNTS_SQL),
    (visits.visit_lines_ingest, visits.TYPED_VISITS_SQL),
    (jobs.site_visit_stream_report, visits.PER_SITE_WINDOW_SQL),
    (jobs.visits_event_time_window_counts, visits.EVENT_TIME_COUNTS_SQL),
]


def _id(case):
    fn, _ = case
    return f"{fn.__module__.rsplit('.', 1)[-1]}.{fn.__name__}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[_id(c) for c in CASES])
def test_report_matches_sql(spark, data_root, folder, case):
    fn, sql = case
    table_dir = data_root / folder
    assert_same_rows(fn(spark, str(table_dir)), table_dir, sql)
